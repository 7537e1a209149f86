-- senate_list rows with the key rebuilt as bio id, a dot and Senate id
SELECT bio_id || '.' || senate_id AS bio_sen_id, senate_id, bio_id, start_at, end_at
FROM senate_list
