-- the raw table keeping only the first load of each (file, content)
SELECT raw_id, raw_data, raw_file, raw_date
FROM bill_raw
WHERE raw_id IN (SELECT min(raw_id) FROM bill_raw GROUP BY raw_file, raw_data)
