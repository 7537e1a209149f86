-- files loaded more than once with identical content
SELECT raw_file, min(raw_id) AS first_raw_id, max(raw_id) AS last_raw_id, count(*) AS loads
FROM bill_raw
GROUP BY raw_file, raw_data
HAVING count(*) > 1
