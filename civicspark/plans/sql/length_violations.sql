-- strings longer than their column limit once trailing spaces are removed
SELECT * FROM (
  SELECT 'party' AS table_name, 'name' AS column_name, 256 AS "limit", count(*) AS rows FROM party WHERE length(rtrim(name, ' ')) > 256
  UNION ALL SELECT 'party', 'short_name', 256, count(*) FROM party WHERE length(rtrim(short_name, ' ')) > 256
  UNION ALL SELECT 'party_roster', 'bio_id', 256, count(*) FROM party_roster WHERE length(rtrim(bio_id, ' ')) > 256
  UNION ALL SELECT 'senate_list', 'bio_sen_id', 512, count(*) FROM senate_list WHERE length(rtrim(bio_sen_id, ' ')) > 512
  UNION ALL SELECT 'senate_list', 'senate_id', 256, count(*) FROM senate_list WHERE length(rtrim(senate_id, ' ')) > 256
  UNION ALL SELECT 'senate_list', 'bio_id', 256, count(*) FROM senate_list WHERE length(rtrim(bio_id, ' ')) > 256
  UNION ALL SELECT 'congress', 'congress_id', 256, count(*) FROM congress WHERE length(rtrim(congress_id, ' ')) > 256
  UNION ALL SELECT 'congress_roster', 'bio_id', 256, count(*) FROM congress_roster WHERE length(rtrim(bio_id, ' ')) > 256
  UNION ALL SELECT 'congress_roster', 'committee_id', 256, count(*) FROM congress_roster WHERE length(rtrim(committee_id, ' ')) > 256
  UNION ALL SELECT 'congress_roster', 'congress_id', 256, count(*) FROM congress_roster WHERE length(rtrim(congress_id, ' ')) > 256
  UNION ALL SELECT 'bill_raw', 'raw_file', 128, count(*) FROM bill_raw WHERE length(rtrim(raw_file, ' ')) > 128
) WHERE rows > 0
