-- rows breaking each NOT NULL / non-empty rule, one row per rule with violations
SELECT * FROM (
  SELECT 'party' AS table_name, 'name' AS column_name, 'not_null' AS rule, count(*) AS rows FROM party WHERE name IS NULL
  UNION ALL SELECT 'party', 'name', 'not_empty', count(*) FROM party WHERE name = ''
  UNION ALL SELECT 'party_roster', 'party_id', 'not_null', count(*) FROM party_roster WHERE party_id IS NULL
  UNION ALL SELECT 'party_roster', 'bio_id', 'not_null', count(*) FROM party_roster WHERE bio_id IS NULL
  UNION ALL SELECT 'party_roster', 'start_at', 'not_null', count(*) FROM party_roster WHERE start_at IS NULL
  UNION ALL SELECT 'senate_list', 'senate_id', 'not_null', count(*) FROM senate_list WHERE senate_id IS NULL
  UNION ALL SELECT 'senate_list', 'start_at', 'not_null', count(*) FROM senate_list WHERE start_at IS NULL
  UNION ALL SELECT 'congress', 'meeting_id', 'not_null', count(*) FROM congress WHERE meeting_id IS NULL
  UNION ALL SELECT 'congress', 'session_id', 'not_null', count(*) FROM congress WHERE session_id IS NULL
  UNION ALL SELECT 'congress', 'start_at', 'not_null', count(*) FROM congress WHERE start_at IS NULL
  UNION ALL SELECT 'congress', 'end_at', 'not_null', count(*) FROM congress WHERE end_at IS NULL
  UNION ALL SELECT 'congress_roster', 'bio_id', 'not_null', count(*) FROM congress_roster WHERE bio_id IS NULL
  UNION ALL SELECT 'congress_roster', 'committee_id', 'not_null', count(*) FROM congress_roster WHERE committee_id IS NULL
  UNION ALL SELECT 'congress_roster', 'congress_id', 'not_null', count(*) FROM congress_roster WHERE congress_id IS NULL
  UNION ALL SELECT 'congress_roster', 'start_at', 'not_null', count(*) FROM congress_roster WHERE start_at IS NULL
) WHERE rows > 0
