-- party memberships merged into continuous periods per (bio_id, party_id); null end = open
WITH valid AS (
  SELECT bio_id, party_id, start_at, coalesce(end_at, TIMESTAMP '9999-12-31 23:59:59') AS end_at
  FROM party_roster
  WHERE party_id IS NOT NULL AND bio_id IS NOT NULL AND start_at IS NOT NULL
    AND (end_at IS NULL OR end_at >= start_at)
), flagged AS (
  SELECT *, CASE WHEN max(end_at) OVER (PARTITION BY bio_id, party_id ORDER BY start_at, end_at
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= start_at
            THEN 0 ELSE 1 END AS new_island
  FROM valid
), islands AS (
  SELECT *, sum(new_island) OVER (PARTITION BY bio_id, party_id ORDER BY start_at, end_at
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
  FROM flagged
)
SELECT bio_id, party_id, min(start_at) AS start_at,
       CASE WHEN max(end_at) = TIMESTAMP '9999-12-31 23:59:59' THEN NULL ELSE max(end_at) END AS end_at
FROM islands
GROUP BY bio_id, party_id, island
