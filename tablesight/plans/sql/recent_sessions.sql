-- The three newest sessions of every dataset, numbered oldest first.
WITH s AS (SELECT DISTINCT ON (session_id) * FROM sessions),
k AS (
  SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY ts DESC, session_id DESC) AS r
  FROM s WHERE dataset_id IS NOT NULL
)
SELECT dataset_id, CAST(row_number() OVER (PARTITION BY dataset_id ORDER BY ts, session_id) AS INTEGER) AS rank,
       session_id, ts, coalesce(goal, 'N/A') AS goal, coalesce(completed_stages, []::VARCHAR[]) AS completed_stages
FROM k WHERE r <= 3
