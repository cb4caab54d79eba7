-- The session store after appending every session once: newest 20 per dataset.
WITH s AS (SELECT DISTINCT ON (session_id) * FROM sessions),
k AS (SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY ts DESC, session_id DESC) AS r FROM s)
SELECT session_id, dataset_id, ts, coalesce(goal, 'N/A') AS goal, coalesce(completed_stages, []::VARCHAR[]) AS completed_stages,
       coalesce(feedback_log, []::VARCHAR[]) AS feedback_log, n_rows, n_columns
FROM k WHERE r <= 20
