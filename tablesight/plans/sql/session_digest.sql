-- Digest lines, past goals and last completed stage of the three newest sessions per dataset.
WITH s AS (SELECT DISTINCT ON (session_id) * FROM sessions),
k AS (
  SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY ts DESC, session_id DESC) AS r
  FROM s WHERE dataset_id IS NOT NULL
), e AS (
  SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY ts, session_id) AS rank FROM k WHERE r <= 3
)
SELECT dataset_id,
       list('Goal: ' || coalesce(goal, 'N/A') || ' | Stages: ' ||
            CASE WHEN len(coalesce(completed_stages, [])) > 0 THEN array_to_string(completed_stages, ', ') ELSE 'None' END ||
            ' | Feedback: ' ||
            CASE WHEN len(coalesce(feedback_log, [])) > 0 THEN array_to_string(feedback_log, ', ') ELSE 'None' END
            ORDER BY rank) AS lines,
       coalesce(list(goal ORDER BY rank) FILTER (WHERE goal IS NOT NULL), []::VARCHAR[]) AS past_goals,
       arg_max_null(CASE WHEN len(coalesce(completed_stages, [])) > 0 THEN completed_stages[-1] END, rank) AS last_stage
FROM e GROUP BY dataset_id
