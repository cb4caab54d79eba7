-- Every feedback item as a session entry with no stages.
SELECT f.feedback_id, a.dataset_id, f.given_at AS ts, 'N/A' AS goal, []::VARCHAR[] AS completed_stages,
       [f.feedback] AS feedback_log, NULL::BIGINT AS n_rows, NULL::INTEGER AS n_columns
FROM feedback f LEFT JOIN analyses a USING (analysis_id)
