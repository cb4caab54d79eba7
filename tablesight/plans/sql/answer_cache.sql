-- Questions by dataset and text, with their newest answer and the rows loaded since.
WITH q AS (
  SELECT dataset_id, question_id, asked_at, trim(regexp_replace(lower(question), '[ \t\r\n]+', ' ', 'g')) AS question_text
  FROM questions
), a AS (
  SELECT q.dataset_id, q.question_text, c.completion_id, c.raw AS answer, c.created_at AS answered_at,
         row_number() OVER (PARTITION BY q.dataset_id, q.question_text ORDER BY c.created_at DESC, c.completion_id DESC) AS n
  FROM q JOIN completions c USING (question_id)
  WHERE c.stage = 'answer' AND trim(regexp_replace(c.raw, '[ \t\r\n]+', ' ', 'g')) <> ''
), r AS (SELECT DISTINCT dataset_id, row_id, load_time FROM upload_rows)
SELECT k.*, a.completion_id, a.answer, a.answered_at, CASE WHEN a.completion_id IS NOT NULL THEN coalesce(l.n, 0) END AS new_rows
FROM (SELECT dataset_id, question_text, count(*) AS n_asked, max(asked_at) AS last_asked FROM q
      WHERE question_text <> '' GROUP BY dataset_id, question_text) k
LEFT JOIN (SELECT * FROM a WHERE n = 1) a ON a.dataset_id = k.dataset_id AND a.question_text = k.question_text
LEFT JOIN (SELECT a.completion_id, count(*) AS n FROM a JOIN r ON r.dataset_id = a.dataset_id AND r.load_time > a.answered_at
           WHERE a.n = 1 GROUP BY a.completion_id) l ON l.completion_id = a.completion_id
