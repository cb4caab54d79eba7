-- Lines of every non-blank analysis result with quarter and month names marked.
WITH a AS (
  SELECT analysis_id, regexp_replace(result, '^\s+|\s+$', '', 'g') AS t FROM analyses
  WHERE result IS NOT NULL AND regexp_replace(result, '^\s+|\s+$', '', 'g') <> ''
), l AS (
  SELECT analysis_id, unnest(string_split(t, chr(10))) AS line, generate_subscripts(string_split(t, chr(10)), 1) AS line_no FROM a
)
SELECT analysis_id, CAST(line_no AS INTEGER) AS line_no,
       regexp_replace(line, '(Q1|Q2|Q3|Q4|January|February|March|April|May|June|July|August|September|October|November|December)', '**\1**', 'g') AS line,
       CAST(len(regexp_extract_all(line, '(Q1|Q2|Q3|Q4|January|February|March|April|May|June|July|August|September|October|November|December)')) AS INTEGER) AS n_marks
FROM l
