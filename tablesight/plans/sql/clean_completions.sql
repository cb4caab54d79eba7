-- Code extracted from every raw code completion, and its copy without print lines.
WITH c AS (
  SELECT completion_id, question_id,
         CASE WHEN contains(raw, '```python') THEN regexp_extract(raw, '(?s)```python(.*?)(?:```|\z)', 1)
              WHEN contains(raw, '```') THEN regexp_extract(raw, '(?s)```(.*?)(?:```|\z)', 1)
              ELSE raw END AS code0
  FROM completions WHERE stage = 'code' AND raw IS NOT NULL
), l AS (
  SELECT completion_id, question_id,
         array_to_string(list_filter(regexp_split_to_array(regexp_replace(code0, '^\s+|\s+$', '', 'g'), '\r\n|[\n\r\x0b\x0c\x1c\x1d\x1e\x{85}\x{2028}\x{2029}]'),
                                     lambda x: NOT regexp_full_match(x, '\s*') AND NOT contains(lower(x), 'undefined')), chr(10)) AS code
  FROM c
)
SELECT completion_id, question_id, code,
       array_to_string(list_filter(regexp_split_to_array(code, '\r\n|[\n\r\x0b\x0c\x1c\x1d\x1e\x{85}\x{2028}\x{2029}]'),
                                   lambda x: NOT starts_with(regexp_replace(x, '^\s+|\s+$', '', 'g'), 'print(')), chr(10)) AS code_no_print
FROM l
