-- Data-quality signals of every changed URL snapshot on its own, in fixed order, or all_clear.
WITH p AS (SELECT DISTINCT ON (poll_id) * FROM url_polls),
g AS (
  SELECT url, poll_seq, poll_id, content, md5(content) AS content_md5
  FROM p WHERE http_status = 200 AND content IS NOT NULL
    AND regexp_replace(split_part(regexp_replace(decode(content), '^\x{FEFF}', ''), chr(10), 1), '\s+$', '') = 'date,item,price,stock'
), l AS (
  SELECT *, lag(content_md5) OVER (PARTITION BY url ORDER BY poll_seq) AS prev FROM g
), ch AS (
  SELECT url, poll_seq, content FROM l WHERE prev IS NULL OR prev <> content_md5
), lines AS (
  SELECT url, poll_seq, list_filter(regexp_split_to_array(decode(content), '\r?\n'), lambda x: trim(x) <> '') AS ls FROM ch
), data AS (
  SELECT url, poll_seq, unnest(ls[2:]) AS line, generate_subscripts(ls[2:], 1) AS line_no FROM lines
), rows AS (
  SELECT url, poll_seq, CAST(line_no AS INTEGER) AS line_no,
         try_strptime(nullif(split_part(line, ',', 1), ''), '%Y-%m-%d')::DATE AS date,
         nullif(split_part(line, ',', 2), '') AS item,
         TRY_CAST(nullif(split_part(line, ',', 3), '') AS DOUBLE) AS price,
         TRY_CAST(nullif(split_part(line, ',', 4), '') AS BIGINT) AS stock
  FROM data
)
, t AS (
  SELECT url, poll_seq, line_no, strftime(date, '%Y-%m-%d') AS date, item, price, CAST(stock AS DOUBLE) AS stock FROM rows
), n AS (
  SELECT url, poll_seq, count(*) AS n_rows,
         count(DISTINCT date) AS nd_date, count(DISTINCT item) AS nd_item,
         count(DISTINCT price + 0.0) AS nd_price, count(DISTINCT stock) AS nd_stock,
         count(*) - count(date) AS m_date, count(*) - count(item) AS m_item,
         count(*) - count(price) AS m_price, count(*) - count(stock) AS m_stock,
         stddev_samp(price) AS s_price, stddev_samp(stock) AS s_stock,
         regr_count(stock, price) AS nb, regr_sxx(stock, price) AS sxx, regr_syy(stock, price) AS syy,
         regr_sxy(stock, price) AS sxy
  FROM t GROUP BY url, poll_seq
), cols AS (
  SELECT url, poll_seq, n_rows, unnest(['date', 'item', 'price', 'stock']) AS column_name, unnest([1, 2, 3, 4]) AS ordinal,
         unnest([nd_date, nd_item, nd_price, nd_stock]) AS ndv, unnest([m_date, m_item, m_price, m_stock]) AS missing,
         unnest([NULL, NULL, s_price, s_stock]) AS std
  FROM n
), sig AS (
  SELECT url, poll_seq, 1 AS g, ordinal AS o1, 0 AS o2, 'id_column' AS signal, column_name, NULL AS other_column,
         CAST(ndv AS DOUBLE) AS value FROM cols WHERE ndv = n_rows
  UNION ALL
  SELECT url, poll_seq, 2, ordinal, 0, 'high_cardinality', column_name, NULL, CAST(ndv AS DOUBLE)
  FROM cols WHERE ordinal <= 2 AND ndv > 50
  UNION ALL
  SELECT url, poll_seq, 3, ordinal, 0, 'low_variance', column_name, NULL, std FROM cols WHERE std < 0.001
  UNION ALL
  SELECT url, poll_seq, 4, 3, 4, 'redundant_pair', 'stock', 'price', round_even(greatest(-1.0, least(1.0, sxy / sqrt(sxx * syy))), 2)
  FROM n WHERE nb >= 2 AND sxx > 0 AND syy > 0 AND abs(sxy / sqrt(sxx * syy)) > 0.9
  UNION ALL
  SELECT url, poll_seq, 5, ordinal, 0, 'null_heavy', column_name, NULL, missing / n_rows FROM cols WHERE missing / n_rows > 0.5
), allrows AS (
  SELECT * FROM sig
  UNION ALL
  SELECT url, poll_seq, 9, 0, 0, 'all_clear', NULL, NULL, NULL FROM n
  WHERE (url, poll_seq) NOT IN (SELECT (url, poll_seq) FROM sig)
)
SELECT url, poll_seq, CAST(row_number() OVER (PARTITION BY url, poll_seq ORDER BY g, o1, o2) AS INTEGER) AS position,
       signal, column_name, other_column, value
FROM allrows
