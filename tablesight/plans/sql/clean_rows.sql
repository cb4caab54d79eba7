-- One clean row per row_id: bare text, one spelling per value, typed dates.
WITH u AS (SELECT DISTINCT * FROM upload_rows), b AS (
  SELECT * REPLACE (CASE WHEN regexp_replace(order_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN regexp_replace(order_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') END AS order_date,
    CASE WHEN regexp_replace(region, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN regexp_replace(region, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') END AS region,
    CASE WHEN regexp_replace(product, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN regexp_replace(product, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') END AS product,
    CASE WHEN regexp_replace(customer, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN regexp_replace(customer, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') END AS customer,
    CASE WHEN regexp_replace(channel, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN regexp_replace(channel, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') END AS channel) FROM u
), m_region AS (
  SELECT dataset_id, lower(region) AS k, region AS main, row_number() OVER (PARTITION BY dataset_id, lower(region) ORDER BY count(*) DESC, region) AS n
  FROM b WHERE region IS NOT NULL GROUP BY dataset_id, region
), m_product AS (
  SELECT dataset_id, lower(product) AS k, product AS main, row_number() OVER (PARTITION BY dataset_id, lower(product) ORDER BY count(*) DESC, product) AS n
  FROM b WHERE product IS NOT NULL GROUP BY dataset_id, product
), m_customer AS (
  SELECT dataset_id, lower(customer) AS k, customer AS main, row_number() OVER (PARTITION BY dataset_id, lower(customer) ORDER BY count(*) DESC, customer) AS n
  FROM b WHERE customer IS NOT NULL GROUP BY dataset_id, customer
), m_channel AS (
  SELECT dataset_id, lower(channel) AS k, channel AS main, row_number() OVER (PARTITION BY dataset_id, lower(channel) ORDER BY count(*) DESC, channel) AS n
  FROM b WHERE channel IS NOT NULL GROUP BY dataset_id, channel
), d AS (
  SELECT *, CAST(coalesce(
    CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(order_date, '%Y-%m-%d') END,
    CASE WHEN regexp_full_match(order_date, '\d{2}/\d{2}/\d{4}') THEN try_strptime(order_date, '%m/%d/%Y') END,
    CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END,
    CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{1,6}') THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S.%f') END) AS TIMESTAMP) AS order_ts
  FROM b
)
SELECT row_id, d.dataset_id, order_ts,
       CASE WHEN order_date IS NULL THEN 'missing' WHEN order_ts IS NULL THEN 'unreadable' ELSE 'ok' END AS date_status,
       m_region.main AS region, m_product.main AS product, m_customer.main AS customer, units,
       CASE WHEN NOT isnan(unit_price) THEN unit_price END AS unit_price, CASE WHEN NOT isnan(discount) THEN discount END AS discount,
       CASE WHEN NOT isnan(revenue) THEN revenue END AS revenue, CASE WHEN NOT isnan(cost) THEN cost END AS cost,
       rating, promo, m_channel.main AS channel, notes, load_time
FROM d
LEFT JOIN m_region ON m_region.dataset_id = d.dataset_id AND m_region.k = lower(d.region) AND m_region.n = 1
LEFT JOIN m_product ON m_product.dataset_id = d.dataset_id AND m_product.k = lower(d.product) AND m_product.n = 1
LEFT JOIN m_customer ON m_customer.dataset_id = d.dataset_id AND m_customer.k = lower(d.customer) AND m_customer.n = 1
LEFT JOIN m_channel ON m_channel.dataset_id = d.dataset_id AND m_channel.k = lower(d.channel) AND m_channel.n = 1
