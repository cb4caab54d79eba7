-- Statistics digest per dataset: shape, types, missing counts, numeric stats, top values of the first 3 text columns.
WITH n AS (SELECT dataset_id, count(*) AS n_rows FROM upload_rows GROUP BY dataset_id),
cells AS (
  SELECT dataset_id, unnest(['order_date', 'region', 'product', 'customer', 'units', 'unit_price', 'discount', 'revenue',
                             'cost', 'rating', 'promo', 'channel', 'notes', 'load_time']) AS column_name,
         unnest(range(1, 15)) AS ordinal,
         unnest([order_date IS NULL, region IS NULL, product IS NULL, customer IS NULL, units IS NULL,
                 unit_price IS NULL OR isnan(unit_price), discount IS NULL OR isnan(discount),
                 revenue IS NULL OR isnan(revenue), cost IS NULL OR isnan(cost), rating IS NULL, promo IS NULL,
                 channel IS NULL, notes IS NULL, load_time IS NULL]) AS miss
  FROM upload_rows
), m AS (
  SELECT dataset_id, column_name, ordinal, count_if(miss) AS missing FROM cells GROUP BY ALL
), ml AS (
  SELECT m.dataset_id, list(column_name || ': ' || missing || ' (' || format('{:.1f}', 100.0 * missing / n_rows) || '%)'
                            ORDER BY ordinal) AS missing_lines
  FROM m JOIN n USING (dataset_id) WHERE missing > 0 GROUP BY m.dataset_id
), num AS (
  SELECT dataset_id, column_name, ordinal, CASE WHEN isnan(v) THEN NULL ELSE v END AS v
  FROM (SELECT dataset_id, unnest(['units', 'unit_price', 'discount', 'revenue', 'cost', 'rating']) AS column_name,
               unnest([5, 6, 7, 8, 9, 10]) AS ordinal,
               unnest([units::DOUBLE, unit_price, discount, revenue, cost, rating::DOUBLE]) AS v FROM upload_rows)
), ns AS (
  SELECT dataset_id, column_name, ordinal, avg(v) AS a, stddev_samp(v) AS s, min(v) AS lo, max(v) AS hi FROM num GROUP BY ALL
), nl AS (
  SELECT dataset_id, list(column_name || ': mean ' || coalesce(format('{:.2f}', a), 'nan') || ', std ' ||
                          coalesce(format('{:.2f}', s), 'nan') || ', min ' || coalesce(format('{:.2f}', lo), 'nan') ||
                          ', max ' || coalesce(format('{:.2f}', hi), 'nan') ORDER BY ordinal) AS numeric_lines
  FROM ns GROUP BY dataset_id
), tc AS (
  SELECT dataset_id, column_name, ordinal, value
  FROM (SELECT dataset_id, unnest(['order_date', 'region', 'product']) AS column_name, unnest([1, 2, 3]) AS ordinal,
               unnest([order_date, region, product]) AS value FROM upload_rows)
), tf AS (
  SELECT dataset_id, column_name, ordinal, value, count(*) AS c FROM tc WHERE value IS NOT NULL GROUP BY ALL
), tr AS (
  SELECT *, row_number() OVER (PARTITION BY dataset_id, column_name ORDER BY c DESC, value) AS rk FROM tf
), tv AS (
  SELECT dataset_id, column_name, ordinal, string_agg(value || ' (' || c || ')', ', ' ORDER BY rk) AS vals
  FROM tr WHERE rk <= 5 GROUP BY ALL
), cols AS (
  SELECT DISTINCT dataset_id, column_name, ordinal FROM tc
), tl AS (
  SELECT cols.dataset_id, list(cols.column_name || ': ' || coalesce(vals, '') ORDER BY cols.ordinal) AS top_lines
  FROM cols LEFT JOIN tv USING (dataset_id, column_name, ordinal) GROUP BY cols.dataset_id
)
SELECT n.dataset_id, n.n_rows,
       ['order_date: string', 'region: string', 'product: string', 'customer: string', 'units: bigint',
        'unit_price: double', 'discount: double', 'revenue: double', 'cost: double', 'rating: int', 'promo: boolean',
        'channel: string', 'notes: string', 'load_time: timestamp_ntz'] AS type_lines,
       coalesce(missing_lines, []::VARCHAR[]) AS missing_lines, coalesce(numeric_lines, []::VARCHAR[]) AS numeric_lines,
       coalesce(top_lines, []::VARCHAR[]) AS top_lines
FROM n LEFT JOIN ml USING (dataset_id) LEFT JOIN nl USING (dataset_id) LEFT JOIN tl USING (dataset_id)
