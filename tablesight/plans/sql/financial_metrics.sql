-- Numeric columns whose lower-cased name contains a financial keyword, with the first keyword found.
WITH cols AS (
  SELECT unnest(['units','unit_price','discount','revenue','cost','rating']) AS column_name
), kw AS (
  SELECT unnest(['sales','revenue','price','amount','cost','value','profit','income','budget','spend',
                 'transaction','order','purchase','total','net','gross']) AS keyword,
         generate_subscripts(['sales','revenue','price','amount','cost','value','profit','income','budget','spend',
                 'transaction','order','purchase','total','net','gross'], 1) AS k
), hit AS (
  SELECT column_name, arg_min(keyword, k) AS keyword FROM cols JOIN kw ON contains(lower(column_name), keyword)
  GROUP BY column_name
)
SELECT d.dataset_id, column_name, keyword FROM (SELECT DISTINCT dataset_id FROM upload_rows) d CROSS JOIN hit
