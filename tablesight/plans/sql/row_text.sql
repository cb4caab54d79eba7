-- Every row as 'name: value' pairs joined by '; ', missing values printed as nan.
SELECT row_id, dataset_id,
       array_to_string(list_transform(list_zip(['order_date', 'region', 'product', 'customer', 'units', 'unit_price', 'discount', 'revenue', 'cost', 'rating', 'promo', 'channel', 'notes', 'load_time'],
         [order_date, region, product, customer, CAST(units AS VARCHAR),
            CASE WHEN NOT isnan(unit_price) THEN CAST(unit_price AS VARCHAR) END,
            CASE WHEN NOT isnan(discount) THEN CAST(discount AS VARCHAR) END,
            CASE WHEN NOT isnan(revenue) THEN CAST(revenue AS VARCHAR) END,
            CASE WHEN NOT isnan(cost) THEN CAST(cost AS VARCHAR) END,
            CAST(rating AS VARCHAR), CASE WHEN promo THEN 'True' WHEN NOT promo THEN 'False' END, channel, notes,
            strftime(load_time, '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us(load_time) % 1000000 <> 0 THEN '.' || lpad(CAST(epoch_us(load_time) % 1000000 AS VARCHAR), 6, '0') ELSE '' END]), lambda p: p[1] || ': ' || coalesce(p[2], 'nan')), '; ') AS text
FROM upload_rows
