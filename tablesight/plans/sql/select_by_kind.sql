-- Kind of every column of the rows table, from its type.
SELECT column_name, CAST(row_number() OVER () AS INTEGER) AS ordinal,
       CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double'
            WHEN 'INTEGER' THEN 'int' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' END AS data_type,
       CASE WHEN column_type IN ('BIGINT', 'DOUBLE', 'INTEGER') THEN 'number' WHEN column_type = 'VARCHAR' THEN 'text'
            WHEN column_type = 'BOOLEAN' THEN 'flag' WHEN column_type = 'TIMESTAMP' THEN 'time' ELSE 'other' END AS kind
FROM (DESCRIBE upload_rows)
