-- Plain-text uploads as one row each.
SELECT file_id, decode(content) AS text, CAST(length(decode(content)) AS BIGINT) AS n_chars
FROM upload_files WHERE ends_with(lower(file_name), '.txt')
