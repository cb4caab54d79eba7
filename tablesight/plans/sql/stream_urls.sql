-- Every poll once, with its outcome and body hash.
SELECT DISTINCT ON (poll_id) poll_id, url, poll_seq, polled_at, http_status,
       http_status = 200 AND content IS NOT NULL AS ok, md5(content) AS content_md5
FROM url_polls
