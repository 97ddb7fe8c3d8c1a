-- Latest successful upload per name (ties: larger content), with its size in bytes.
SELECT name, content, modified_at, octet_length(content) AS size FROM file_uploads
WHERE content IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY name ORDER BY modified_at DESC, content DESC) = 1
