-- uses: checked_manifests
WITH entries AS (
    SELECT manifest_path, unnest(files) AS entry, generate_subscripts(files, 1)::INT AS file_no
    FROM checked_manifests
    WHERE problem IS NULL
)
SELECT
    manifest_path, file_no, entry[1] ->> '$' AS filename, entry[2]::BIGINT AS n_bytes,
    CASE
        WHEN manifest_path NOT LIKE 's3://%' THEN entry[3] ->> '$'
        WHEN strlen(object_key) BETWEEN 1 AND 1024 THEN 's3://' || split_part(manifest_path, '/', 3) || '/' || object_key
    END AS full_path
FROM (SELECT *, trim(regexp_replace(entry[3] ->> '$', '/+', '/', 'g'), '/') AS object_key FROM entries)
