-- uses: manifest_catalog, manifest_files
SELECT
    entry_id, run_key,
    if(manifest_path LIKE 's3://%', 's3', 'local') AS store_kind,
    nullif(regexp_extract(manifest_path, '(?s)^s3://([^/]+)/(.+)$', 1), '') AS bucket_name,
    nullif(regexp_extract(manifest_path, '(?s)^s3://([^/]+)/(.+)$', 2), '') AS object_key,
    CASE
        WHEN manifest_path IS NULL OR (store_kind = 's3' AND object_key IS NULL) THEN 'bad_path'
        WHEN manifest_path NOT IN (SELECT manifest_path FROM stored_manifests) THEN 'missing'
        WHEN run_id IS NULL THEN 'invalid'
        WHEN instant_us IS NULL THEN 'bad_date'
        WHEN manifest_path IN (SELECT manifest_path FROM manifest_files WHERE full_path IS NULL) THEN 'bad_key'
        ELSE 'ok'
    END AS status
FROM handoff_lists
LEFT JOIN manifest_catalog USING (manifest_path)
