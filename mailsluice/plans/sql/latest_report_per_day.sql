-- uses: manifest_catalog
SELECT
    root_path, dt, manifest_path, message_id, instant_us, n_files,
    count(*) OVER (PARTITION BY root_path, dt) - 1 AS n_superseded
FROM manifest_catalog
WHERE dt IS NOT NULL AND instant_us IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY root_path, dt ORDER BY instant_us DESC, message_id DESC, manifest_path) = 1
