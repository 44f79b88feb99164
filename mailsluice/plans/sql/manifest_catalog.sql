-- uses: checked_manifests
WITH placed AS (
    SELECT
        *,
        regexp_extract(manifest_path, '(?s)^(.*)/dt=(\d{4}-\d\d-\d\d)/([^/]+)/[^/]+$', ['root', 'dt', 'folder']) AS place
    FROM checked_manifests
    WHERE problem IS NULL
)
SELECT
    manifest_path,
    if(try_cast(place.dt AS DATE) IS NULL, NULL, place.root) AS root_path,
    try_cast(place.dt AS DATE) AS dt,
    if(try_cast(place.dt AS DATE) IS NULL, NULL, place.folder) AS folder_id,
    head[1] ->> '$' AS source_name,
    head[2] ->> '$' AS message_id,
    CASE WHEN regexp_full_match(head[3] ->> '$', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
        THEN epoch_us(try_cast(head[3] ->> '$' AS TIMESTAMPTZ))
    END AS instant_us,
    head[4] ->> '$' AS subject,
    head[5] ->> '$' AS sender,
    head[6] ->> '$' AS run_id,
    len(files) AS n_files,
    coalesce(list_sum([entry[2]::BIGINT FOR entry IN files]), 0)::BIGINT AS n_bytes
FROM placed
