-- uses: manifest_catalog
WITH latencies AS (
    SELECT root_path, floor((epoch_us(written_at) - instant_us) / 1e6)::BIGINT AS latency
    FROM manifest_catalog
    JOIN stored_manifests USING (manifest_path)
    WHERE dt IS NOT NULL AND instant_us IS NOT NULL
)
SELECT
    root_path,
    count(*) AS n_manifests,
    list(latency ORDER BY latency)[ceil(0.5 * count(*))::BIGINT] AS p50_s,
    list(latency ORDER BY latency)[ceil(0.95 * count(*))::BIGINT] AS p95_s,
    max(latency) AS max_s,
    count(*) FILTER (latency > 86400) AS n_over_day
FROM latencies
GROUP BY root_path
