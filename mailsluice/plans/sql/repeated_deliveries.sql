SELECT
    manifest_path,
    count(DISTINCT run_key) AS n_runs,
    count(DISTINCT export_id) AS n_exports,
    count(*) AS n_entries,
    first(run_key ORDER BY interval_end, run_key) AS first_run_key,
    last(run_key ORDER BY interval_end, run_key) AS last_run_key,
    bool_or(run_type = 'manual') AS has_manual
FROM handoff_lists
JOIN export_runs USING (run_key)
WHERE manifest_path IS NOT NULL
GROUP BY manifest_path
HAVING n_runs > 1
