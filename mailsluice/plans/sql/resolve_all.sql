-- uses: resolve_input_check
SELECT
    run_key,
    row_number() OVER (PARTITION BY run_key ORDER BY instant_us, entry_id, file_no) AS seq,
    entry_id, file_no, full_path
FROM handoff_lists
JOIN manifest_catalog USING (manifest_path)
JOIN manifest_files USING (manifest_path)
WHERE run_key NOT IN (SELECT run_key FROM resolve_input_check WHERE status != 'ok')
