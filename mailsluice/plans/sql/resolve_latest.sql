-- uses: resolve_input_check
WITH winners AS (
    SELECT run_key, entry_id, manifest_path, message_id, status
    FROM handoff_lists
    JOIN resolve_input_check USING (run_key, entry_id)
    JOIN manifest_catalog USING (manifest_path)
    WHERE run_key NOT IN (SELECT run_key FROM resolve_input_check WHERE status NOT IN ('ok', 'bad_key'))
    QUALIFY row_number() OVER (PARTITION BY run_key ORDER BY instant_us DESC, message_id DESC, entry_id) = 1
)
SELECT run_key, file_no, entry_id, message_id, full_path
FROM winners
JOIN manifest_files USING (manifest_path)
WHERE status = 'ok'
