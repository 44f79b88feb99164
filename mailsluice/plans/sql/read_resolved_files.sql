-- uses: resolve_all
SELECT
    run_key, seq, full_path,
    file_path IS NOT NULL AS is_present, octet_length(file_bytes) AS n_bytes, sha256(file_bytes) AS sha256
FROM resolve_all
LEFT JOIN stored_files ON file_path = full_path
