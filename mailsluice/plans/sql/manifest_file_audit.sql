-- uses: manifest_files
SELECT
    manifest_path, file_no, full_path,
    CASE
        WHEN file_path IS NULL THEN 'missing'
        WHEN octet_length(file_bytes) != n_bytes THEN 'size'
        WHEN stored_files.written_at > stored_manifests.written_at THEN 'newer'
    END AS problem,
    n_bytes AS listed_bytes,
    octet_length(file_bytes) AS stored_bytes
FROM manifest_files
JOIN stored_manifests USING (manifest_path)
LEFT JOIN stored_files ON file_path = full_path
WHERE problem IS NOT NULL
