-- uses: checked_manifests
SELECT manifest_path, problem FROM checked_manifests
