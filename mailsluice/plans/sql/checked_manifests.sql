WITH texts AS MATERIALIZED (
    SELECT *, try(decode(manifest_bytes)) AS content FROM stored_manifests
),
documents AS MATERIALIZED (
    -- DuckDB also takes NaN, Infinity and trailing commas for JSON.
    SELECT
        *,
        CASE WHEN NOT regexp_matches(regexp_replace(content, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[]}]')
            THEN try_cast(content AS JSON)
        END AS document
    FROM texts
),
members AS MATERIALIZED (
    -- Reversed, so that the last of a repeated key is the one that is found.
    SELECT *, list_reverse(json_keys(document)) AS names, list_reverse(json_extract(document, '$.*')) AS items
    FROM documents
),
fields AS MATERIALIZED (
    SELECT
        *,
        [items[list_position(names, name)]
            FOR name IN ['source', 'message_id', 'internal_date', 'subject', 'from', 'run_id']] AS head,
        items[list_position(names, 'files')] AS listing,
        [
            [list_reverse(json_extract(entry, '$.*'))[list_position(list_reverse(json_keys(entry)), name)]
                FOR name IN ['name', 'size', 'path']]
            FOR entry IN json_extract(items[list_position(names, 'files')], '$[*]')
        ] AS files
    FROM members
)
SELECT
    manifest_path, written_at, head, files,
    CASE
        WHEN content IS NULL THEN 'encoding'
        WHEN document IS NULL THEN 'json'
        WHEN json_type(document) != 'OBJECT' THEN 'not_object'
        WHEN NOT list_has_all(names, ['source', 'message_id', 'internal_date', 'subject', 'from', 'run_id', 'files'])
            THEN 'missing_key'
        WHEN len([1 FOR item IN head IF json_type(item) = 'VARCHAR']) < 6 OR json_type(listing) IS DISTINCT FROM 'ARRAY'
            THEN 'wrong_type'
        WHEN len(files) > len([
            1 FOR entry IN files
            IF json_type(entry[1]) = 'VARCHAR' AND json_type(entry[2]) LIKE '%BIGINT' AND json_type(entry[3]) = 'VARCHAR'
        ]) THEN 'bad_file'
    END AS problem
FROM fields
