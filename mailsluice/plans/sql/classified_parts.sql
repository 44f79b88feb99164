-- uses: tree_nodes
WITH typed AS (
    SELECT
        * EXCLUDE (node),
        if(json_type(node, '$.filename') = 'VARCHAR', node ->> '$.filename', '') AS filename,
        if(json_type(node, '$.mimeType') = 'VARCHAR', node ->> '$.mimeType', '') AS mime_type,
        nullif(if(json_type(node, '$.body.attachmentId') = 'VARCHAR', node ->> '$.body.attachmentId', ''), '')
            AS attachment_id,
        json_type(node, '$.body.data') IS NOT NULL AS has_data,
        [header ->> 'value' FOR header IN json_extract(node, '$.headers[*]')
            IF lower(header ->> 'name') = 'content-disposition'][1] AS disposition
    FROM tree_nodes
),
alone AS (
    SELECT
        *,
        CASE
            WHEN filename = '' THEN 'unnamed'
            WHEN attachment_id IS NULL AND NOT has_data THEN 'no_body_source'
            WHEN mime_type ILIKE 'image/%' AND regexp_matches(disposition, '(?i)^\s*inline\s*(;|$)') THEN 'inline_image'
        END AS flaw
    FROM typed
)
SELECT
    own.mailbox_id, own.message_id, own.arrival_ms, own.steps, own.filename, own.mime_type, own.attachment_id,
    coalesce(array_to_string(own.steps, '.'), '') AS part_path,
    count(*) FILTER (other.steps[1:len(own.steps)] = own.steps) - 1 AS n_descendants,
    if(
        bool_or(other.flaw IS NULL AND other.steps != own.steps AND own.steps[1:len(other.steps)] = other.steps),
        'inside_attachment',
        min(own.flaw)
    ) AS reason
FROM alone AS own
JOIN alone AS other USING (mailbox_id, message_id)
GROUP BY ALL
