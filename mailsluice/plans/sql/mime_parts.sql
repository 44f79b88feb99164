-- uses: classified_parts
SELECT
    mailbox_id, message_id,
    row_number() OVER (PARTITION BY mailbox_id, message_id ORDER BY steps)::INT AS part_no,
    part_path, len(steps)::INT AS depth, mime_type, filename, n_descendants
FROM classified_parts
