-- uses: classified_parts
SELECT
    mailbox_id, message_id,
    row_number() OVER (PARTITION BY mailbox_id, message_id ORDER BY steps)::INT AS att_no,
    filename, mime_type, attachment_id
FROM classified_parts
WHERE reason IS NULL
