-- uses: classified_parts
SELECT mailbox_id, message_id, part_path, filename, reason
FROM classified_parts
WHERE filename != '' AND reason IS NOT NULL
