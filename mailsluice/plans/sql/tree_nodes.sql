-- uses: current_payloads
SELECT mailbox_id, message_id, arrival_ms, []::BIGINT[] AS steps, payload::JSON AS node
FROM current_payloads
WHERE payload IS NOT NULL
UNION ALL
SELECT mailbox_id, message_id, arrival_ms, list_append(steps, place), node -> 'parts' -> place
FROM (SELECT *, unnest(range(json_array_length(node -> 'parts')::BIGINT)) AS place FROM tree_nodes)
