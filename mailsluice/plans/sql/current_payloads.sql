SELECT mailbox_id, message_id, try_cast(internal_date AS BIGINT) AS arrival_ms, payload
FROM mail_messages
WHERE regexp_full_match(internal_date, '[0-9]{1,13}')
  AND (payload IS NULL OR json_type(try_cast(payload AS JSON)) = 'OBJECT')
  -- DuckDB also takes NaN, Infinity and trailing commas for JSON.
  AND regexp_matches(regexp_replace(payload, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[]}]') IS NOT TRUE
QUALIFY row_number() OVER (PARTITION BY mailbox_id, message_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
