"""Explicit schemas for the input tables. Schema inference is never used."""

SCHEMAS = {
    "mail_messages": """
        fetch_id bigint, mailbox_id bigint, message_id string, fetched_at timestamp,
        internal_date string, label_ids array<string>, payload string
    """,
    "attachment_bodies": """
        attachment_id string, mailbox_id bigint, message_id string, fetched_at timestamp,
        body_data string
    """,
    "stored_manifests": "manifest_path string, written_at timestamp, manifest_bytes binary",
    "stored_files": "file_path string, written_at timestamp, file_bytes binary",
    "handoff_lists": "entry_id bigint, run_key bigint, manifest_path string",
    "processed_marks": """
        message_id string, mailbox_id bigint, label_name string, run_key bigint, marked_at timestamp
    """,
    "mailbox_labels": "label_key bigint, mailbox_id bigint, label_id string, label_name string",
    "export_configs": """
        export_id bigint, mailbox_id bigint, source_name string, sink string, bucket_name string,
        base_path string, from_email string, subject_contains string, has_attachment boolean,
        filename_contains string, attachment_pattern string, mark_processed boolean,
        label_suffix string, zone_name string
    """,
    "export_searches": "export_id bigint, search_string string",
    "export_runs": """
        run_key bigint, export_id bigint, run_id string, run_type string, run_state string,
        try_number int, interval_end timestamp, lookback_days string, overwrite_flag string,
        date_from string, date_to string, pick_mode string
    """,
}
