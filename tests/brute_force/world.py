"""In-memory reference model of the input tables, with logic shared by several queries."""

import functools
import hashlib
import json
import re
from collections import defaultdict
from types import SimpleNamespace as Record

import pyarrow.parquet as pq

from tests.brute_force import rules
from tests.brute_force.searches import ParsedSearch

DOWNLOAD = "download_and_deliver"


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def get_size_and_hash(data):
    """Return the byte length and SHA-256 digest, or ``(None, None)`` if ``data`` is None."""
    return (
        (None, None) if data is None else (len(data), hashlib.sha256(data).hexdigest())
    )


class ReferenceModel:
    def __init__(self, folder):
        def read_table(name):
            return [
                Record(**row)
                for row in pq.read_table(f"{folder}/{name}.parquet").to_pylist()
            ]

        self.landed = read_table("mail_messages")
        distinct_rows = {row.fetch_id: row for row in self.landed}.values()
        self.fetches = list(filter(None, map(rules.read_fetch, distinct_rows)))
        self.messages = []
        for group in group_by(self.fetches, lambda fetch: fetch.key).values():
            message = max(group, key=lambda fetch: (fetch.fetched_at, fetch.fetch_id))
            message.n_fetches, message.first_seen = len(group), min(
                f.fetched_at for f in group
            )
            self.messages.append(message)
        self.bodies = {
            (b.mailbox_id, b.message_id, b.attachment_id): b
            for b in read_table("attachment_bodies")
        }
        self.manifests = {
            m.manifest_path: rules.parse_manifest(m)
            for m in read_table("stored_manifests")
        }
        self.catalog = [
            manifest for manifest in self.manifests.values() if not manifest.problem
        ]
        self.files = {row.file_path: row for row in read_table("stored_files")}
        self.entries = sorted(
            read_table("handoff_lists"), key=lambda entry: entry.entry_id
        )
        self.lists = group_by(self.entries, lambda entry: entry.run_key)
        self.marks = {
            (m.mailbox_id, m.message_id, m.label_name)
            for m in read_table("processed_marks")
        }
        labels = sorted(
            read_table("mailbox_labels"), key=lambda label: -label.label_key
        )
        self.label_ids = {
            (label.mailbox_id, label.label_name): label.label_id for label in labels
        }
        self.labels = group_by(labels, lambda label: label.mailbox_id)
        self.searches = {
            row.export_id: ParsedSearch(row.search_string)
            for row in read_table("export_searches")
        }
        self.all_exports = [
            rules.parse_export(row) for row in read_table("export_configs")
        ]
        self.exports = {e.export_id: e for e in self.all_exports if not e.problem}
        self.all_runs = [
            rules.parse_run(r, self.exports.get(r.export_id))
            for r in read_table("export_runs")
        ]
        self.runs = [run for run in self.all_runs if not run.problem]
        self.hits = self.search(self.messages)
        self.matches = [hit for hit in self.hits if hit.files]

    @functools.cached_property
    def fetch_matches(self):
        return [hit for hit in self.search(self.fetches) if hit.files]

    def due(self, sink=None, run_type=None):
        return [
            run
            for run in self.runs
            if run.run_state == "due"
            and sink in (None, run.export.sink)
            and run_type in (None, run.run_type)
        ]

    def content(self, message, attachment):
        if not attachment.attachment_id:
            return rules.body_bytes(attachment.data)
        body = self.bodies.get((*message.key, attachment.attachment_id))
        return rules.body_bytes(body.body_data) if body else ("missing_body", None)

    @staticmethod
    def passes(export, message):
        filenames = [part.filename for part in message.parts if part.filename]
        token = (export.filename_contains or "").lower()
        return (
            (export.from_email or "").lower() in message.sender.lower()
            and (export.subject_contains or "").lower() in message.subject.lower()
            and (filenames or not export.has_attachment)
            and (
                not token or any(token in rules.name_tokens(name) for name in filenames)
            )
        )

    def search(self, messages, predicate=passes):
        by_mailbox = group_by(messages, lambda message: message.mailbox_id)
        return [
            self.hit(export, message)
            for export in self.exports.values()
            for message in sorted(
                by_mailbox[export.mailbox_id],
                key=lambda m: (m.arrival_ms, m.message_id),
            )
            if predicate(export, message)
        ]

    def hit(self, export, message):
        local_time = rules.from_epoch_ms(message.arrival_ms).astimezone(export.zone)
        folder = f"{export.root}/dt={local_time.date()}/{message.message_id}"
        hit = Record(
            export=export,
            message=message,
            local=local_time,
            dt=local_time.date(),
            files=[],
        )
        hit.export_id, hit.message_id, hit.arrival_ms = (
            export.export_id,
            message.message_id,
            message.arrival_ms,
        )
        hit.path = f"{folder}/_manifest.json"
        attachments = [
            a
            for a in message.attachments
            if re.search(export.attachment_pattern or "", a.filename)
        ]
        safe_names = [
            rules.safe_name(a.filename, file_no)
            for file_no, a in enumerate(attachments, 1)
        ]
        for file_no, (attachment, safe_name, name) in enumerate(
            zip(attachments, safe_names, rules.stored_names(safe_names)), 1
        ):
            file = Record(
                **vars(attachment),
                file_no=file_no,
                safe_name=safe_name,
                stored_name=name,
            )
            file.file_path = f"{folder}/{name}"
            prefix_len = len(export.bucket) + 1 if export.bucket else 0
            file.listed_path = file.file_path[prefix_len:]
            file.too_long = (
                bool(prefix_len)
                and max(
                    len(p[prefix_len:].encode()) for p in (file.file_path, hit.path)
                )
                > 1024
            )
            file.status, file.bytes = self.content(message, attachment)
            hit.files.append(file)
        hit.storable = all(
            file.status == "ok" and not file.too_long for file in hit.files
        )
        hit.n_bytes = sum(len(file.bytes or b"") for file in hit.files)
        return hit

    def mark_sources(self, export, message):
        label_id = self.label_ids.get((export.mailbox_id, export.label))
        has_label = label_id is not None and label_id in message.label_ids
        return label_id, has_label, (*message.key, export.label) in self.marks

    def is_marked(self, hit):
        return any(self.mark_sources(hit.export, hit.message)[1:])

    def candidates(self, run, matches=None, as_probe=False):
        skip_processed = run.export.mark_processed and (
            as_probe or run.export.sink == "local"
        )
        return [
            hit
            for hit in (self.matches if matches is None else matches)
            if hit.export is run.export
            and rules.inside(
                run.probe_window if as_probe else run.window, hit.arrival_ms
            )
            and not (skip_processed and self.is_marked(hit))
        ]

    def decision(self, run, hit, manifests=None):
        existing = (self.manifests if manifests is None else manifests).get(hit.path)
        if run.export.sink == "local" or run.overwrite or not existing:
            return DOWNLOAD
        return (
            "failed"
            if existing.problem
            else "deliver_only" if existing.run_id == run.run_id else "skip"
        )

    def outcomes(self, run, manifests=None):
        decisions = [
            (hit, self.decision(run, hit, manifests)) for hit in self.candidates(run)
        ]
        return [
            (hit, "failed" if d == DOWNLOAD and not hit.storable else d)
            for hit, d in decisions
        ]

    def executed(self, sink=None, run_type=None):
        """Yield ``(run, candidate, outcome, is_delivered)`` for each candidate of each due run."""
        for run in self.due(sink, run_type):
            outcomes = self.outcomes(run)
            run_succeeded = all(outcome != "failed" for _, outcome in outcomes)
            for hit, outcome in outcomes:
                yield run, hit, outcome, run_succeeded and outcome != "skip"

    @staticmethod
    def manifest_text(hit, run_id):
        message = hit.message
        values = [
            hit.export.source_name,
            hit.message_id,
            hit.local.isoformat(),
            message.subject,
            message.sender,
            run_id,
        ]
        files = [
            {"name": f.filename, "size": len(f.bytes), "path": f.listed_path}
            for f in hit.files
        ]
        return json.dumps(
            {**dict(zip(rules.MANIFEST_STRING_FIELDS, values)), "files": files},
            ensure_ascii=False,
        )

    def written_manifest(self, hit, run):
        data = self.manifest_text(hit, run.run_id).encode()
        return rules.parse_manifest(Record(manifest_path=hit.path, manifest_bytes=data))

    def entry_status(self, path, manifests=None):
        if path is None or (
            path.startswith("s3://") and not all(path[5:].partition("/"))
        ):
            return "bad_path"
        manifest = (self.manifests if manifests is None else manifests).get(path)
        if not manifest or manifest.problem:
            return "invalid" if manifest else "missing"
        return (
            "bad_date"
            if manifest.instant_us is None
            else "bad_key" if None in manifest.full_paths else "ok"
        )

    def resolve(self, entries, selection_mode, manifests=None):
        """Return ``(entry, manifest, file_no, full_path)`` per file, or None if the handoff list cannot be resolved."""
        manifests = self.manifests if manifests is None else manifests
        if any(
            self.entry_status(e.manifest_path, manifests) not in ("ok", "bad_key")
            for e in entries
        ):
            return None
        pairs = sorted(
            ((e, manifests[e.manifest_path]) for e in entries),
            key=lambda pair: pair[1].instant_us,
        )
        if selection_mode == "latest":
            pairs = sorted(
                pairs, key=lambda p: (p[1].instant_us, p[1].message_id, -p[0].entry_id)
            )[-1:]
        files = [
            (e, m, file_no, path)
            for e, m in pairs
            for file_no, path in enumerate(m.full_paths, 1)
        ]
        return None if any(file[3] is None for file in files) else files

    def dated_reports(self):
        return [m for m in self.catalog if m.dt and m.instant_us is not None]
