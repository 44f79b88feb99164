"""Reference implementations that compute each query's expected rows, named after the query they verify."""

import math
import re
from collections import Counter
from datetime import date, datetime, time, timedelta
from fractions import Fraction
from types import SimpleNamespace as Record

from tests.brute_force import rules, searches
from tests.brute_force.world import DOWNLOAD, group_by, get_size_and_hash

HOUR = timedelta(hours=1)


def ingest_messages(w):
    return [
        (*m.key, m.fetch_id, m.arrival_ms, m.label_ids, m.n_fetches, m.first_seen)
        for m in w.messages
    ]


def ingest_attachment_bodies(w):
    for key, body in w.bodies.items():
        status, data = rules.body_bytes(body.body_data)
        yield *key, status, *get_size_and_hash(data)


def unusable_fetches(w):
    valid_ids = {f.fetch_id for f in w.fetches}
    current = {m.key: (m.fetched_at, m.fetch_id) for m in w.messages}
    invalid_rows = {
        row.fetch_id: row for row in w.landed if row.fetch_id not in valid_ids
    }.values()
    for key, group in group_by(
        invalid_rows, lambda row: (row.mailbox_id, row.message_id)
    ).items():
        latest = max(group, key=lambda row: (row.fetched_at, row.fetch_id))
        is_newer = (
            key in current and (latest.fetched_at, latest.fetch_id) > current[key]
        )
        effect = "invisible" if key not in current else "stale" if is_newer else "none"
        yield *key, len(group), (
            "payload"
            if re.fullmatch("[0-9]{1,13}", latest.internal_date or "")
            else "date"
        ), effect


def message_headers(w):
    return [(*m.key, m.sender, m.subject) for m in w.messages]


def mime_parts(w):
    for m in w.messages:
        for part_no, p in enumerate(m.parts, 1):
            yield *m.key, part_no, p.path, p.depth, p.mime_type, p.filename, p.n_descendants


def mime_attachments(w):
    for m in w.messages:
        for a in m.attachments:
            yield *m.key, a.att_no, a.filename, a.mime_type, a.attachment_id


def dropped_named_parts(w):
    return [
        (*m.key, p.path, p.filename, p.reason)
        for m in w.messages
        for p in m.parts
        if p.filename and p.reason
    ]


def attachment_contents(w):
    for m in w.messages:
        for a in m.attachments:
            status, data = w.content(m, a)
            yield *m.key, a.att_no, (
                "fetched" if a.attachment_id else "inline"
            ), status, *get_size_and_hash(data), a.size


def safe_file_names(w):
    for m in w.messages:
        for a in m.attachments:
            yield *m.key, a.att_no, a.filename, rules.safe_name(a.filename, a.att_no)


def filename_token_index(w):
    postings = [
        (m, token)
        for m in w.messages
        for p in m.parts
        for token in rules.name_tokens(p.filename)
    ]
    for key, group in group_by(
        postings, lambda posting: (posting[0].mailbox_id, posting[1])
    ).items():
        yield *key, len(group), len({m.message_id for m, _ in group}), max(
            m.arrival_ms for m, _ in group
        )


def export_config_check(w):
    for e in w.all_exports:
        yield e.export_id, e.problem, *(
            [None] * 3 if e.problem else [e.zone_name, e.root, e.label]
        )


def run_option_check(w):
    for r in w.all_runs:
        yield r.run_key, r.problem, *(
            [None] * 3 if r.problem else [r.lookback, r.overwrite, r.warned]
        )


def run_windows(w):
    by_mailbox = group_by(w.messages, lambda m: m.mailbox_id)
    for r in w.runs:
        yield r.run_key, *r.window, sum(
            rules.inside(r.window, m.arrival_ms)
            for m in by_mailbox[r.export.mailbox_id]
        )


def message_local_days(w):
    for h in w.search(w.messages, lambda export, message: True):
        yield h.export_id, h.message_id, h.arrival_ms, h.dt, h.local.isoformat()


def export_search(w):
    return [(h.export_id, h.message_id, h.arrival_ms) for h in w.hits]


def export_matches(w):
    return [
        (h.export_id, h.message_id, f.file_no, f.att_no, f.filename)
        for h in w.hits
        for f in h.files
    ]


def rejected_messages(w):
    for h in w.hits:
        names = [a.filename for a in h.message.attachments]
        if not h.files:
            yield h.export_id, h.message_id, h.export.attachment_pattern, len(
                names
            ), names


def run_dropped_mail(w):
    hits_by_export = group_by(w.hits, lambda h: h.export_id)
    for r in w.due():
        candidate_ids = {h.message_id for h in w.candidates(r)}
        for h in hits_by_export[r.export_id]:
            if (
                rules.inside(r.window, h.arrival_ms)
                and h.message_id not in candidate_ids
            ):
                drop_details = (
                    "no_match",
                    None,
                    r.export.attachment_pattern,
                    [a.filename for a in h.message.attachments],
                )
                if (
                    r.export.sink == "local"
                    and r.export.mark_processed
                    and w.is_marked(h)
                ):
                    drop_details = "labelled", r.export.label, None, None
                yield r.run_key, h.message_id, h.arrival_ms, *drop_details


def processed_messages(w):
    for h in w.search(
        w.messages, lambda export, message: any(w.mark_sources(export, message)[1:])
    ):
        yield h.export_id, h.message_id, *w.mark_sources(h.export, h.message)


def run_candidates(w):
    for r in w.due():
        for seq, h in enumerate(w.candidates(r), 1):
            yield r.run_key, h.message_id, seq, h.arrival_ms, h.message.sender, h.message.subject, len(
                h.files
            )


def raw_condition_search(w):
    def matches_condition(_, m):
        return "invoice" in m.subject.lower() or (
            "billing@" in m.sender and not m.subject.startswith("Re:")
        )

    matches = [h for h in w.search(w.messages, matches_condition) if h.files]
    for r in w.due():
        e = r.export
        filters_overridden = any(
            [e.from_email, e.subject_contains, e.has_attachment, e.filename_contains]
        )
        for h in w.candidates(r, matches):
            yield r.run_key, h.message_id, len(h.files), filters_overridden


def search_string_check(w):
    return [
        (key, s.status, len(s.terms) if s.status == "ok" else None)
        for key, s in w.searches.items()
    ]


def mail_search_string(w):
    unfiltered = group_by(
        [h for h in w.search(w.messages, lambda *_: True) if h.files],
        lambda h: h.export_id,
    )
    marks_by_message = group_by(w.marks, lambda mark: mark[:2])
    for r in w.due():
        search = w.searches.get(r.export_id, searches.ParsedSearch(None))
        now_ms = rules.micros(r.interval_end) // 1000
        for h in (
            w.candidates(r, unfiltered[r.export_id])
            if search.status != "invalid"
            else []
        ):
            m = h.message
            labels = [
                label.label_name
                for label in w.labels[m.mailbox_id]
                if label.label_id in m.label_ids
            ]
            labels += [name for _, _, name in marks_by_message[m.key]]
            if (
                searches.holds(search.tree, m, now_ms, labels)
                if search.status == "ok"
                else w.passes(r.export, m)
            ):
                yield r.run_key, h.message_id, h.arrival_ms, len(h.files)


def collision_free_names(w):
    return [
        (h.export_id, h.message_id, f.file_no, f.safe_name, f.stored_name)
        for h in w.hits
        for f in h.files
    ]


def storage_layout(w):
    for h in w.hits:
        for f in h.files:
            yield h.export_id, h.message_id, f.file_no, h.dt, f.file_path, f.listed_path, h.path, f.too_long


def manifest_documents(w):
    return [
        (h.export_id, h.message_id, h.path, w.manifest_text(h, "rebuild"))
        for h in w.matches
        if h.storable
    ]


def delivery_decisions(w):
    for r, h, _, _ in w.executed():
        decision = w.decision(r, h)
        prior_run_id = (
            w.manifests[h.path].run_id if decision in ("skip", "deliver_only") else None
        )
        yield r.run_key, h.message_id, h.path, decision, prior_run_id


def run_summary(w):
    for r in w.due():
        outcomes = w.outcomes(r)
        counts = Counter(outcome for _, outcome in outcomes)
        downloads = [h for h, outcome in outcomes if outcome == DOWNLOAD]
        status = (
            "failed"
            if counts["failed"]
            else "delivered" if downloads or counts["deliver_only"] else "skipped"
        )
        totals = sum(len(h.files) for h in downloads), sum(h.n_bytes for h in downloads)
        yield r.run_key, status, len(downloads), *totals, counts[
            "deliver_only"
        ], counts["skip"], counts["failed"]


def delivery_log(w):
    for r, h, outcome, _ in w.executed():
        if outcome == DOWNLOAD:
            texts = [h.message.subject, *(f.filename for f in h.files)]
        elif outcome == "deliver_only":
            texts = [
                w.manifests[h.path].document["subject"],
                *(f["name"] for f in w.manifests[h.path].files),
            ]
        else:
            continue
        subject, *names = map(rules.one_line, texts)
        yield r.run_key, h.message_id, outcome, h.path, subject or "(no subject)", names


def failed_deliveries(w):
    for r, h, outcome, _ in w.executed():
        if w.decision(r, h) == "failed":
            yield r.run_key, h.message_id, h.path, f"manifest_{w.manifests[h.path].problem}"
        elif outcome == "failed":
            failed_file = next(f for f in h.files if f.too_long or f.status != "ok")
            yield r.run_key, h.message_id, h.path, (
                "key_too_long" if failed_file.too_long else failed_file.status
            )


def probe_matching_mail(w):
    return [
        (r.run_key, r.export_id, bool(w.candidates(r, as_probe=True))) for r in w.due()
    ]


def _classify_work(w, run, hit):
    manifest = w.manifests.get(hit.path)
    if not manifest or manifest.problem:
        return "damaged" if manifest else "new"
    return "redeliver" if manifest.run_id == run.run_id else None


def probe_new_work(w):
    for r in w.due("s3"):
        pending = [h for h in w.candidates(r) if _classify_work(w, r, h)]
        if not pending:
            yield r.run_key, "none", None
        else:
            yield r.run_key, (
                "error" if _classify_work(w, r, pending[0]) == "damaged" else "work"
            ), pending[0].message_id


def probe_window_mismatch(w):
    for r in w.due("local"):
        probe_hits, candidate_ids = w.candidates(r, as_probe=True), {
            h.message_id for h in w.candidates(r)
        }
        latest_missed_ms = max(
            (h.arrival_ms for h in probe_hits if h.message_id not in candidate_ids),
            default=None,
        )
        yield r.run_key, len(probe_hits), len(candidate_ids), latest_missed_ms, bool(
            probe_hits and not candidate_ids
        )


def replay_impact(w):
    scheduled_runs = {
        (r.export_id, r.run_id)
        for r in w.all_runs
        if (r.run_type, r.run_state) == ("scheduled", "due")
    }
    for r in w.due("s3", "manual"):
        manifests = [w.manifests.get(h.path) for h in w.candidates(r)]
        valid = [m for m in manifests if m and not m.problem]
        n_at_risk = sum((r.export_id, m.run_id) in scheduled_runs for m in valid)
        if r.overwrite:
            yield r.run_key, manifests.count(None), sum(
                bool(m and m.problem) for m in manifests
            ), len(valid), n_at_risk


def deliver_to_object_store(w):
    for r, h, outcome, is_delivered in w.executed("s3", "scheduled"):
        write_totals = (len(h.files), h.n_bytes) if outcome == DOWNLOAD else (0, 0)
        yield r.run_key, h.message_id, outcome, h.path, *write_totals, is_delivered


def deliver_to_folder(w):
    for r, h, outcome, is_delivered in w.executed("local"):
        for f in h.files if outcome == DOWNLOAD else []:
            yield r.run_key, h.message_id, f.file_no, f.file_path, *get_size_and_hash(
                f.bytes
            ), is_delivered


def backfill_date_range(w):
    for r, h, outcome, _ in w.executed("s3", "manual"):
        for f in h.files if outcome == DOWNLOAD else []:
            yield r.run_key, h.message_id, f.file_no, h.dt, f.file_path, *get_size_and_hash(
                f.bytes
            ), f.file_path in w.files


def _get_final_manifest(w, run, hit, outcome):
    return (
        w.written_manifest(hit, run) if outcome == DOWNLOAD else w.manifests[hit.path]
    )


def deliver_restart_after_stop(w):
    for r, h, outcome, is_delivered in w.executed("s3", "scheduled"):
        if outcome in (DOWNLOAD, "deliver_only"):
            m = _get_final_manifest(w, r, h, outcome)
            yield r.run_key, h.message_id, h.path, len(
                m.files
            ), m.n_bytes, outcome != DOWNLOAD, is_delivered


def daily_export(w):
    runs_with_work = {
        run_key for run_key, status, _ in probe_new_work(w) if status == "work"
    }
    deliveries = [
        row
        for row in w.executed("s3", "scheduled")
        if row[3] and row[0].run_key in runs_with_work
    ]
    for run_key, rows in group_by(deliveries, lambda row: row[0].run_key).items():
        pick_mode = rows[0][0].pick_mode
        manifests = {
            h.path: _get_final_manifest(w, r, h, outcome) for r, h, outcome, _ in rows
        }
        entries = [
            Record(entry_id=index, manifest_path=path)
            for index, path in enumerate(manifests)
        ]
        files = (
            w.resolve(entries, pick_mode, manifests)
            if pick_mode in (None, "all", "latest")
            else None
        )
        for seq, (entry, _, _, path) in enumerate(files or [], 1):
            yield run_key, seq, entry.manifest_path, path


def serial_due_runs(w):
    manifests, rows = dict(w.manifests), []
    for r in sorted(w.due("s3"), key=lambda r: (r.interval_end, r.run_key)):
        for h, outcome in w.outcomes(r, manifests):
            rows.append((r.run_key, h.message_id, h.path, outcome))
            if outcome == DOWNLOAD:
                manifests[h.path] = w.written_manifest(h, r)
    return [
        (*row, manifests[row[2]].run_id if row[2] in manifests else None)
        for row in rows
    ]


def merge_processed_marks(w):
    failed_run_keys = {
        run_key for run_key, status, *_ in run_summary(w) if status == "failed"
    }
    marking_runs = [
        r
        for r in w.due()
        if r.export.mark_processed and r.run_key not in failed_run_keys
    ]
    for mark in w.marks | {
        (*h.message.key, r.export.label) for r in marking_runs for h in w.candidates(r)
    }:
        yield *mark, w.label_ids.get((mark[0], mark[2])), mark not in w.marks


def manifest_validation(w):
    return [(m.path, m.problem) for m in w.manifests.values()]


def scan_manifest_folders(w):
    for m in w.manifests.values():
        yield m.path, len(m.manifest_bytes), not m.problem, m.run_id, (
            None if m.problem else len(m.files)
        )


def manifest_catalog(w):
    for m in w.catalog:
        source, subject, sender = (
            m.document[key] for key in ("source", "subject", "from")
        )
        location = m.path, m.root, m.dt, m.folder_id
        yield *location, source, m.message_id, m.instant_us, subject, sender, m.run_id, len(
            m.files
        ), m.n_bytes


def manifest_files(w):
    for m in w.catalog:
        for file_no, (entry, path) in enumerate(zip(m.files, m.full_paths), 1):
            yield m.path, file_no, entry["name"], entry["size"], path


def merge_replay_into_catalog(w):
    existing = {m.path: ("kept", m.run_id, len(m.files), m.n_bytes) for m in w.catalog}
    merged = dict(existing)
    for r, h, outcome, _ in sorted(
        w.executed("s3", "manual"), key=lambda x: (x[0].interval_end, x[0].run_key)
    ):
        if outcome == DOWNLOAD:
            merged[h.path] = (
                "replaced" if h.path in existing else "inserted",
                r.run_id,
                len(h.files),
                h.n_bytes,
            )
    return [(path, *values) for path, values in merged.items()]


def _newest(reports):
    m = max(
        sorted(reports, key=lambda m: m.path),
        key=lambda m: (m.instant_us, m.message_id),
    )
    return m.path, m.message_id, m.instant_us, len(m.files)


def latest_report_per_day(w):
    for key, reports in group_by(w.dated_reports(), lambda m: (m.root, m.dt)).items():
        yield *key, *_newest(reports), len(reports) - 1


def resolve_input_check(w):
    for e in w.entries:
        status = w.entry_status(e.manifest_path)
        is_s3 = (e.manifest_path or "").startswith("s3://")
        bucket_and_key = (
            e.manifest_path[5:].split("/", 1)
            if is_s3 and status != "bad_path"
            else [None, None]
        )
        yield e.entry_id, e.run_key, "s3" if is_s3 else "local", *bucket_and_key, status


def resolve_all(w):
    for run_key, entries in w.lists.items():
        for seq, (entry, _, file_no, path) in enumerate(
            w.resolve(entries, "all") or [], 1
        ):
            yield run_key, seq, entry.entry_id, file_no, path


def resolve_latest(w):
    for run_key, entries in w.lists.items():
        for entry, manifest, file_no, path in w.resolve(entries, "latest") or []:
            yield run_key, file_no, entry.entry_id, manifest.message_id, path


def resolve_summary(w):
    for r in w.all_runs:
        pick_mode = "all" if r.pick_mode is None else r.pick_mode
        entries = w.lists.get(r.run_key, [])
        files = w.resolve(entries, pick_mode)
        status = (
            "bad_pick"
            if pick_mode not in ("all", "latest")
            else "failed" if files is None else "ok"
        )
        if r.run_state == "done":
            yield r.run_key, pick_mode, status, len(entries), (
                len(files) if status == "ok" else None
            )


def read_resolved_files(w):
    for run_key, seq, _, _, path in resolve_all(w):
        stored_file = w.files.get(path)
        yield run_key, seq, path, bool(stored_file), *get_size_and_hash(
            stored_file and stored_file.file_bytes
        )


def store_inventory(w):
    objects = [
        (rules.parse_layout_path(p), o.written_at, None) for p, o in w.manifests.items()
    ]
    objects += [
        (rules.parse_layout_path(p), o.written_at, len(o.file_bytes))
        for p, o in w.files.items()
    ]
    for (root, day), group in group_by(objects, lambda o: o[0][:2]).items():
        sizes = [size for _, _, size in group if size is not None]
        counts = (
            len({location for location, _, _ in group}),
            len(group) - len(sizes),
            len(sizes),
            sizes.count(0),
        )
        if day:
            yield root, day, *counts, sum(sizes), max(
                written_at for _, written_at, _ in group
            )


def expire_stored_days(w):
    def get_retention_status(root, day):
        due_runs = [r for r in w.due("s3") if r.export.root == root and not r.overwrite]
        day_starts = [
            (r, datetime.combine(day, time(), r.export.zone).timestamp() * 1000)
            for r in due_runs
        ]
        reasons = {
            "unowned": all(e.root != root for e in w.exports.values()),
            "recent": day >= date(2026, 3, 22),
            "needed": any(
                rules.inside(r.window, start_ms) for r, start_ms in day_starts
            ),
        }
        return rules.first_true_key(reasons) or "expired"

    objects = [(path, True, len(m.manifest_bytes)) for path, m in w.manifests.items()]
    objects += [(path, False, len(f.file_bytes)) for path, f in w.files.items()]
    partitions = group_by(objects, lambda o: rules.parse_layout_path(o[0])[:2])
    statuses = {key: get_retention_status(*key) for key in partitions if key[1]}
    referenced_paths = {
        path
        for m in w.catalog
        if statuses.get((m.root, m.dt)) != "expired"
        for path in m.full_paths
    }
    for key, status in statuses.items():
        deleted = [
            o
            for o in partitions[key]
            if status == "expired" and (o[1] or o[0] not in referenced_paths)
        ]
        n_manifests, n_bytes = (sum(o[index] for o in deleted) for index in (1, 2))
        yield *key, status, n_manifests, len(deleted) - n_manifests, n_bytes, len(
            partitions[key]
        ) - len(deleted)


def compact_run_history(w):
    for run_key, entries in w.lists.items():
        yield from (
            ("entry", run_key, seq, e.manifest_path, None, None, None)
            for seq, e in enumerate(entries, 1)
        )
    yield from (("mark", None, None, None, *mark) for mark in w.marks)


def manifest_file_audit(w):
    for manifest_path, file_no, _, size, path in manifest_files(w):
        stored_file = w.files.get(path)
        actual_size = stored_file and len(stored_file.file_bytes)
        is_newer = (
            stored_file
            and stored_file.written_at > w.manifests[manifest_path].written_at
        )
        problem = rules.first_true_key(
            {"missing": not stored_file, "size": actual_size != size, "newer": is_newer}
        )
        if problem:
            yield manifest_path, file_no, path, problem, size, actual_size


def stored_content_audit(w):
    for h in w.matches:
        for f in h.files:
            content = (
                w.files[f.file_path].file_bytes if f.file_path in w.files else f.bytes
            )
            if f.bytes is not None and content != f.bytes:
                status = (
                    "empty"
                    if not content
                    else "truncated" if f.bytes.startswith(content) else "different"
                )
                yield h.export_id, h.message_id, f.file_no, f.file_path, status, len(
                    f.bytes
                ), len(content)


def publish_store_objects(w):
    incomplete_paths = {row[0] for row in manifest_file_audit(w) if row[3] != "newer"}
    for m in (m for m in w.manifests.values() if m.path.startswith("s3://")):
        if problem := rules.first_true_key(
            {"invalid": m.problem, "incomplete": m.path in incomplete_paths}
        ):
            yield m.path, problem, None, None, None
        else:
            sizes = [len(w.files[path].file_bytes) for path in set(m.full_paths)]
            yield m.path, "published", len(sizes), sum(sizes), get_size_and_hash(
                m.manifest_bytes
            )[1]


def repair_store(w):
    conflicts = {row[0] for row in shared_root_conflicts(w)}
    corrupt = {row[:2] for row in stored_content_audit(w)}
    for h in w.matches:
        if h.export.sink == "s3" and h.path in w.manifests and h.path not in conflicts:
            m = w.manifests[h.path]
            key = (h.export_id, h.message_id)
            missing = any(f.file_path not in w.files for f in h.files)
            problem = rules.first_true_key(
                {
                    "manifest": m.problem,
                    "missing_file": missing,
                    "content": key in corrupt,
                }
            )
            outcome = (
                ("repaired", len(h.files), h.n_bytes)
                if h.storable
                else ("failed", 0, 0)
            )
            if problem:
                yield *key, h.path, problem, m.run_id, *outcome


def orphan_files(w):
    for path in w.files.keys() - {row[-1] for row in manifest_files(w)}:
        manifest = w.manifests.get(path.rpartition("/")[0] + "/_manifest.json")
        reason = (
            "no_manifest"
            if not manifest
            else "invalid_manifest" if manifest.problem else "unlisted"
        )
        yield path, reason, len(w.files[path].file_bytes), w.files[path].written_at


def misplaced_manifests(w):
    owners = {e.root: e for _, e in sorted(w.exports.items(), reverse=True)}
    for m in w.catalog:
        owner, day = owners.get(m.root), None
        if owner and m.instant_us is not None:
            day = (
                rules.from_epoch_ms(m.instant_us // 1000).astimezone(owner.zone).date()
            )
        problem = rules.first_true_key(
            {
                "outside_layout": m.root is None,
                "unknown_root": not owner,
                "wrong_id": m.folder_id != m.message_id,
                "wrong_day": day and day != m.dt,
            }
        )
        if problem:
            yield m.path, problem, owner and owner.export_id, day and f"{m.root}/dt={day}/{m.message_id}/_manifest.json"


def repeated_deliveries(w):
    runs = {r.run_key: r for r in w.all_runs}
    valid_entries = [
        e for e in w.entries if e.manifest_path is not None and e.run_key in runs
    ]
    for path, entries in group_by(valid_entries, lambda e: e.manifest_path).items():
        keys = sorted(
            {e.run_key for e in entries}, key=lambda key: (runs[key].interval_end, key)
        )
        manual = any(runs[key].run_type == "manual" for key in keys)
        if len(keys) > 1:
            yield path, len(keys), len({runs[key].export_id for key in keys}), len(
                entries
            ), keys[0], keys[-1], manual


def lost_deliveries(w):
    failed = [r for r in w.all_runs if r.run_state == "failed" and r.export]
    owners = group_by(failed, lambda r: (r.export.root, r.run_id))
    delivered = {e.manifest_path for e in w.entries}
    for m in w.catalog:
        if owners[m.root, m.run_id] and m.path not in delivered:
            yield m.path, min(
                r.run_key for r in owners[m.root, m.run_id]
            ), m.message_id, m.dt, len(m.files)


def shared_root_conflicts(w):
    for path, group in group_by(w.matches, lambda h: h.path).items():
        export_ids = [h.export_id for h in group]
        file_lists = {tuple(f.filename for f in h.files) for h in group}
        if len(group) > 1:
            yield path, group[0].message_id, len(export_ids), min(export_ids), max(
                export_ids
            ), len(file_lists) > 1


def missed_messages(w):
    pending_keys = {
        (h.export_id, h.message_id)
        for r in w.due("s3", "scheduled")
        for h in w.candidates(r)
    }
    for h in w.matches:
        m = w.manifests.get(h.path)
        key = (h.export_id, h.message_id)
        reason = rules.first_true_key(
            {"damaged": m and m.problem, "expired": not m and key not in pending_keys}
        )
        if reason and h.export.sink == "s3":
            yield *key, h.dt, h.path, reason, len(h.files)


def backfill_ranges(w):
    missed_by_day = group_by(missed_messages(w), lambda row: (row[0], row[2]))
    one_day = timedelta(1)
    for export_id, start_date in missed_by_day:
        if (export_id, start_date - one_day) not in missed_by_day:
            end_date, rows = start_date - one_day, []
            while (export_id, end_date + one_day) in missed_by_day:
                end_date += one_day
                rows += missed_by_day[export_id, end_date]
            yield export_id, start_date, end_date, len(rows), any(
                row[4] == "damaged" for row in rows
            )


def label_drift(w):
    delivered = {
        (r.export_id, e.manifest_path)
        for r in w.all_runs
        for e in w.lists.get(r.run_key, [])
    }
    for h in w.matches:
        if h.export.mark_processed and w.is_marked(h) != (
            (h.export_id, h.path) in delivered
        ):
            yield h.export_id, h.message_id, h.export.sink, (
                "undelivered" if w.is_marked(h) else "unmarked"
            )


def renamed_report_days(w):
    hits = [h for h in w.hits if h.message.attachments and h.export.attachment_pattern]
    last_good_day = {}
    for (export_id, day), group in sorted(
        group_by(hits, lambda h: (h.export_id, h.dt)).items()
    ):
        n_matches = sum(bool(h.files) for h in group)
        names = Counter(
            a.filename for h in group if not h.files for a in h.message.attachments
        )
        if 2 * n_matches >= len(group):
            last_good_day[export_id] = day
        else:
            yield export_id, day, len(group), n_matches, max(
                sorted(names), key=names.get
            ), last_good_day.get(export_id)


def lookback_coverage(w):
    for export_id, group in group_by(w.matches, lambda h: h.export_id).items():
        delays = [
            (h.message.first_seen.astimezone(h.export.zone).date() - h.dt).days
            for h in group
        ]
        for lookback in range(15):
            n_covered = sum(delay <= lookback for delay in delays)
            yield export_id, lookback, len(group), n_covered, n_covered / len(group)


def resent_reports(w):
    file_contents = [(h, f.bytes) for h in w.matches for f in h.files if f.bytes]
    for (export_id, data), group in group_by(
        file_contents, lambda row: (row[0].export_id, row[1])
    ).items():
        ids = [h.message_id for h, _ in group]
        if len(set(ids)) > 1:
            yield export_id, get_size_and_hash(data)[1], len(data), len(set(ids)), len(
                ids
            ), ids[0], ids[-1]


def delivery_latency(w):
    for root, group in group_by(w.dated_reports(), lambda m: m.root).items():
        latencies_s = sorted(
            (rules.micros(m.written_at) - m.instant_us) // 10**6 for m in group
        )
        p50, p95 = (
            latencies_s[math.ceil(Fraction(percentile, 100) * len(group)) - 1]
            for percentile in (50, 95)
        )
        yield root, len(group), p50, p95, latencies_s[-1], sum(
            latency > 86400 for latency in latencies_s
        )


def export_volume_totals(w):
    for depth, grain in enumerate(["total", "mailbox", "export", "day"]):
        for key, group in group_by(
            w.hits, lambda h: (h.export.mailbox_id, h.export_id, h.dt)[:depth]
        ).items():
            counts = (
                len({h.message.key for h in group}),
                len(group),
                sum(bool(h.files) for h in group),
            )
            totals = sum(len(h.files) for h in group), sum(h.n_bytes for h in group)
            yield grain, *key, *[None] * (3 - depth), *counts, *totals


def stream_ingest_messages(w):
    return [
        (*m.key, m.fetch_id, m.fetched_at, m.arrival_ms, m.label_ids)
        for m in w.messages
    ]


def stream_arrival_counts(w):
    for (mailbox_id, hour), group in group_by(
        w.fetches, lambda f: (f.mailbox_id, f.arrival_ms // 3_600_000)
    ).items():
        window_start, messages = (
            rules.EPOCH + hour * HOUR,
            group_by(group, lambda f: f.message_id).values(),
        )
        n_late = sum(
            min(f.fetched_at for f in fetches) >= window_start + 2 * HOUR
            for fetches in messages
        )
        yield mailbox_id, window_start, len(group), len(messages), n_late


def stream_pair_bodies(w):
    for f in w.fetches:
        for a in f.attachments:
            body = w.bodies.get((*f.key, a.attachment_id))
            if body and abs(body.fetched_at - f.fetched_at) <= HOUR:
                yield f.fetch_id, a.att_no, a.attachment_id, "paired", get_size_and_hash(
                    w.content(f, a)[1]
                )[
                    0
                ]
            elif a.attachment_id:
                yield f.fetch_id, a.att_no, a.attachment_id, "unpaired", None


def stream_new_work(w):
    return {
        (r.run_key, h.path, h.message_id, _classify_work(w, r, h))
        for r in w.due("s3", "scheduled")
        for h in w.candidates(r, w.fetch_matches)
        if _classify_work(w, r, h)
    }


def stream_wait_for_mail(w):
    by_export = group_by(w.fetch_matches, lambda h: h.export_id)
    for r in w.runs:
        fetch_times = [
            h.message.fetched_at
            for h in by_export[r.export_id]
            if rules.inside(r.window, h.arrival_ms)
        ]
        polls = [(k, r.interval_end + k * HOUR / 2) for k in range(13)]
        found = [
            ("found", k, polled_at)
            for k, polled_at in polls
            if fetch_times and min(fetch_times) <= polled_at
        ]
        if r.run_type == "scheduled":
            yield r.run_key, *(found[0] if found else ("timed_out", None, None))


def stream_report_bursts(w):
    for export_id, group in group_by(w.fetch_matches, lambda h: h.export_id).items():
        sessions = []
        for event in sorted({(h.arrival_ms, h.message_id) for h in group}):
            if not sessions or event[0] - sessions[-1][-1][0] > 1_800_000:
                sessions.append([])
            sessions[-1].append(event)
        for session in sessions:
            yield export_id, session[0][0], session[-1][0], len(session), session[-1][1]


def stream_latest_manifest(w):
    for root, reports in group_by(w.dated_reports(), lambda m: m.root).items():
        yield root, *_newest(reports), len(reports)


def stream_unfinished_folders(w):
    for folder, files in group_by(
        w.files.values(), lambda f: f.file_path.rpartition("/")[0]
    ).items():
        first_written_at = min(f.written_at for f in files)
        manifest = w.manifests.get(f"{folder}/_manifest.json")
        if not manifest or manifest.written_at - first_written_at > HOUR:
            yield folder, (
                "late_manifest" if manifest else "no_manifest"
            ), first_written_at, len(files)


def store_stream_choices(w):
    """Yield the allowed log rows for streaming delivery to S3. Any one row per key (first two columns) is valid."""
    for h in w.fetch_matches:
        if h.export.sink == "s3" and h.storable and h.path not in w.manifests:
            yield h.export_id, h.path, h.message_id, h.dt, 1, h.message.fetch_id, len(
                h.files
            ), h.n_bytes


def folder_stream_choices(w):
    """Yield the allowed log rows for streaming folder delivery. Any one row per key (first two columns) is valid."""
    for h in w.fetch_matches:
        if (
            h.export.sink == "local"
            and h.export.mark_processed
            and h.storable
            and not w.is_marked(h)
        ):
            yield h.export_id, h.message_id, h.export.label, 1, h.message.fetch_id, h.path


def waiting_mail_choices(w):
    """Yield the allowed final states for two-stream delivery. Any one row per key (first two columns) is valid."""

    def is_eligible(h):
        if h.export.sink == "s3":
            return h.path not in w.manifests and not any(f.too_long for f in h.files)
        return h.export.mark_processed and not w.is_marked(h)

    for key, group in group_by(
        filter(is_eligible, w.fetch_matches), lambda h: (h.export_id, h.message_id)
    ).items():
        hits_by_state = {
            "delivered": [h for h in group if h.storable],
            "waiting": [
                h
                for h in group
                if all(f.status in ("ok", "missing_body") for f in h.files)
            ],
            "failed": group,
        }
        state = rules.first_true_key(hits_by_state)
        first_seen = min(h.message.fetched_at for h in group)
        n_delivered = len(
            {
                h.path if h.export.sink == "s3" else None
                for h in hits_by_state["delivered"]
            }
        )
        for h in hits_by_state[state]:
            yield *key, state, first_seen, n_delivered, h.message.fetch_id, sum(
                f.status != "ok" for f in h.files
            )
