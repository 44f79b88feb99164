"""Rewrite corrupted messages. Daily runs never do this: they either trust a manifest or fail on it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, octet_length, sha2

from mailsluice.jobs.delivery import store_messages
from mailsluice.jobs.journal import Journal
from mailsluice.operators.contents import with_contents
from mailsluice.operators.decisions import (
    located_matches,
    plan_delivery,
    with_prior_manifest,
)
from mailsluice.operators.layout import list_placed_files
from mailsluice.sinks.shelves import Shelves
from mailsluice.sinks.stores import Store
from mailsluice.sinks.table import KeepsTables, Lists
from mailsluice.sources.bodies import ReadBodies, get_days_around, compute_file_sizes
from mailsluice.support.scratch import Scratch

_FINDING_KEY = ["export_id", "message_id"]
_FINDINGS_SCHEMA = """
    export_id bigint, message_id string, manifest_path string, damage string, prior_run_id string,
    outcome string, reason string, n_files bigint, n_bytes bigint
"""


class Repair(KeepsTables):
    """Compares stored messages with the source mail and rewrites those that differ.

    ``findings`` holds the damage and outcomes from each export's latest repair. ``journal`` holds
    the log records and handover lists, with the export ID as the run key.
    """

    def __init__(
        self, spark: SparkSession, bodies: ReadBodies, store: Store, folder: str
    ):
        self._spark = spark
        self._bodies = bodies
        self._store = store
        self.journal = Journal(spark, folder)
        self.findings = Lists(
            spark, f"{folder}/findings", _FINDINGS_SCHEMA, owner=["export_id"]
        )

    def run(self, messages: DataFrame, exports: DataFrame, run_id: str) -> DataFrame:
        """Repair object-store exports and return the findings.

        A message that cannot be written is left unchanged and does not block the others. Folders
        shared by two of the exports are skipped because their ownership is ambiguous.
        """
        bodies = self._bodies()
        run_columns = {"run_key": col("export_id"), "run_id": lit(run_id)}
        with Scratch(self._spark) as scratch:
            matches = scratch.save(
                located_matches(messages, exports).withColumns(run_columns)
            )
            corrupted = scratch.save(self._damaged(matches, bodies, scratch))
            decisions = corrupted.withColumn("decision", lit("download_and_deliver"))
            candidate_days = get_days_around(corrupted, "fetched_at", margin=1)
            plan = compute_file_sizes(
                lambda pruned_bodies: plan_delivery(decisions, pruned_bodies),
                self._bodies,
                candidate_days,
                scratch,
            )
            store_messages(plan, self._store)
            self.journal.record(
                plan.rows, exports.withColumns(run_columns), hands_over=lit(True)
            )
            return self.findings.commit(self._read_back(plan.rows), exports)

    def _damaged(
        self, matches: DataFrame, bodies: DataFrame, scratch: Scratch
    ) -> DataFrame:
        """Return corrupted stored matches with the first ``damage`` found, comparing file hashes computed at scan time."""
        shared_paths = matches.groupBy("manifest_path").count().filter("count > 1")
        with_manifests = with_prior_manifest(
            matches.join(shared_paths, "manifest_path", "left_anti"), self._store
        )
        stored = scratch.save(
            with_manifests.filter(
                "prior_problem IS NOT NULL OR prior_run_id IS NOT NULL"
            )
        )
        source_files = with_contents(list_placed_files(stored), bodies, "sha256")
        expected = source_files.select(
            *dict.fromkeys([*_FINDING_KEY, *self._store.scope]),
            "prior_problem",
            "file_path",
            "sha256",
        )
        damage_expr = """CASE
            WHEN count(prior_problem) > 0 THEN 'manifest'
            WHEN bool_or(file_bytes IS NULL) THEN 'missing_file'
            WHEN bool_or(file_bytes != sha256) THEN 'content'
        END AS damage"""
        checksums = self._store.files.get(expected, lambda content: sha2(content, 256))
        return stored.join(
            checksums.groupBy(_FINDING_KEY)
            .agg(expr(damage_expr))
            .filter("damage IS NOT NULL"),
            _FINDING_KEY,
        )

    def _read_back(self, plan: DataFrame) -> DataFrame:
        key_columns = dict.fromkeys([*_FINDING_KEY, *self._store.scope])
        files = plan.filter("reason IS NULL").selectExpr(
            *key_columns, "explode(files.file_path) AS file_path"
        )
        sizes = (
            self._store.on(Shelves.of_paths(files, "file_path"))
            .files.get(files, octet_length)
            .groupBy(_FINDING_KEY)
            .agg(
                count("file_bytes").alias("n_files"),
                F.sum("file_bytes").alias("n_bytes"),
            )
        )
        outcomes = plan.drop("n_files", "n_bytes").withColumn(
            "outcome", expr("nvl2(reason, 'failed', 'repaired')")
        )
        return outcomes.join(sizes, _FINDING_KEY, "left").fillna(
            0, ["n_files", "n_bytes"]
        )
