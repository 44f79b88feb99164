"""Streaming queries that monitor the object store. Each path must appear only once, as in a file listing."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from mailsluice.functions import paths
from mailsluice.operators.manifests import describe_manifests, newest_reports
from mailsluice.sinks.table import KeepsTables, Table
from mailsluice.streaming.runner import COMPACTION_THRESHOLD, for_each_batch
from mailsluice.support.scratch import Scratch
from mailsluice.support.threads import run_concurrently


class LatestManifests(KeepsTables):
    """Track the latest report for each root in ``pointers`` and write invalid manifests to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        schema = """
            root_path string, manifest_path string, message_id string, instant_us bigint,
            n_files bigint, n_manifests bigint
        """
        self.pointers = Table(
            spark,
            f"{folder}/pointers",
            schema,
            merge=self._newest,
            max_commits=COMPACTION_THRESHOLD,
        )
        self.quarantine = Table(
            spark, f"{folder}/quarantine", "manifest_path string, reason string"
        )

    def start(
        self, manifests: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query over manifest writes."""
        reason_expr = """coalesce(problem, CASE
            WHEN dt IS NULL THEN 'outside_layout' WHEN instant_us IS NULL THEN 'bad_date'
        END) AS reason"""
        manifest_details = describe_manifests(manifests).selectExpr(
            "*", "1L AS n_manifests"
        )
        validated = manifest_details.selectExpr(*self.pointers.columns, reason_expr)
        return for_each_batch(validated, self._update, self._folder, trigger_interval)

    @staticmethod
    def _newest(reports: DataFrame) -> DataFrame:
        return newest_reports(reports, ["root_path"])

    def _update(self, batch_df: DataFrame, commit_name: str) -> None:
        with Scratch(batch_df.sparkSession) as scratch:
            batch_df = scratch.save(batch_df)
            run_concurrently(
                batch_df.sparkSession,
                lambda: self.pointers.commit(
                    self._newest(batch_df.filter("reason IS NULL")), commit_name
                ),
                lambda: self.quarantine.commit(
                    batch_df.filter("reason IS NOT NULL"), commit_name
                ),
            )


class UnfinishedFolders(KeepsTables):
    """Alert on folders whose manifest is missing or was written more than ``timeout`` after their first file."""

    def __init__(
        self, spark: SparkSession, folder: str, timeout: timedelta = timedelta(hours=1)
    ):
        self._folder = folder
        self._patience_us = timeout // timedelta(microseconds=1)
        schema = (
            "folder_path string, alert string, first_written timestamp, n_files bigint"
        )
        self.table = Table(
            spark,
            f"{folder}/alerts",
            schema,
            ["folder_path"],
            max_commits=COMPACTION_THRESHOLD,
        )

    def start(
        self,
        files: DataFrame,
        manifests: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the streaming query over file and manifest writes."""
        file_writes = files.select(
            paths.parent(col("file_path")).alias("folder_path"),
            col("written_at").alias("file_at"),
        )
        manifest_path = col("manifest_path")
        manifest_writes = manifests.filter(
            manifest_path.endswith(f"/{paths.MANIFEST_NAME}")
        ).select(
            paths.parent(manifest_path).alias("folder_path"),
            col("written_at").alias("manifest_at"),
        )
        alert_expr = f"""CASE
            WHEN n_files > 0 AND manifest_at IS NULL THEN 'no_manifest'
            WHEN unix_micros(manifest_at) - unix_micros(first_written) > {self._patience_us}
                THEN 'late_manifest'
        END AS alert"""
        folders = (
            file_writes.unionByName(manifest_writes, allowMissingColumns=True)
            .groupBy("folder_path")
            .agg(
                F.min("file_at").alias("first_written"),
                count("file_at").alias("n_files"),
                F.max("manifest_at").alias("manifest_at"),
            )
            .selectExpr("*", alert_expr)
        )
        return for_each_batch(
            folders, self._update, self._folder, trigger_interval, "update"
        )

    def alerts(self) -> DataFrame:
        """Return the currently active alerts."""
        return self.table.read().filter("alert IS NOT NULL")

    def _update(self, batch_df: DataFrame, _: str) -> None:
        """Upsert alerts. Healthy folders are written only to clear an active alert, which keeps the table small."""
        active_alerts = self.alerts().selectExpr("folder_path", "true AS was_raised")
        updates = batch_df.join(active_alerts, "folder_path", "left").filter(
            "alert IS NOT NULL OR was_raised"
        )
        self.table.commit(updates)
