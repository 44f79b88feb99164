"""Maintain the manifest catalog table and quarantine invalid manifests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, lit

from mailsluice.operators.manifests import CATALOG_SCHEMA, catalog, with_problem
from mailsluice.sinks.table import Table
from mailsluice.sources.schemas import SCHEMAS
from mailsluice.support.frames import latest_per_key


def _current_versions(versions: DataFrame) -> DataFrame:
    order_columns = ["replay_interval_end", "replay_run_key", "commit_no"]
    return latest_per_key(
        versions, ["manifest_path"], order_columns, was_listed=bool_or("was_listed")
    )


class Catalog:
    """A table with one typed row per valid manifest.

    Versions of a path are ranked by the replay that wrote them rather than by merge time, so merges
    are idempotent, restartable and order-independent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        history_schema = (
            "was_listed boolean, replay_interval_end timestamp, replay_run_key bigint"
        )
        self.table = Table(
            spark,
            f"{folder}/catalog",
            f"{CATALOG_SCHEMA}, {history_schema}",
            merge=_current_versions,
        )

    def add_stored(self, manifests: DataFrame) -> None:
        """Add a store's valid manifests to the catalog."""
        self.table.commit(
            catalog(manifests).selectExpr(
                "*",
                "true AS was_listed",
                "timestamp(NULL) AS replay_interval_end",
                "bigint(NULL) AS replay_run_key",
            )
        )

    def merge_replays(self, manifests: DataFrame) -> None:
        """Upsert rewritten manifests. Each row must include its run's ``run_key`` and ``interval_end``."""
        latest_manifests = latest_per_key(
            manifests.selectExpr(
                "manifest_path",
                "manifest_bytes",
                "interval_end AS replay_interval_end",
                "run_key AS replay_run_key",
            ),
            ["manifest_path"],
            ["replay_interval_end", "replay_run_key"],
        )
        self.table.commit(
            catalog(latest_manifests).withColumn("was_listed", lit(False))
        )

    def read(self) -> DataFrame:
        """Return the current rows, with ``merge_result`` showing how replays affected each one."""
        return self.table.read().selectExpr(
            "* EXCEPT (was_listed, replay_interval_end, replay_run_key)",
            """CASE
                WHEN replay_run_key IS NULL THEN 'kept' WHEN was_listed THEN 'replaced'
                ELSE 'inserted'
            END AS merge_result""",
        )


def quarantine_invalid(manifests: DataFrame, folder: str) -> DataFrame:
    """Write invalid manifests to the quarantine table with their bytes and ``problem``, and return them."""
    schema = f"{SCHEMAS['stored_manifests']}, problem string"
    table = Table(
        manifests.sparkSession, f"{folder}/quarantine", schema, ["manifest_path"]
    )
    return table.commit(with_problem(manifests).filter("problem IS NOT NULL"))
