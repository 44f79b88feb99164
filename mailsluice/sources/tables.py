"""Access to a folder of input tables, each stored as ``<name>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession

from mailsluice.functions.mime import KeptParts
from mailsluice.operators.contents import decode_bodies
from mailsluice.operators.decisions import (
    decide,
    located_matches,
    plan_delivery,
    with_log_lines,
)
from mailsluice.operators.labels import Marks
from mailsluice.operators.messages import MESSAGE_KEY
from mailsluice.operators.search import find_hits, find_matches
from mailsluice.operators.settings import valid_exports, valid_runs
from mailsluice.sinks.stores import Store, file_store, table_store
from mailsluice.sources.bodies import days_of_windows, compute_file_sizes
from mailsluice.sources.mail import LandedMail
from mailsluice.sources.schemas import SCHEMAS
from mailsluice.support.scratch import Scratch, new_work_folder

# Common filter conditions for exports and runs.
IS_STORE_SINK = "sink = 's3'"
IS_FOLDER_SINK = "sink = 'local'"
HAS_PATTERN = "attachment_pattern != ''"
IS_SCHEDULED_RUN = "run_type = 'scheduled'"
IS_MANUAL_RUN = "run_type = 'manual'"


class Tables:
    """The input tables of one deployment, exposed in the formats that operators and jobs expect."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self._folder = spark, folder

    def read(self, name: str) -> DataFrame:
        """Read a raw input table using its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self._folder}/{name}.parquet"
        )

    def exports(self, *conditions: str) -> DataFrame:
        """Return the valid exports that meet all conditions."""
        return valid_exports(self.read("export_configs"), *conditions)

    def runs(self, *conditions: str) -> DataFrame:
        """Return the valid runs that meet all conditions, which may reference run or export columns."""
        return valid_runs(
            self.read("export_runs"), self.read("export_configs"), *conditions
        )

    def due_runs(self, *conditions: str) -> DataFrame:
        """Return the valid runs that are due for execution and meet all conditions."""
        return self.runs("run_state = 'due'", *conditions)

    def fetches(self) -> DataFrame:
        """Return the landed fetches."""
        return self.read("mail_messages")

    def messages(
        self, searches: DataFrame | None = None, keep: KeptParts = "named"
    ) -> DataFrame:
        """Return all current messages, or at least those that the searches could match."""
        return LandedMail(self.fetches(), keep).messages(searches)

    def hits(self, *conditions: str) -> DataFrame:
        """Return the search hits, with no time window, for the valid exports that meet all conditions."""
        exports = self.exports(*conditions)
        return find_hits(self.messages(exports), exports)

    def matches(self, *conditions: str) -> DataFrame:
        """Return the matches, with no time window, for the valid exports that meet all conditions."""
        exports = self.exports(*conditions)
        return find_matches(self.messages(exports), exports)

    def bodies(self) -> DataFrame:
        """Return the landed attachment bodies, decoded only as far as the query plan requires."""
        return decode_bodies(self.read("attachment_bodies"))

    def manifests(self) -> DataFrame:
        """Return the stored manifests."""
        return self.read("stored_manifests")

    def marks(self) -> Marks:
        """Return the mailbox labels and processed marks."""
        return Marks(self.read("mailbox_labels"), self.read("processed_marks"))

    def decisions(self, runs: DataFrame) -> DataFrame:
        """Return the runs' candidates with a delivery decision based on the stored manifests and marks."""
        return decide(
            located_matches(self.messages(runs), runs), runs, self.store(), self.marks()
        )

    def outcomes(self, runs: DataFrame, *columns: str | Column) -> DataFrame:
        """Return each candidate's planned delivery outcome, projected to the message key and ``columns``."""
        decisions = self.decisions(runs)

        def build_plan(bodies: DataFrame) -> DataFrame:
            return with_log_lines(plan_delivery(decisions, bodies)).select(
                *MESSAGE_KEY, "absent_ids", *columns
            )

        return compute_file_sizes(
            build_plan, self.bodies, days_of_windows(runs), Scratch(self.spark)
        ).rows

    def store(
        self,
        folder: str | None = None,
        isolate_by: str | None = None,
        kind: str = "tables",
    ) -> Store:
        """Create a store that overlays the stored objects and writes ``tables`` or ``files`` under a folder."""
        if kind not in ("tables", "files"):
            raise ValueError(f"A store consists of 'tables' or 'files', not {kind!r}.")
        folder = folder or new_work_folder(self.spark, "store")
        output_store = (
            file_store(folder, isolate_by)
            if kind == "files"
            else table_store(self.spark, folder, isolate_by)
        )
        return output_store.over(self.manifests(), self.read("stored_files"))
