"""Deliveries for all pending runs, into a store seeded with the existing stored objects.

Output is written under ``<work_dir>/store``, either as plain ``files`` that any tool can open or as
``tables``, depending on ``store_type``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from mailsluice.jobs.daily import DailyFlow
from mailsluice.jobs.delivery import Delivery
from mailsluice.jobs.journal import Journal
from mailsluice.jobs.ledger import Ledger
from mailsluice.jobs.serial import deliver_in_turns
from mailsluice.operators.decisions import (
    IS_DELIVERED,
    dropped_mail,
    located_hits,
    with_prior_manifest,
)
from mailsluice.operators.labels import LABEL_KEY, MARK_KEY, Marks, label_ids
from mailsluice.operators.manifests import catalog
from mailsluice.sinks.stores import file_store
from mailsluice.sources.tables import (
    IS_SCHEDULED_RUN,
    IS_MANUAL_RUN,
    IS_FOLDER_SINK,
    IS_STORE_SINK,
    Tables,
)
from mailsluice.support.frames import is_in_values
from mailsluice.support.scratch import new_work_folder

_STORED_FILE_EXPRS = (
    "bigint(octet_length(file_bytes)) AS n_bytes",
    "sha2(file_bytes, 256) AS sha256",
)


def create_store_delivery(
    tables: Tables,
    work_dir: str,
    store_type: str = "files",
    isolate_by: str | None = "run_key",
) -> Delivery:
    """Create an object store delivery that writes all its output under ``work_dir``."""
    object_store = tables.store(f"{work_dir}/store", isolate_by, store_type)
    ledger = Ledger(tables.spark, work_dir, tables.marks())
    return Delivery(
        tables.bodies, object_store, Journal(tables.spark, work_dir), ledger
    )


def read_back_manifests(delivery: Delivery, runs: DataFrame) -> DataFrame:
    """Read the stored manifests of the messages that the runs delivered, across all attempts.

    ``delivery`` comes from ``create_store_delivery``. A message is returned only if a valid manifest
    with its run's id exists at its path. ``inherited`` is true if the manifest was in the store from
    the start.
    """
    key_cols = ["run_key", "manifest_path"]
    delivered = (
        delivery.journal.outcomes.read()
        .filter(IS_DELIVERED)
        .selectExpr(*key_cols, "message_id AS id", "handed_over")
    )
    manifests = delivery.store.manifests
    with_inherited_flag = manifests.own.get(delivered).selectExpr(
        *delivered.columns, "manifest_bytes IS NULL AS inherited"
    )
    return (
        catalog(manifests.get(with_inherited_flag))
        .join(runs, ["run_key", "run_id"], "left_semi")
        .selectExpr(
            "run_key",
            "id AS message_id",
            "manifest_path",
            "n_files",
            "n_bytes",
            "inherited",
            "handed_over",
        )
    )


def deliver_to_object_store(
    spark: SparkSession,
    input_dir: str,
    work_dir: str | None = None,
    store_type: str = "files",
) -> DataFrame:
    """Run the daily delivery for the pending scheduled runs and return each candidate's outcome."""
    tables = Tables(spark, input_dir)
    runs = tables.due_runs(IS_STORE_SINK, IS_SCHEDULED_RUN)
    delivery = create_store_delivery(
        tables, work_dir or new_work_folder(spark, "delivery"), store_type
    )
    delivery.run(tables.messages(runs), runs)
    output_cols = [
        "run_key",
        "message_id",
        "outcome",
        "manifest_path",
        "n_files",
        "n_bytes",
        "handed_over",
    ]
    return delivery.journal.outcomes.read().select(output_cols)


def deliver_to_folder(
    spark: SparkSession, input_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Execute the pending runs of folder exports, then read back each file and return its metadata."""
    tables = Tables(spark, input_dir)
    work_dir = work_dir or new_work_folder(spark, "folders")
    runs = tables.due_runs(IS_FOLDER_SINK)
    store = file_store(f"{work_dir}/store", isolate_by="run_key")
    journal = Journal(spark, work_dir)
    Delivery(
        tables.bodies, store, journal, Ledger(spark, work_dir, tables.marks())
    ).run(tables.messages(runs), runs)
    stored_files = store.files.get(journal.stored_files())
    return stored_files.selectExpr(
        "run_key",
        "message_id",
        "file_no",
        "file_path",
        *_STORED_FILE_EXPRS,
        "handed_over",
    )


def backfill_date_range(
    spark: SparkSession,
    input_dir: str,
    work_dir: str | None = None,
    store_type: str = "files",
) -> DataFrame:
    """Execute the pending manual runs and return each stored file's metadata and whether it overwrote a file."""
    tables = Tables(spark, input_dir)
    runs = tables.due_runs(IS_STORE_SINK, IS_MANUAL_RUN)
    delivery = create_store_delivery(
        tables, work_dir or new_work_folder(spark, "backfill"), store_type
    )
    delivery.run(tables.messages(runs), runs)
    existing_files = tables.read("stored_files").selectExpr(
        "file_path", "true AS replaced"
    )
    return (
        delivery.store.files.own.get(delivery.journal.stored_files())
        .selectExpr("* EXCEPT (file_bytes)", *_STORED_FILE_EXPRS)
        .join(existing_files, "file_path", "left")
        .fillna(False, "replaced")
        .select(
            "run_key",
            "message_id",
            "file_no",
            "dt",
            "file_path",
            "n_bytes",
            "sha256",
            "replaced",
        )
    )


def daily_export(
    spark: SparkSession,
    input_dir: str,
    work_dir: str | None = None,
    store_type: str = "files",
) -> DataFrame:
    """Probe, deliver and resolve the pending scheduled runs, and return their ordered file lists."""
    tables = Tables(spark, input_dir)
    work_dir = work_dir or new_work_folder(spark, "daily")
    runs = tables.due_runs(IS_STORE_SINK, IS_SCHEDULED_RUN)
    return DailyFlow(
        spark, create_store_delivery(tables, work_dir, store_type), work_dir
    ).run(tables.messages(runs), runs)


def serial_due_runs(
    spark: SparkSession,
    input_dir: str,
    work_dir: str | None = None,
    store_type: str = "files",
) -> DataFrame:
    """Execute all pending object store runs serially on a shared store, and report which run last wrote each manifest."""
    tables = Tables(spark, input_dir)
    runs = tables.due_runs(IS_STORE_SINK)
    delivery = create_store_delivery(
        tables,
        work_dir or new_work_folder(spark, "serial"),
        store_type,
        isolate_by=None,
    )
    deliver_in_turns(delivery, tables.messages(runs), runs)
    outcomes = delivery.journal.outcomes.read().withColumn("sink", lit("s3"))
    return with_prior_manifest(outcomes, delivery.store).selectExpr(
        "run_key",
        "message_id",
        "manifest_path",
        "outcome",
        "prior_run_id AS final_run_id",
    )


def run_dropped_mail(
    spark: SparkSession, input_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Record the hits that each pending run drops because they are already labelled or have no matching attachment."""
    tables = Tables(spark, input_dir)
    journal = Journal(spark, work_dir or new_work_folder(spark, "dropped"))
    runs = tables.due_runs()
    journal.dropped.commit(
        dropped_mail(located_hits(tables.messages(runs), runs), runs, tables.marks()),
        runs,
    )
    return journal.dropped.of(runs)


def merge_processed_marks(
    spark: SparkSession, input_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Mark the candidates of the pending runs that would not fail, and return the updated ledger."""
    tables = Tables(spark, input_dir)
    existing_marks = tables.marks()
    runs = tables.due_runs("mark_processed")
    ledger = Ledger(
        spark,
        work_dir or new_work_folder(spark, "ledger"),
        Marks(existing_marks.labels, existing_marks.ledger.limit(0)),
    )
    ledger.merge(existing_marks.ledger)
    outcomes = tables.outcomes(runs, "run_key", "outcome", "label_name", "arrival_ms")
    is_failed_run = is_in_values(
        outcomes.filter("outcome = 'failed'").select("run_key").distinct(), "run_key"
    )
    new_marks = ledger.mark(outcomes.filter(~is_failed_run), runs)
    return (
        ledger.mark_table.read()
        .join(new_marks.selectExpr(*MARK_KEY, "true AS is_new"), MARK_KEY, "left")
        .join(label_ids(existing_marks.labels), LABEL_KEY, "left")
        .selectExpr(*MARK_KEY, "label_id", "is_new IS TRUE AS is_new")
    )
