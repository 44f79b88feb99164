"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from mailsluice.support import hadoop


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """An unused path below ``spark.checkpoint.dir``; only a local session may leave that unset."""
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        base_dir = tempfile.gettempdir()
    return f"{base_dir.rstrip('/')}/mailsluice/{prefix}-{uuid.uuid4().hex}"


class Scratch:
    """A temporary folder for intermediate results that are reused or must not be recomputed.

    Unlike ``checkpoint()``, writing a table allows column pruning and gives the optimizer accurate size
    statistics. The folder is deleted at the end of a ``with`` block. Without one, cleanup is deferred
    until the application exits, because a returned DataFrame may still read from it.

    ``partition_by`` enables partition pruning on the given column, which must exist in every table written.
    """

    def __init__(self, spark: SparkSession, partition_by: str | None = None):
        self._spark = spark
        self._partition_by = partition_by
        self._folder = new_work_folder(spark, "scratch")

    @property
    def folder(self) -> str:
        """The path of the folder containing the scratch tables."""
        return self._folder

    def save(self, rows: DataFrame) -> DataFrame:
        """Eagerly write the DataFrame and read it back to truncate its lineage."""
        return self._spark.read.schema(rows.schema).parquet(self.write(rows))

    def write(self, rows: DataFrame, **options: object) -> str:
        """Write the rows as a new Parquet table and return its path."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        rows.write.options(**options).parquet(path, partitionBy=self._partition_by)
        hadoop.delete_on_exit(self._spark, self._folder)
        return path

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        hadoop.delete_tree(self._spark, self._folder)
