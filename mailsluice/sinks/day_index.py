"""Secondary index for key lookups in a date-partitioned table without scanning its partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from mailsluice.sinks.table import KeepsTables, Table
from mailsluice.support.frames import computed
from mailsluice.support.spans import (
    KEY_HASH_LAYOUT,
    MailboxSpans,
    near_hashes,
    with_key_hash,
)


class DayIndex(KeepsTables):
    """Maps each key to its day partitions, at about ten bytes per entry. ``keys`` must include ``mailbox_id``.

    Only key hashes are stored. Hash collisions, and entries whose rows were never written, just add
    an extra partition to scan.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self._keys = keys
        self.table = Table(
            spark,
            path,
            "key_hash bigint, day_no bigint",
            ["key_hash", "day_no"],
            **KEY_HASH_LAYOUT
        )

    def add(self, df: DataFrame) -> None:
        """Index the rows with a non-null ``day``. This operation is idempotent."""
        hashed_df = with_key_hash(df.filter("day IS NOT NULL"), self._keys)
        entries_df = hashed_df.selectExpr(
            "key_hash", "bigint(unix_date(day)) AS day_no"
        ).distinct()
        self.table.commit(self.table.arranged(entries_df))

    def days_of(self, df: DataFrame) -> MailboxSpans:
        """Return the epoch days indexed for the keys in ``df``."""
        lookup_keys_df = computed(
            with_key_hash(df, self._keys).select("mailbox_id", "key_hash").distinct()
        )
        matched_df = lookup_keys_df.join(
            near_hashes(self.table.versions(), lookup_keys_df), "key_hash"
        )
        return MailboxSpans(
            matched_df.selectExpr(
                "mailbox_id", "day_no AS first", "day_no AS last"
            ).distinct()
        )
