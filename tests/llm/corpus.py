"""Builders for small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally.
CLASHING_COLUMN_NAMES = """
    part bucket salt size row key content place slice number position epoch block weight target toxic
    item_id coverage count turns segment shard node score language vote component_id start
""".split()


def table(spark, schema, rows):
    """Build a DataFrame with extra columns that collide with internal names and must not affect results."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )
    return df.withColumns(
        {
            name: lit("extra")
            for name in CLASHING_COLUMN_NAMES
            if name not in arrow_schema.names
        }
    )


def documents(spark, rows):
    return table(spark, "doc_id long, text string", rows)


def generate_words(seed, n_words, vocab_size=10**6):
    """Return a reproducible list of random words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def words(text):
    """Split text on ASCII whitespace only. Uses bytes because ``str.split`` also splits on Unicode whitespace."""
    return [word.decode() for word in (text or "").encode().split()]
