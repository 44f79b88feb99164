"""Decode attachment bytes from padded or unpadded base64url text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    octet_length,
    replace,
    shiftright,
    substring_index,
    unbase64,
    when,
)


def decoded_length(text: Column) -> Column:
    """Return the decoded size in bytes without decoding, or null if the text is not valid base64url."""
    n_chars = octet_length(substring_index(text, "=", 1)).cast("long")
    return when(
        (n_chars % 4 != 1) & text.rlike(r"\A\w*(?:-\w*)*+=*\z"),
        shiftright(n_chars * 3, 2),
    )


def decode_base64url(text: Column) -> Column:
    """Decode base64url text to bytes. The input must be valid, i.e. have a non-null ``decoded_length``."""
    unpadded = substring_index(text, "=", 1)
    return unbase64(replace(replace(unpadded, lit("-"), lit("+")), lit("_"), lit("/")))
