"""String column helpers shared by name, option and log handling."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    contains,
    lit,
    lower,
    regexp_replace,
    trim,
    when,
)

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def one_line(text: Column) -> Column:
    """Collapse consecutive whitespace into a single space and trim both ends."""
    return trim(regexp_replace(text, r"\p{IsWhite_Space}+", " "))


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return when(text != "", text)


def mentions(text: Column, substring: Column) -> Column:
    """Return whether the text contains the literal substring, ignoring case."""
    return contains(lower(text), lower(substring))
