"""Format conversation turns as training transcripts with a loss mask, using only Spark expressions.

Consecutive turns with the same role are merged into one message, separated by a delimiter::

    <|role|>user<|text|>Hello<|more|>Anyone there?<|end|><|role|>assistant<|text|>Yes.<|end|>

Control strings from this template and other common ones are escaped wherever they appear in a role
or text. This prevents a text from injecting a turn, and lets ``read_turns`` recover the input
exactly.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substr,
    substring_index,
    transform,
    when,
    zip_with,
)

from mailsluice.functions.columns import let

ROLE = "<|role|>"
TEXT = "<|text|>"
MORE = "<|more|>"
END = "<|end|>"
ESCAPE = "\N{SYMBOL FOR ESCAPE}"

# The prefix of the markers above, plus strings reserved by other chat templates and their tokenizers.
CONTROL_STRINGS = (
    "<|",
    "<s>",
    "</s>",
    "<unk>",
    "<<SYS>>",
    "<</SYS>>",
    "[INST]",
    "[/INST]",
)

_ESCAPE_TARGET_PATTERN = f"(?={'|'.join(map(re.escape, CONTROL_STRINGS))}).|{ESCAPE}"


def escape_control_strings(text: Column) -> Column:
    """Insert ``ESCAPE`` after the first character of each control string and after each existing ``ESCAPE``."""
    return regexp_replace(text, _ESCAPE_TARGET_PATTERN, f"$0{ESCAPE}")


def unescape_control_strings(text: Column) -> Column:
    """Reverse ``escape_control_strings``."""
    return regexp_replace(text, f"(?s){ESCAPE}(.)", "$1")


def format_chats(
    turns: DataFrame, loss_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Format turns (``conv_id``, ``turn``, ``role``, ``text``) as transcripts.

    Returns one row per conversation with ``conv_id``, ``n_messages``, ``transcript`` and
    ``loss_spans``: the zero-based ``start`` and the ``length``, in code points, of each text whose role
    is in ``loss_roles``. There is no length limit, but each conversation must fit in a single task.

    Null roles and texts become empty strings, and no text is truncated. Null turn numbers sort last,
    ties are broken by role and text, and duplicate rows are kept. Rows with a null ``conv_id`` form one
    conversation. Extra columns are ignored regardless of name, and empty input returns no rows.
    """
    normalized = turns.select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(2**63 - 1)).alias("turn"),
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    sorted_turns = sort_array(collect_list(struct("turn", "role", "text")))
    messages = normalized.groupBy("conv_id").agg(
        let(sorted_turns, _merged).alias("messages")
    )
    segments = messages.withColumn(
        "pieces",
        flatten(transform("messages", lambda message: _pieces(message, loss_roles))),
    )
    return segments.select(
        "conv_id",
        size("messages").alias("n_messages"),
        array_join(col("pieces")["content"], "").alias("transcript"),
        _loss_spans(col("pieces")).alias("loss_spans"),
    )


def read_turns(transcript: Column) -> Column:
    """Parse a transcript into an array of (``role``, ``text``) structs, one per turn."""

    def parse_message(message: Column) -> Column:
        role = unescape_control_strings(substring_index(message, TEXT, 1))
        texts = split(substring_index(message, TEXT, -1), re.escape(MORE))
        return transform(
            texts,
            lambda text: struct(
                role.alias("role"), unescape_control_strings(text).alias("text")
            ),
        )

    messages = regexp_extract_all(
        transcript, lit(f"(?s){re.escape(ROLE)}(.*?){re.escape(END)}")
    )
    return flatten(transform(messages, parse_message))


def read_loss_texts(transcript: Column, loss_spans: Column) -> Column:
    """Return the unescaped texts covered by the loss mask."""

    def extract_chunk_texts(spans: Column) -> Column:
        offset = spans[0]["start"]
        last_span = element_at(spans, -1)

        def extract_spans(chunk_text: Column) -> Column:
            return transform(
                spans,
                lambda span: unescape_control_strings(
                    substr(chunk_text, span["start"] - offset + 1, span["length"])
                ),
            )

        return let(
            substr(
                transcript,
                offset + 1,
                last_span["start"] + last_span["length"] - offset,
            ),
            extract_spans,
        )

    return flatten(transform(let(loss_spans, _in_blocks), extract_chunk_texts))


def _split_array_at(items: Column, starts: Column) -> Column:
    """Split an array at the given start indices. Avoids ``slice``, which would copy the whole array per subarray."""

    def build_subarrays(starts: Column) -> Column:
        def build_subarray(start: Column, subarray_index: Column) -> Column:
            end = coalesce(get(starts, subarray_index + 1), size(items))
            return transform(sequence(start, end - 1), lambda i: items[i])

        return transform(starts, build_subarray)

    return let(starts, build_subarrays)


def _places(items: Column) -> Column:
    return transform(items, lambda _, i: i)


def _in_blocks(items: Column) -> Column:
    """Split an array into chunks, since a fold copies its array at each step and ``substr`` scans from the start."""

    def split_by_size(chunk_size: Column) -> Column:
        return _split_array_at(
            items, F.filter(_places(items), lambda i: i % chunk_size == 0)
        )

    return let(greatest(ceil(sqrt(size(items))), lit(64)), split_by_size)


def _merged(turns: Column) -> Column:
    """Merge consecutive sorted turns with the same ``role`` into one message holding their ``texts``."""
    starts = F.filter(
        _places(turns),
        lambda i: ~turns[i]["role"].eqNullSafe(get(turns, i - 1)["role"]),
    )
    groups = _split_array_at(turns, starts)
    return transform(
        groups,
        lambda group: struct(
            group[0]["role"].alias("role"), group["text"].alias("texts")
        ),
    )


def _pieces(message: Column, loss_roles: Sequence[str]) -> Column:
    """Return a message's markers and escaped texts in order, with ``learned`` flagging those in the loss mask."""
    role = message["role"]

    def make_segment(content: Column, in_loss_mask: Column | bool = False) -> Column:
        return struct(content.alias("content"), lit(in_loss_mask).alias("learned"))

    def prepend_marker(text: Column, position: Column) -> Column:
        marker = when(
            position == 0, concat(lit(ROLE), escape_control_strings(role), lit(TEXT))
        ).otherwise(MORE)
        return array(
            make_segment(marker),
            make_segment(escape_control_strings(text), role.isin(*loss_roles)),
        )

    return array_append(
        flatten(transform(message["texts"], prepend_marker)), make_segment(lit(END))
    )


def _loss_spans(segments: Column) -> Column:
    def compute_prefix_sums(lengths: Column, initial: Column) -> Column:
        """Return the start offset for each length, followed by the final end offset."""
        return aggregate(
            lengths,
            array(initial).cast("array<int>"),
            lambda acc, n: array_append(acc, element_at(acc, -1) + n),
        )

    def compute_start_offsets(chunks: Column) -> Column:
        chunk_totals = transform(
            chunks, lambda chunk: aggregate(chunk, lit(0), lambda acc, n: acc + n)
        )
        chunk_offsets = compute_prefix_sums(chunk_totals, lit(0))
        starts = zip_with(
            chunks,
            chunk_offsets,
            lambda chunk, offset: F.slice(
                compute_prefix_sums(chunk, offset), 1, size(chunk)
            ),
        )
        return flatten(F.slice(starts, 1, size(chunks)))

    def to_loss_span(segment: Column, start: Column) -> Column:
        return when(
            segment["learned"],
            struct(start.alias("start"), length(segment["content"]).alias("length")),
        )

    length_chunks = let(
        transform(segments, lambda segment: length(segment["content"])), _in_blocks
    )
    return array_compact(
        zip_with(segments, let(length_chunks, compute_start_offsets), to_loss_span)
    )
