"""Parse and validate mail-client search queries, and evaluate them as a Spark predicate.

Items are separated by whitespace or ``AND`` and must all match; ``OR`` has higher precedence. An
item is a value, a ``(sequence)`` or ``{alternatives}``. It may be prefixed with ``-`` and then with
a ``field:``, which applies to any of its values that have no field of their own. Values are bare or
quoted. Any other syntax is rejected rather than misinterpreted.

Each query is compiled to a column of *steps* in postfix order, so a single fixed expression can
evaluate any number of exports with different queries.
"""

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    arrays_overlap,
    arrow_udf,
    coalesce,
    col,
    concat,
    exists,
    lit,
    lower,
    size,
    unix_millis,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from mailsluice.functions.names import tokens
from mailsluice.functions.text import WHITE_SPACE, mentions
from mailsluice.functions.times import DAY_MS

# Valid values for each field. A value without a field is matched against headers, file names and body text.
_FIELD_VALUE_PATTERNS = {
    **dict.fromkeys(["", "from", "to", "subject", "filename", "label", "in"], r".+"),
    "has": r"attachment",
    **dict.fromkeys(["after", "before"], r"(\d{1,10})()"),
    **dict.fromkeys(["newer_than", "older_than"], r"(\d{1,10})(d)"),
    **dict.fromkeys(["larger", "smaller"], r"(\d{1,10})([km]?)"),
}
_UNIT_MULTIPLIERS = {"": 1, "d": DAY_MS, "k": 2**10, "m": 2**20}

_TOKEN_END_PATTERN = rf"(?![^{WHITE_SPACE})}}])"
_TOKEN_RE = re.compile(
    rf"(?:(?P<joint>AND|OR){_TOKEN_END_PATTERN}|(?P<close>[)}}]){_TOKEN_END_PATTERN}|(?P<minus>-)?(?:(?P<field>[A-Za-z_]+):)?"
    rf'(?:(?P<open>[({{])|(?:"(?P<quoted>(?:[^"\\]|\\.)+)"|(?!-)(?P<bare>[^{WHITE_SPACE}":(){{}}]+)){_TOKEN_END_PATTERN}))'
    rf"[{WHITE_SPACE}]*",
    re.DOTALL,
)

_STEP_TYPE = pa.struct(
    {"action": pa.string(), "text": pa.string(), "number": pa.int64()}
)
_PARSED_SEARCH_TYPE = pa.struct(
    {"steps": pa.list_(_STEP_TYPE), "n_terms": pa.int32(), "reason": pa.string()}
)


@dataclass
class _SearchGroup:
    """Parser state for an open bracketed group or the top-level query."""

    closer: str = ""
    field: str = ""
    negated: bool = False
    joint: str | None = None
    n_factors: int = 0

    def end_item(self, negated: bool) -> list[dict]:
        is_alternative = self.n_factors > 0 and (
            self.joint == "OR" or self.closer == "}"
        )
        self.joint, self.n_factors = None, self.n_factors + (not is_alternative)
        return [{"action": "not"}] * negated + [{"action": "or"}] * is_alternative

    def end(self) -> list[dict]:
        if self.joint or not self.n_factors:
            raise ValueError(f"{self.joint or 'a bracket'} lacks a term")
        return [{"action": "and"}] * (self.n_factors - 1)


def _parse_term(field: str, token: re.Match) -> dict:
    value = token["bare"] or re.sub(r"(?s)\\(.)", r"\1", token["quoted"])
    value_match = re.fullmatch(
        _FIELD_VALUE_PATTERNS[field], value, re.ASCII | re.IGNORECASE | re.DOTALL
    )
    if not value_match or token["bare"] in ("AND", "OR"):
        raise ValueError(f"{field}: does not take {value!r}")
    number = (
        int(value_match[1]) * _UNIT_MULTIPLIERS[value_match[2].lower()]
        if value_match.groups()
        else None
    )
    return {"action": f"{field}:", "text": value, "number": number}


def _steps(query: str) -> list[dict]:
    steps = []
    groups = [_SearchGroup()]
    position = len(query) - len(query.lstrip(WHITE_SPACE))
    while position < len(query):
        if not (token := _TOKEN_RE.match(query, position)):
            raise ValueError(f"cannot read {query[position:]!r}")
        group, position = groups[-1], token.end()
        field = (token["field"] or group.field).lower()
        if field not in _FIELD_VALUE_PATTERNS:
            raise ValueError(f"{field}: is not a field")
        if token["joint"]:
            if group.joint or not group.n_factors or group.closer == "}":
                raise ValueError(f"{token['joint']} is out of place")
            group.joint = token["joint"]
        elif token["open"]:
            groups.append(
                _SearchGroup(
                    ")" if token["open"] == "(" else "}", field, bool(token["minus"])
                )
            )
        elif token["close"]:
            if token["close"] != groups.pop().closer:
                raise ValueError(f"{token['close']} closes nothing")
            steps += group.end() + groups[-1].end_item(group.negated)
        else:
            steps += [_parse_term(field, token), *group.end_item(bool(token["minus"]))]
    if len(groups) > 1:
        raise ValueError("a bracket is left open")
    return steps + groups[0].end() if steps else []


def parse_search(query: Column) -> Column:
    """Parse a query into a struct with ``steps`` and ``n_terms``, or with a ``reason`` if it is invalid.

    A null or blank query has no steps and matches every message.
    """

    def parse_query(query_text: str | None) -> dict:
        try:
            steps = _steps(query_text or "")
        except ValueError as error:
            return {"reason": str(error)}
        return {"steps": steps, "n_terms": sum("text" in step for step in steps)}

    def parse_batch(queries: pa.Array) -> pa.Array:
        return pa.array(
            [parse_query(query_text) for query_text in queries.to_pylist()],
            _PARSED_SEARCH_TYPE,
        )

    return arrow_udf(parse_batch, from_arrow_type(_PARSED_SEARCH_TYPE))(query)


def _join_tokens(name: Column) -> Column:
    return concat(lit(" "), array_join(tokens(name), " "), lit(" "))


def _term_holds(step: Column) -> Column:
    field = step["action"]
    text = step["text"]
    number = step["number"]
    arrival_ms = col("arrival_ms")
    now_ms = unix_millis("interval_end")
    matches_filename = exists(
        "part_names", lambda name: _join_tokens(name).contains(_join_tokens(text))
    )
    matches_filename &= size(tokens(text)) > 0
    searchable_texts = concat(array("sender", "recipient", "subject"), "body_texts")

    def matches_label(label: Column) -> Column:
        return lower(label["label_name"]) == lower(text)

    has_fetched_label = arrays_overlap(
        "label_ids", F.filter("known_labels", matches_label)["label_id"]
    )
    has_ledger_label = exists(
        "ledger_labels",
        lambda mark: matches_label(mark)
        & ~mark["marked_by"].eqNullSafe(col("run_key")),
    )
    predicates = {
        ":": matches_filename
        | exists(searchable_texts, lambda value: mentions(value, text)),
        "from:": mentions(col("sender"), text),
        "to:": mentions(col("recipient"), text),
        "subject:": mentions(col("subject"), text),
        "filename:": matches_filename,
        **dict.fromkeys(["label:", "in:"], has_fetched_label | has_ledger_label),
        "has:": size("part_names") > 0,
        "after:": arrival_ms >= number * 1000,
        "before:": arrival_ms < number * 1000,
        "newer_than:": arrival_ms >= now_ms - number,
        "older_than:": arrival_ms < now_ms - number,
        "larger:": col("declared_total") > number,
        "smaller:": col("declared_total") < number,
    }
    return coalesce(
        *(when(field == name, predicate) for name, predicate in predicates.items()),
        lit(False),
    )


def search_holds(steps: Column) -> Column:
    """Return whether a message matches a query. The row must include the run's ``interval_end`` and ``known_labels``.

    ``filename:`` matches if its tokens appear consecutively in a single file name. A label matches if
    the message was fetched with it, or if another run added it to ``ledger_labels``. Ages are relative
    to the run's ``interval_end``, and message size is the total declared size of all parts.
    """

    def apply_step(stack: Column, step: Column) -> Column:
        def pop_and_push(n: int, result: Column) -> Column:
            return array_prepend(F.slice(stack, n + 1, size(stack)), result)

        return (
            when(step["action"] == "not", pop_and_push(1, ~stack[0]))
            .when(step["action"] == "and", pop_and_push(2, stack[0] & stack[1]))
            .when(step["action"] == "or", pop_and_push(2, stack[0] | stack[1]))
            .otherwise(pop_and_push(0, _term_holds(step)))
        )

    return aggregate(steps, array(lit(True)).cast("array<boolean>"), apply_step)[0]
