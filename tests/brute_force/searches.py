"""Recursive descent parser and per-message evaluator for search strings."""

import re

from tests.brute_force import rules

WHITESPACE_PATTERN = r"[^\S\x1c-\x1f]"
OPERATOR_VALUE_PATTERNS = {
    **dict.fromkeys(
        [None, "from", "to", "subject", "filename", "label", "in"], "(?s).+"
    ),
    "has": "attachment",
    **dict.fromkeys(["after", "before"], "[0-9]{1,10}"),
    **dict.fromkeys(["newer_than", "older_than"], "[0-9]{1,10}d"),
    **dict.fromkeys(["larger", "smaller"], "[0-9]{1,10}[km]?"),
}


class ParsedSearch:
    """A parsed search string with its ``status``, ``terms`` and, when the status is "ok", its syntax ``tree``."""

    def __init__(self, text):
        self.rest = text or ""
        self.terms = []
        self.status = "ok" if text else "unset"
        try:
            self.tree = (
                (all, [])
                if self.take(rf"{WHITESPACE_PATTERN}*\Z")
                else self.sequence(None, r"\Z")
            )
        except ValueError:
            self.status = "invalid"

    def take(self, pattern):
        if match := re.match(pattern, self.rest):
            self.rest = self.rest[match.end() :]
        return match

    def sequence(self, field, terminator):
        self.take(f"{WHITESPACE_PATTERN}*")
        conjuncts = [[self.item(field)]]
        while not self.take(f"{WHITESPACE_PATTERN}*{terminator}"):
            if not (
                separator := self.take(
                    f"{WHITESPACE_PATTERN}+(?:(AND|OR){WHITESPACE_PATTERN}+)?"
                )
            ) or (separator[1] and terminator == "}"):
                raise ValueError
            if separator[1] != "OR" and terminator != "}":
                conjuncts.append([])
            conjuncts[-1].append(self.item(field))
        return all, [(any, alternatives) for alternatives in conjuncts]

    def item(self, field):
        negated, operator = self.take(r"(-)?(?:(\w+):)?").groups()
        if (
            field := operator.lower() if operator else field
        ) not in OPERATOR_VALUE_PATTERNS:
            raise ValueError
        if bracket := self.take("[({]"):
            tree = self.sequence(field, r"\)" if bracket[0] == "(" else "}")
        else:
            match = self.take(
                rf'(?s)"((?:[^"\\]|\\.)*)"|(?!-)(?:(?!{WHITESPACE_PATTERN})[^":(){{}}])+'
            )
            if not match or match[0] in ("AND", "OR"):
                raise ValueError
            value = (
                match[0] if match[1] is None else re.sub(r"(?s)\\(.)", r"\1", match[1])
            )
            if not re.fullmatch(OPERATOR_VALUE_PATTERNS[field], value.lower()):
                raise ValueError
            self.terms.append(tree := (field, value.lower()))
        return (lambda results: not all(results), [tree]) if negated else tree


def holds(tree, message, now_ms, labels):
    """Return whether a message matches a parsed search, given the run timestamp and the message's label names."""
    field, value = tree
    if callable(field):
        return field(holds(subtree, message, now_ms, labels) for subtree in value)
    filenames = [part.filename for part in message.parts if part.filename]
    headers = {
        "from": message.sender,
        "to": message.recipient,
        "subject": message.subject,
    }
    if field is None:
        bodies = [
            p.data
            for p in message.parts
            if not p.filename and p.mime_type.lower().startswith("text/")
        ]
        in_body = any(
            value in (rules.body_bytes(data)[1] or b"").decode(errors="replace").lower()
            for data in bodies
        )
        return in_body or any(
            holds((operator, value), message, now_ms, labels)
            for operator in [*headers, "filename"]
        )
    if field in headers:
        return value in headers[field].lower()
    if field == "filename":
        phrase, *token_seqs = (
            re.findall(r"[^\W_]+", name.lower()) for name in [value, *filenames]
        )
        return bool(phrase) and any(
            seq[i : i + len(phrase)] == phrase
            for seq in token_seqs
            for i in range(len(seq))
        )
    if field in ("label", "in"):
        return value in map(str.lower, labels)
    if field == "has":
        return bool(filenames)
    threshold = int(value.rstrip("dkm")) * {
        "d": 86_400_000,
        "k": 1024,
        "m": 1024**2,
    }.get(value[-1], 1)
    size = sum(a.size or 0 for a in message.parts)
    age = now_ms - message.arrival_ms
    is_after = rules.from_epoch_ms(message.arrival_ms).timestamp() >= threshold
    results = {
        "after": is_after,
        "before": not is_after,
        "newer_than": age <= threshold,
        "older_than": age > threshold,
    }
    return {**results, "larger": size > threshold, "smaller": size < threshold}[field]
