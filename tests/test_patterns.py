"""Tests that compare attachment pattern matching with ``re.search`` on synthetic patterns and filenames."""

import random
import re
import sys
import unicodedata

import pyarrow as pa
import pytest
from mailsluice.plans.search import export_matches
from tests.brute_force import rules
from tests.builders import attached, export, make_fetch, write_tables

pytestmark = pytest.mark.filterwarnings("ignore::FutureWarning")

# Patterns the JVM would accept untranslated but interpret differently from Python, plus borderline cases that agree.
EDGE_CASE_PATTERNS = [
    *[
        r"(?x) report [ _] \d+",
        r"\101\.csv",
        r"a\vb",
        r"e\b",
        r"a\sb",
        r"(?i)straße",
        r"(?i)[^k]$",
        r"(?i)İ",
    ],
    *[
        r"^\w+$",
        r"\W",
        r"[^\w.]",
        r"[\w-]+\.csv\Z",
        r"\.csv$",
        r"(?i)^СВОДКА",
        r"^\d+$",
        r"^.+$",
        r"\\w",
        r"\bé",
    ],
    *[
        r"(?P<a_b>.)(?P=a_b)",
        r"^a{,2}$",
        r"{x}",
        r"a{2}",
        r"a(?#note)a",
        r"\U0001F4E6",
        r"[^📦]",
        r"(?<=^.)x",
    ],
    *[
        r"[[a]",
        r"[a&&b]",
        r"[]{(]",
        r"^(a|bc)*$",
        r"(a)?\1b",
        r"(?i:a)b",
        r"(?a)^\w+$",
        r"^a*+a",
        r"a{4000000000}",
    ],
    *[r"(?m)b$", "(", "*a", "[a", "a{2,1}", "a\\"],
]
FILENAMES = [
    *[
        "report 1.csv",
        "A.csv",
        "a\nb",
        "a\vb",
        "a\x1cb",
        "STRAẞE",
        "K",
        "i",
        "📦x",
        "b",
        "Ab",
        "abc" * 4000,
    ],
    *[
        "a",
        "aa",
        "aaa",
        "сводка_1",
        "café",
        "a-b.csv",
        "a.csv\n",
        "a.csv\r",
        "٣",
        "\\w",
        "{x}",
        "📦",
        "[",
        "&",
        "xé",
    ],
]


def generate_random_pattern(rng, depth=0):
    atoms = [
        *"aAbkſя📦. ^$",
        r"\n",
        r"\d",
        r"\w",
        r"\W",
        r"\s",
        r"\S",
        r"\b",
        r"\Z",
        "[a-k]",
        "[^aя]",
        r"[^\d📦K]",
    ]
    parts = []
    for _ in range(rng.randint(1, 3)):
        atom = rng.choice(atoms)
        if depth < 2 and rng.random() < 0.25:
            alternation = "|".join(
                generate_random_pattern(rng, depth + 1)
                for _ in range(rng.randint(1, 2))
            )
            atom = f"({rng.choice(['', '', '?:', '?=', '?!'])}{alternation})"
        parts.append(
            atom + rng.choice([""] * 8 + ["?", "?", "*", "+", "+?", "{2}", "{,2}"])
        )
    return ("" if depth else rng.choice(["", "", "(?i)", "(?s)", "(?x)"])) + "".join(
        parts
    )


def assert_matches_python_regex(spark, folder, patterns, filenames):
    exports = [
        export(n, attachment_pattern=pattern) for n, pattern in enumerate(patterns)
    ]
    write_tables(
        folder,
        mail_messages=[make_fetch("m", *map(attached, filenames))],
        export_configs=exports,
    )
    matches = export_matches(spark, str(folder)).select("export_id", "att_no").collect()
    expected = {
        (p, name)
        for p in filter(rules.compiles, patterns)
        for name in filenames
        if re.search(p, name)
    }
    assert {
        (patterns[n], filenames[att_no - 1]) for n, att_no in matches
    } ^ expected == set()


def test_patterns_follow_python_regex_semantics(spark, tmp_path):
    assert_matches_python_regex(spark, tmp_path, EDGE_CASE_PATTERNS, FILENAMES)
