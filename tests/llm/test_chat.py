"""Tests for chat transcripts and their loss masks. All conversations are synthetic."""

import hashlib
import itertools
import random

from mailsluice.llm import chat
from mailsluice.llm.queries import transcript_digests
from tests.brute_force.world import group_by
from tests.compare import assert_same_rows
from tests.llm.corpus import table


def make_turns_df(spark, rows):
    return table(spark, "conv_id long, turn long, role string, text string", rows)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_merges_adjacent_turns_and_limits_loss_to_assistant_text(spark):
    rows = [
        (1, 3, "assistant", "📦!"),
        (1, 1, "user", "Hi"),
        (1, 2, "user", "é?"),
        (1, 4, "assistant", "<|end|></s>"),
    ]
    [formatted] = chat.format_chats(make_turns_df(spark, rows)).collect()
    assert formatted.n_messages == 2 and formatted.transcript == (
        "<|role|>user<|text|>Hi<|more|>é?<|end|><|role|>assistant<|text|>📦!<|more|><␛|end|><␛/s><|end|>"
    )
    assert [
        formatted.transcript[start:][:length] for start, length in formatted.loss_spans
    ] == ["📦!", "<␛|end|><␛/s>"]


def test_arbitrary_turns_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        *chat.CONTROL_STRINGS,
        chat.ROLE,
        chat.TEXT,
        chat.MORE,
        chat.END,
        chat.ESCAPE,
        *"<|>\\$\n📦a ",
    ]
    roles = ["user", "assistant", "assistant", "system", None, chat.END]
    rows = [
        (
            rng.choice([*range(60), None]),
            rng.choice([*range(8), None]),
            rng.choice(roles),
            text,
        )
        for text in [
            "".join(rng.choices(fragments, k=n % 7)) if n % 20 else None
            for n in range(600)
        ]
    ]
    rows += [
        *rows[:20],
        (100, 0, "assistant", "long " * 10**5),
        *((101, n, roles[n % 3], str(n)) for n in range(2500)),
    ]
    expected = []
    for conv_id, group in group_by(rows, lambda row: row[0]).items():
        turns = sorted(
            (turn is None, turn, role or "", text or "")
            for _, turn, role, text in group
        )
        assistant_text = "".join(
            text for *_, role, text in turns if role == "assistant"
        )
        serialized_turns = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(serialized_turns),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    assert_same_rows(
        transcript_digests(make_turns_df(spark, rows)).drop("formatted_chars"), expected
    )


def test_long_conversation_produces_single_transcript(spark):
    rng = random.Random(1)
    dialogue = [
        (rng.choice(["user", "assistant"]), f"é{n}" * (n % 4)) for n in range(50_000)
    ]
    conversations = {1: dialogue, 2: dialogue[:5000], None: [("assistant", "a")] * 1025}
    expected = []
    for conv_id, turns in conversations.items():
        fragments, messages = [], [
            list(message)
            for _, message in itertools.groupby(turns, lambda turn: turn[0])
        ]
        for message in messages:
            for n, (role, text) in enumerate(message):
                fragments += [
                    ("<|more|>" if n else f"<|role|>{role}<|text|>", False),
                    (text, role == "assistant"),
                ]
            fragments.append(("<|end|>", False))
        starts = itertools.accumulate((len(text) for text, _ in fragments), initial=0)
        loss_spans = [
            (start, len(text))
            for start, (text, in_loss_mask) in zip(starts, fragments)
            if in_loss_mask
        ]
        expected.append(
            (
                conv_id,
                len(messages),
                sha256("".join(text for text, _ in fragments)),
                *zip(*loss_spans),
            )
        )
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    actual_df = chat.format_chats(make_turns_df(spark, rows)).selectExpr(
        "conv_id",
        "n_messages",
        "sha2(transcript, 256)",
        "loss_spans.start",
        "loss_spans.length",
    )
    assert_same_rows(actual_df, expected)


def test_empty_input(spark):
    assert transcript_digests(make_turns_df(spark, [])).count() == 0
