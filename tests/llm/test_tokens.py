"""Test token ids against the reference tokenizer, and round trips through the rANS coder and token store."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from mailsluice.llm.tokens import encoder
from mailsluice.llm.tokens.rans import (
    PRECISION,
    RansCoder,
    CorruptBlockError,
    scaled_frequencies,
)
from mailsluice.llm.tokens.store import read_tokens, write_tokens
from tests.llm.corpus import documents, generate_words


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_ids(ids):
    tokens, counts = np.unique(ids, return_counts=True)
    frequencies = scaled_frequencies(counts)
    assert frequencies.min() >= 1 and frequencies.sum() == 2**PRECISION
    coder = RansCoder(tokens, frequencies)
    return coder, *coder.encode(ids)


@pytest.mark.parametrize("n_tokens", [1, 2, 511, 513, 1024, 1025, 300_001])
@pytest.mark.parametrize("n_kinds", [1, 2, 200_000])
def test_rans_block_round_trip(n_tokens, n_kinds):
    ids = np.random.default_rng(n_tokens).zipf(1.2, n_tokens) % n_kinds
    coder, stream, checkpoints = encode_ids(ids)
    assert np.array_equal(coder.decode(stream, checkpoints, n_tokens), ids)
    counts = np.unique(ids, return_counts=True)[1]
    assert 8 * len(stream) <= -1.02 * (counts * np.log2(counts / n_tokens)).sum()


def test_segment_decodes_independently_and_corruption_is_detected():
    ids = np.random.default_rng(0).integers(0, 5000, 102_400)
    coder, stream, checkpoints = encode_ids(ids)
    # The streams are intentionally corrupted.
    flipped_stream = bytes([stream[0] ^ 0xFF, stream[1] ^ 0xFF]) + stream[2:]
    assert np.array_equal(
        coder.decode_segment(flipped_stream, checkpoints, len(ids), 1), ids[51_200:]
    )
    for corrupt_block in (
        (flipped_stream, checkpoints),
        (stream[:-400], checkpoints),
        (stream, checkpoints[:1]),
    ):
        with pytest.raises(CorruptBlockError):
            coder.decode(*corrupt_block, len(ids))


@pytest.mark.parametrize(
    "name, by_word", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)]
)
def test_cached_word_encoding_matches_full_text_tokenization(
    monkeypatch, name, by_word
):
    monkeypatch.setattr(encoder, "_MAX_REMEMBERED_IDS", 50_000)
    monkeypatch.setattr(encoder, "_SLOT_BITS", 10)
    fragments = [
        *"   \n\n\t\r\x1c\x00\x85\xa0   　.,*$:'-aZé7ж出📦",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    tokenizer_json = Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    rng = random.Random(0)
    assert encoder.supports_per_word_encoding(tokenizer_json) == by_word
    caching_encoder = encoder.Encoder(tokenizer_json, by_word)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for max_fragments in (0, 3, 12, 12, 40, 12):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
            for _ in range(3000)
        ]
        ids, offsets = caching_encoder.encode(pa.array(texts))
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [row.tolist() for row in np.split(ids, offsets[1:-1])] == expected


def test_token_store_round_trips_in_doc_id_order(spark, tmp_path):
    rows = [
        (None, "no id"),
        (-1, None),
        (0, ""),
        *[(1, "twice")] * 2,
        (2, " ".join(generate_words("long", 50_000))),
    ]
    rows += [(n, " ".join(generate_words(n, n))) for n in range(3, 200)]
    write_tokens(
        documents(spark, rows[::-1]),
        f"{tmp_path}/store",
        get_tokenizer_path(),
        end_id=70_000,
        part_bytes=90_000,
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    offset = 0
    stored_rows = read_tokens(spark, f"{tmp_path}/store").orderBy("start").collect()
    for (doc_id, text), row in zip(rows, stored_rows, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 70_000]
        assert tuple(row) == (doc_id, offset, len(ids), np.array(ids, "<u4").tobytes())
        offset += len(ids)
    assert spark.read.parquet(f"{tmp_path}/store/parts").count() > 4


def test_token_store_handles_empty_input(spark, tmp_path):
    write_tokens(documents(spark, []), f"{tmp_path}/store", get_tokenizer_path())
    assert read_tokens(spark, f"{tmp_path}/store").count() == 0
