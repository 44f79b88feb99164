"""Encode a task's texts with a ``tokenizers`` tokenizer, caching the token ids of each distinct word."""

import array
import codecs
import itertools
import json
import operator
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from mailsluice.llm.support.arrays import (
    lengths_to_bounds,
    distinct,
    pack_ragged,
    ranges,
    unpack_ragged,
)

# A piece's cache key is its bytes and length, packed into three 64-bit words. Longer pieces are rare.
_KEY_WORDS = 3
_MAX_PIECE_BYTES = 8 * _KEY_WORDS - 1
_SLOT_BITS = 20
_MAX_REMEMBERED_IDS = 6 * 2**20
_WORDS_PER_CALL = 64
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93], np.uint64
)

_SPACES = " \n"
# Punctuation, excluding characters commonly used in special tokens.
_BOUNDARY_PUNCTUATION = "".join(
    char for char in string.punctuation if char not in "<>[]|/_"
)
# An optional space followed by letters from Latin through Cyrillic, which all Unicode versions classify the same way.
_PLAIN_WORD_PATTERN = r"^ ?[^\PL\x{500}-\x{10FFFF}]+$"


def _build_byte_mask(characters: str) -> np.ndarray:
    return np.bincount(list(characters.encode()), minlength=256) > 0


def _build_byte_alphabet() -> str:
    """Build the byte-level BPE alphabet: printable bytes map to Latin-1, the rest to code points from U+0100."""
    substitutes = map(chr, itertools.count(256))
    return "".join(
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    )


_BYTE_ALPHABET = _build_byte_alphabet()


def supports_per_word_encoding(tokenizer_json: str) -> bool:
    """Return whether texts can be split at word boundaries without changing their token ids.

    This holds for the byte-level pre-tokenizer, whose regex ends a token wherever whitespace follows
    non-whitespace or punctuation follows a letter, unless an added token interferes. The model must
    be plain BPE, with a NUL token that is not part of any merge.
    """
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added = config.get("added_tokens", ())
    model = config["model"]
    unsupported_options = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and [token for token in model["vocab"] if _BYTE_ALPHABET[0] in token]
        == [_BYTE_ALPHABET[0]]
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added
        )
        and not any(
            token["content"].isalpha()
            or set(token["content"]) & set(_SPACES + _BOUNDARY_PUNCTUATION)
            for token in added
        )
    )


class Encoder:
    """Produces the same ids as tokenizing whole texts, without special tokens, padding or truncation.

    With ``by_word``, texts are split into pieces whose ids are stored in a fixed-size, direct-mapped
    cache: a new piece evicts the existing entry in its hash slot. Without ``by_word``, each text is
    a single piece.
    """

    def __init__(self, tokenizer_json: str, by_word: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._by_word = by_word
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, along with each text's bounds."""
        if len(self._ids) > _MAX_REMEMBERED_IDS:
            self._forget()
        data, bounds = unpack_ragged(texts, np.uint8)
        piece_bounds = distinct(
            np.concatenate([bounds, _word_ends(data)]) if self._by_word else bounds
        )
        starts, counts = (
            self._places(data, piece_bounds).view(np.int32).reshape(-1, 2).T
        )
        ids = np.frombuffer(self._ids, np.uintc).take(ranges(starts, counts))
        return ids, lengths_to_bounds(counts)[np.searchsorted(piece_bounds, bounds)]

    def _forget(self) -> None:
        self._table, self._ids = np.zeros(
            (2**_SLOT_BITS, _KEY_WORDS + 1), np.uint64
        ), array.array("I")

    def _places(self, data: np.ndarray, piece_bounds: np.ndarray) -> np.ndarray:
        """Return each piece's packed (start, count) span in the id buffer, encoding any cache misses first."""
        keys = _keys(data, piece_bounds)
        slots = (keys @ _HASH_MULTIPLIERS >> np.uint64(64 - _SLOT_BITS)).view(np.int64)
        entries = self._table.take(slots, axis=0)
        is_miss = np.diff(piece_bounds) > _MAX_PIECE_BYTES
        for i in range(_KEY_WORDS):
            is_miss |= entries[:, i] != keys[:, i]
        spans = entries[:, -1].copy()
        misses = np.flatnonzero(is_miss)
        pieces = pc.dictionary_encode(pack_ragged(data, piece_bounds).take(misses))
        spans[misses] = self._learn(pieces.dictionary)[pieces.indices.to_numpy()]
        self._table[slots[misses]] = np.column_stack([keys[misses], spans[misses]])
        return spans

    def _learn(self, pieces: pa.Array) -> np.ndarray:
        """Encode distinct pieces, append their ids to the id buffer and return their spans."""
        is_plain = pc.match_substring_regex(
            pieces.view(pa.string()), _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        is_plain = is_plain & self._by_word
        spans = np.empty((len(pieces), 2), np.int32)
        for mask, encode in (
            (is_plain, self._encode_words),
            (~is_plain, self._encode_others),
        ):
            ids, counts = encode(pieces.filter(mask).to_numpy(zero_copy_only=False))
            spans[mask] = np.column_stack(
                [len(self._ids) + lengths_to_bounds(counts)[:-1], counts]
            )
            self._ids.frombytes(ids.tobytes())
        return spans.ravel().view(np.uint64)

    def _encode_words(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pass plain words directly to the model in NUL-separated batches, since they need no pre-tokenization."""
        model = self._tokenizer.model
        starts = range(0, len(words), _WORDS_PER_CALL)
        batches = (
            b"\0".join([*words[start : start + _WORDS_PER_CALL], b""])
            for start in starts
        )
        tokens = (
            model.tokenize(codecs.charmap_decode(batch, "strict", _BYTE_ALPHABET)[0])
            for batch in batches
        )
        ids = np.fromiter(
            map(operator.attrgetter("id"), itertools.chain.from_iterable(tokens)),
            np.uintc,
        )
        separator_indices = np.flatnonzero(ids == model.token_to_id(_BYTE_ALPHABET[0]))
        return (
            np.delete(ids, separator_indices),
            np.diff(separator_indices, prepend=-1) - 1,
        )

    def _encode_others(self, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        texts = (piece.decode(errors="replace") for piece in pieces)
        id_lists = [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        return np.fromiter(
            itertools.chain.from_iterable(id_lists), np.uintc
        ), np.fromiter(map(len, id_lists), int)


def _keys(data: np.ndarray, piece_bounds: np.ndarray) -> np.ndarray:
    """Build each piece's cache key: its leading bytes, zero-padded, with its length in the last byte."""
    width = _MAX_PIECE_BYTES + 1
    lengths = np.minimum(np.diff(piece_bounds), width)
    windows = np.ndarray(
        len(data), f"V{width}", np.append(data, np.zeros(width, np.uint8)), strides=(1,)
    )
    masks = (255 * np.tri(width + 1, width, -1, np.uint8)).view(np.uint64)
    keys = windows[piece_bounds[:-1]].view(np.uint64).reshape(-1, _KEY_WORDS)
    keys &= masks.take(lengths, axis=0)
    keys.view(np.uint8)[:, -1] = lengths
    return keys


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return byte offsets in UTF-8 text that are guaranteed token boundaries, skipping ambiguous positions."""
    candidates = (
        np.flatnonzero(_build_byte_mask(_SPACES + _BOUNDARY_PUNCTUATION)[data[3:]]) + 3
    )
    prev_bytes = data[candidates - 1]
    # Non-ASCII whitespace has the lead byte C2, E1, E2 or E3.
    is_visible_multibyte = (
        (prev_bytes >= 0x80)
        & (data[candidates - 2] != 0xC2)
        & ~np.isin(data[candidates - 3], (0xE1, 0xE2, 0xE3))
    )
    is_visible = is_visible_multibyte | ((prev_bytes > 0x20) & (prev_bytes < 0x7F))
    is_letter = _build_byte_mask(string.ascii_letters)
    ends = candidates[
        np.where(
            _build_byte_mask(_SPACES)[data[candidates]],
            is_visible,
            is_letter[prev_bytes],
        )
    ]
    line_starts = ends[data[ends] == ord("\n")] + 1
    return np.concatenate(
        [ends, line_starts[is_letter[data.take(line_starts, mode="clip")]]]
    )
