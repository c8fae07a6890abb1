"""Vectorize batches of text into sparse vectors of hashed character n-grams."""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ticketloom.llm.batches import to_list_array, offsets, segment_sums

_FEATURE_BITS = 15
NUM_FEATURES = 1 << _FEATURE_BITS

_MAX_NGRAM_LENGTH = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARACTERS_AT_ONCE = 1 << 21
_CHARACTERS_IN_CACHE = 1 << 15
_MAX_TEXTS_PER_BATCH = 1 << (32 - _FEATURE_BITS)
_ASCII_SIZE = 128


@dataclass(frozen=True)
class SparseRows:
    """Row-major sparse matrix of `features` and `weights`; `lengths` counts each row's entries."""

    lengths: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def __len__(self) -> int:
        return len(self.lengths)

    @classmethod
    def from_columns(cls, table: pa.Table) -> "SparseRows":
        """Build the matrix from Arrow list columns. This is the inverse of `columns`."""
        flat = (
            pc.list_flatten(table[name]).to_numpy() for name in ("features", "weights")
        )
        return cls(pc.list_value_length(table["features"]).to_numpy(), *flat)

    def columns(self) -> dict[str, pa.Array]:
        """Return `features` and `weights` as Arrow list columns."""
        return {
            name: to_list_array(getattr(self, name), self.lengths)
            for name in ("features", "weights")
        }

    def tf_idf(self, idf: np.ndarray) -> "SparseRows":
        """Convert counts to L2-normalized TF-IDF vectors with sublinear term frequency."""
        weights = (1 + np.log(self.weights)) * idf[self.features]
        norms = np.sqrt(segment_sums(weights * weights, self.lengths)).astype(
            np.float32
        )
        return replace(self, weights=weights / np.repeat(norms, self.lengths))

    def dot(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix with one row per feature."""
        row_offsets = offsets(self.lengths)
        rows = map(slice, row_offsets, row_offsets[1:])
        return np.stack(
            [self.weights[row] @ matrix.take(self.features[row], 0) for row in rows]
        )

    def sums(self, group: np.ndarray, groups: int) -> np.ndarray:
        """Sum the rows in each group and return a dense matrix."""
        flat_indices = np.repeat(group, self.lengths) * NUM_FEATURES + self.features
        sums = np.bincount(flat_indices, self.weights, groups * NUM_FEATURES)
        return sums.reshape(groups, NUM_FEATURES).astype(np.float32)


def count_ngrams(texts: pa.Array) -> tuple[SparseRows, np.ndarray]:
    """Return the character n-gram counts (n = 1 to 3) and the number of letters for each text.

    Counting is case-insensitive. Any character other than a Unicode letter or mark is a word
    boundary. An n-gram may start or end with a boundary but never crosses one.
    """
    padded = [f" {text or ''} " for text in texts.to_pylist()]
    text_lengths = np.fromiter(map(len, padded), np.int64)
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    key_type = np.uint32 if len(texts) <= _MAX_TEXTS_PER_BATCH else np.uint64
    row_prefixes = np.arange(len(texts), dtype=key_type) << _FEATURE_BITS
    rows = np.repeat(row_prefixes, text_lengths)

    # Counting needs many times the input size in memory, so process very long input in blocks.
    starts = range(0, len(codes) - 1, _CHARACTERS_AT_ONCE)
    blocks = (slice(start, start + _CHARACTERS_AT_ONCE + 2) for start in starts)
    chunks = (
        chunk
        for block in blocks
        for chunk in _count_ngram_keys(codes[block], rows[block])
    )
    keys, counts, is_letter = map(np.concatenate, zip(*chunks))
    if len(starts) > 1:
        keys, inverse = np.unique(keys, return_inverse=True)
        counts = np.bincount(inverse, counts)
    lengths = np.diff(np.searchsorted(keys, row_prefixes), append=len(keys))
    features = (keys & (NUM_FEATURES - 1)).astype(np.int32)
    letter_counts = segment_sums(np.pad(is_letter, 1), text_lengths, np.int32)
    return SparseRows(lengths, features, counts.astype(np.float32)), letter_counts


def _count_ngram_keys(
    codes: np.ndarray, rows: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (row, feature) keys, their counts and a letter mask for the characters `codes[1:-1]`.

    Each chunk covers a few whole texts so that the arrays stay in the CPU cache.
    """
    lowercase, is_letter = _build_char_tables(codes)
    rows = rows[1:-1]
    starts = np.unique(np.searchsorted(rows, rows[::_CHARACTERS_IN_CACHE]))
    for start, stop in pairwise([0, *starts[1:], len(rows)]):
        chunk = codes[start : stop + 2]
        keys, counts = _run_length_encode(
            _sorted_keys(lowercase.take(chunk), rows[start:stop])
        )
        yield keys, counts, is_letter.take(chunk[1:-1])


def _sorted_keys(codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return the sorted n-gram keys. `codes` extends one character beyond `rows` at each end.

    Each character of a word yields a unigram, a bigram starting at it and a trigram centered on it.
    """
    is_boundary = codes[1:-1] == 0
    # Give boundaries the maximum key: truncating them after the sort is cheaper than masking.
    rows = np.maximum(rows, is_boundary.astype(rows.dtype) * np.iinfo(rows.dtype).max)
    keys = np.empty((_MAX_NGRAM_LENGTH, len(rows)), rows.dtype)
    hashes = np.uint32(1)
    for n, shifted_codes in enumerate((codes[1:-1], codes[2:], codes[:-2])):
        hashes = ((hashes ^ (hashes >> 15)) + shifted_codes) * _HASH_MULTIPLIER
        np.bitwise_or(rows, hashes >> (32 - _FEATURE_BITS), out=keys[n])
    keys = keys.ravel()
    keys.sort()
    return keys[: _MAX_NGRAM_LENGTH * np.count_nonzero(~is_boundary)]


def _run_length_encode(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct values and counts of sorted `keys`, avoiding the copies `np.unique` makes."""
    is_run_boundary = np.ones(len(keys) + 1, bool)
    is_run_boundary[1:-1] = keys[1:] != keys[:-1]
    run_offsets = np.flatnonzero(is_run_boundary)
    return keys.take(run_offsets[:-1]), np.diff(run_offsets)


def _build_char_tables(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables from code point to lowercase (0 for boundaries) and to a letter flag."""
    present = np.bincount(codes[codes >= _ASCII_SIZE], minlength=_ASCII_SIZE)
    present[:_ASCII_SIZE] = 1
    lowercase = np.zeros(len(present), np.uint32)
    is_letter = np.zeros(len(present), bool)
    for code in np.flatnonzero(present):
        character = chr(code)
        if unicodedata.category(character)[0] in "LM":
            lowercase[code], is_letter[code] = (
                ord(character.lower()[0]),
                character.isalpha(),
            )
    return lowercase, is_letter
