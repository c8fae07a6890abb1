"""Batch shingling of texts into hashed paragraphs and passages."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from ticketloom.llm.batches import to_list_array, offsets, ranges


@dataclass(frozen=True)
class Banding:
    """MinHash LSH parameters: a signature is split into `bands` bands of `rows` values each."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, similarity: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding that reaches `recall` at the given similarity."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(similarity) >= recall:
                    return cls(bands, rows)
        raise ValueError(f"{max_hashes} hashes cannot reach a recall of {recall}")

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity match in any band."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)


class ShingleBatch:
    """A batch of UTF-8 texts flattened into one word sequence, with a shingle hash per position.

    Word spans are given as paired arrays of first (inclusive) and stop (exclusive) indices. ASCII
    letters are lowercased. A text shorter than a shingle yields one shingle of all its words.
    """

    def __init__(self, texts: list[bytes], shingle_words: int):
        joined = b"\n" + b"\n".join(texts) + b"\n"
        data = np.frombuffer(joined, np.uint8)
        is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
        word_bounds = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        self._word_starts = word_bounds[0::2].copy()
        self._word_ends = word_bounds[1::2]
        self._line_starts = np.flatnonzero(data == 0x0A) + 1
        self._text_starts = 1 + offsets([len(text) + 1 for text in texts])
        self._text_edges = np.searchsorted(self._word_starts, self._text_starts)
        self._overhang = shingle_words - 1

        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, joined.lower().split()), np.uint64
        )
        self.hashes = word_hashes.copy()
        for shift in range(1, shingle_words):
            self.hashes[:-shift] = (
                _splitmix64(self.hashes[:-shift]) + word_hashes[shift:]
            )
        self.hashes = _splitmix64(self.hashes)
        word_counts = np.diff(self._text_edges)
        for row in np.flatnonzero((word_counts > 0) & (word_counts < shingle_words)):
            shingle = b" ".join(texts[row].lower().split())
            self.hashes[self._text_edges[row]] = xxh3_64_intdigest(shingle)

    def sets(self) -> pa.ListArray:
        """Return the shingle hashes of each text, including duplicates."""
        text_bounds = self._text_edges
        counts = self._shingle_counts(np.diff(text_bounds))
        return to_list_array(
            self.hashes[ranges(text_bounds[:-1], counts)].view(np.int64), counts
        )

    def paragraphs(
        self, min_words: int, banding: Banding, whole_below: int = 0
    ) -> dict:
        """Return paragraphs of at least `min_words` words, with their LSH band keys.

        A paragraph is a line or a run of shorter lines, including the trailing line break. Each
        non-blank text is also emitted as a whole-text span, which gets band keys only if the text
        was not split or has fewer than `whole_below` words.
        """
        start, end, is_banded = self._paragraph_bytes(min_words, whole_below)
        first, stop = np.searchsorted(self._word_starts, [start, end])
        shingle_counts = self._shingle_counts(stop - first)
        bounds = np.column_stack([first, first + shingle_counts])[is_banded].ravel()
        hashes = np.append(self.hashes, np.uint64(0))
        factors = (
            _splitmix64(np.arange(1, banding.bands * banding.rows + 1, dtype=np.uint64))
            | 1
        )
        band_keys = np.zeros((banding.bands, is_banded.sum()), np.uint64)
        for i, factor in enumerate(factors):
            min_hashes = np.minimum.reduceat(hashes * factor, bounds)[::2]
            band_keys[i % banding.bands] = _splitmix64(
                band_keys[i % banding.bands] + min_hashes
            )
        buckets = to_list_array(
            band_keys.T.ravel().view(np.int64), is_banded * banding.bands
        )
        return self._units(
            first, stop, buckets, start=start, end=end, lead=start, trail=end
        )

    def passages(self, num_words: int) -> dict:
        """Select passages of `num_words` words by winnowing.

        Each window of `num_words` consecutive start positions selects the one with the minimum
        shingle hash. Two texts that share `2 * num_words - 1` consecutive words therefore share a
        passage, regardless of line breaks. The overlap ends within `num_words - 1` words of such a
        passage; `lead` and `trail` give those bounds.
        """
        num_hashes = len(self.hashes)
        minima = self.hashes >> 32 << 32 | np.arange(num_hashes, dtype=np.uint64)
        window_size = 1
        while window_size < num_words:
            step = min(window_size, num_words - window_size)
            minima = np.minimum(minima[:-step], minima[step:])
            window_size = window_size + step
        bounds = self._text_edges
        selected = minima[
            ranges(bounds[:-1], (np.diff(bounds) - 2 * num_words + 2).clip(0))
        ]
        first = (selected & 0xFFFFFFFF).astype(np.int64)
        first = first[np.diff(first, prepend=-1) > 0]
        last = first + num_words - 1
        return self._units(
            first,
            last + 1,
            pa.nulls(len(first), pa.list_(pa.int64())),
            start=self._word_starts[first],
            end=self._word_ends[last] + 1,
            lead=self._word_starts.take(first - (num_words - 1), mode="clip"),
            trail=self._word_ends.take(last + (num_words - 1), mode="clip") + 1,
        )

    def _paragraph_bytes(
        self, min_words: int, whole_below: int
    ) -> tuple[np.ndarray, ...]:
        """Return start and end byte offsets of paragraphs and whole texts, and a banding mask."""
        splits = self._line_starts
        text_starts = self._text_starts
        blank_idx = np.flatnonzero(self._words_between(splits) == 0)
        # Merge short lines between blank lines first, then merge remaining short spans across them.
        for fixed_splits in (
            np.concatenate([text_starts, splits[blank_idx], splits[blank_idx + 1]]),
            text_starts,
        ):
            long_idx = np.flatnonzero(self._words_between(splits) >= min_words)
            splits = np.unique(
                np.concatenate([fixed_splits, splits[long_idx], splits[long_idx + 1]])
            )

        span_counts = np.diff(np.searchsorted(splits, text_starts))
        word_counts = np.diff(self._text_edges)
        paragraph_idx = np.flatnonzero(
            (self._words_between(splits) >= min_words)
            & (span_counts > 1).repeat(span_counts)
        )
        text_idx = np.flatnonzero(word_counts)
        return (
            np.append(splits[paragraph_idx], text_starts[text_idx]),
            np.append(splits[paragraph_idx + 1], text_starts[text_idx + 1]),
            np.append(
                np.ones(len(paragraph_idx), bool),
                ((span_counts == 1) | (word_counts < whole_below))[text_idx],
            ),
        )

    def _words_between(self, splits: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(self._word_starts, splits))

    def _shingle_counts(self, word_counts: np.ndarray) -> np.ndarray:
        return np.maximum(word_counts - self._overhang, word_counts > 0)

    def _units(
        self,
        first: np.ndarray,
        stop: np.ndarray,
        buckets: pa.Array,
        **bounds: np.ndarray,
    ) -> dict:
        """Build span columns: source `row`, byte offsets in the text, summed hash and buckets."""
        row = np.searchsorted(self._text_starts, bounds["start"], "right") - 1
        prefix_sums = np.append(np.uint64(0), np.cumsum(self.hashes))
        shingle_counts = self._shingle_counts(stop - first)
        low = self._text_starts[row]
        high = self._text_starts[row + 1] - 1
        return {
            "row": row,
            **{
                name: (pos.clip(low, high) - low).astype(np.int32)
                for name, pos in bounds.items()
            },
            "digest": (prefix_sums[first + shingle_counts] - prefix_sums[first]).view(
                np.int64
            ),
            "buckets": buckets,
        }


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to each value."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
