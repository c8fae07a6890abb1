"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
import re
import struct
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from tokenizers import Tokenizer

from ticketloom.llm.batches import MEGABYTE, ranges, rebatch_by_text_size

ID_BYTES = 4

_REMEMBERED_WORDS = 650_000
_MAX_CACHED_WORD_LENGTH = 40

# A simple word consists of Latin-1 letters and optional trailing punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = '!"#$%&()*+,-./:;?'
_SIMPLE_WORD_PATTERN = re.compile(
    f"(?P<letters>[{_LETTERS}]+)(?P<marks>[{re.escape(_PUNCTUATION)}]*)"
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int,
    eos_id: int,
    *,
    word_by_word: bool = False,
) -> DataFrame:
    """Return a row per piece: `doc_id`, `piece`, `start`, `length`, `ids` (little-endian uint32).

    `eos_id` is appended to every document, so a null or blank text yields one id. Only documents
    longer than `max_length` are split, into full pieces and a remainder. Duplicate rows each
    produce their own pieces. The tokenizer file is read once on the driver and broadcast.

    Set `word_by_word` for a tokenizer that ignores case, drops whitespace and never merges across
    whitespace or from letters into punctuation. This produces the same ids several times faster,
    because each worker caches encoded words. An error is raised if the tokenizer fails a
    compatibility check on a sample text.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    if word_by_word:
        _validate_per_word_encoding(Tokenizer.from_str(tokenizer_json))
    broadcast = docs.sparkSession.sparkContext.broadcast({"definition": tokenizer_json})
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = _get_encoder(broadcast.value, word_by_word)
        for batch in rebatch_by_text_size(batches, MEGABYTE):
            encoded = [encode(text) + eos_bytes for text in batch["text"].to_pylist()]
            token_counts = np.array([len(ids) // ID_BYTES for ids in encoded])
            piece_counts = -(-token_counts // max_length)
            row_idx = np.repeat(np.arange(len(token_counts)), piece_counts)
            piece_idx = ranges(np.zeros_like(piece_counts), piece_counts)
            step = max_length * ID_BYTES
            pieces = [
                ids[i : i + step] for ids in encoded for i in range(0, len(ids), step)
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * max_length,
                    "length": np.minimum(
                        token_counts[row_idx] - piece_idx * max_length, max_length
                    ),
                    "ids": pa.array(pieces, pa.binary()),
                }
            )

    text = coalesce("text", lit("")).cast("binary").alias("text")
    return docs.select(col("doc_id").cast("bigint"), text).mapInArrow(
        tokenize_partition,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def _get_encoder(state: dict, word_by_word: bool) -> Callable[[bytes], bytes]:
    """Return the encoder, cached in the worker's copy of the broadcast for reuse across tasks."""
    if "encode" not in state:
        tokenizer = Tokenizer.from_str(state["definition"])
        encode_text = partial(_encode, tokenizer)
        state["encode"] = (
            _WordTokenCache(tokenizer).encode if word_by_word else encode_text
        )
    return state["encode"]


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _encode(tokenizer: Tokenizer, text: bytes) -> bytes:
    return _pack_ids(
        tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids
    )


class _WordTokenCache(dict):
    """A bounded cache of packed token ids per word, populated on first lookup.

    Normalization and pre-tokenization dominate the cost of encoding a word. For simple words they
    only substitute characters, so a precomputed per-letter translation table replaces them.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        normalize = tokenizer.normalizer.normalize_str
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._spelling = {
            ord(letter): pre_tokenize(normalize(letter))[0][0] for letter in _LETTERS
        }

    def encode(self, text: bytes) -> bytes:
        """Return the packed token ids of a whole text."""
        return b"".join(map(self.__getitem__, text.split()))

    def __missing__(self, word: bytes) -> bytes:
        match = _SIMPLE_WORD_PATTERN.fullmatch(word.decode(errors="replace"))
        if not match:
            ids = _encode(self._tokenizer, word)
        elif match["marks"]:
            ids = self[match["letters"].encode()] + self[match["marks"].encode()]
        elif word != word.lower():
            ids = self[word.lower()]
        else:
            ids = _pack_ids(
                [token.id for token in self._merge(match[0].translate(self._spelling))]
            )
        if len(self) >= _REMEMBERED_WORDS:
            # Evict the newest entries, usually the rarest words, to make room for new vocabulary.
            for _ in range(_REMEMBERED_WORDS // 4):
                self.popitem()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids


def _validate_per_word_encoding(tokenizer: Tokenizer) -> None:
    added_tokens = " ".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    sample = (
        f" {_LETTERS}{_PUNCTUATION}  It's the\nend, the End. {added_tokens}".encode()
    )
    has_preprocessors = (
        tokenizer.normalizer is not None and tokenizer.pre_tokenizer is not None
    )
    if not has_preprocessors or _WordTokenCache(tokenizer).encode(sample) != _encode(
        tokenizer, sample
    ):
        raise ValueError("this tokenizer does not give the same ids word by word")
