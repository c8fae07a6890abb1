"""Test tokenization against direct encoding, and packing against sequential best-fit decreasing."""

import bisect
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.helpers import rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text, read_rows
from ticketloom.llm import jobs, packing, tokenizing


def reference_pieces(input_rows, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(tokenizing.resolve_tokenizer_path(tokenizer_name))
    for doc_id, text in input_rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def assert_efficient_packing(packed_rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    assert (
        len(sequence_lengths)
        <= 1.01 * best_fit_decreasing([row.length for row in packed_rows], capacity) + 1
    )


def test_job_packs_every_token_exactly_once(spark, sample_dir):
    input_rows = [
        (row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")
    ]
    expected = [
        (*p[:4], zlib.crc32(p[4]))
        for p in reference_pieces(input_rows, jobs.TOKENIZER, 2048)
    ]
    packed_rows = jobs.pack_documents(spark, sample_dir).collect()
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    assert_efficient_packing(packed_rows, 2048)


@pytest.mark.parametrize(
    ("name", "by_word"), [(jobs.TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_token_ids_match_full_text_encoding(
    spark, monkeypatch, name, by_word
):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 5)
    texts = [
        *EDGE_CASE_TEXTS,
        "it 's e ́é ΟΔΟΣ a<|endoftext|> <|ENDOFTEXT|>",
        "a " * 63,
        "x" * 5000,
    ]
    rng = random.Random(3)
    characters = [*map(chr, range(256)), *"aeé .,'" * 20, "\u0301"]
    texts += ["".join(rng.choices(characters, k=30_000))]
    input_rows = [
        (0, "long " * 220_000),
        *enumerate(texts),
        (3, "one"),
        (None, "no id"),
    ]
    path = tokenizing.resolve_tokenizer_path(name)
    pieces = tokenizing.tokenize_into_pieces(
        documents(spark, input_rows).coalesce(1), path, 64, 0, word_by_word=by_word
    )
    assert Counter(map(tuple, pieces.collect())) == Counter(
        reference_pieces(input_rows, name, 64)
    )


def test_word_by_word_mode_rejects_whitespace_preserving_tokenizer(spark):
    path = tokenizing.resolve_tokenizer_path("byte_bpe_50k.json")
    with pytest.raises(ValueError, match="word by word"):
        tokenizing.tokenize_into_pieces(
            documents(spark, []), path, 64, 0, word_by_word=True
        )


@pytest.mark.parametrize(
    "lengths",
    [
        [1] * 1000,
        [51] * 30 + [100] * 5 + [49] * 30,
        random.Random(1).choices(range(1, 70), k=600),
    ],
    ids=["tiny", "ties", "mixed"],
)
def test_packs_efficiently_across_partitions(spark, many_tasks, lengths):
    input_rows = [
        (i % 50, length, "stale") for i, length in enumerate([*lengths, None, 0, 101])
    ]
    pieces = spark.createDataFrame(input_rows, "size int, length int, offset string")
    packed_rows = packing.pack_pieces(pieces, 100).collect()
    assert Counter(row[:2] for row in packed_rows) == Counter(
        row[:2] for row in input_rows
    )
    assert {row.length for row in packed_rows if row.sequence_id is None} == {
        None,
        0,
        101,
    }
    assert_efficient_packing(
        [row for row in packed_rows if row.sequence_id is not None], 100
    )


def test_assigns_each_piece_to_best_fit_sequence(spark):
    pieces = spark.createDataFrame(zip([60, 70, 80, 19, 29, 39]), "length int")
    sequences = packing.pack_pieces(pieces, 100).groupBy("sequence_id").sum("length")
    assert [total for _, total in rows(sequences)] == [99, 99, 99]


def test_last_pieces_fill_free_space_regardless_of_sequence_count(spark):
    pieces = spark.createDataFrame(zip([100] * 2000 + [60, 30, 5, 5]), "length int")
    sequences = packing.pack_pieces(pieces, 100).groupBy("sequence_id").sum("length")
    assert Counter(total for _, total in rows(sequences)) == {100: 2001}


def test_assembled_sequences_round_trip_to_pieces(spark):
    rng = random.Random(2)
    input_rows = [(i, random_text(rng, rng.randrange(40))) for i in range(30)] * 2
    path = tokenizing.resolve_tokenizer_path(jobs.TOKENIZER)
    pieces = tokenizing.tokenize_into_pieces(documents(spark, input_rows), path, 64, 0)
    actual = Counter(
        (doc_id, row.ids[4 * start : 4 * stop])
        for row in packing.assemble_sequences(pieces, 64).collect()
        for doc_id, start, stop in zip(row.doc_ids, row.offsets, [*row.offsets[1:], 64])
    )
    assert actual == Counter(
        (p[0], p[4]) for p in reference_pieces(input_rows, jobs.TOKENIZER, 64)
    )
