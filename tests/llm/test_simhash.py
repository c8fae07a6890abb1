"""Test SimHash fingerprints and near-duplicate edges against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.helpers import get_executed_plan, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    random_text,
    read_rows,
    reference_component_ids,
    words,
)
from ticketloom.llm import jobs, simhash
from ticketloom.llm.corpus import store


def reference_fingerprint(text):
    tokens = words(text)
    shingles = (
        [tokens[i : i + 3] for i in range(max(1, len(tokens) - 2))] if tokens else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints, max_distance=3):
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    )
    return reference_component_ids(fingerprints, edges)


def test_job_matches_brute_force(spark, sample_dir):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in read_rows(sample_dir, "documents")
    }
    component_ids = reference_components(fingerprints)
    expected = [
        (i, f"{fingerprints[i]:016x}", component_ids[i], component_ids[i] == i)
        for i in sorted(fingerprints)
    ]
    assert rows(jobs.group_near_duplicates(spark, sample_dir)) == expected
    assert len(set(component_ids.values())) < len(fingerprints)


@pytest.mark.parametrize(("distance", "segments"), [(3, 2), (5, 4)])
def test_skewed_segments_preserve_connected_components(
    spark, many_tasks, distance, segments
):
    rng = random.Random(1)
    fingerprints = {0, -1, -(2**63), 2**63 - 1}
    for centre in [0, -1, *(rng.getrandbits(63) for _ in range(6))]:
        for bits in (range(63), range(20)):
            bit_flips = (rng.sample(bits, rng.randrange(8)) for _ in range(40))
            fingerprints.update(
                centre ^ sum(1 << bit for bit in positions) for positions in bit_flips
            )
    df = spark.createDataFrame(zip(fingerprints), "fingerprint bigint")
    edges = rows(simhash.find_hamming_edges(df, distance, segments, page_rows=4))
    assert reference_component_ids(fingerprints, edges) == reference_components(
        {v: v for v in fingerprints}, distance
    )


def test_probe_page_join_avoids_broadcast(spark, monkeypatch):
    fingerprints_df = store(
        spark.createDataFrame([(0,), (7,), (-1,)], "fingerprint bigint"), "prints"
    )
    monkeypatch.setattr(simhash, "store", lambda df, label: df)
    edges_df = simhash.find_hamming_edges(fingerprints_df, 3)
    assert re.findall(r"(\w+Join) \[probe", get_executed_plan(edges_df)) == [
        "SortMergeJoin"
    ]
    assert reference_component_ids([0, 7, -1], rows(edges_df)) == {0: 0, 7: 0, -1: -1}


def test_assigns_component_ids_without_broadcast(spark):
    components_df = simhash.near_duplicates(
        documents(spark, [(1, "a b c"), (2, "A b c"), (3, "d e f")])
    )
    assert "Broadcast" not in get_executed_plan(components_df)
    assert rows(components_df.select("doc_id", "component_id")) == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]


def test_handles_edge_cases_long_texts_and_duplicate_rows(spark):
    long_text = random_text(random.Random(2), 70_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        replace_words(long_text, 69_999),
        "a b c d",
        "A  b\nc D",
    ]
    input_rows = [*enumerate(texts), (3, "one"), (None, "nameless text")]
    fingerprints = {i: reference_fingerprint(text) for i, text in enumerate(texts)}
    component_ids = reference_components(fingerprints) | {None: None}
    docs_df = documents(spark, input_rows)

    actual = rows(simhash.near_duplicates(docs_df))
    assert [
        (i, fingerprint % 2**64, component_id)
        for i, fingerprint, component_id in actual
    ] == [
        (i, reference_fingerprint(text), component_ids[i])
        for i, text in [input_rows[-1], *sorted(input_rows[:-1])]
    ]
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert [i for (i,) in rows(deduplicated_df.select("doc_id"))] == [
        None,
        0,
        3,
        4,
        5,
        6,
        8,
    ]
