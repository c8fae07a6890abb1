"""Test embedding near-duplicate detection against brute-force pairwise cosine similarity."""

import math

import numpy as np

from tests.helpers import rows
from tests.llm.corpora import (
    EMBEDDINGS_SCHEMA,
    read_rows,
    reference_component_ids,
    with_conflicting_columns,
)
from ticketloom.llm import jobs
from ticketloom.llm.embedding_dedup import near_duplicate_vectors


def brute_force_duplicates(vectors, labels):
    unit_vectors = np.array(vectors, np.float32).astype(float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & np.equal.outer(labels, labels)
    np.fill_diagonal(adjacency, False)
    component_ids = reference_component_ids(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, adjacency[i].sum(), component_ids[i], component_ids[i] == i)
        for i in component_ids
    ]


def table(spark, vectors, labels):
    input_rows = zip(
        range(len(labels)), np.array(vectors).tolist(), np.array(labels).tolist()
    )
    return with_conflicting_columns(
        spark.createDataFrame(input_rows, EMBEDDINGS_SCHEMA)
    )


def test_skewed_cluster_with_exact_duplicates_matches_brute_force(spark, many_tasks):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(120, 32))[
        np.r_[np.zeros(150, int), rng.integers(120, size=300)]
    ]
    vectors = (centroids + rng.normal(0, 0.15, centroids.shape)) * rng.uniform(
        0.1, 9, (450, 1)
    )
    vectors = np.vstack([vectors, vectors[[0] * 60 + [200, 300]]])
    labels = rng.choice(2, len(vectors), p=[0.8, 0.2])
    result = near_duplicate_vectors(
        table(spark, vectors, labels), recall=1 - 1e-7, cell_rows=48
    )
    assert rows(result) == brute_force_duplicates(vectors, labels)


def test_pairs_near_similarity_threshold(spark):
    rng = np.random.default_rng(2)
    cosines = np.repeat([0.9801, 0.9799], [1000, 200])[:, None]
    base, orthogonal = np.linalg.qr(rng.normal(size=(len(cosines), 64, 2)))[
        0
    ].transpose(2, 0, 1)
    vectors = np.vstack([base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal])
    result = near_duplicate_vectors(
        table(spark, vectors, [0] * len(vectors)), cell_rows=200
    )
    match_counts = np.array([row[1] for row in rows(result)])
    assert match_counts[:1000].mean() >= 0.995
    assert not match_counts[1000:1200].any()


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    input_rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    input_rows += [
        (12, [1.0, 2.0], None),
        (13, [1.0, 2.0], None),
        (14, [1.0, 2.0, 0.0], 1),
    ]
    input_rows += [
        (15, [1e38, 2e38], 1),
        (16, [1e-38, 2e-38], 1),
        (16, [1e-38, 2e-38], 1),
        (None, [1.0, 2.0], 1),
    ]
    input_rows += [(17, [0.0, 1.0], 2), (18, [-0.0, 1.0], 2)]
    assert rows(
        near_duplicate_vectors(spark.createDataFrame(input_rows, EMBEDDINGS_SCHEMA))
    ) == [
        (None, 3, 15, False),
        *((i, 0, i, True) for i in range(15)),
        (15, 3, 15, True),
        *[(16, 3, 15, False)] * 2,
        (17, 1, 17, True),
        (18, 1, 17, False),
    ]


def test_job_matches_brute_force(spark, small_dir):
    input_rows = sorted(
        read_rows(small_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    expected = brute_force_duplicates(
        [row["embedding"] for row in input_rows], [row["label"] for row in input_rows]
    )
    assert rows(jobs.group_similar_vectors(spark, small_dir)) == expected
