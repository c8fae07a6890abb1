"""Test top-k search against brute-force pairwise scoring."""

import math

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_tables_equal, rows
from tests.llm.corpora import read_rows, with_conflicting_columns
from ticketloom.llm import jobs, top_k
from ticketloom.llm.mtree import MTree, TopKSearch


def brute_force_top_k(vectors, query_ids, k):
    results = []
    for query_id in sorted(query_ids):
        scores = {
            i: sum(a * b for a, b in zip(vectors[query_id], v))
            for i, v in vectors.items()
            if i != query_id
        }
        top_ids = sorted(scores, key=lambda i: (-scores[i], i))[:k]
        results += [(query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, 1)]
    return results


def quantized(vector):
    return [math.floor(256 * float(np.float32(x))) for x in vector]


def test_job_matches_brute_force(spark, sample_dir):
    vectors = {
        row["vec_id"]: quantized(row["embedding"])
        for row in read_rows(sample_dir, "embeddings")
    }
    expected = brute_force_top_k(vectors, [i for i in vectors if i % 50 == 0], 5)
    assert rows(jobs.search_top_scores(spark, sample_dir)) == expected


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = pa.table(connection.sql(jobs.TOP_SCORES_SQL))
    assert_tables_equal(jobs.search_top_scores(spark, data_dir), expected)


def test_sharded_search_handles_blocks_ties_and_edge_case_vectors(spark, many_tasks):
    rng = np.random.default_rng(1)
    valid_vectors = [
        *(rng.integers(-2, 3, (200, 3)) / 256).tolist(),
        *[[0.5, -0.001, 1.0]] * 100,
    ]
    valid_vectors += [
        [],
        [0.0],
        [9.0] * 5,
        [4e6, -4e6, 1 / 256],
        [4e6, -4e6, 2 / 256],
        [4e6, -4e6, 3 / 256],
    ]
    valid_vectors = dict(enumerate(valid_vectors, -20))
    invalid_vectors = enumerate([None, [1.0, None], [math.nan], [-math.inf]], 1000)
    input_rows = [
        *valid_vectors.items(),
        (0, valid_vectors[0]),
        (None, [1.0]),
        *invalid_vectors,
    ]
    df = spark.createDataFrame(input_rows, "vec_id bigint, embedding array<float>")
    vectors_df = top_k.quantize(with_conflicting_columns(df), 256)
    result_df = top_k.build_index(vectors_df, shard_values=450, page_size=4).search(
        vectors_df, 5, 500
    )
    assert rows(result_df) == brute_force_top_k(
        {i: quantized(v) for i, v in valid_vectors.items()}, valid_vectors, 5
    )


def run_index_search(spark, embeddings, num_queries, k):
    df = spark.createDataFrame(
        enumerate(embeddings), "vec_id bigint, embedding array<float>"
    )
    vectors_df = top_k.quantize(df, 256)
    index = top_k.build_index(vectors_df, page_size=4)
    return rows(index.search(vectors_df.filter(f"vec_id < {num_queries}"), k))


def test_supports_large_magnitude_vectors_as_queries_and_candidates(spark):
    embeddings = [[0.0, -1e7], [3e9, 0.5], [-3e9, 0.25], [0.0, 1e14]]
    embeddings += np.random.default_rng(4).uniform(-1, 1, (150, 2)).tolist()
    vectors = dict(enumerate(map(quantized, embeddings)))
    assert run_index_search(spark, embeddings, 30, 5) == brute_force_top_k(
        vectors, range(30), 5
    )


@pytest.mark.parametrize(
    ("other", "message"),
    [
        (1e30, "component of vector 1"),
        (1e9, "score of 0 and 1"),
        (-1e9, "score of 0 and 1"),
    ],
)
def test_raises_on_int64_overflow(spark, other, message):
    with pytest.raises(Exception, match=message):
        run_index_search(spark, [[1e9], [other]], 1, 5)


def test_handles_fewer_than_k_candidates(spark):
    vectors_df = spark.createDataFrame(
        [(1, [2]), (2, [-3])], "vec_id bigint, vector array<bigint>"
    )
    assert rows(top_k.build_index(vectors_df).search(vectors_df, 5)) == [
        (1, 1, 2, -6),
        (2, 1, 1, -6),
    ]


def test_bounds_from_earlier_trees_prune_candidates(spark, monkeypatch):
    counts = []
    original_candidates = top_k.VectorIndex.candidates

    def spy_on_candidates(*args):
        candidates_df = original_candidates(*args)
        counts.append(candidates_df.count())
        return candidates_df

    monkeypatch.setattr(top_k.VectorIndex, "candidates", spy_on_candidates)
    vectors = dict(
        enumerate(np.random.default_rng(3).integers(-999, 999, (4000, 4)).tolist())
    )
    vectors_df = spark.createDataFrame(
        list(vectors.items()), "vec_id bigint, vector array<bigint>"
    )
    index = top_k.build_index(vectors_df, shard_values=160, page_size=8)
    assert rows(index.search(vectors_df.filter("vec_id < 20"), 5)) == brute_force_top_k(
        vectors, range(20), 5
    )
    assert sum(counts) < 0.2 * index.shards * 20 * 5


def test_tree_search_returns_only_scores_above_threshold():
    ids = np.arange(1, 101)
    tree = MTree.load(ids, ids[:, None], page_size=4)
    queries = np.ones((3, 1), np.int64)
    thresholds = np.array([0, 98, 500])
    results = TopKSearch(tree, np.array([-1, -2, -3]), queries, 3, thresholds).run()
    assert results["query_id"].tolist() == [-1, -1, -1, -2, -2]
    assert results["score"].tolist() == [100, 99, 98, 100, 99]


@pytest.mark.parametrize("page_size", [8, 64])
def test_pruning_skips_most_dot_products_on_clustered_vectors(page_size):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(40, 8))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    vectors = (
        centroids[rng.integers(40, size=3000)] + rng.normal(0, 5, (3000, 8))
    ).astype(np.int64)
    ids = np.arange(len(vectors))
    tree = MTree.load(ids, vectors, page_size)
    assert np.bincount(tree.page).max() <= page_size

    search = TopKSearch(tree, ids[:60], vectors[:60], 5)
    expected = brute_force_top_k(dict(enumerate(vectors.tolist())), range(60), 5)
    assert list(zip(*search.run().values())) == [
        (query_id, i, score) for query_id, _, i, score in expected
    ]
    assert search.computed < 0.15 * 60 * len(vectors)
