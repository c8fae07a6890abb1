"""Test source mixing against a water-filling reference and fair queueing guarantees."""

import random
from collections import Counter
from itertools import cycle

import pytest

from tests.helpers import rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text, read_rows, words
from ticketloom.llm import jobs, mixing


def reference_targets(sizes, weights, budget):
    targets, active_sources = {}, set(sizes)
    while active_sources:
        level = (budget - sum(targets.values())) / sum(
            weights[s] for s in active_sources
        )
        capped_sources = {
            s for s in active_sources if level * weights[s] > 3 * sizes[s]
        }
        if not capped_sources:
            return targets | {s: level * weights[s] for s in active_sources}
        targets |= {s: 3 * sizes[s] for s in capped_sources}
        active_sources -= capped_sources
    return targets


def assert_meets_targets(report, input_rows):
    sizes = Counter()
    max_doc_sizes = Counter()
    sampled_sizes = Counter()
    for text, source in input_rows:
        sizes[source] += len(words(text))
        max_doc_sizes[source] = max(max_doc_sizes[source], len(words(text)))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes, dict(zip(sorted_sources, cycle([5, 2, 1]))), sizes.total()
    )
    assert Counter((r.size, r.source) for r in report) == Counter(
        (len(words(t)), s) for t, s in input_rows
    )
    for row in report:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken in {num_copies * row.size for num_copies in range(4)}
        sampled_sizes[row.source] += row.taken
    assert 0 <= sizes.total() - sampled_sizes.total() < max(max_doc_sizes.values())
    assert all(
        abs(sampled_sizes[s] - targets[s]) <= max_doc_sizes[s] + 0.02 * targets[s]
        for s in sizes
    )


def test_job_meets_source_targets(spark, sample_dir):
    input_rows = [
        (row["text"], row["source"]) for row in read_rows(sample_dir, "documents")
    ]
    assert_meets_targets(jobs.mix_to_weights(spark, sample_dir).collect(), input_rows)


def test_handles_skewed_small_empty_and_null_sources(spark, many_tasks):
    rng = random.Random(1)
    sources = (
        ["Z"] * 4 + ["a"] * 30 + ["hot"] * 400 + ["￮"] * 45 + ["😀"] * 90 + [None] * 60
    )
    input_rows = [
        (i, random_text(rng, rng.randint(1, 20)), None, source)
        for i, source in enumerate(sources)
    ]
    input_rows += [
        (1000 + i, text, None, "hot") for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    input_rows += [
        (2000, "", None, "😀 empty"),
        (None, "no id", None, "a"),
        *[input_rows[0]] * 2,
    ]
    docs = documents(spark, input_rows)
    mix = mixing.mix_sources(docs, mixing.cyclic_weights([5, 2, 1]))
    report = mix.report().collect()
    assert_meets_targets(report, [(text, source) for _, text, _, source in input_rows])

    mixed_docs = mix.documents().orderBy("position").select("row.*")
    assert mixed_docs.dtypes == docs.dtypes
    mixed_docs = mixed_docs.collect()
    assert Counter(r.doc_id for r in mixed_docs) == Counter(
        r.doc_id for r in report for _ in range(r.times)
    )
    # Fairness must hold for every prefix of the output, not just for the totals.
    targets = {row.source: row.target for row in report}
    running_totals = Counter()
    for row in mixed_docs:
        running_totals[row.source] += len(words(row.text))
        progress = running_totals.total() / sum(targets.values())
        assert all(
            abs(running_totals[s] - progress * targets[s]) <= 40 for s in targets
        )

    repartitioned_mix = mixing.mix_sources(
        docs.repartition(5), mixing.cyclic_weights([5, 2, 1])
    )
    assert rows(repartitioned_mix.report()) == rows(mix.report())


def test_named_weights_with_reduced_budget(spark):
    docs = documents(spark, [(i, "two words", None, "abc"[i % 3]) for i in range(120)])
    mix = mixing.mix_sources(docs, mixing.named_weights({"a": 2, "b": 1}), share=0.25)
    assert rows(mix.report().groupBy("source").sum("taken")) == [
        ("a", 40),
        ("b", 20),
        ("c", 0),
    ]
