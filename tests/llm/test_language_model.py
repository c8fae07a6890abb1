"""Test the GRU language model against reference implementations and on held-out likelihood."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.helpers import rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text, read_rows, words
from ticketloom.llm import jobs
from ticketloom.llm.gru import END_SYMBOL, Network, NetworkConfig
from ticketloom.llm.language_model import train_language_model

SMALL_CONFIG = NetworkConfig(classes=3, members=4, embedding=3, hidden=5, window=4)


def reference_unigram_stats(train_texts, texts):
    counts = Counter(token for text in train_texts for token in [*words(text), None])
    total = counts.total() + len(counts) + 1
    for text in texts:
        token_counts = [counts[token] for token in [*words(text), None]]
        base_score = sum(math.log10((count + 1) / total) for count in token_counts)
        yield len(token_counts), sum(
            count > 0 for count in token_counts
        ), pytest.approx(base_score)


def random_network():
    return Network(
        SMALL_CONFIG,
        np.random.default_rng(1).normal(0, 0.7, len(SMALL_CONFIG.views().flat)),
    )


def reference_forward_pass(w, document):
    def log_softmax(logits):
        return logits - np.log(np.exp(logits).sum())

    state = np.zeros(SMALL_CONFIG.hidden)
    for prev_symbol, symbol in zip([END_SYMBOL, *document], document):
        input_proj = np.split(
            w.from_input @ w.embed[prev_symbol] + w.gate_bias[:, 0], 3
        )
        hidden_proj = np.split(w.from_state @ state, 3)
        update, reset = (
            1 / (1 + np.exp(-2 * (input_proj[i] + hidden_proj[i]))) for i in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, member_id = divmod(symbol, SMALL_CONFIG.members)
        class_log_prob = log_softmax(w.to_class @ state + w.class_bias[:, 0])[class_id]
        member_log_prob = log_softmax(
            w.to_member[class_id] @ state + w.member_bias[class_id, :, 0]
        )[member_id]
        yield class_log_prob + member_log_prob


def test_job_matches_reference_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, sample_dir
):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    held_out_ids = {i for i in texts if zlib.crc32(b"%d" % i) % 7 == 2}
    train_texts = [text for i, text in texts.items() if i not in held_out_ids]
    scores = jobs.score_documents(spark, sample_dir).orderBy("doc_id").collect()
    expected = reference_unigram_stats(train_texts, [texts[i] for i in sorted(texts)])
    assert [(row.n_tokens, row.n_known, row.base_score) for row in scores] == list(
        expected
    )
    assert {row.doc_id for row in scores if row.held_out} == held_out_ids
    assert {row.train_tokens for row in scores} == {
        sum(len(words(text)) + 1 for text in train_texts)
    }
    test_scores = [row for row in scores if row.held_out]
    assert sum(row.score - row.base_score for row in test_scores) > 0.2 * sum(
        r.n_tokens for r in test_scores
    )


def test_handles_edge_case_rows_and_out_of_vocabulary_words(spark, many_tasks):
    rng = random.Random(2)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, 50, "ab") for _ in range(40)),
        "x" * 500,
        "one",
    ]
    model = train_language_model(
        documents(spark, [(None, t) for t in train_texts]), SMALL_CONFIG, head_words=9
    )
    assert len(model.vocabulary.words) <= 10
    assert (
        model.vocabulary.masses.sum()
        == model.tokens + model.distinct + SMALL_CONFIG.symbols // 2
    )

    texts = [*EDGE_CASE_TEXTS, "x" * 500, "never seen", random_text(rng, 30_000, "abc")]
    scores = rows(
        model.score(documents(spark, [(None, "one"), *enumerate(texts), (8, texts[8])]))
    )
    assert [row[1:4] for row in scores] == list(
        reference_unigram_stats(train_texts, ["one", *texts, texts[8]])
    )
    assert all(-math.inf < row[4] < 0 for row in scores)
    assert scores[-1][4] == pytest.approx(scores[-2][4])


def test_word_order_is_learned(spark):
    docs = documents(
        spark, [(i, "red green blue " * (1 + i % 9)) for i in range(600)]
    ).coalesce(2)
    test_docs = documents(
        spark, enumerate(["red green blue " * 4, "red blue green " * 4])
    )
    ordered, shuffled = (
        train_language_model(docs).score(test_docs).orderBy("doc_id").collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < ordered.base_score < ordered.score


def test_hidden_state_persists_across_windows_and_resets_between_documents():
    network = random_network()
    rng = np.random.default_rng(3)
    texts = [
        [*rng.integers(1, SMALL_CONFIG.symbols, size), END_SYMBOL]
        for size in (0, 5000, 3, 0, 700, 41, 4000)
    ]
    actual = network.log_probabilities(
        np.concatenate(texts), np.array([len(t) for t in texts])
    )
    expected = [
        log_prob
        for text in texts
        for log_prob in reference_forward_pass(network.w, text)
    ]
    assert actual == pytest.approx(expected, abs=1e-4)


def test_gradient_matches_finite_differences():
    network = random_network()
    rng = np.random.default_rng(4)
    window = (
        *rng.integers(0, SMALL_CONFIG.symbols, (2, 6, 7)),
        rng.normal(size=(SMALL_CONFIG.hidden, 7)),
    )
    gradient = network.loss_and_gradient(*window)[1]
    perturbations = 1e-6 * np.eye(len(gradient))
    loss_plus, loss_minus = (
        np.array(
            [
                Network(SMALL_CONFIG, w).loss_and_gradient(*window)[0]
                for w in network.w.flat + sign * perturbations
            ]
        )
        for sign in (1, -1)
    )
    assert gradient == pytest.approx((loss_plus - loss_minus) / 2e-6, abs=1e-7)
