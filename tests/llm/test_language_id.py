"""Test the held-out accuracy and rejection rules of language identification."""

import random
import tracemalloc
import unicodedata
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr

from tests.helpers import get_executed_plan, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text, read_rows
from ticketloom.llm import jobs, language_id, ngrams
from ticketloom.llm.ngrams import count_ngrams

# Alphabets for synthetic languages; "ab" is written in two scripts.
LATIN = "aeioulmn"
GREEK = "αβγδεζηθ"
OTHER = "rstkpbdg"
UNKNOWN = "жщфцчшыю"


def predict_languages(spark, model, texts):
    docs = documents(spark, enumerate(texts))
    predictions = docs.select("doc_id", model.identify(col("text")).alias("found"))
    return [row.found for row in predictions.orderBy("doc_id").collect()]


def reference_ngram_counts(text):
    """Return sorted (feature, count) pairs for a text, computed one character at a time."""
    padded = f" {text or ''} "
    codes = [
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else 0 for c in padded
    ]
    counts = Counter()
    for prev_code, code, next_code in zip(codes, codes[1:], codes[2:]):
        ngram_hash = 1
        for code_point in (code, next_code, prev_code) if code else ():
            ngram_hash = (
                ((ngram_hash ^ (ngram_hash >> 15)) + code_point) * 0x9E3779B1 % 2**32
            )
            counts[ngram_hash * ngrams.NUM_FEATURES >> 32] += 1
    return sorted(counts.items())


def test_held_out_documents_are_identified_and_accepted(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")
    }
    predictions = jobs.identify_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.98
    )
    assert np.mean([row.rejected for row in predictions]) <= 0.02


def test_handles_multiple_scripts_label_noise_and_unknown_languages(spark):
    rng = random.Random(1)
    labelled_alphabets = (
        [(LATIN, "ab")] * 70 + [(GREEK, "ab")] * 50 + [(OTHER, "cd")] * 99
    )
    labelled_alphabets += [(OTHER, "ab")] * 9
    input_rows = [
        (i, random_text(rng, rng.randint(3, 80), alphabet), lang)
        for i, (alphabet, lang) in enumerate(labelled_alphabets)
    ]
    input_rows += [
        (None, None, "ab"),
        (1, "123", "digits"),
        (2, random_text(rng, 50, UNKNOWN), None),
    ]
    input_rows += [(7, "zzz yyy xxx www", "copies")] * 400
    model = language_id.fit_identifier(
        documents(spark, input_rows), sample_per_language=200
    )
    assert model.languages == ["ab", "cd", "copies"]

    known_texts = [
        random_text(rng, num_words, alphabet)
        for alphabet in (LATIN, GREEK, OTHER)
        for num_words in (4, 60)
    ]
    long_text = f"{random_text(rng, 2000, LATIN)} {random_text(rng, 250_000, OTHER)}"
    predictions = predict_languages(
        spark, model, [*known_texts, known_texts[1].upper(), long_text, "xxx zzz"]
    )
    assert [row.lang for row in predictions] == ["ab"] * 4 + ["cd"] * 2 + [
        "ab",
        "cd",
        "copies",
    ]
    assert not any(row.rejected for row in predictions)
    assert predictions[6].score == predictions[1].score
    # A single centroid shared by the two scripts could not score this high on both.
    assert min(predictions[1].score, predictions[3].score) > 0.71

    unknown_pred, *no_letter_preds = predict_languages(
        spark, model, [random_text(rng, 60, UNKNOWN), None, "", " 12 !́ 😀"]
    )
    assert unknown_pred.rejected and unknown_pred.lang in model.languages
    assert {row[:3] for row in no_letter_preds} == {("und", 0.0, True)}


def test_model_fit_without_labels_predicts_undetermined(spark):
    model = language_id.fit_identifier(documents(spark, [(1, "no label", None)]))
    assert predict_languages(spark, model, ["no label"])[0][:3] == ("und", 0.0, True)


def test_job_scores_texts_in_one_pass(spark, small_dir, monkeypatch):
    calls = []
    original_identify = language_id.LanguageIdentifier.identify

    def identify_spy(model, text):
        calls.append(str(text))
        return original_identify(model, text)

    monkeypatch.setattr(language_id.LanguageIdentifier, "identify", identify_spy)
    assert "Python" not in get_executed_plan(jobs.identify_languages(spark, small_dir))
    assert len(calls) == 1


@pytest.mark.parametrize("label", ["cd", "und"])
@pytest.mark.parametrize("chosen", ["doc_id % 4 > 0", "false"])
def test_fit_and_identify_matches_separate_steps(spark, label, chosen):
    # Synthetic unknown-language, mixed and edge-case texts, with null and duplicate ids and labels.
    rng = random.Random(4)
    labelled_alphabets = [(LATIN, "ab"), (OTHER, label), (LATIN, None)] * 40
    labelled_alphabets += [(UNKNOWN, None), (LATIN + UNKNOWN, None), (GREEK, "ab")] * 4
    input_rows = [
        (i, random_text(rng, rng.randint(1, 80), alphabet), lang)
        for i, (alphabet, lang) in enumerate(labelled_alphabets)
    ]
    input_rows += [
        (i, text, label)
        for i in (None, 1, 4)
        for text in (*EDGE_CASE_TEXTS, "123", "r")
    ]
    docs = documents(spark, input_rows + input_rows[:9])
    train_filter = expr(chosen)

    model = language_id.fit_identifier(docs.filter(train_filter))
    expected = rows(docs.select("doc_id", model.identify(col("text"))))
    assert rows(language_id.fit_and_identify(docs, train_filter)) == expected
    assert any(pred.rejected and pred.score > 0 for _, pred in expected) == (
        chosen != "false"
    )


def test_ngrams_do_not_cross_word_or_text_boundaries():
    counts, letter_counts = count_ngrams(pa.array(["Ab, ab", None, "ab"]))
    assert (letter_counts.tolist(), counts.lengths.tolist()) == ([4, 0, 2], [6, 0, 6])
    assert counts.weights.tolist() == [2] * 6 + [1] * 6
    assert counts.features[:6].tolist() == counts.features[6:].tolist()


@pytest.mark.parametrize("block", [1, 2, 7])
@pytest.mark.parametrize(
    "texts", [[None], ["12 34"], ["Abab abc, é", "", "x" * 30, "b a"]]
)
def test_ngram_counts_are_independent_of_block_size(monkeypatch, block, texts):
    def compute_counts():
        counts, letter_counts = count_ngrams(pa.array(texts, pa.string()))
        return [array.tolist() for array in (*vars(counts).values(), letter_counts)]

    expected = compute_counts()
    monkeypatch.setattr(ngrams, "_CHARACTERS_AT_ONCE", block)
    assert compute_counts() == expected


@pytest.mark.parametrize("piece", [1, 5, 40, 10_000])
def test_chunked_ngram_counts_match_reference(monkeypatch, piece):
    # Synthetic data: ordinary texts surrounded by edge cases, some of them duplicated.
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(random.Random(2), 60, GREEK),
        "12 34",
        "e\u0301 語𠀀",
        *EDGE_CASE_TEXTS,
    ]
    monkeypatch.setattr(ngrams, "_CHARACTERS_IN_CACHE", piece)
    counts, letter_counts = count_ngrams(pa.array(texts))
    actual = [
        list(zip(*row.values())) for row in pa.table(counts.columns()).to_pylist()
    ]
    assert actual == [reference_ngram_counts(text) for text in texts]
    assert letter_counts.tolist() == [
        sum(map(str.isalpha, text or "")) for text in texts
    ]


def test_ngram_counting_has_bounded_peak_memory():
    text = random_text(random.Random(3), 500, LATIN)
    texts = pa.array([text] * 300)
    tracemalloc.start()
    try:
        count_ngrams(texts)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 25 * len(text) * len(texts)
