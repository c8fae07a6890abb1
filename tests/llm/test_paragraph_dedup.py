"""Test paragraph deduplication against brute-force comparison and on injected duplicates."""

import random
from collections import defaultdict
from itertools import combinations, islice

import pytest

from tests.helpers import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    random_text,
    read_rows,
    reference_component_ids,
    words,
)
from ticketloom.llm import jobs
from ticketloom.llm.paragraph_dedup import remove_spans, find_duplicate_spans
from ticketloom.llm.shingles import Banding, ShingleBatch


def word_ngrams(text, n):
    tokens = words(text)
    return {tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1)}


def test_clusters_in_skewed_buckets_match_brute_force(spark, many_tasks):
    rng = random.Random(1)
    texts = []
    for num_variants in (80, 12, 3, 2, 1):
        base = random_text(rng, 70)
        edit_positions = (
            rng.sample(range(0, 70, 6), rng.randint(1, 3)) for _ in range(num_variants)
        )
        texts += [replace_words(base, *positions) for positions in edit_positions]
    shingle_sets = [word_ngrams(text, 5) for text in texts]
    similar_pairs = (
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if len(shingle_sets[a] & shingle_sets[b])
        / len(shingle_sets[a] | shingle_sets[b])
        >= 0.8
    )
    component_ids = reference_component_ids(range(len(texts)), similar_pairs)
    assert 10 < len(set(component_ids.values())) < 60

    docs = documents(spark, enumerate(texts))
    spans = find_duplicate_spans(docs, min_words=60, recall=0.99999, block_rows=8)
    assert rows(spans.select("doc.id", "original.doc.id")) == [
        p for p in component_ids.items() if p[0] != p[1]
    ]


def test_removes_injected_duplicates_and_preserves_other_text(spark):
    rng = random.Random(2)
    paragraph = random_text(rng, 90, "aé😀bc")
    passage = random_text(rng, 51)
    short_line = random_text(rng, 12)
    unique_texts = [random_text(rng, 40) for _ in range(8)]
    unchanged_texts = [
        f"{short_line}\n{paragraph}\n{unique_texts[0]} {passage} {unique_texts[1]}",
        f"{unique_texts[2]}\n{short_line}\n",
        replace_words(paragraph, *range(0, 90, 9)),
        *EDGE_CASE_TEXTS,
    ]
    long_text = random_text(rng, 250_000)
    expected_by_input = {
        f"{unique_texts[3]}\n{replace_words(paragraph, 45)}\nü end": f"{unique_texts[3]}\nü end",
        f"{unique_texts[4]}\n{unique_texts[4].upper()}": f"{unique_texts[4]}\n",
        f"{long_text}\n{paragraph}": f"{long_text}\n",
        paragraph: "",
        f"{unique_texts[5]} {passage.replace(' ', chr(10), 30)} {unique_texts[6]}": f"{unique_texts[5]} {unique_texts[6]}",
    }
    texts = [*unchanged_texts, *expected_by_input]
    docs = documents(spark, [*enumerate(texts), (0, texts[0]), (None, unique_texts[7])])
    cleaned = remove_spans(docs, find_duplicate_spans(docs))
    assert cleaned.dtypes[:-1] == docs.dtypes

    actual = [text for _, text in rows(cleaned.select("doc_id", "text"))]
    assert actual == [
        unique_texts[7],
        texts[0],
        *unchanged_texts,
        *expected_by_input.values(),
    ]


def split_into_lines(text, *lengths):
    word_iter = iter(text.split(" "))
    return "\n".join(" ".join(islice(word_iter, length)) for length in lengths)


def assert_cleaned(spark, cases):
    texts, expected = zip(*cases)
    docs = documents(spark, enumerate(texts))
    cleaned = remove_spans(docs, find_duplicate_spans(docs))
    assert rows(cleaned.select("doc_id", "text")) == list(enumerate(expected))


def test_fully_removes_duplicate_short_texts_and_keeps_originals(spark):
    # The texts and their modified copies are synthetic.
    rng, cases = random.Random(6), []
    for lengths in ([1], [2, 2], [5], [12], [21, 16], [3, 44], [44, 3], [10] * 5):
        line = random_text(rng, sum(lengths))
        text = split_into_lines(line, *lengths)
        cases += [(text, text), (text, ""), (f"{line.upper()}\n\n", "")]
    base = random_text(rng, 49)
    repeated_line = random_text(rng, 24)
    cases += [
        (split_into_lines(base, 12, 25, 12),) * 2,
        (split_into_lines(replace_words(base, 48), 20, 20, 9), ""),
    ]
    cases += [(f"title\n{repeated_line}\n{repeated_line}", f"title\n{repeated_line}\n")]
    cases += [
        (text, text) for text in ("a b", "b a", "a b c", "ab", " \n", " \n", "", "")
    ]
    assert_cleaned(spark, cases)


def test_groups_short_lines_into_paragraphs_and_keeps_incidental_matches(spark):
    # The texts and their modified copies are synthetic.
    rng = random.Random(7)
    base = random_text(rng, 32)
    line = random_text(rng, 13)
    phrase = random_text(rng, 3)
    unique_texts = [random_text(rng, 40) for _ in range(7)]
    long_text = random_text(rng, 90)
    paragraph, near_duplicate = (
        split_into_lines(text, 8, 8, 8, 8) for text in (base, replace_words(base, 0))
    )
    other_paragraph = split_into_lines(random_text(rng, 24), 8, 8, 8)
    double_spaced = paragraph.replace("\n", "\n\n")
    cases = [
        (f"{unique_texts[0]}\n{paragraph}\n{line}\n{phrase}",) * 2,
        (
            f"{unique_texts[1]}\n{near_duplicate}\n{unique_texts[2]}",
            f"{unique_texts[1]}\n{unique_texts[2]}",
        ),
        (f"{other_paragraph}\n\n{paragraph}", f"{other_paragraph}\n\n"),
        (f"{unique_texts[3]}\n{double_spaced}", f"{unique_texts[3]}\n"),
        (
            f"{unique_texts[4]}\n{line}\n{unique_texts[5]}",
            f"{unique_texts[4]}\n{unique_texts[5]}",
        ),
        (phrase, phrase),
        (f"{phrase}\n{unique_texts[6]}",) * 2,
        (long_text, long_text),
        (f"title\n{long_text}", "title\n"),
        (f"title\n{long_text}", ""),
    ]
    assert_cleaned(spark, cases)


def test_removes_duplicate_passage_at_exact_word_boundaries(spark, many_tasks):
    rng = random.Random(5)
    texts, expected = [], []
    for passage_index in range(100):
        passage = random_text(rng, rng.randint(51, 140), "abcdé😀")
        for copy_index, variant in enumerate(
            (passage, passage.replace("a", "A"), passage)
        ):
            prefix, suffix = (
                "".join(
                    f"{side}{passage_index}.{copy_index}.{i} " for i in range(num_words)
                )
                for side, num_words in zip(
                    "xy", rng.sample([rng.choice([0, 1, 24, 25]), 60], 2)
                )
            )
            texts.append(
                f"{prefix}{variant.replace(' ', '  ' if copy_index == 2 else ' ')} {suffix}"
            )
            expected.append(prefix + suffix if copy_index else texts[-1])
    short_lines = "\n".join(random_text(rng, 9) for _ in range(8))
    repeated_passage = random_text(rng, 60)
    texts += [
        short_lines,
        short_lines,
        f"{repeated_passage} {repeated_passage} {repeated_passage}",
        "la " * 500,
    ]
    expected += [short_lines, "", f"{repeated_passage} ", "la " * 26]
    docs = documents(spark, enumerate(texts))
    cleaned = remove_spans(docs, find_duplicate_spans(docs))
    assert rows(cleaned.select("doc_id", "text")) == list(enumerate(expected))


def test_job_removes_long_duplicates_and_preserves_clean_documents(spark, small_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(small_dir, "documents")}
    result = (
        jobs.remove_repeated_paragraphs(spark, small_dir).orderBy("doc_id").collect()
    )
    assert [row.doc_id for row in result] == sorted(texts)
    seen_texts = set()
    seen_ngrams = set()
    doc_ids_by_ngram = defaultdict(set)
    for row in result:
        text = texts[row.doc_id]
        ngrams = word_ngrams(text, 12)
        if text in seen_texts:
            assert row.has_repeats and row.text == ""
        elif not ngrams & seen_ngrams and len(ngrams) >= len(words(text)) - 11:
            assert row.text == text
        assert row.removed_bytes == len(text.encode()) - len(row.text.encode())
        seen_texts.add(text)
        seen_ngrams |= ngrams
        for ngram in word_ngrams(row.text, 51) & word_ngrams(text, 51):
            doc_ids_by_ngram[ngram].add(row.doc_id)
    assert any(row.has_repeats for row in result)
    assert max(map(len, doc_ids_by_ngram.values())) == 1


def test_shared_word_sequence_always_produces_common_passage_digest():
    rng = random.Random(3)
    for _ in range(200):
        shared_text = random_text(rng, 51, "ab")
        texts = [
            f"{random_text(rng, rng.randrange(40))} {shared_text} {random_text(rng, rng.randrange(40))}"
            for _ in "ab"
        ]
        passages = ShingleBatch([text.encode() for text in texts], 5).passages(26)
        assert set.intersection(
            *(set(passages["digest"][passages["row"] == row]) for row in (0, 1))
        )


def test_tuned_banding_meets_target_recall_at_threshold():
    banding = Banding.tuned(0.8, 0.99, 40)
    rng = random.Random(4)
    # Changing one of 49 words leaves 40 of 50 shingles in common, a Jaccard similarity of 0.8.
    texts = [
        text.encode()
        for _ in range(2000)
        for base in [random_text(rng, 49)]
        for text in (base, replace_words(base, 24))
    ]
    bucket_keys = ShingleBatch(texts, 5).paragraphs(26, banding)["buckets"].to_pylist()
    assert (
        sum(bool(set(a) & set(b)) for a, b in zip(bucket_keys[::2], bucket_keys[1::2]))
        >= 0.985 * 2000
    )
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.tuned(0.1, 0.99, 4)
