"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Each
language is clustered into a few centroids so that different registers and scripts need not share
one mean. A text is assigned the language of the centroid with the highest cosine similarity, and is
rejected if that similarity is much lower than is typical for the language and text length.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    map_from_arrays,
    pmod,
    stddev_pop,
    try_element_at,
    when,
    xxhash64,
)

from ticketloom.llm.batches import (
    MEGABYTE,
    byte_lengths,
    slice_by_size,
    rebatch_by_text_size,
)
from ticketloom.llm.corpus import store
from ticketloom.llm.ngrams import NUM_FEATURES, SparseRows, count_ngrams

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_LENGTH_BANDS = 32
_MIN_TEXTS_PER_CENTROID = 25
_K_MEANS_ITERATIONS = 8
_MIN_DEVIATIONS = 3
_REJECTION_RATIO = 0.5


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted nearest-centroid language classifier.

    `centroids` holds one unit vector per column, and `owners` maps each centroid to its index in
    `languages`. `least_cosine` holds the rejection thresholds, with one row per language and one
    column per length band (log2 of the letter count).
    """

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    owners: np.ndarray
    least_cosine: np.ndarray

    def identify(self, text: Column) -> Column:
        """Return a struct of `lang`, cosine `score`, `rejected` and `length_band` for a full text.

        If the text is null or has no letters, or the model had no training data, the result is
        `und` with score 0 and is rejected. Other rejected texts keep their nearest language. Ties
        are broken by language name in code point order.
        """

        @arrow_udf("lang string, score double, rejected boolean, length_band bigint")
        def identify_batch(texts: pa.Array) -> pa.Array:
            slices = slice_by_size(byte_lengths(texts), MEGABYTE)
            return pa.concat_arrays(
                [self._identify(texts[row_slice]) for row_slice in slices]
            )

        # Mark the UDF nondeterministic so that filtering on its result does not evaluate it twice.
        return identify_batch.asNondeterministic()(text)

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        counts, n_letters = count_ngrams(texts)
        similarities = counts.tf_idf(self.idf).dot(self.centroids)
        lang_idx = self.owners[similarities.argmax(axis=1)]
        score = np.where(n_letters > 0, similarities.max(axis=1).clip(0, 1), 0).astype(
            np.float64
        )
        band = np.log2(n_letters.clip(1)).astype(np.int64)
        fields = {
            "lang": np.where(
                n_letters > 0, np.array(self.languages, object)[lang_idx], UNDETERMINED
            ),
            "score": score,
            "rejected": score <= self.least_cosine[lang_idx, band],
            "length_band": band,
        }
        return pa.record_batch(fields).to_struct_array()


def fit_identifier(
    labelled: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
    rejection_ratio: float = _REJECTION_RATIO,
) -> LanguageIdentifier:
    """Fit an identifier on rows with a non-null `lang` and at least one letter in `text`.

    Document frequencies and rejection thresholds use all of those rows. Centroids are fitted on
    about `sample_per_language` distinct texts per language, sampled by text hash. A text is
    rejected when its cosine similarity is both at most `rejection_ratio` times the mean for its
    language and length, and at least three standard deviations below that mean. The second
    condition avoids rejecting texts that are too short to score reliably.
    The model is sent to every task, so more than `MAX_LANGUAGES` languages raise an error.
    """
    sample_key = pmod(xxhash64("text"), lit(1 << 52)) / (1 << 52)
    labelled = labelled.select("lang", "text", sample_key.alias("lot")).filter(
        _is_training_example()
    )
    stats_df = labelled.groupBy("lang").agg(
        count("*").alias("texts"), F.min("lot").alias("lot")
    )
    lang_stats = stats_df.orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(lang_stats) > MAX_LANGUAGES:
        raise ValueError(f"`lang` has more than {MAX_LANGUAGES} values")
    languages = [row.lang for row in lang_stats] or [UNDETERMINED]
    idf = _compute_idf(labelled, sum(row.texts for row in lang_stats))
    # Always include the lowest sample key, so a language made up of duplicates is still sampled.
    cutoffs = (
        when(col("lang") == row.lang, max(sample_per_language / row.texts, row.lot))
        for row in lang_stats
    )
    sample = labelled.filter(col("lot") <= coalesce(*cutoffs, lit(0.0)))
    centroids, lang_indices = _fit_centroids(
        sample, languages, idf, centroids_per_language
    )
    model = LanguageIdentifier(
        languages,
        idf,
        centroids,
        lang_indices,
        np.zeros((len(languages), _LENGTH_BANDS)),
    )
    if rejection_ratio == 0:
        # All thresholds are 0 regardless of the scores, so skip scoring.
        return model
    scored = labelled.select("lang", model.identify(col("text")).alias("found"))
    return replace(
        model, least_cosine=_fit_rejection_thresholds(model, scored, rejection_ratio)
    )


def fit_and_identify(
    docs: DataFrame,
    is_train: Column,
    rejection_ratio: float = _REJECTION_RATIO,
    **options: int,
) -> DataFrame:
    """Fit on the `is_train` rows and return `doc_id` and the prediction (`found`) for every row.

    Equivalent to calling `fit_identifier` with `options` and then `identify`, but scores each text
    only once: the scores are materialized and reused to fit the rejection thresholds.
    """
    model = fit_identifier(docs.filter(is_train), rejection_ratio=0, **options)
    label = when(is_train & _is_training_example(), col("lang")).alias("lang")
    prediction = model.identify(col("text")).alias("found")
    scored = store(docs.select("doc_id", label, prediction), "languages")

    thresholds = _fit_rejection_thresholds(model, scored, rejection_ratio)
    thresholds_by_lang = map_from_arrays(lit(model.languages), lit(thresholds.tolist()))
    threshold = try_element_at(thresholds_by_lang, "found.lang")[
        col("found.length_band")
    ]
    rejected = col("found.rejected") | (col("found.score") <= threshold)
    return scored.select(
        "doc_id", col("found").withField("rejected", rejected).alias("found")
    )


def _is_training_example() -> Column:
    return col("lang").isNotNull() & col("text").rlike(r"\p{L}")


def _compute_idf(labelled: DataFrame, n_docs: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_FEATURES, np.int64)
        for chunk in rebatch_by_text_size(batches, MEGABYTE):
            counts += np.bincount(
                count_ngrams(chunk["text"])[0].features, minlength=NUM_FEATURES
            )
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    partial = labelled.select("text").mapInArrow(
        count_partition, "feature bigint, texts bigint"
    )
    totals = partial.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    doc_frequencies = np.zeros(NUM_FEATURES)
    doc_frequencies[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    return (1 + np.log((1 + n_docs) / (1 + doc_frequencies))).astype(np.float32)


def _fit_centroids(
    sample: DataFrame, languages: list[str], idf: np.ndarray, max_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_text_size(batches, MEGABYTE):
            vectors = count_ngrams(chunk["text"])[0].tf_idf(idf)
            yield pa.record_batch(
                {"lang": chunk["lang"], "lot": chunk["lot"], **vectors.columns()}
            )

    def cluster_language(group: pa.Table) -> pa.Table:
        sums = _spherical_k_means(
            SparseRows.from_columns(group.sort_by("lot")), max_clusters
        )
        lang_idx = languages.index(group["lang"][0].as_py())
        return pa.table({"owner": [lang_idx] * len(sums), "total": list(sums)})

    clusters = (
        sample.mapInArrow(
            vectorize,
            "lang string, lot double, features array<int>, weights array<float>",
        )
        .dropDuplicates(["lang", "lot"])
        .groupBy("lang")
        .applyInArrow(cluster_language, "owner bigint, total array<float>")
        .toArrow()
        .sort_by("owner")
    )
    if not len(clusters):
        return np.zeros((NUM_FEATURES, 1), np.float32), np.zeros(1, np.int64)
    lang_indices = clusters["owner"].to_numpy()
    sums = np.stack(clusters["total"].to_numpy())
    is_valid = _valid_cluster_mask(sums, lang_indices)
    return np.ascontiguousarray(_l2_normalize(sums[is_valid]).T), lang_indices[is_valid]


def _spherical_k_means(vectors: SparseRows, max_clusters: int) -> np.ndarray:
    """Return the vector sums of up to `max_clusters` clusters, using round-robin initialization."""
    k = int(np.clip(len(vectors) // _MIN_TEXTS_PER_CENTROID, 1, max_clusters))
    assignments = np.arange(len(vectors)) % k
    for _ in range(_K_MEANS_ITERATIONS):
        assignments = vectors.dot(_l2_normalize(vectors.sums(assignments, k)).T).argmax(
            axis=1
        )
    return vectors.sums(assignments, k)[np.unique(assignments)]


def _valid_cluster_mask(sums: np.ndarray, lang_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the clusters to keep, always including each language's largest.

    Smaller clusters that are closer to another language tend to hold mislabelled texts.
    """
    membership = lang_indices == np.unique(lang_indices)[:, None]
    nearest = np.unique(lang_indices)[
        (_l2_normalize(membership @ sums) @ sums.T).argmax(axis=0)
    ]
    largest = (membership * np.linalg.norm(sums, axis=1)).argmax(axis=1)
    return (nearest == lang_indices) | np.isin(np.arange(len(lang_indices)), largest)


def _fit_rejection_thresholds(
    model: LanguageIdentifier, scored: DataFrame, ratio: float
) -> np.ndarray:
    """Fit thresholds per language and length band from correct predictions, interpolating gaps."""
    mean = avg("found.score")
    stddev = stddev_pop("found.score")
    threshold_rows = (
        scored.filter("lang = found.lang")
        .groupBy("lang", "found.length_band")
        .agg(greatest(least(ratio * mean, mean - _MIN_DEVIATIONS * stddev), lit(0.0)))
        .collect()
    )
    thresholds = np.zeros_like(model.least_cosine)
    for lang_idx, language in enumerate(model.languages):
        observed = sorted(
            (band, value) for lang, band, value in threshold_rows if lang == language
        )
        thresholds[lang_idx] = np.interp(
            np.arange(_LENGTH_BANDS), *zip((-1, 0.0), *observed)
        )
    return thresholds


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True).clip(1e-30)
