"""Score full documents with a GRU language model trained on the corpus itself.

A text is tokenized into ASCII-lowercased words followed by an end token. The network (see `gru`)
predicts symbols: the end token, one of the most frequent words, or a word-shape bucket for all
other words. Within a bucket, a word's probability comes from its corpus-wide count with add-one
smoothing, so every word has a probability regardless of vocabulary size, including unseen words.

Training uses every document: each task trains on its own partition, and the weights are averaged
after each round. Only a bounded head vocabulary of the most frequent words is sent to the tasks.
It covers the hot keys; counts for the remaining tail words are looked up with a join.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from ticketloom.llm import batches as ragged
from ticketloom.llm.corpus import store
from ticketloom.llm.gru import END_SYMBOL, Network, NetworkConfig
from ticketloom.operators.joins import join_group_columns

# (document fraction, learning rate) per round. Early rounds are short so that hidden units align
# across tasks before the tasks train independently for longer.
TRAINING_ROUNDS = ((0.04, 0.02), (0.16, 0.015), (0.8, 0.005))

_END_TOKEN = "\n"
_MAX_HEAD_WORD_LENGTH = 64
_CHUNK_BYTES = 8 * ragged.MEGABYTE


@dataclass(frozen=True)
class Vocabulary:
    """The head vocabulary: frequent `words` with their `counts` and `symbols`, end token first.

    `masses` holds each symbol's total add-one smoothed token count, including tail words.
    """

    words: pa.Array
    counts: np.ndarray
    symbols: np.ndarray
    masses: np.ndarray

    def encode(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
        """Return the text lengths in tokens, each token's symbol and count, and the tail words.

        Tail words (those outside the head vocabulary) get a count of 0.
        """
        words, lengths = ragged.split_words(pc.ascii_lower(texts))
        indices = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        is_tail = indices < 0
        tail_words = words.filter(pa.array(is_tail))
        symbols = self.symbols[indices]
        counts = self.counts[indices]
        symbols[is_tail], counts[is_tail] = (
            _word_shape_bucket(tail_words, len(self.masses)),
            0,
        )
        ends = np.cumsum(lengths)
        with_ends = np.insert(symbols, ends, END_SYMBOL), np.insert(
            counts, ends, self.counts[0]
        )
        return lengths + 1, *with_ends, tail_words


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its materialized token `counts`.

    `tokens` and `distinct` are the total and distinct token counts of the training data.
    """

    shape: NetworkConfig
    weights: np.ndarray
    vocabulary: Vocabulary
    counts: DataFrame
    tokens: int
    distinct: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each row.

        `score` is the model's log10 probability of the full, untruncated text, and `base_score` is
        the same under an add-one smoothed unigram model. A null or blank text has only the end
        token. Rows are scored independently, so IDs may be duplicated or null.
        """
        partial = store(self._score_in_tasks(docs), "scores")
        tail_words = partial.select("row_id", explode("rare").alias("word"))
        tail_scores = (
            join_group_columns(
                tail_words, self.counts.select("word", "count"), ["word"]
            )
            .groupBy("row_id")
            .agg(
                count("*").alias("rare_known"),
                F.sum(log10(col("count") + 1)).alias("more"),
            )
        )
        combined = partial.join(tail_scores, "row_id", "left").fillna(
            0, ["rare_known", "more"]
        )
        log_counts = col("log_counts") + col("more")
        log_total = float(np.log10(self.tokens + self.distinct + 1))
        return combined.select(
            "doc_id",
            "n_tokens",
            (col("known") + col("rare_known")).alias("n_known"),
            (log_counts - col("n_tokens") * log_total).alias("base_score"),
            (log_counts + col("log_shares")).alias("score"),
        )

    def _score_in_tasks(self, docs: DataFrame) -> DataFrame:
        config = self.shape
        weights = self.weights
        vocabulary = self.vocabulary

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            network = Network(config, weights)
            log_masses = np.log(vocabulary.masses.clip(1))
            for chunk in ragged.rebatch_by_text_size(batches, _CHUNK_BYTES):
                lengths, symbols, counts, tail_words = vocabulary.encode(chunk["text"])
                log_ratios = (
                    network.log_probabilities(symbols, lengths) - log_masses[symbols]
                )
                n_known = ragged.segment_sums(counts > 0, lengths, np.int64)
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "n_tokens": lengths,
                        "known": n_known,
                        "log_counts": ragged.segment_sums(
                            np.log10(counts + 1), lengths
                        ),
                        "log_shares": ragged.segment_sums(log_ratios, lengths)
                        / np.log(10),
                        "rare": ragged.to_list_array(
                            tail_words.cast(pa.string()), lengths - n_known
                        ),
                    }
                )

        scored = docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
            score_partition,
            "doc_id bigint, n_tokens bigint, known bigint, log_counts double, log_shares double, "
            "rare array<string>",
        )
        return scored.withColumn("row_id", monotonically_increasing_id())


def train_language_model(
    docs: DataFrame,
    config: NetworkConfig = NetworkConfig(),
    rounds: Sequence[tuple[float, float]] = TRAINING_ROUNDS,
    head_words: int = 1 << 18,
    seed: int = 0,
) -> LanguageModel:
    """Count tokens and train a language model on the full `text` of every row.

    Null texts are treated as empty, and rows are not deduplicated. Documents are assigned to
    `rounds` by hash, in proportion to each round's fraction. Counts for at most `head_words` words
    of up to 64 bytes each are held in memory; this limit only affects performance. With no
    documents, all tokens are unknown and the network keeps its initial weights.
    """
    counts = store(_count_tokens(docs, config), "token-counts")
    vocabulary, n_tokens, n_distinct = _build_vocabulary(counts, config, head_words)
    weights = config.initial_weights(vocabulary.masses, seed)
    split_key = pmod(xxhash64(lit(seed), "doc_id"), lit(1 << 30)) / (1 << 30)
    bounds = np.cumsum([0, *(fraction for fraction, _ in rounds)])
    bounds = (bounds / bounds[-1]).tolist()
    for low, high, (_, lr) in zip(bounds, bounds[1:], rounds):
        round_texts = docs.filter((split_key >= low) & (split_key < high)).select(
            "text"
        )
        weights = _train_round(round_texts, config, weights, vocabulary, lr)
    return LanguageModel(config, weights, vocabulary, counts, n_tokens, n_distinct)


def _count_tokens(docs: DataFrame, config: NetworkConfig) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in ragged.rebatch_by_text_size(batches, _CHUNK_BYTES):
            words, counts = pc.value_counts(
                ragged.split_words(pc.ascii_lower(chunk["text"]))[0]
            ).flatten()
            words = pa.concat_arrays([words.cast(pa.string()), pa.array([_END_TOKEN])])
            buckets = _word_shape_bucket(words, config.symbols)
            counts = np.append(counts, len(chunk))
            yield pa.record_batch({"word": words, "group": buckets, "n": counts})

    partial = docs.select("text").mapInArrow(
        count_partition, "word string, group smallint, n bigint"
    )
    return partial.groupBy("word", "group").agg(F.sum("n").alias("count"))


def _word_shape_bucket(words: pa.Array, n_symbols: int) -> np.ndarray:
    """Hash each word's first two bytes and trailing punctuation to a symbol in the upper half."""
    data = words.cast(pa.large_binary())
    offsets = np.frombuffer(data.buffers()[1], np.int64)[
        data.offset : data.offset + len(data) + 1
    ]
    raw = np.frombuffer(data.buffers()[2], np.uint8)
    first, last = offsets[:-1], offsets[1:] - 1
    byte0, byte1, last_byte = raw[
        np.stack([first, np.minimum(first + 1, last), last])
    ].astype(np.uint32)
    key = byte0 << 16 | byte1 << 8 | np.where(last_byte < ord("0"), last_byte, 0)
    n_buckets = n_symbols // 2
    return (
        n_symbols - n_buckets + (key * np.uint32(0x9E3779B1) >> 16) % n_buckets
    ).astype(np.int16)


def _build_vocabulary(
    counts: DataFrame, config: NetworkConfig, head_words: int
) -> tuple[Vocabulary, int, int]:
    """Return the head vocabulary, the total token count and the distinct token count."""
    is_end = col("word") == _END_TOKEN
    bucket = when(is_end, END_SYMBOL).otherwise(col("group"))
    totals = counts.groupBy(bucket).agg(F.sum("count"), count("*")).collect()
    masses = np.zeros(config.symbols, np.int64)
    n_dedicated = config.symbols - config.symbols // 2
    # Reserve one pseudocount in each word-shape bucket for unseen words.
    masses[n_dedicated:] = 1
    for symbol, n_tokens, n_distinct in totals:
        masses[symbol] += n_tokens + n_distinct

    head = _most_frequent(
        counts.filter(~is_end & (octet_length("word") <= _MAX_HEAD_WORD_LENGTH)),
        head_words,
    )
    words = pa.concat_arrays(
        [pa.array([_END_TOKEN]), *head["word"].cast(pa.string()).chunks]
    )
    head_counts = np.append(max(masses[END_SYMBOL] - 1, 0), head["count"].to_numpy())
    symbols = np.append(END_SYMBOL, head["group"].to_numpy()).astype(np.int16)
    dedicated_ids = np.arange(min(n_dedicated, len(words)))
    np.subtract.at(masses, symbols[dedicated_ids], head_counts[dedicated_ids] + 1)
    symbols[dedicated_ids], masses[dedicated_ids] = (
        dedicated_ids,
        head_counts[dedicated_ids] + 1,
    )
    vocabulary = Vocabulary(words, head_counts, symbols, masses)
    return vocabulary, sum(row[1] for row in totals), sum(row[2] for row in totals)


def _most_frequent(counts: DataFrame, max_rows: int) -> pa.Table:
    """Return up to `max_rows` top rows by count, using a histogram cutoff to avoid a full sort."""
    count_bin = floor(16 * log2("count"))
    histogram = sorted(counts.groupBy(count_bin).count().collect(), reverse=True)
    cutoff = np.searchsorted(
        np.cumsum([n_words for _, n_words in histogram]), max_rows, "right"
    )
    head = counts.filter(
        count_bin > (histogram[cutoff][0] if cutoff < len(histogram) else -1)
    )
    return head.toArrow().sort_by([("count", "descending"), ("word", "ascending")])


def _train_round(
    texts: DataFrame,
    config: NetworkConfig,
    weights: np.ndarray,
    vocabulary: Vocabulary,
    lr: float,
) -> np.ndarray:
    """Train on each partition from `weights` and average the results, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, n_tokens = Network(config, weights), 0
        for chunk in ragged.rebatch_by_text_size(batches, _CHUNK_BYTES):
            symbols = vocabulary.encode(chunk["text"])[1]
            network.learn(symbols, lr)
            n_tokens += len(symbols)
        if n_tokens:
            yield pa.record_batch({"tokens": [n_tokens], "weights": [network.w.flat]})

    weighted_mean = F.sum(col("weight").cast("double") * col("tokens")) / F.sum(
        "tokens"
    )
    averaged = (
        texts.mapInArrow(train_partition, "tokens bigint, weights array<float>")
        .select("tokens", posexplode("weights").alias("position", "weight"))
        .groupBy("position")
        .agg(weighted_mean.cast("float").alias("weight"))
        .toArrow()
    )
    return (
        averaged.sort_by("position")["weight"].to_numpy() if len(averaged) else weights
    )
