"""Jobs that run the corpus operators on full input tables, each taking `(spark, data_dir)`.

`data_dir` contains `documents` (doc_id, text, lang, source, n_chars) and `embeddings` (vec_id,
embedding, label).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from ticketloom.llm import (
    embedding_dedup,
    language_id,
    language_model,
    mixing,
    packing,
    paragraph_dedup,
    secret_scan,
    simhash,
    tokenizing,
    top_k,
)
from ticketloom.llm.corpus import in_fold
from ticketloom.sources.tables import read_table

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
END_ID = 0

# DuckDB reference query for `search_top_scores`. Assumes all vectors have the same dimension.
TOP_SCORES_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT asked.vec_id AS query_id, other.vec_id,
        list_dot_product(asked.vector, other.vector)::BIGINT AS score
    FROM vectors AS asked JOIN vectors AS other ON asked.vec_id <> other.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a recurrent language model trained on 6/7 of the corpus."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(7, 2)
    model = language_model.train_language_model(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def remove_repeated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages that are exact or near duplicates of earlier ones."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    cleaned = paragraph_dedup.remove_spans(
        docs, paragraph_dedup.find_duplicate_spans(docs)
    )
    removed_bytes = aggregate(
        "removed", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return cleaned.select(
        "doc_id",
        (size("removed") > 0).alias("has_repeats"),
        size("removed").cast("bigint").alias("n_removed_spans"),
        removed_bytes.cast("bigint").alias("removed_bytes"),
        "text",
    )


def group_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label embeddings with cosine similarity >= 0.98 and keep one per group."""
    return embedding_dedup.near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def scan_for_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end` and count live and example secrets."""
    docs = _read_documents(spark, data_dir)
    doc_findings = secret_scan.findings_per_document(
        docs, secret_scan.find_secrets(docs)
    )

    def filter_by(field: str, value: object) -> Column:
        return F.filter("findings", lambda finding: finding[field] == value)

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    kinds = [rule.kind for rule in secret_scan.RULES if rule.base]
    return doc_findings.select(
        "doc_id",
        *(
            size(filter_by("kind", kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(filter_by("base", True)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
        *(
            size(filter_by("verdict", v)).cast("bigint").alias(f"n_{v}")
            for v in ("live", "example")
        ),
        format_spans(filter_by("verdict", "live")).alias("live_spans"),
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language using centroids fitted on 3/4 of the corpus."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    return language_id.fit_and_identify(docs, ~held_out).select(
        "doc_id",
        held_out.alias("held_out"),
        col("found.lang").alias("lang_pred"),
        "found.score",
        "found.rejected",
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and assign each piece a position in a 2048-token sequence."""
    return build_packing_plan(_read_documents(spark, data_dir))


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each piece of `docs` with its token ID checksum, assigned sequence and offset."""
    path = tokenizing.resolve_tokenizer_path(TOKENIZER, tokenizer_dir)
    pieces = tokenizing.tokenize_into_pieces(
        docs, path, SEQUENCE_LENGTH, END_ID, word_by_word=True
    )
    checksummed = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_pieces(checksummed, SEQUENCE_LENGTH)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest ID in its near-duplicate group."""
    groups = simhash.near_duplicates(_read_documents(spark, data_dir))
    return groups.withColumns(
        {
            "fingerprint": lower(lpad(F.hex("fingerprint"), 16, "0")),
            "kept": col("doc_id").eqNullSafe(col("component_id")),
        }
    )


def search_top_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a top-5 inner product search over all embeddings, using every 50th as a query."""
    vectors = top_k.quantize(read_table(spark, data_dir, "embeddings"), scale=256)
    return top_k.build_index(vectors).search(
        vectors.filter(col("vec_id") % 50 == 0), k=5
    )


def mix_to_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a reweighted corpus of the same size."""
    weight_fn = mixing.cyclic_weights(SOURCE_WEIGHTS)
    return mixing.mix_sources(_read_documents(spark, data_dir), weight_fn).report()


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", spread=True)
