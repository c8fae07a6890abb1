"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of `(spark, docs, sf_dir)` that receives the full output of the previous
stage. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from ticketloom.llm import jobs, language_id, mixing, secret_scan, simhash
from ticketloom.llm.corpus import store
from ticketloom.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or match none of the languages labelled in `lang`."""
    prediction = language_id.fit_identifier(docs).identify(col("text"))
    return docs.filter(~prediction["rejected"])


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the document with the smallest id in each cluster."""
    return simhash.drop_near_duplicates(docs)


def mask_live_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact owner-specific credentials that look live. Keep all rows and widely copied examples."""
    live_secrets = secret_scan.find_secrets(docs).filter(col("verdict") == "live")
    return secret_scan.redact(docs, live_secrets).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the corpus to match the source weights, including each document up to three times."""
    mix = mixing.mix_sources(docs, mixing.cyclic_weights(jobs.SOURCE_WEIGHTS))
    return mix.documents().select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each piece of each row, including duplicates, a position in a training sequence."""
    return jobs.build_packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", mask_live_secrets),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents", spread=True)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
