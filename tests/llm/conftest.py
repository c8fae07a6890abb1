"""Shared fixtures for the corpus tests."""

import pytest

from tests.llm.corpora import DOCUMENTS_SCHEMA, EMBEDDINGS_SCHEMA


@pytest.fixture(scope="session")
def empty_corpus_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for table_name, schema in (
        ("documents", DOCUMENTS_SCHEMA),
        ("embeddings", EMBEDDINGS_SCHEMA),
    ):
        spark.createDataFrame([], schema).write.parquet(
            f"{corpus_dir}/{table_name}.parquet"
        )
    return str(corpus_dir)


@pytest.fixture
def many_tasks(settings):
    """Force multiple shuffle partitions and disable automatic broadcast joins for small tables."""
    settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
