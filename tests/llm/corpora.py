"""Small test corpora and reference implementations. All texts here are synthetic."""

import random
import re
from collections.abc import Hashable, Iterable
from string import ascii_lowercase, ascii_uppercase

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"

# Edge cases for word tokenization.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two\x0bWORDS",
    "É é\xa0x   😀\x1f\x00 İ ẞ ",
]

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    "doc row row_id size spans start end component fingerprint bucket block digest piece length "
    "offset sequence_id position lot found count word score owner weight target node kind rank "
    "vector"
).split()

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing ASCII letters only."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def random_text(
    rng: random.Random, num_words: int, alphabet: str = ascii_lowercase
) -> str:
    """Generate a text of `num_words` random words."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, prefix: str = "changed") -> str:
    """Replace the word at each given position with `prefix` followed by its index."""
    return " ".join(
        f"{prefix}{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text, lang, source) tuples; omitted fields are null."""
    return with_conflicting_columns(
        spark.createDataFrame(
            [(*row, None, None, None)[:5] for row in rows], DOCUMENTS_SCHEMA
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add non-comparable map columns whose names collide with internal ones or contain a dot."""
    map_col = create_map(lit("extra"), lit(1))
    return df.withColumns(
        {name: map_col for name in [*_CONFLICTING_COLUMNS, "dotted.name"]}
    )


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read all rows of an input table as dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def reference_component_ids(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in parent}
