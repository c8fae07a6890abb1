"""Detect credentials and distinguish live ones from examples by how widely they occur.

A key that appears under many owners was copied from documentation or a template. A key with a
single owner is probably live, no matter how many repositories contain it. The scan outputs only
hashes of the candidate values and uses only built-in Spark functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from ticketloom.llm.corpus import (
    to_keyed_rows,
    document_key,
    merge_spans,
    replace_spans,
    store,
)
from ticketloom.operators.joins import join_group_columns


@dataclass(frozen=True)
class SecretRule:
    """A regex whose capture `group` is a candidate if it has at least `min_length` characters.

    Matches of a `base` rule are always reported. Other rules report only matches that look live.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0
    base: bool = True


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
    # A long string of digits and mixed-case letters, typical of most API tokens.
    SecretRule(
        "opaque",
        r"(?<![\w-])(?=[\w-]{24})(?=[\w-]*[0-9])(?=[\w-]*[a-z])(?=[\w-]*[A-Z])[\w-]+",
        base=False,
    ),
)

# Common placeholders used instead of a real key.
_PLACEHOLDER = r"(?i)example|sample|dummy|placeholder|change_?me|redacted|your[_-]|xxxx"
_MIN_DISTINCT_CHARACTERS = 6


def find_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    example_owners: int = 3,
    example_repositories: int = 20,
) -> DataFrame:
    """Return one row per finding, with corpus-wide counts for its value and a `verdict`.

    Columns: `doc` (see `document_key`), `kind`, `base`, the match's `start` and exclusive `end` in
    code points, the value's UTF-8 span (`bytes`), its `secret_sha256`, the counts of distinct
    `owners` and `repositories` that contain it, and `verdict`:

    - `example`: found under at least `example_owners` owners, or under multiple owners in at least
      `example_repositories` repositories
    - `inert`: owner-specific, but a placeholder, a plain number or too repetitive to be a key
    - `live`: owner-specific and random-looking

    Matches are leftmost and do not overlap within a kind. Null and empty texts have no matches. A
    null owner counts as one owner, and a null repository as one repository per owner. Rows with
    the same ID and text share their findings.
    """
    candidates = store(_extract_candidates(docs, owner, repository), "candidates")
    secret_counts = (
        candidates.select("secret_sha256", "owner", "repository")
        .distinct()
        .groupBy("secret_sha256", "owner")
        .count()
        .groupBy("secret_sha256")
        .agg(count("*").alias("owners"), F.sum("count").alias("repositories"))
    )
    is_example = (col("owners") >= example_owners) | (
        (col("owners") > 1) & (col("repositories") >= example_repositories)
    )
    verdict = when(is_example, "example").when(col("random"), "live").otherwise("inert")
    return (
        join_group_columns(
            _with_match_offsets(candidates), secret_counts, ["secret_sha256"]
        )
        .withColumn("verdict", verdict)
        .filter("base OR verdict = 'live'")
        .drop("random")
    )


def findings_per_document(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return each input row's `doc_id` with its `findings`, sorted by start, then `RULES` order."""
    rule_index = array_position(lit([rule.kind for rule in RULES]), col("kind")).alias(
        "rule"
    )
    finding = struct(
        "start", rule_index, "end", "kind", "base", "verdict", "owners", "repositories"
    )
    grouped = findings.groupBy("doc").agg(
        sort_array(collect_list(finding)).alias("findings")
    )
    return join_group_columns(
        docs.select(document_key()), store(grouped, "findings"), ["doc"], "left"
    ).select(
        col("doc.id").alias("doc_id"), coalesce("findings", array()).alias("findings")
    )


def redact(docs: DataFrame, findings: DataFrame, mask: str = "[REDACTED]") -> DataFrame:
    """Mask the values of `findings` in `text`, keeping all rows and columns of `docs`."""
    spans = store(merge_spans(findings.select("doc", "bytes.*")), "redactions")
    text = replace_spans(col("row.text"), col("spans"), mask)
    return (
        join_group_columns(to_keyed_rows(docs, document_key()), spans, ["doc"], "left")
        .select(col("row").withField("text", text).alias("row"))
        .select("row.*")
    )


def _extract_candidates(docs: DataFrame, owner: str, repository: str) -> DataFrame:
    """Extract all rule matches, with lengths but no offsets. Too-short values get a null hash."""
    source_columns = col(owner).alias("owner"), col(repository).alias("repository")
    matches = concat(*(_extract_matches(col("text"), rule) for rule in RULES))
    return docs.select(document_key(), *source_columns, "text").select(
        "doc", "owner", "repository", inline(matches)
    )


def _extract_matches(text: Column, rule: SecretRule) -> Column:
    def build_match_struct(parts: Column, index: Column) -> Column:
        match = parts["match"]
        value = parts["value"]
        before = parts["before"]
        return struct(
            lit(rule.kind).alias("kind"),
            lit(rule.base).alias("base"),
            index.alias("number"),
            length(match).alias("length"),
            octet_length(value).alias("value_bytes"),
            (length(before) + length(match)).alias("advance"),
            (octet_length(before) + octet_length(match)).alias("advance_bytes"),
            when(length(value) >= rule.min_length, sha2(value, 256)).alias(
                "secret_sha256"
            ),
            _looks_random(value).alias("random"),
        )

    # Most texts have no match; the `rlike` guard below ensures they are scanned only once.
    pattern = lit(rule.pattern)
    parts = arrays_zip(
        regexp_extract_all(text, pattern, 0).alias("match"),
        regexp_extract_all(text, pattern, rule.group).alias("value"),
        split(text, rule.pattern).alias("before"),
    )
    matches = transform(
        F.filter(parts, lambda x: x["match"].isNotNull()), build_match_struct
    )
    return when(text.rlike(rule.pattern), matches).otherwise(array())


def _looks_random(value: Column) -> Column:
    has_varied_chars = (
        size(array_distinct(split(value, ""))) >= _MIN_DISTINCT_CHARACTERS
    )
    return has_varied_chars & value.rlike("[A-Za-z]") & ~value.rlike(_PLACEHOLDER)


def _with_match_offsets(candidates: DataFrame) -> DataFrame:
    """Compute match offsets with a running sum. A window partition spans at most one document."""
    window = Window.partitionBy("doc", "kind").orderBy("number")
    end, byte_end = (
        F.sum(c).over(window).cast("int") for c in ("advance", "advance_bytes")
    )
    byte_span = struct(
        (byte_end - col("value_bytes")).alias("start"), byte_end.alias("end")
    )
    return (
        candidates.drop("owner", "repository")
        .distinct()
        .withColumns({"start": end - col("length"), "end": end, "bytes": byte_span})
        .filter(col("secret_sha256").isNotNull())
        .select(
            "doc", "kind", "base", "start", "end", "bytes", "secret_sha256", "random"
        )
    )
