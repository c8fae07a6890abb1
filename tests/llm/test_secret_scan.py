"""Test secret scanning against reference regexes. All keys and passwords are synthetic."""

import hashlib
import random
import re

from pyspark.sql.functions import col

from tests.helpers import rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, read_rows
from ticketloom.llm import jobs, secret_scan

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
TEXT_FRAGMENTS = [
    "token",
    "API_KEY",
    "paſſwd",
    "=",
    ": ",
    '"',
    " ",
    "😀",
    "é\n",
    "AKIA",
    "Z7Q2X9",
    "0f3a9c1d",
    "secret",
]


def reference_scan_row(doc_id, text):
    spans = sorted(
        (match.start(), pattern_index, match.end(), kind)
        for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
            PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, end, kind in spans
    )
    counts = [sum(span[3] == kind for span in spans) for kind in PATTERNS]
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def test_job_matches_regex_reference(spark, sample_dir, tmp_path):
    rng = random.Random(1)
    texts = [
        *(row["text"] for row in read_rows(sample_dir, "documents")),
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(TEXT_FRAGMENTS, k=60)) for _ in range(500)),
        "token=secret: abcdefghijklmnop",
        "é token=0123456789abcdef01 " * 5000,
        "f" * 300_000,
    ]
    input_rows = [
        *enumerate(texts),
        (len(texts) - 2, texts[-2]),
        (None, "AKIA" + "Z7Q2X9" * 3),
    ]
    documents(spark, input_rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = rows(jobs.scan_for_secrets(spark, str(tmp_path)))
    expected = [
        reference_scan_row(*row) for row in [input_rows[-1], *sorted(input_rows[:-1])]
    ]
    base_spans = [
        ",".join(s for s in row[5].split(",") if "opaque" not in s) for row in actual
    ]
    assert [(*row[:5], spans) for row, spans in zip(actual, base_spans)] == expected


def test_distinguishes_copied_examples_from_live_credentials(spark, many_tasks):
    copied_key, live_key, forked_key = (
        f"AKIA{part}Z7Q2X9M4K8W1" for part in ("COPY", "MINE", "FORK")
    )
    opaque_token = "xx_4fT9qLm2Zr8Vw1Bn6Kd3Hs7Y"
    common_token = "Build7CacheKeyOfTheTemplate"
    input_rows = [
        *((f"{copied_key} {common_token}", owner) for owner in ("a", "b", None)),
        *((live_key, "a") for _ in range(40)),
        *((forked_key, "ab"[i % 2]) for i in range(20)),
        (f"ü password = 'your_password_here' {opaque_token} 4000123456789010", "c"),
        ('é token="9f8e7d6c5b4a39281706" end', "c"),
    ]
    docs_df = documents(
        spark, [(i, text, "en", owner) for i, (text, owner) in enumerate(input_rows)]
    )
    findings_df = secret_scan.find_secrets(docs_df)
    assert set(
        rows(findings_df.select("kind", "verdict", "owners", "repositories"))
    ) == {
        ("access", "example", 3, 3),
        ("access", "live", 1, 40),
        ("access", "example", 2, 20),
        ("assign", "inert", 1, 1),
        ("opaque", "live", 1, 1),
        ("hex", "inert", 1, 1),
        ("assign", "live", 1, 1),
        ("hex", "live", 1, 1),
    }
    redacted_df = secret_scan.redact(
        docs_df, findings_df.filter(col("verdict") == "live"), "#"
    )
    assert redacted_df.dtypes == docs_df.dtypes
    assert dict(rows(redacted_df.groupBy("text").count())) == {
        f"{copied_key} {common_token}": 3,
        "#": 40,
        forked_key: 20,
        "ü password = 'your_password_here' # 4000123456789010": 1,
        'é token="#" end': 1,
    }
