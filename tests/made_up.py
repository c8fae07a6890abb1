"""Input tables for tests. All names, texts and corrupted lines are synthetic."""

import datetime
import json
import random
from collections.abc import Iterable
from pathlib import Path
from string import ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from ticketloom.schema import SCALAR_FIELDS

_RAW_FIELDS = [
    *((name, pa.string()) for name in SCALAR_FIELDS),
    (
        "kpis",
        pa.list_(
            pa.struct([("initiative", pa.string()), ("new_revenue", pa.float64())])
        ),
    ),
    (
        "lines_per_repo",
        pa.list_(pa.struct([(repo, pa.int64()) for repo in ascii_uppercase])),
    ),
]
_TIMESTAMP_TYPE = pa.timestamp("us")

SCHEMAS = {
    "raw_tickets": pa.schema([("record_id", pa.int64()), *_RAW_FIELDS]),
    "ticket_updates": pa.schema(
        [
            ("update_id", pa.int64()),
            ("record_id", pa.int64()),
            ("updated_at", _TIMESTAMP_TYPE),
            ("received_at", _TIMESTAMP_TYPE),
            ("is_deleted", pa.bool_()),
            *_RAW_FIELDS,
        ]
    ),
    "ticket_json": pa.schema(
        [
            ("line_id", pa.int64()),
            ("file_name", pa.string()),
            ("landed_at", _TIMESTAMP_TYPE),
            ("payload", pa.string()),
        ]
    ),
    "report_periods": pa.schema(
        [
            ("period_id", pa.int64()),
            ("period_name", pa.string()),
            ("start_date", pa.date32()),
            ("end_date", pa.date32()),
        ]
    ),
}

# Pipe-delimited edge-case values for each cleaning rule.
_RAW_VALUE_VARIANTS = {
    "jira_ticket_id": "7|+7|007|7.0| 7\t|-3.7|.5|5.|1e2|TKT-7||2147483648|-2147483648|\x7f7|٧",
    "date": "2023-06-01|2023-6-30| 2023-06 |2023|2023-06-15T10:00|2023-06-16 x\ny|2023-07-01|"
    "2023-05-31|2023-02-30|2024-02-29|0001-01-01|1582-10-10|9999-12-31|06/01/2023| 20230601\n|"
    "31.12.2023|2023/02/29|13/01/2023|01/01/0000|2023-06 x|2023-06-01?||n/a",
    "completed": "yes|YES|True|true\n|yes\r\n|yes\u2028|yes\n\n| yes|y|T|1|no|false||yeſ",
    "num_slack_messages": "0|3|3.9|-4|12|12.0|1,200|many||99999999999|2147483647.9",
    "num_hours": "0|-0|0.25|1.5|-1.5|2d| 3F |1e2|.5|7.|480|2h|2,5||0x1p3|1e-60|-nan",
    "engineer": "ann lee|ANN LEE|ann  lee|ann\xa0lee| ann lee|ann le|an le|nan lee|élodie|ÉLODIE|"
    "jean-LUC|bob|bob\t||b| |😀 zed|￮ zed",
    "ticket_description": '|fix login|fix login |say "x":1e2, then\nstop|'
    f"{'😀' * 30}|{'e' * 30}",
}
_NON_FINITE_HOURS = ["NaN", "nan", "inf", "-Infinity", "1e60"]
_INITIATIVES = [None, "", "Growth", "growth", "Growth ", "Écran", "Zeal"]
_REVENUES = [None, 0.0, -0.0, 0.25, 10.0, 10.0, -3.5, 1234.56]
_COUNTS = [None, 0, -2, 1, 5, 5, 40, 3_000_000_000]
_JSON_COUNTS = [*_COUNTS, "12", "-4", "n/a", "", 2.5, 3.0, True, 2**63]
_EDGE_CASE_LINES = [
    "",
    " \t ",
    "{}",
    ' { "jira_ticket_id" : 12000000.0 , "num_slack_messages" : 1e2, "num_hours" : 1.50 } ',
    '{"\\u0064ate": "2023-06-02", "completed": true, "num_hours": -0, "kpis": [{}]}',
    '{"completed": 1, "extra": {"deep": [[{"deeper": [1.0, null]}]], "none": {}}}',
    '{"extra": {"deep": [], "mixed": {"hidden": 1}}, "priority": 1, "": "unnamed"}',
    '{"extra": {"mixed": "text", "huge": 123456789012345678901}, "priority": ""}',
    '{"jira_ticket_id": 4, "KPIs": [{"initiative": "Gro',
    '{"jira_ticket_id": 007}',
    "{1.50: 2.50}",
    "null",
    "17",
    '"text"',
    "# next page",
]


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write all four input tables as Parquet. Omitted tables are empty; missing fields are null."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    """Write small tables containing edge cases, ties and duplicates, with one hot key in each."""
    rng = random.Random(seed)
    records = [_random_fields(rng) for _ in range(300)]
    records += [
        *rng.sample(records, 20),
        {},
        {},
        {"kpis": [None]},
        {"kpis": [{}]},
        {"kpis": []},
    ]
    dates = [
        None,
        datetime.date.min,
        datetime.date.max,
        *(timestamp_at(d * 24).date() for d in (0, 14, 29)),
    ]
    return write_tables(
        output_dir,
        raw_tickets=[
            {"record_id": i - 5, **fields} for i, fields in enumerate(records)
        ],
        ticket_updates=_updates(rng, records),
        ticket_json=_lines(rng),
        report_periods=[
            {
                "period_id": i,
                "period_name": rng.choice([None, "Sprint"]),
                "start_date": dates[i % len(dates)],
                "end_date": dates[i // len(dates)],
            }
            for i in range(len(dates) ** 2)
        ],
    )


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(
        rows, from_arrow_schema(SCHEMAS[table_name], prefer_timestamp_ntz=True)
    )


def with_sequential_ids(
    rows: Iterable[dict], id_column: str, start: int = 0
) -> list[dict]:
    """Return the rows with a sequential ID column added."""
    return [{id_column: row_id, **row} for row_id, row in enumerate(rows, start)]


def make_file_rows(payloads: Iterable[str], start: int = 0) -> list[dict]:
    """Build one ticket_json row per payload, all from the same file."""
    rows = (
        {"file_name": "a.jsonl", "landed_at": timestamp_at(0), "payload": text}
        for text in payloads
    )
    return with_sequential_ids(rows, "line_id", start)


def timestamp_at(hours: float) -> datetime.datetime:
    """Return the timestamp the given number of hours after 2023-06-01 00:00."""
    return datetime.datetime(2023, 6, 1) + datetime.timedelta(hours=hours)


def update(update_id: int, record_id: int, hour: float, **fields) -> dict:
    """Build a ticket_updates row, with no arrival delay by default."""
    timestamps = {"updated_at": timestamp_at(hour), "received_at": timestamp_at(hour)}
    return {
        "update_id": update_id,
        "record_id": record_id,
        "is_deleted": False,
        **timestamps,
        **fields,
    }


def _random_list(rng: random.Random, make_element) -> list | None:
    if rng.random() < 0.1:
        return None
    return [
        None if rng.random() < 0.1 else make_element() for _ in range(rng.randrange(4))
    ]


def _random_fields(rng: random.Random, repos="ABCZ", counts=_COUNTS) -> dict:
    fields = {
        name: rng.choice([None, *variants.split("|")])
        for name, variants in _RAW_VALUE_VARIANTS.items()
    }
    if rng.random() < 0.5:
        fields["jira_ticket_id"] = str(rng.randrange(100))
    if rng.random() < 0.3:
        fields["engineer"] = "build bot"
    if fields["date"] in ("2023-07-01", "n/a"):
        fields["num_hours"] = rng.choice(_NON_FINITE_HOURS)
    fields["kpis"] = _random_list(
        rng,
        lambda: {
            "initiative": rng.choice(_INITIATIVES),
            "new_revenue": rng.choice(_REVENUES),
        },
    )
    fields["lines_per_repo"] = _random_list(
        rng,
        lambda: {
            repo: rng.choice(counts) for repo in rng.sample(repos, rng.randrange(4))
        },
    )
    return fields


def _updates(rng: random.Random, records: list[dict]) -> list[dict]:
    updates = []
    for update_id in rng.sample(range(1000), 240):
        record_id = 3 if rng.random() < 0.33 else rng.randrange(280, 340)
        is_unchanged = record_id + 5 < len(records) and rng.random() < 0.3
        fields = dict(records[record_id + 5]) if is_unchanged else _random_fields(rng)
        hour = rng.randrange(0, 120, 12)
        delay_hours = rng.choice([0, 24, 24.001, 500])
        overrides = {
            "is_deleted": rng.random() < 0.2,
            "received_at": timestamp_at(hour + delay_hours),
        }
        updates.append(update(update_id, record_id, hour, **fields, **overrides))
    return updates + rng.sample(updates, 30)


def _lines(rng: random.Random) -> list[dict]:
    payloads = list(_EDGE_CASE_LINES)
    for _ in range(200):
        fields = _random_fields(
            rng, ["A", "B", "a.b", "données", "AA", "it's"], _JSON_COUNTS
        )
        fields["KPIs"] = fields.pop("kpis")
        sampled_fields = rng.sample(
            sorted(fields.items(), key=lambda item: item[0]), rng.randint(7, 9)
        )
        payloads.append(
            json.dumps(dict(sampled_fields), ensure_ascii=rng.random() < 0.5)
        )
    payloads += rng.sample(payloads, 10)
    # Hour offsets for each file's landed_at values. One file spans the September/October boundary.
    hours_by_file = {
        "a.jsonl": [0],
        "b c+d%20.jsonl": [2900, 2950],
        "x/y=[1]*.jsonl": [2928],
        "": [9000],
    }
    lines = [
        {
            "file_name": name,
            "landed_at": timestamp_at(rng.choice(hours_by_file[name])),
            "payload": payload,
        }
        for payload, name in zip(
            payloads, rng.choices(list(hours_by_file), k=len(payloads))
        )
    ]
    lines.append(
        {"file_name": "blank.jsonl", "landed_at": timestamp_at(0), "payload": "  "}
    )
    return [{"line_id": i, **line} for i, line in enumerate(lines)]
