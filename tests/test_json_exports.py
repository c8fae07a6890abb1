"""Tests for JSON Lines parsing and schema inference. The malformed lines are synthetic."""

import json
import random
from collections import Counter, defaultdict

import pytest

from tests.helpers import assert_tables_equal, query, rows
from ticketloom.plans import ingestion
from ticketloom.sources.json_lines import parse_lines, read_export, write_export
from ticketloom.tickets import ingest
from ticketloom.tickets.rule_suggestions import suggest_rules
from ticketloom.tickets.structure import infer_schema


def test_numeric_literals_are_preserved_verbatim(spark, lines, tmp_path):
    rng = random.Random(1)
    numbers = [
        "-0",
        "0.0",
        "-0.0",
        "1e2",
        "1E+2",
        "1.50",
        "0.0001",
        "12000000.0",
        "9" * 30,
    ]
    suffixes = ["}", " }", ',"x":1}']
    for _ in range(2000):
        fraction = "".join(rng.choices("0123456789", k=rng.randint(1, 5)))
        integer_part = rng.randrange(10 ** rng.randrange(10))
        numbers.append(f"{rng.choice(['', '-'])}{integer_part}.{fraction}")
    df = lines(*(f'{{"num_hours" : {n}{rng.choice(suffixes)}' for n in numbers))
    assert [
        text for _, text in rows(parse_lines(df).select("line_id", "num_hours"))
    ] == numbers
    write_export(df, str(tmp_path))
    assert rows(read_export(spark, str(tmp_path)).select("num_hours")) == sorted(
        zip(numbers)
    )


def test_numbers_inside_strings_are_unchanged(lines):
    texts = ['a":1e2,', ":1.50}", "\\", 'x\\":1.0e3]' * 5000]
    payloads = [
        f'{{"ticket_description":{json.dumps(text)},"num_hours":1e2}}' for text in texts
    ]
    parsed = parse_lines(lines(*payloads)).select(
        "line_id", "ticket_description", "num_hours"
    )
    assert rows(parsed) == [(i, text, "1e2") for i, text in enumerate(texts)]


def test_both_readers_reject_malformed_records(spark, lines, tmp_path):
    payloads = [
        '{"date": "x",}',
        '{"num_hours": 1.}',
        '{"num_hours": -}',
        "[INFO] up",
        '""',
        "\f",
    ]
    assert set(rows(parse_lines(lines(*payloads)).select("status"))) == {("malformed",)}
    write_export(lines(*payloads), str(tmp_path))
    assert rows(read_export(spark, str(tmp_path)).select("corrupt_record")) == sorted(
        zip(payloads)
    )


def test_all_readers_ignore_byte_order_mark(spark, lines, tmp_path):
    df = lines('{"date": "x"}', '\ufeff{"engineer": "bob"}').coalesce(1)
    write_export(df, str(tmp_path))
    for parsed in (parse_lines(df), read_export(spark, str(tmp_path))):
        assert rows(parsed.select("engineer")) == [(None,), ("bob",)]
    assert rows(infer_schema(df)) == [("date", "string"), ("engineer", "string")]


def test_malformed_line_is_kept_as_corrupt_record_without_failing_read(spark, tmp_path):
    truncated = '{"engineer": "bob", "KPIs": [{"initiative": "x"}, '
    (tmp_path / "later").mkdir()
    (tmp_path / "a.jsonl").write_text(f"{truncated}\n \t\n\n{{}}\n")
    (tmp_path / "later/b.jsonl").write_text(
        '{"lines_per_repo": [{"a.b": "2", "C": 1.0}, null]}'
    )
    df = read_export(spark, str(tmp_path)).select(
        "engineer", "lines_per_repo", "corrupt_record"
    )
    assert rows(df) == [
        (None, None, None),
        (None, None, truncated),
        (None, [{"a.b": 2}, None], None),
    ]


def test_each_export_column_can_be_read_independently(spark, awkward_dir):
    df = ingestion.json_scan(spark, awkward_dir)
    full_table = df.toArrow()
    for column in df.columns:
        assert_tables_equal(df.select(column), full_table.select([column]))
        assert df.filter(f"{column} IS NULL").count() == full_table[column].null_count
    assert df.count() == len(full_table)


def test_validation_accounts_for_every_line(lines, tmp_path):
    payloads = ['{"num_hours": "-2"}', '{"date": "", "num_hours": "2h"}', " ", "{"]
    result = ingest.validate_lines(lines(*payloads), str(tmp_path / "out"))
    assert result.counts == {"accepted": 1, "rejected": 2, "blank": 1}
    assert rows(result.accepted.select("line_id", "num_hours")) == [(0, 2.0)]
    reasons = result.rejected.select("reasons", "payload")
    assert rows(reasons) == [("date,num_hours", payloads[1]), ("malformed", "{")]


def test_validation_raises_on_line_count_mismatch(lines, tmp_path, monkeypatch):
    df = lines("{}")
    monkeypatch.setattr(df, "count", lambda: 2)
    with pytest.raises(ingest.LineCountMismatchError):
        ingest.validate_lines(df, str(tmp_path / "out"))


def infer_reference_schema(values, path=None):
    non_empty = [value for value in values if value is not None and value != ""]
    types = {
        float if type(v) is int and not -(2**63) <= v < 2**63 else type(v)
        for v in non_empty
    }
    type_names = {
        dict: "struct",
        list: "array",
        bool: "boolean",
        int: "bigint",
        float: "double",
    }
    inferred_type = (
        float if types == {int, float} else types.pop() if len(types) == 1 else str
    )
    if path is not None:
        yield path, type_names.get(inferred_type, "string")
    children = defaultdict(list)
    for value in non_empty:
        if inferred_type is dict:
            for name, field_value in value.items():
                children[name if path is None else f"{path}/{name}"].append(field_value)
        elif inferred_type is list and value:
            children[f"{path}[]"] += value
    for child_path, child_values in children.items():
        yield from infer_reference_schema(child_values, child_path)


def parse_json_objects(payloads):
    for payload in payloads:
        try:
            value = json.loads(payload)
        except ValueError:
            continue
        if isinstance(value, dict):
            yield value


def test_inferred_schema_matches_reference_implementation(spark, data_dir):
    payloads = [text for (text,) in query(data_dir, "SELECT payload FROM ticket_json")]
    expected = sorted(infer_reference_schema(list(parse_json_objects(payloads))))
    assert rows(ingestion.infer_json_schema(spark, data_dir)) == expected


def test_schema_inference_has_no_depth_limit(lines):
    payloads = ['{"a":' * 8 + f"[{leaf}]" + "}" * 8 for leaf in ("1", "1.0", '""')]
    expected = sorted(infer_reference_schema(list(parse_json_objects(payloads))))
    assert rows(infer_schema(lines(*payloads))) == expected


def test_suggested_rules_depend_on_values_not_column_names(lines):
    clean = [
        {"p": i + 2, "q": "2023-06-01", "r": "yes", "s": i + 0.5, "t": "Ann"}
        for i in range(20)
    ]
    dirty = [
        {"p": "ID-7", "q": "31.12.2023", "r": "maybe", "s": "2h", "t": "ANN", "u": [1]},
        {"p": " 7 ", "q": "", "r": None, "s": -1.5, "t": "[draft]", "u": []},
    ]
    rules = suggest_rules(lines(*map(json.dumps, clean + dirty), "{", ""))
    assert rows(
        rules.filter("rule <> 'convert'").select("column_name", "rule", "example")
    ) == [
        ("p", "strip_prefix", "ID-7"),
        ("p", "trim", " 7 "),
        ("q", "empty_to_null", ""),
        ("q", "read_layout dd.MM.yyyy", "31.12.2023"),
        ("r", "unreadable_to_null", "maybe"),
        ("s", "check_negative", "-1.5"),
        ("s", "strip_unit", "2h"),
        ("t", "unify_case", "ANN"),
    ]
    types = dict(rules.select("column_name", "suggested_type").collect())
    assert [
        types[name] for name in "pqrstu"
    ] == "bigint date boolean double string array".split()


def test_suggested_types_match_ticket_schema(spark, sample_dir, empty_dir):
    rules = ingestion.suggest_cleaning_rules(spark, sample_dir)
    types = dict(rules.select("column_name", "suggested_type").collect())
    expected = {
        "jira_ticket_id": "bigint",
        "date": "date",
        "completed": "boolean",
        "num_slack_messages": "bigint",
        "num_hours": "double",
        "engineer": "string",
        "KPIs": "array",
    }
    assert expected.items() <= types.items()
    assert ingestion.suggest_cleaning_rules(spark, empty_dir).isEmpty()


def test_extra_fields_become_typed_columns(spark, tmp_path, caplog):
    (tmp_path / "a.jsonl").write_text(
        '{"engineer": "bob", "rank": 1.50, "size": "", "a.b": {"n": [[1], null]}, "Date": true}\n'
        '{"rank": 2, "a.b": "", "size": 3, "mixed": 1e2, "lines_per_repo": [{"AA": 4}]}\n'
        '{"mixed": "x", "a.b": {"m": 0.5, "n": []}, "size": null}\n\n{"size": 9, "cut'
    )
    with caplog.at_level("INFO", "ticketloom"):
        loaded = ingest.load_with_members(
            spark, str(tmp_path), {"rank": "string", "never": "int"}
        )
    assert loaded.dtypes[9:] == [
        ("never", "int"),
        ("rank", "string"),
        ("Date_", "boolean"),
        ("a.b", "struct<m:double,n:array<array<bigint>>>"),
        ("mixed", "string"),
        ("size", "bigint"),
    ]
    assert caplog.messages == [f"loaded schema: {dict(loaded.dtypes)}"]
    assert [row[9:] for row in loaded.collect()] == [
        (None, "1.50", True, (None, [[1], None]), None, None),
        (None, "2", None, None, "1e2", 3),
        (None, None, None, (0.5, []), "x", None),
        (None,) * 6,
    ]
    assert_tables_equal(
        loaded.select(loaded.columns[:9]), ingest.load_clean(spark, str(tmp_path))
    )


def test_export_without_extra_fields_loads_only_standard_columns(spark, tmp_path):
    (tmp_path / "a.jsonl").write_text('{"engineer": "bob"}')
    path = str(tmp_path)
    assert_tables_equal(
        ingest.load_with_members(spark, path), ingest.load_clean(spark, path)
    )


def test_extra_fields_match_python_json_parser(spark, data_dir):
    def stringify(value):
        return value if value is None or isinstance(value, str) else json.dumps(value)

    def extract_extra_fields(record):
        sprint = record.get("sprint")
        sprint = (
            None
            if sprint is None
            else tuple(map(sprint.get, ("carried", "number", "points")))
        )
        texts = (stringify(record.get(name)) for name in ("priority", "reviewer"))
        return *texts, sprint, record.get("tags")

    def count_non_null(records):
        return Counter(
            (*row[:3], repr(row[3])) for row in records if row != (None,) * 4
        )

    payloads = [text for (text,) in query(data_dir, "SELECT payload FROM json_lines")]
    actual = [row[9:] for row in ingestion.load_all_fields(spark, data_dir).collect()]
    assert len(actual) == len(payloads)
    assert count_non_null(actual) == count_non_null(
        map(extract_extra_fields, parse_json_objects(payloads))
    )
