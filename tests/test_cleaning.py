"""Test the cleaning rules on hand-picked values."""

import math
from datetime import date

import pytest
from pyspark.sql import Row
from pyspark.sql.functions import expr, lit

from tests.helpers import assert_tables_equal, rows
from ticketloom.operators.nested import (
    explode_entries_for_repo,
    explode_maps,
    lookup_in_maps,
    explode_repo_counts,
    explode_repo_entries,
)
from ticketloom.plans import inputs
from ticketloom.schema import (
    CLEAN_SCHEMA,
    FIELDS,
    SchemaMismatchError,
    describe_schema,
    verify_schema,
)
from ticketloom.tickets import answers, audits, cleaning, consolidation, profiling
from ticketloom.tickets.cleaning import CleaningRules

JUNE_FIRST = date(2023, 6, 1)
PARSING_CASES = {
    "completed": {
        True: ["yes", "YES", "True", "yes\n", "true\r\n", "yes\x85"],
        False: [" yes", "yes ", "y", "1", "no", "", "not true", "yes\n\n"],
    },
    "date": {
        JUNE_FIRST: [
            "2023-06-01",
            "2023-6-1",
            "\t2023-06 ",
            "2023-06-01T10:00",
            "2023-06-01 \x7f",
        ],
        date(2023, 1, 1): ["2023"],
        None: [
            "06/01/2023",
            "20230601",
            "2023-02-30",
            "",
            "2023-06 x",
            "2023-06-01\x7f",
            "2023-",
        ],
    },
    "engineer": {
        "Mary Ann": ["mARY ann"],
        "Jean-luc": ["jean-LUC"],
        "O'neil": ["o'NEIL"],
        " Bob ": [" bob "],
        "Élodie\tdurand": ["élodie\tDURAND"],
        "Οδος": ["ΟΔΟΣ"],
        "": [""],
    },
    "jira_ticket_id": {
        7: [" 7 ", "+7", "007", "7.0", "7.9", "7\n"],
        -3: ["-3.7"],
        0: [".5", "-.5", "-0"],
        2147483647: ["2147483647.9"],
        None: ["1e2", "1,200", "TKT-7", "", ".", "2147483648", "7\x7f", "7.1.2", "７"],
    },
    "num_hours": {
        1.5: ["-1.5", "1.5f", " +1.5D ", "15e-1"],
        0.0: ["-0"],
        math.inf: ["inf", "-Infinity", "1e60"],
        None: ["2h", "2,5", "", "0x1p3", "e5"],
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("field", PARSING_CASES)
def test_scalar_rules(spark, settings, field, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    expected = {
        text: clean_value
        for clean_value, texts in PARSING_CASES[field].items()
        for text in texts
    }
    expected[None] = None
    df = spark.createDataFrame([(text, text) for text in expected], ["text", field])
    assert dict(cleaning.clean_scalars(df).collect()) == expected


REPO_ENTRY_CASES = [
    ([{"A": 3}, {"B": 2}, {"A": 4}], [{"A": 3}, {"B": 2}, {"A": 4}]),
    ([{"B": 5, "A": 4}], [{"A": 4}]),
    ([{"A": -1, "B": 5}], [{"B": 5}]),
    ([{"A": 0}, {"B": -2}, {}, None], []),
    ([{"it's {a}.`b`": 1, "a": 0}], [{"it's {a}.`b`": 1}]),
    ([], None),
    (None, None),
]
REPO_COUNT_SCHEMAS = [
    "struct<B:bigint, A:bigint, `it's {a}.``b```:int>",
    "struct<B:string, A:bigint, `it's {a}.``b```:string>",
    "map<string,bigint>",
    "map<string,string>",
]


@pytest.mark.parametrize("layout", REPO_COUNT_SCHEMAS)
def test_struct_and_map_schemas_produce_same_repo_entries(spark, layout):
    df = spark.createDataFrame(
        [(i, elements) for i, (elements, _) in enumerate(REPO_ENTRY_CASES)],
        f"id int, lines_per_repo array<{layout}>",
    )
    expected = [entries for _, entries in REPO_ENTRY_CASES]
    expected_exploded = [
        (0, "A", 3),
        (0, "A", 4),
        (0, "B", 2),
        (1, "A", 4),
        (2, "B", 5),
        (4, "it's {a}.`b`", 1),
    ]
    clean_df = cleaning.clean_records(df)
    assert [entries for _, entries in rows(clean_df)] == expected
    assert (
        rows(explode_repo_entries(df, "id"))
        == rows(explode_repo_entries(clean_df, "id"))
        == expected_exploded
    )
    assert (
        rows(explode_repo_counts(df, "id").filter("is_entry").drop("is_entry"))
        == expected_exploded
    )
    assert rows(explode_entries_for_repo(df, "B", "id")) == [(0, "B", 2), (2, "B", 5)]
    assert rows(profiling.slot_usage(df)) == [(0, 4, 0), (1, 5, 0), (2, 1, 5)]


@pytest.mark.parametrize(
    "data_type",
    [
        "string",
        "array<int>",
        "map<string,int>",
        "array<map<int,int>>",
        "array<struct<A:boolean>>",
    ],
)
def test_rejects_unsupported_lines_per_repo_types(raw, data_type):
    df = raw({}).withColumn("lines_per_repo", lit(None).cast(data_type))
    with pytest.raises(TypeError, match="lines_per_repo"):
        cleaning.clean_tickets(df)


def test_cleans_input_with_inferred_schema(spark, tmp_path):
    export_path = tmp_path / "export.json"
    export_path.write_text(
        '{"jira_ticket_id": 12000000.5, "date": "2023-06-01", "completed": true, "num_hours": -2,'
        ' "num_slack_messages": 99999999999, "engineer": "bob", "ticket_description": "x",'
        ' "KPIs": [{"initiative": "a", "new_revenue": 1.5}], "lines_per_repo": [{"B": 2}], "z": 1}'
    )
    clean_df = cleaning.clean_tickets(spark.read.json(str(export_path)))
    assert rows(verify_schema(clean_df, CLEAN_SCHEMA)) == [
        (12000000, JUNE_FIRST, True, None, 2.0, "Bob", "x", [("a", 1.5)], [{"B": 2}])
    ]
    assert describe_schema(clean_df)["lines_per_repo"] == "array<map<string,bigint>>"


def test_strict_cleaning_filters_negative_hours_before_abs(raw):
    hours = ["-1.5", "-0", "NaN", "inf", "-inf", "2h", None]
    df = raw(
        *({"engineer": "", "num_hours": text} for text in hours), {"num_hours": "1"}
    )
    assert rows(cleaning.clean_tickets_strict(df, ["record_id"])) == [(1,), (2,), (3,)]
    assert tuple(cleaning.clean_tickets_strict(df, []).columns) == FIELDS


def test_narrowing_cast_returns_null_on_overflow(raw):
    df = raw(
        {
            "lines_per_repo": [{"A": 2**31}, {"B": 7}],
            "kpis": [None, {"new_revenue": 0.5}],
        }
    )
    record = cleaning.conform_to_declared_schema(cleaning.clean_tickets(df)).first()
    assert record.lines_per_repo == [{"A": None}, {"B": 7}]
    assert record.kpis == [None, Row(initiative=None, new_revenue=0.5)]


@pytest.mark.parametrize(
    ("spoil", "column"),
    [
        (lambda df: df.withColumn("num_hours", lit(1.0)), "num_hours"),
        (lambda df: df.withColumn("extra", lit(1)), "extra"),
        (lambda df: df.drop("engineer"), "engineer"),
        (lambda df: df.drop("lines_per_repo"), "lines_per_repo"),
        (lambda df: df.withColumn("kpis", expr("array(struct('a' x, 1D y))")), "kpis"),
        (lambda df: df.select(*reversed(FIELDS)), "jira_ticket_id"),
    ],
)
def test_schema_mismatch_error_includes_column_name(raw, spoil, column):
    with pytest.raises(SchemaMismatchError, match=column):
        cleaning.conform_to_declared_schema(spoil(cleaning.clean_tickets(raw({}))))


def test_pooling_merges_entries_per_ticket_and_separates_null_ticket_ids(raw):
    df = raw(
        {"jira_ticket_id": "1", "lines_per_repo": [{"B": 2}, {"A": 3}]},
        {"jira_ticket_id": "01", "lines_per_repo": [{"A": 3}]},
        {"jira_ticket_id": "2", "lines_per_repo": [None]},
        {"jira_ticket_id": "3", "lines_per_repo": []},
        {"jira_ticket_id": "x", "lines_per_repo": [{"C": 1}]},
    )
    pooled_df = cleaning.pool_entries(cleaning.clean_scalars(df))
    merged_entries = [{"A": 3}, {"A": 3}, {"B": 2}]
    expected = {
        0: merged_entries,
        1: merged_entries,
        2: [],
        3: None,
        4: None,
        None: [{"C": 1}],
    }
    assert dict(pooled_df.select("record_id", "lines_per_repo").collect()) == expected


def test_inflation_audit_matches_pooled_totals(spark, awkward_dir):
    tickets_df = inputs.tickets(spark, awkward_dir)
    assert_tables_equal(
        audits.pooling_inflation(tickets_df).select("repo", "pooled_lines"),
        answers.lines_by_repo(cleaning.pool_entries(tickets_df), output="pooled_lines"),
    )


def test_map_explode_returns_all_pairs_and_missing_key_lookup_returns_null(spark):
    maps = [[{"A": 1, "B": -2}, {"C": 3}, {"B": None}, None, {}], [], None]
    df = spark.createDataFrame(enumerate(maps), "id int, maps array<map<string,int>>")
    pairs = [(0, "A", 1), (0, "B", None), (0, "B", -2), (0, "C", 3)]
    assert rows(explode_maps(df, "maps", "id")) == pairs
    null_lookups = [(0, position, None) for position in (2, 3, 4, 5)]
    assert rows(lookup_in_maps(df, "maps", "B", "id")) == [(0, 1, -2), *null_lookups]


def test_deduplication_preserves_kpis_of_retained_record(raw):
    duplicates_df = cleaning.clean_records(raw({"kpis": [None]}, {"kpis": [{}]}))
    assert rows(
        consolidation.drop_duplicate_records(duplicates_df).select("kpis", "copies")
    ) == [([None], 2)]


def test_logs_clean_schema(raw, caplog):
    with caplog.at_level("INFO", "ticketloom"):
        clean_df = cleaning.clean_tickets(raw({}))
    assert caplog.messages == [f"clean schema: {dict(clean_df.dtypes)}"]


def test_custom_rules_parse_values_unsupported_by_defaults(raw):
    rules = CleaningRules(
        names={"date": "work.day", "num_hours": "hours", "lines_per_repo": "repos"},
        true_words=("done", "a+"),
        trim_flags=True,
        date_layouts=("dd/MM/yyyy", "MM/dd/yyyy"),
        id_prefixes=("#",),
        hour_units=("h",),
        negative_hours=cleaning.DROP,
        keep_null_engineers=False,
    )
    base_fields = {"engineer": "ann", "num_hours": "-0"}
    raw_df = raw(
        {
            **base_fields,
            "jira_ticket_id": " #7",
            "date": "02/03/2023",
            "completed": " DONE\t",
        },
        {
            **base_fields,
            "jira_ticket_id": "##7",
            "date": "12/31/2023",
            "completed": "yes",
        },
        {**base_fields, "date": "2023-06", "completed": "A+", "num_hours": "2.5 h "},
        *({**base_fields, "num_hours": hours} for hours in ("-1", "-1h", "2H", None)),
        {**base_fields, "engineer": None},
    ).withColumnsRenamed(rules.names)
    clean_df = cleaning.clean_tickets(raw_df, rules=rules)
    assert clean_df.columns == raw_df.columns[1:]
    assert rows(
        clean_df.select("jira_ticket_id", "`work.day`", "completed", "hours")
    ) == [
        (None, JUNE_FIRST, True, 2.5),
        (None, date(2023, 12, 31), False, 0.0),
        (7, date(2023, 3, 2), True, 0.0),
    ]


def test_default_rules_match_standard_cleaning(spark, awkward_dir):
    raw_df = inputs.read_raw(spark, awkward_dir)
    assert_tables_equal(CleaningRules().apply(raw_df), cleaning.clean_records(raw_df))


@pytest.mark.parametrize(
    "choice",
    [
        {"negative_hours": "keep"},
        {"names": {"day": "x"}},
        {"date_layouts": ["yy-MM-dd"]},
    ],
)
def test_rejects_invalid_rule_options(raw, choice):
    with pytest.raises(ValueError):
        CleaningRules(**choice).apply(raw({}))
