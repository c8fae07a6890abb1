"""Compute all seven report answers from one clean table and verify them against stored digests."""

import datetime
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from ticketloom.operators import filters
from ticketloom.operators.digests import fingerprint, with_row_order
from ticketloom.tickets import answers
from ticketloom.tickets.ingest import load_clean
from ticketloom.workspace import materialize

_COLUMNS = {
    "subject": "string",
    "initiative": "string",
    "quantity": "bigint",
    "amount": "double",
}

_DECIMAL_KPIS_TYPE = "array<struct<initiative: string, new_revenue: decimal(28, 4)>>"
_SORTED_ANSWERS = ("max_messages", "revenue")

# Select expressions that map each answer to the combined report schema.
_ANSWER_PROJECTIONS = {
    "distinct_tickets": ["tickets AS quantity"],
    "longest_description": [
        "ticket_description AS subject",
        "length(ticket_description) AS quantity",
    ],
    "top_repo": ["repo AS subject", "lines AS quantity"],
    "max_messages": ["engineer AS subject", "max_messages AS quantity"],
    "mean_hours": ["mean_hours AS amount"],
    "completed_lines": ["total AS quantity"],
    "revenue": ["engineer AS subject", "initiative", "total_revenue AS amount"],
}


@dataclass(frozen=True)
class Report:
    """The standard report queries over a clean table, parameterized by date range and repo."""

    tickets: DataFrame
    start: datetime.date = answers.REPORT_START
    end: datetime.date = answers.REPORT_END
    repo: str = answers.REPORT_REPO

    @classmethod
    def from_export(cls, spark: SparkSession, path: str, **kwargs) -> "Report":
        """Clean and materialize the JSON export once, so each query reads only its own columns."""
        return cls(materialize(load_clean(spark, path), "clean"), **kwargs)

    def results(self) -> dict[str, DataFrame]:
        """Return one DataFrame per answer, keyed by question name."""
        return {
            **self._overall_answers(),
            "max_messages": answers.max_messages_per_engineer(self.tickets),
            "revenue": answers.revenue_by_engineer_initiative(self.tickets),
        }

    def table(self) -> DataFrame:
        """Union all answers, unsorted, as (question, subject, initiative, quantity, amount)."""
        assigned = filters.not_null(self.tickets, "engineer")
        results = {
            **self._overall_answers(),
            "max_messages": answers.highest_messages(assigned),
            "revenue": answers.revenue_totals(assigned),
        }
        return reduce(
            DataFrame.union, (_to_report_rows(*item) for item in results.items())
        )

    def digests(self) -> DataFrame:
        """Return each answer's `row_count` and `fingerprint`, to store as a baseline for `verify`.

        Fingerprints of sorted answers are sensitive to row and array order. To make results
        independent of partitioning, revenue is summed as exact decimals of scale 4 (excluding
        values with more than 24 integer digits) and the mean is rounded to six decimal places.
        """
        decimal_tickets = self.tickets.withColumn(
            "kpis", col("kpis").try_cast(_DECIMAL_KPIS_TYPE)
        )
        results = replace(self, tickets=decimal_tickets).results()
        results |= {name: with_row_order(results[name]) for name in _SORTED_ANSWERS}
        results["mean_hours"] = results["mean_hours"].selectExpr(
            "round(mean_hours, 6) AS mean"
        )
        digests = (
            fingerprint(answer).select(lit(question).alias("question"), "*")
            for question, answer in results.items()
        )
        return reduce(DataFrame.union, digests)

    def verify(self, stored_digests: DataFrame) -> DataFrame:
        """Compare against baseline `digests`. A question missing from either side is a mismatch."""
        expected = stored_digests.select(
            "question",
            col("row_count").alias("stored_row_count"),
            col("fingerprint").alias("stored_fingerprint"),
        )
        is_match = expr(
            "row_count <=> stored_row_count AND fingerprint <=> stored_fingerprint"
        )
        return (
            self.digests()
            .join(expected, "question", "full")
            .withColumn("matches", is_match)
        )

    def _overall_answers(self) -> dict[str, DataFrame]:
        return {
            "distinct_tickets": answers.count_distinct_tickets(self.tickets),
            "longest_description": answers.longest_description(self.tickets),
            "top_repo": answers.top_repos(self.tickets),
            "mean_hours": answers.mean_hours_per_ticket(
                self.tickets, self.start, self.end
            ),
            "completed_lines": answers.completed_lines_for_repo(
                self.tickets, self.repo
            ),
        }


def _to_report_rows(question: str, answer: DataFrame) -> DataFrame:
    projected = answer.selectExpr(*_ANSWER_PROJECTIONS[question])
    projected_cols = projected.columns
    return projected.selectExpr(
        f"'{question}' AS question",
        *(
            f"CAST({name if name in projected_cols else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in _COLUMNS.items()
        ),
    )
