"""Jobs that report on effort, repos, revenue and people."""

from pyspark.sql import DataFrame, SparkSession

from ticketloom.plans import inputs
from ticketloom.sources.tables import read_table
from ticketloom.tickets import effort, people, repos, revenue


def mean_hours_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean hours per ticket for each month, quarter, sprint and ad hoc range."""
    periods = read_table(spark, data_dir, "report_periods")
    return effort.mean_hours_by_period(inputs.tickets(spark, data_dir), periods)


def engineer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize tickets, completion rate, hours, messages, lines and revenue per engineer."""
    return effort.build_scorecard(inputs.tickets(spark, data_dir))


def busiest_ticket_per_engineer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records with each engineer's highest message count, including ties."""
    return effort.find_max_message_records(inputs.tickets(spark, data_dir))


def engineer_rolling_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each engineer's daily and rolling 7-day hours to detect overload."""
    return effort.rolling_hours(inputs.tickets(spark, data_dir))


def hours_outliers(
    spark: SparkSession, data_dir: str, factor: float = 8.0
) -> DataFrame:
    """Flag outliers far above the engineer's typical hours, such as minutes entered as hours."""
    return effort.hours_outliers(inputs.tickets(spark, data_dir), factor)


def effort_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rank correlations between hours, messages, lines and description length."""
    return effort.effort_correlations(inputs.tickets(spark, data_dir))


def engineer_repo_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot lines added into one row per engineer and one column per repo."""
    return repos.pivot_engineer_lines(inputs.tickets(spark, data_dir))


def repo_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly lines added per repo, with running totals and ranks."""
    return repos.monthly_growth(inputs.tickets(spark, data_dir))


def repo_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each repo's total lines, top contributor and bus factor."""
    return repos.compute_ownership(inputs.tickets(spark, data_dir))


def repo_cochange_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find which repos tend to change together under the same ticket."""
    return repos.cochange_pairs(inputs.tickets(spark, data_dir))


def top_engineers_per_initiative(
    spark: SparkSession, data_dir: str, ranks: int = 3
) -> DataFrame:
    """Return the top engineers by new revenue for each initiative, including ties."""
    return revenue.top_engineers(inputs.tickets(spark, data_dir), ranks)


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum new revenue by engineer, initiative and year, with all subtotals."""
    return revenue.revenue_cube(inputs.tickets(spark, data_dir))


def revenue_by_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each ticket's revenue to the repos it changed, in proportion to lines added."""
    return revenue.revenue_by_repo(inputs.tickets(spark, data_dir))


def initiative_revenue_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare initiatives by revenue per engineering hour."""
    return revenue.revenue_per_hour(inputs.tickets(spark, data_dir))


def engineer_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find engineer names that differ only in whitespace and suggest a canonical name."""
    return people.find_name_variants(inputs.tickets(spark, data_dir))


def engineer_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve misspelled names to identities using transitive fuzzy matching."""
    return people.find_alias_groups(inputs.tickets(spark, data_dir))


def collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of engineers in the shared-ticket graph."""
    return people.find_collaboration_groups(inputs.tickets(spark, data_dir))


def collaboration_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each engineer's centrality in the shared-ticket graph."""
    return people.compute_collaboration_rank(inputs.tickets(spark, data_dir))
