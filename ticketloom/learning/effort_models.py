"""Predict a record's hours and completion status from features that measure ticket size.

Both models have closed-form solutions, so training takes a small, fixed number of passes over a
narrow table of examples and caches nothing in memory. For `fold_copies`, see `holdout`.
"""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    count,
    exp,
    expm1,
    expr,
    greatest,
    least,
    length,
    lit,
    log1p,
    nullifzero,
    sqrt,
    var_pop,
    when,
)

from ticketloom.functions.lists import RepoCounts, sum_array
from ticketloom.functions.scalars import finite_or_null
from ticketloom.learning.holdout import (
    MISSING,
    TEST,
    TRAIN,
    Predictions,
    deduplicate_training_examples,
    filter_by_role,
    with_split_role,
)
from ticketloom.operators.ordered import with_running_totals
from ticketloom.workspace import materialize

_MIN_VARIANCE = 1e-6


def impute_hours(tickets: DataFrame, *, fold_copies: bool = False) -> Predictions:
    """Compute `predicted_hours` with a linear model of ln(1 + hours).

    Report the log-scale RMSE of the model and of a baseline that predicts the training mean.
    """
    label = log1p(finite_or_null(F.col("num_hours")))
    fit = _LinearFit.of(tickets, label, "num_hours", fold_copies)
    clipped_score = greatest(least("score", lit(fit.highest)), lit(fit.lowest))
    scored_df = filter_by_role(fit.examples, TEST, MISSING).withColumn(
        "prediction", clipped_score
    )
    train_mean_df = filter_by_role(fit.examples, TRAIN).agg(avg("label"))

    def compute_rmse(prediction: Column) -> Column:
        return sqrt(avg(F.pow(prediction - F.col("label"), 2)))

    return Predictions(
        scored_df.select(
            "record_id", "role", expm1("prediction").alias("predicted_hours")
        ),
        filter_by_role(scored_df, TEST).agg(
            count("*").alias("test_records"),
            compute_rmse(F.col("prediction")).alias("log_rmse"),
            compute_rmse(train_mean_df.scalar()).alias("constant_log_rmse"),
        ),
    )


def predict_completion(tickets: DataFrame, *, fold_copies: bool = False) -> Predictions:
    """Predict the `probability` of completion with linear discriminant analysis.

    Report the ROC AUC, the mean predicted probability and the observed completion rate.
    """
    fit = _LinearFit.of(
        tickets, F.col("completed").cast("double"), "completed", fold_copies
    )
    scored_df = filter_by_role(fit.examples, TEST, MISSING).withColumn(
        "prediction", _positive_class_probability(fit)
    )

    counts_df = (
        filter_by_role(scored_df, TEST)
        .groupBy("prediction")
        .agg(expr("count_if(label = 1) AS done"), expr("count_if(label = 0) AS open"))
    )
    metrics_df = with_running_totals(
        counts_df, [], ["prediction"], {"open_below": "open"}
    ).selectExpr(
        "coalesce(sum(done + open), 0) AS test_records",
        "try_divide(sum(done * (open_below + open / 2)), double(sum(done)) * sum(open))"
        " AS area_under_roc",
        "sum(prediction * (done + open)) / sum(done + open) AS mean_probability",
        "sum(done) / sum(done + open) AS completed_share",
    )
    return Predictions(
        scored_df.selectExpr("record_id", "role", "prediction AS probability"),
        metrics_df,
    )


@dataclass(frozen=True)
class _LinearFit:
    """Least-squares fit: all `examples` with a `score`, and the training label min, mean and max."""

    examples: DataFrame
    lowest: float
    mean: float
    highest: float

    @classmethod
    def of(
        cls, tickets: DataFrame, label: Column, target: str, fold_copies: bool
    ) -> "_LinearFit":
        examples_df, terms = _build_examples(tickets, label, target)
        examples_df = (
            deduplicate_training_examples(examples_df) if fold_copies else examples_df
        )
        examples_df = materialize(examples_df, "examples")
        train_df = filter_by_role(examples_df, TRAIN)
        stats = train_df.selectExpr(
            *(f"array(min({x}), avg({x}), max({x}))" for x in ("label", *terms))
        ).first()
        label_min, label_mean, label_max = (value or 0.0 for value in stats[0])
        # Impute missing values with the mean and drop constant terms, which carry no signal.
        terms = [
            f"coalesce({term}, {term_mean!r}D)"
            for term, (term_min, term_mean, term_max) in zip(terms, stats[1:])
            if term_min != term_max
        ]
        score = lit(label_mean)
        if terms and label_min < label_max:
            features = array_to_vector(expr(f"array({', '.join(terms)})"))
            # A small ridge penalty keeps collinear terms from breaking the solver.
            estimator = GeneralizedLinearRegression(regParam=1e-4)
            model = estimator.fit(train_df.withColumn("features", features))
            weighted = (
                f"{term} * {float(w)!r}D" for term, w in zip(terms, model.coefficients)
            )
            score = expr(" + ".join(weighted)) + model.intercept
        return cls(
            examples_df.withColumn("score", score), label_min, label_mean, label_max
        )


def _build_examples(
    tickets: DataFrame, label: Column, target: str
) -> tuple[DataFrame, list[str]]:
    """Return each record's label, split role and features, plus the model terms as SQL.

    Each feature except `target` contributes its logarithm, the squared logarithm and a presence
    indicator, so a record with every feature missing still gets a prediction.
    """
    features = {
        "num_hours": F.col("num_hours"),
        "messages": F.col("num_slack_messages"),
        "lines": nullifzero(RepoCounts.of(tickets).total_lines()),
        "repo_elements": array_size("lines_per_repo"),
        "description_length": nullifzero(length("ticket_description")),
        "revenue": sum_array(F.col("kpis.new_revenue")),
        "kpi_elements": array_size("kpis"),
    }
    features.pop(target, None)
    log_cols = [
        log1p(F.abs(col.cast("double"))).alias(name) for name, col in features.items()
    ]
    labelled_df = with_split_role(tickets, label)
    examples_df = labelled_df.select(
        "record_id", "jira_ticket_id", "role", "label", *log_cols
    )
    terms = []
    for name in features:
        finite_check = f"{name} < double('inf')"
        value = f"if({finite_check}, {name}, NULL)"
        terms += [value, f"{value} * {name}", f"if({finite_check}, 1D, 0D)"]
    return examples_df, terms


def _positive_class_probability(fit: _LinearFit) -> Column:
    """Return P(label = 1), assuming normally distributed scores per class with equal variance."""
    if fit.lowest == fit.highest:
        return lit(fit.mean)
    class_scores = [when(F.col("label") == label, F.col("score")) for label in (0, 1)]
    moments_df = filter_by_role(fit.examples, TRAIN).agg(
        *map(avg, class_scores), *map(var_pop, class_scores)
    )
    neg_mean, pos_mean, neg_var, pos_var = moments_df.first()
    pooled_var = max(fit.mean * pos_var + (1 - fit.mean) * neg_var, _MIN_VARIANCE)
    log_likelihood_ratio = (F.col("score") - (pos_mean + neg_mean) / 2) * (
        (pos_mean - neg_mean) / pooled_var
    )
    return 1 / (1 + (1 - fit.mean) / fit.mean * exp(-log_likelihood_ratio))
