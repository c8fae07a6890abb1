"""Predict a record's initiative from the words in its description.

The model is naive Bayes, restricted to words strongly associated with one initiative. It is stored
as a table and joined to the descriptions, so neither vocabulary nor labels need to fit in memory.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    get,
    lit,
    log,
    lower,
    min_by,
    regexp_extract_all,
    struct,
)

from ticketloom.learning.holdout import (
    MISSING,
    TEST,
    TRAIN,
    Predictions,
    deduplicate_training_examples,
    filter_by_role,
    with_split_role,
)
from ticketloom.operators.joins import join_group_columns
from ticketloom.operators.ranking import top_n_per_group
from ticketloom.workspace import materialize

# A keyword's count for a label must exceed the expected count by this many standard deviations.
SIGNIFICANCE_THRESHOLD = 3.0

# Added to every description, so its counts equal the label counts.
_UNIVERSAL_TOKEN = ""


def suggest_initiatives(
    tickets: DataFrame, *, fold_copies: bool = False
) -> Predictions:
    """Predict `suggested_initiative`, using the majority class for uninformative descriptions.

    The quality metrics are the model's accuracy and that of a majority-class baseline. Set
    `fold_copies` to deduplicate the training examples; see `holdout`.
    """
    label = get(array_compact("kpis.initiative"), 0)
    examples = with_split_role(tickets, label).select(
        "record_id", "jira_ticket_id", "role", "label", "ticket_description"
    )
    training = filter_by_role(examples, TRAIN)
    training = deduplicate_training_examples(training) if fold_copies else training
    word_counts = (
        _explode_words(training).groupBy("word", "label").agg(count("*").alias("seen"))
    )
    word_counts = materialize(word_counts, "word-counts")
    label_counts = word_counts.filter(col("word") == _UNIVERSAL_TOKEN)
    majority_label, majority_count, total_count = label_counts.agg(
        min_by("label", struct(-col("seen"), "label")), F.max("seen"), F.sum("seen")
    ).first()
    priors = label_counts.select(
        "label",
        (col("seen") / total_count).alias("prior"),
        _fixed_point_log(col("seen") / majority_count).alias("handicap"),
    )
    keywords = materialize(_select_keywords(word_counts, priors), "keywords")
    fallback = lit(majority_label).cast("string")

    # Non-keywords contribute a score of 0 to the fallback label.
    record_cols = ("record_id", "role", "label")
    scored = (
        join_group_columns(
            _explode_words(filter_by_role(examples, TEST, MISSING)),
            keywords,
            ["word"],
            "left",
        )
        .groupBy(*record_cols, coalesce("candidate", fallback).alias("candidate"))
        .agg(coalesce(F.sum("points") + F.max("handicap"), lit(0)).alias("score"))
    )
    predictions = top_n_per_group(scored, ["record_id"], [desc("score"), "candidate"])
    predictions = materialize(predictions, "suggestions")
    return Predictions(
        predictions.selectExpr(
            "record_id", "role", "candidate AS suggested_initiative"
        ),
        filter_by_role(predictions, TEST).agg(
            count("*").alias("test_records"),
            avg((col("label") == col("candidate")).cast("int")).alias("accuracy"),
            avg((col("label") == majority_label).cast("int")).alias(
                "commonest_accuracy"
            ),
        ),
    )


def _explode_words(examples: DataFrame) -> DataFrame:
    words = regexp_extract_all(lower("ticket_description"), lit(r"[\p{L}\p{N}]+"), 0)
    distinct_words = array_union(coalesce(words, array()), lit([_UNIVERSAL_TOKEN]))
    return examples.withColumn("word", explode(distinct_words))


def _select_keywords(word_counts: DataFrame, priors: DataFrame) -> DataFrame:
    """Return each keyword's `candidate` label, weight (`points`) and label bias (`handicap`)."""
    expected_count = F.sum("seen").over(Window.partitionBy("word")) * col("prior")
    significant_words = (
        join_group_columns(word_counts, priors, ["label"])
        .withColumn("expected", expected_count)
        .withColumn("excess", expr("(seen - expected) / sqrt(expected + 1)"))
        .filter(col("excess") > SIGNIFICANCE_THRESHOLD)
    )
    return top_n_per_group(
        significant_words, ["word"], [desc("excess"), "label"]
    ).select(
        "word",
        col("label").alias("candidate"),
        _fixed_point_log(expr("(seen + 1) / (expected + 1)")).alias("points"),
        "handicap",
    )


def _fixed_point_log(ratio: Column) -> Column:
    """Return the logarithm as a scaled integer, so scores do not depend on summation order."""
    return F.round(log(ratio) * 10_000).cast("bigint")
