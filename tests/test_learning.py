"""Tests that evaluate the models on holdout data using independently computed metrics."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import count_distinct, expr, lit

from tests.helpers import assert_tables_equal, query, rows
from ticketloom.learning.code_areas import cluster_engineers
from ticketloom.learning.effort_models import impute_hours, predict_completion
from ticketloom.learning.initiatives import suggest_initiatives
from ticketloom.plans import inputs, models
from ticketloom.tickets.cleaning import clean_scalars

FIRST_INITIATIVE_SQL = "[k.initiative FOR k IN kpis IF k.initiative IS NOT NULL][1]"


def labels_by_role(data_dir, label):
    roles = {"train": {}, "test": {}, "missing": {}}
    statement = f"SELECT record_id, jira_ticket_id % 5 = 0, {label} FROM tickets"
    for record_id, is_holdout, value in query(data_dir, statement):
        roles["missing" if value is None else "test" if is_holdout else "train"][
            record_id
        ] = value
    return roles


def get_holdout_pairs(predictions, labels):
    predicted = {record_id: pred for record_id, _, pred in predictions.rows.collect()}
    return np.array([predicted[record_id] for record_id in labels]), np.array(
        list(labels.values())
    )


@pytest.mark.parametrize(
    ("job", "label", "is_valid"),
    [
        (
            models.impute_missing_hours,
            "finite_hours",
            lambda pred, _: 0 <= pred < math.inf,
        ),
        (models.predict_completion, "completed", lambda pred, _: 0 <= pred <= 1),
        (
            models.suggest_initiative,
            FIRST_INITIATIVE_SQL,
            lambda pred, labels: pred in labels,
        ),
    ],
    ids=["hours", "completion", "initiative"],
)
def test_predicts_every_unlabelled_and_holdout_record(
    spark, data_dir, job, label, is_valid
):
    roles = labels_by_role(data_dir, label)
    train_labels = set(roles.pop("train").values())
    actual = rows(job(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(
        (i, role) for role in roles for i in roles[role]
    )
    assert all(is_valid(pred, train_labels) for *_, pred in actual)


def test_imputed_hours_beat_mean_baseline(spark, sample_dir):
    roles = labels_by_role(sample_dir, "finite_hours")
    predictions = impute_hours(inputs.tickets(spark, sample_dir))
    y_pred, y_true = np.log1p(get_holdout_pairs(predictions, roles["test"]))
    rmsle = np.sqrt(np.mean((y_pred - y_true) ** 2))
    baseline = np.sqrt(
        np.mean((np.log1p(list(roles["train"].values())).mean() - y_true) ** 2)
    )
    assert rmsle <= 0.8 * baseline
    assert tuple(predictions.quality.first()) == pytest.approx(
        (len(y_true), rmsle, baseline)
    )


def test_completion_model_meets_auc_and_calibration_thresholds(spark, sample_dir):
    predictions = predict_completion(inputs.tickets(spark, sample_dir))
    y_pred, y_true = get_holdout_pairs(
        predictions, labels_by_role(sample_dir, "completed")["test"]
    )
    auc = (np.sign(y_pred[y_true][:, None] - y_pred[~y_true]).mean() + 1) / 2
    assert auc >= 0.68
    assert abs(y_pred.mean() - y_true.mean()) <= 0.05
    expected = (len(y_true), auc, y_pred.mean(), y_true.mean())
    assert tuple(predictions.quality.first()) == pytest.approx(expected, rel=1e-9)


def test_suggested_initiatives_beat_majority_class_baseline(spark, sample_dir):
    roles = labels_by_role(sample_dir, FIRST_INITIATIVE_SQL)
    predictions = suggest_initiatives(inputs.tickets(spark, sample_dir))
    y_pred, y_true = get_holdout_pairs(predictions, roles["test"])
    ((majority_class, _),) = Counter(roles["train"].values()).most_common(1)
    accuracy = np.mean(y_pred == y_true)
    baseline = np.mean(y_true == majority_class)
    assert accuracy >= baseline + 0.25
    assert tuple(predictions.quality.first()) == pytest.approx(
        (len(y_true), accuracy, baseline)
    )

    joined = predictions.rows.join(inputs.read_raw(spark, sample_dir), "record_id")
    counts = joined.groupBy("ticket_description").agg(
        count_distinct("suggested_initiative")
    )
    assert {count for _, count in counts.collect()} == {1}


@pytest.mark.parametrize(
    ("learn", "column", "forged"),
    [
        (impute_hours, "num_hours", "num_hours + 50"),
        (predict_completion, "completed", "NOT completed"),
        (suggest_initiatives, "kpis", "reverse(kpis)"),
    ],
)
def test_holdout_labels_do_not_leak(spark, small_dir, learn, column, forged):
    tickets = inputs.tickets(spark, small_dir)
    altered = tickets.withColumn(
        column, expr(f"if(jira_ticket_id % 5 = 0, {forged}, {column})")
    )
    assert_tables_equal(learn(altered).rows, learn(tickets).rows)


@pytest.mark.parametrize(
    "learn", [impute_hours, predict_completion, suggest_initiatives]
)
def test_duplicates_do_not_affect_predictions_when_deduplicating(
    spark, small_dir, learn
):
    tickets = inputs.tickets(spark, small_dir)
    labelled = tickets.where(
        "completed AND num_hours < 9 AND get(kpis, 0).initiative > ''"
    )
    original = labelled.where("jira_ticket_id % 5 = 1").orderBy("record_id").limit(1)
    duplicates = original.withColumn("record_id", expr("explode(sequence(-500L, -1L))"))
    predictions = learn(tickets.unionByName(duplicates), fold_copies=True)
    assert_tables_equal(predictions.rows, learn(tickets, fold_copies=True).rows)


def test_training_keeps_duplicates_by_default(raw):
    unique = {"num_hours": "0", "completed": "no", "kpis": [{"initiative": "a"}]}
    duplicated = {"num_hours": "15", "completed": "yes", "kpis": [{"initiative": "b"}]}
    tickets = clean_scalars(raw({}, unique, *[duplicated] * 3))
    assert impute_hours(tickets).rows.first()[2] == pytest.approx(7)
    constant_hours = tickets.withColumn("num_hours", lit(1.0))
    assert predict_completion(constant_hours).rows.first()[2] == pytest.approx(0.75)
    assert suggest_initiatives(tickets).rows.first()[2] == "b"


def test_models_handle_zero_or_one_labelled_record(raw):
    labelled = {"num_hours": "3", "completed": "yes", "kpis": [{"initiative": "x"}]}
    tickets = clean_scalars(raw({}, labelled))
    predictions = [
        learn(df).rows.first()[2]
        for df in (tickets, tickets.where("record_id = 0"))
        for learn in (impute_hours, predict_completion, suggest_initiatives)
    ]
    assert predictions == [pytest.approx(3), 1.0, "x", 0.0, 0.0, None]


def test_models_predict_label_mean_without_informative_features(raw):
    labelled = [
        {"num_hours": "0", "completed": "no"},
        {"num_hours": "3", "completed": "yes"},
    ]
    tickets = clean_scalars(raw({}, *labelled))
    assert impute_hours(tickets).rows.first().predicted_hours == pytest.approx(
        1, rel=1e-3
    )
    assert predict_completion(tickets).rows.first().probability == pytest.approx(
        0.5, rel=1e-3
    )


def test_clusters_are_compact_and_match_reported_summary(spark, sample_dir):
    entries = pd.DataFrame(query(sample_dir, "SELECT engineer, repo FROM entries"))
    counts = pd.crosstab(entries[0], entries[1])
    counts = counts[counts.sum(axis=1) >= 10]
    profiles = counts.div(counts.sum(axis=1), axis=0)

    result = cluster_engineers(inputs.tickets(spark, sample_dir))
    members = result.members.toPandas().set_index("engineer")
    assert members.entries.to_dict() == counts.sum(axis=1).to_dict()
    cluster = members.cluster[profiles.index].to_numpy()
    centroids = profiles.groupby(cluster).mean()
    distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == list(range(6))
    assert (
        np.choose(cluster, distances.T).sum()
        <= profiles.var(ddof=0).sum() * len(profiles) / 2
    )
    assert np.mean(distances.argmin(axis=1) == cluster) >= 0.95
    for area in result.areas.collect():
        assert area.engineers == (cluster == area.cluster).sum()
        assert area.centre == pytest.approx(centroids.loc[area.cluster].to_dict())


def test_fewer_profiles_than_clusters(spark, raw, empty_dir):
    df = raw(*({"engineer": name, "lines_per_repo": [{"A": 1}] * 10} for name in "ab"))
    assert rows(cluster_engineers(clean_scalars(df)).members) == [
        ("A", 10, 0),
        ("B", 10, 0),
    ]
    assert models.cluster_engineers_by_repo_mix(spark, empty_dir).isEmpty()
