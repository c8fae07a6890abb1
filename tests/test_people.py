"""Tests that compare the graph jobs with brute-force, all-pairs reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, permutations

import pytest

from tests.helpers import query, rows
from ticketloom.operators.components import with_component
from ticketloom.operators.network import Circles, Network
from ticketloom.plans import analytics
from ticketloom.tickets import people


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def within_one_edit(a, b):
    a, b = sorted((a.lower(), b.lower()), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def aliases_by_brute_force(names):
    counts = Counter(names)
    groups = reference_components(
        counts, (pair for pair in combinations(counts, 2) if within_one_edit(*pair))
    )
    return sorted(
        (
            name,
            min(group, key=lambda alias: (-counts[alias], alias)),
            counts[name],
            len(group),
        )
        for name, group in groups.items()
    )


def pair_weights(memberships):
    teams = defaultdict(set)
    for ticket, engineer in memberships:
        if ticket is not None and engineer is not None:
            teams[ticket].add(engineer)
    return Counter(pair for team in teams.values() for pair in permutations(team, 2))


def ranks_by_brute_force(memberships, iterations):
    weights = pair_weights(memberships)
    out_weights = Counter()
    for (a, _), weight in weights.items():
        out_weights[a] += weight
    scores = {name: 1 / len(out_weights) for name in out_weights}
    for _ in range(iterations):
        contribs = Counter()
        for (a, b), weight in weights.items():
            contribs[b] += scores[a] * weight / out_weights[a]
        scores = {
            name: 0.15 / len(out_weights) + 0.85 * contribs[name]
            for name in out_weights
        }
    return dict(Counter(a for a, _ in weights)), scores


def read_team_memberships(data_dir):
    statement = (
        "SELECT jira_ticket_id, engineer FROM tickets WHERE engineer IS NOT NULL"
    )
    return query(data_dir, statement)


def test_alias_groups(spark, data_dir):
    expected = aliases_by_brute_force(
        name for _, name in read_team_memberships(data_dir)
    )
    assert rows(analytics.engineer_alias_groups(spark, data_dir)) == expected


def test_alias_groups_with_short_similar_and_very_long_names(spark):
    rng = random.Random(2)
    names = ["".join(rng.choices("abé😀 ", k=rng.randint(3, 7))) for _ in range(300)]
    names += [
        "",
        "q",
        "wxyz",
        "xwyz",
        *("k" * size for size in (63, 64, 65, 300)),
        "k" * 299 + "j",
    ]
    df = spark.createDataFrame([(name,) for name in [*names, None]], "engineer string")
    assert rows(people.find_alias_groups(df)) == aliases_by_brute_force(names)


def test_collaboration_groups(spark, data_dir):
    memberships = read_team_memberships(data_dir)
    groups = reference_components(
        {name for _, name in memberships}, pair_weights(memberships)
    )
    expected = sorted((name, min(group), len(group)) for name, group in groups.items())
    assert rows(analytics.collaboration_groups(spark, data_dir)) == expected


def test_connected_components_spanning_multiple_partitions(spark, as_if_large):
    edges = [
        *pairwise(range(150)),
        *((200, leaf) for leaf in range(201, 300)),
        (300, 301),
    ]
    nodes = spark.range(310).toDF("node")
    actual = dict(
        with_component(
            nodes, "node", spark.createDataFrame(edges, ["a", "b"])
        ).collect()
    )
    for node, component in reference_components(range(310), edges).items():
        assert {other for other in actual if actual[other] == actual[node]} == component


def test_collaboration_rank(spark, data_dir):
    degrees, scores = ranks_by_brute_force(read_team_memberships(data_dir), 20)
    actual = analytics.collaboration_rank(spark, data_dir).collect()
    assert {row.engineer: row.partners for row in actual} == degrees
    assert {row.engineer: row.score for row in actual} == pytest.approx(
        scores, rel=1e-9
    )


@pytest.mark.parametrize("largest_linked", [1, 4, 32])
def test_large_teams_match_brute_force_without_pairwise_edges(spark, largest_linked):
    rng = random.Random(3)
    sizes = [70, 50, 50, 20, 9, 6, 5, 5, *rng.choices([1, 2, 3, 4], k=60)]
    memberships = [
        (t, f"e{n}")
        for t, size in enumerate(sizes)
        for n in rng.sample(range(130), size)
    ]
    memberships += [*memberships[:40], (None, "e1"), (None, "loner"), (0, None)]
    df = spark.createDataFrame(memberships, "ticket int, engineer string")
    network = Network.of(df, "ticket", "engineer", largest_linked)
    degrees, scores = ranks_by_brute_force(memberships, 6)
    assert dict(network.partner_counts().collect()) == degrees
    assert dict(network.page_rank(6).collect()) == pytest.approx(scores, rel=1e-9)
    assert network.links.count() <= len(memberships) * (largest_linked - 1)


@pytest.mark.parametrize("engineers", [500, 1000])
def test_overlapping_large_teams_need_at_most_one_row_per_engineer(spark, engineers):
    rng = random.Random(4)
    memberships = [
        (t, f"e{n}") for n in range(engineers) for t in rng.sample(range(40), 4)
    ]
    df = spark.createDataFrame(memberships, "ticket int, engineer string")
    circles = Circles.of(Network.of(df, "ticket", "engineer", 1).crowds)
    assert circles.mates.count() <= engineers
    assert (
        dict(circles.crowd_mate_counts().collect())
        == ranks_by_brute_force(memberships, 0)[0]
    )
