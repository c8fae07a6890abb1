"""Test topological ordering of calls against a recursive reference. All calls are synthetic."""

import random
from functools import cache

import pytest

from ticketloom.llm import call_order
from ticketloom.llm.corpus import store

CALLS_SCHEMA = "conv_id int, call_id string, logged int, ids array<string>"


@pytest.fixture
def stored_labels(monkeypatch):
    """Record the label of each table that `call_order` materializes."""
    labels = []

    def store_spy(df, label):
        labels.append(label)
        return store(df, label)

    monkeypatch.setattr(call_order, "store", store_spy)
    return labels


def compute_call_positions(spark, conversations):
    """Compute call positions. Item `i` of each conversation lists the dependencies of call `i`."""
    rows = [
        (conv_id, str(call), call, [str(dep) for dep in deps])
        for conv_id, calls in enumerate(conversations)
        for call, deps in enumerate(calls)
    ]
    calls = spark.createDataFrame(rows, CALLS_SCHEMA)
    dependencies = calls.selectExpr(
        "conv_id", "call_id", "logged", "explode(ids) AS needs"
    )
    positions = call_order.compute_topological_positions(calls, dependencies).collect()
    return {(row.conv_id, int(row.call_id)): row for row in positions}


def get_call_position(positions, conv_id, call):
    return (
        positions[conv_id, call].place[:2]
        if (conv_id, call) in positions
        else (call, 1)
    )


def chain(order):
    """Build dependency lists in which each call depends on its predecessor in `order`."""
    predecessors = dict(zip(order[1:], order))
    return [
        [predecessors[call]] if call in predecessors else []
        for call in range(len(order))
    ]


def find_ancestors(calls, call):
    visited, stack = set(), list(calls[call])
    while stack:
        if (dep := stack.pop()) not in visited:
            visited.add(dep)
            stack += calls[dep]
    return visited


def test_long_chains_and_cycles_converge_in_few_iterations(spark, stored_labels):
    size = 1000
    orders = [
        list(reversed(range(size))),
        [size - 1, *range(size - 1)],
        random.Random(1).sample(range(size), size),
    ]
    cycle = [[(call - 1) % size] for call in range(size)]
    positions = compute_call_positions(spark, [*map(chain, orders), cycle])

    for conv_id, order in enumerate([*orders, orders[1]]):
        assert (
            sorted(
                range(size),
                key=lambda call: get_call_position(positions, conv_id, call),
            )
            == order
        )
    assert [key for key, row in positions.items() if row.cyclic] == [(3, size - 1)]
    assert stored_labels.count("places") <= 13
    assert max(len(row.place.marks) for row in positions.values()) < 25


def test_satisfies_dependencies_and_breaks_cycles_in_random_graphs(spark):
    rng = random.Random(2)
    dags = []
    for _ in range(30):
        order = rng.sample(range(12), 12)
        deps = {call: rng.sample(order[:i], min(i, 2)) for i, call in enumerate(order)}
        dags.append([deps[call] for call in range(12)])
    random_graphs = [
        [rng.sample(range(8), rng.randrange(3)) for _ in range(8)] for _ in range(60)
    ]
    positions = compute_call_positions(spark, dags + random_graphs)

    @cache
    def expected_position(conv_id, call):
        dep_positions = (expected_position(conv_id, dep) for dep in dags[conv_id][call])
        return max(
            [(call, 1), *((anchor, depth + 1) for anchor, depth in dep_positions)]
        )

    cyclic_calls = {key for key, row in positions.items() if row.cyclic}
    assert cyclic_calls
    for conv_id, calls in enumerate(dags + random_graphs):
        for call, deps in enumerate(calls):
            position = get_call_position(positions, conv_id, call)
            if conv_id < len(dags):
                assert position == expected_position(conv_id, call)
            if (conv_id, call) in cyclic_calls:
                assert call in find_ancestors(calls, call)
            else:
                assert all(
                    get_call_position(positions, conv_id, dep) < position
                    for dep in deps
                )


def test_already_sorted_log_is_unchanged_after_one_iteration(spark, stored_labels):
    assert compute_call_positions(spark, [chain(list(range(1000)))]) == {}
    assert stored_labels == ["dependencies", "places"]
