"""Tests for the skew-handling operators, checked against brute-force reference implementations."""

from __future__ import annotations

import itertools
import random
from collections.abc import Iterable
from datetime import timedelta

import numpy as np
import pytest

from farelake.operators import corrections, joins, networks
from farelake.operators.components import connected_components
from farelake.operators.frames import literal_frame
from farelake.operators.ordered import with_position_and_next, order_statistics
from farelake.quality import repeats
from farelake.queries import analyses
from farelake.schemas import DROPOFF, PICKUP
from tests import compare
from tests.builders import at, make_df, trip, values


def reference_components(edges: Iterable[tuple]) -> set[frozenset]:
    components: set[frozenset] = set()
    for edge in edges:
        overlapping = {
            component for component in components if not component.isdisjoint(edge)
        }
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return components


def group_by_label(node_labels: Iterable[tuple]) -> set[frozenset]:
    nodes_by_label: dict[object, set] = {}
    for node, label in node_labels:
        nodes_by_label.setdefault(label, set()).add(node)
    return set(map(frozenset, nodes_by_label.values()))


def reference_pagerank(edges: list[tuple], damping: float) -> dict[int, float]:
    """Compute PageRank by solving its linear system directly."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(target), nodes.index(source)] = weight
    weights[:, weights.sum(axis=0) == 0] = 1
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - damping * weights / weights.sum(axis=0), teleport
            ),
        )
    )


def floyd_warshall(edges: list[tuple]) -> list[tuple]:
    """Return the shortest paths between all connected pairs as sorted (source, target, length, hops)."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    cost = np.full((len(nodes), len(nodes)), np.inf)
    for source, target, length in edges:
        cost[nodes.index(source), nodes.index(target)] = 1000 * length + 1
    for via in range(len(nodes)):
        cost = np.minimum(cost, cost[:, [via]] + cost[[via], :])
    pairs = np.argwhere(np.isfinite(cost))
    return [
        (nodes[a], nodes[b], *divmod(int(cost[a, b]), 1000)) for a, b in pairs if a != b
    ]


@pytest.mark.parametrize(("limit", "broadcast"), [(10, True), (9, False)])
def test_lookup_is_broadcast_only_within_row_limit(
    spark, configure, monkeypatch, limit, broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    joined = spark.range(100).join(joins.broadcast_if_small(spark.range(10)), "id")
    assert ("BroadcastHashJoin" in compare.get_query_plan(joined)) == broadcast
    assert joined.count() == 10


@pytest.mark.parametrize(
    ("limit", "broadcasts"), [(4, 1), (3, 2), (0, 0)], ids=["all", "hot", "none"]
)
def test_semi_join_returns_same_rows_for_any_broadcast_limit(
    spark, configure, monkeypatch, limit, broadcasts
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    monkeypatch.setattr(joins, "MAX_COLD_ROWS", 1)
    sizes = {None: 50, 1: 3, 2: 2, 3: 1}
    expected = [(key, n) for key, size in sizes.items() for n in range(size)]
    df = literal_frame(spark, [*expected, (9, 0)], "key INT, n INT")
    groups = literal_frame(spark, sizes.items(), "key INT, size INT")

    result = joins.semi_join_groups(df, groups, ["key"], "size")
    assert compare.get_query_plan(result).count(") BroadcastHashJoin") == broadcasts
    assert values(result, "key", "n") == expected


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_skew_join_distributes_hot_keys_and_matches_plain_join(
    spark, configure, monkeypatch, how
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "MAX_COLD_ROWS", 20)
    sizes = {None: 1000, 1: 1000, 2: 3, 3: 1}
    left = literal_frame(
        spark, [(key, n) for key in sizes for n in range(sizes[key])], "key INT, n INT"
    )
    right = literal_frame(
        spark, [(None, "a"), (None, "b"), (2, "c"), (4, "d")], "key INT, tag STRING"
    )

    result, expected = (
        join(left, right, ["key"], how)
        for join in (joins.join_spread, joins.join_null_safe)
    )
    compare.assert_tables_equal(result.toArrow(), expected.toArrow())
    rows_per_task = values(
        result.selectExpr("spark_partition_id() AS task").groupBy("task").count(),
        "count",
    )
    assert max(rows_per_task) < sum(rows_per_task) / 3


@pytest.mark.parametrize(
    ("words", "most_others"), [(joins.MAX_FILTER_WORDS, 1_000), (8, 100_000)]
)
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, words, most_others
):
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", words)
    existing_df = spark.range(100_000).selectExpr(
        "nullif(id, 0) AS key", "0D AS amount"
    )
    incoming_df = existing_df.filter("key IS NULL OR key < 1000").selectExpr(
        "key", "-amount AS amount"
    )
    candidates_df = joins.possible_matches(existing_df, incoming_df, 1000)
    assert candidates_df.filter("key IS NULL OR key < 1000").count() == 1000
    assert candidates_df.count() - 1000 <= most_others


def test_giant_component_is_labelled_across_multiple_tasks(
    spark, configure, monkeypatch
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "MAX_COLD_ROWS", 20)
    chained_trips = (
        trip(at("2023-02-01") + timedelta(seconds=second)) for second in range(1000)
    )
    result = repeats.cluster_near_duplicates(make_df(spark, chained_trips)).selectExpr(
        "cluster_size", "spark_partition_id() AS task"
    )
    rows_per_task = values(
        result.groupBy("cluster_size", "task").count(), "cluster_size", "count"
    )
    assert sum(row_count for _, row_count in rows_per_task) == 1000
    assert all(
        size == 1000 and row_count < 1000 / 3 for size, row_count in rows_per_task
    )


def test_order_statistics_are_exact_with_ties_nulls_and_extreme_values(spark):
    rng = random.Random(1)
    amounts = {
        None: [0.0, -0.0, 5e-324, 1e308],
        1: [7.5] * 300 + [rng.uniform(7.49, 7.51) for _ in range(300)],
        2: [3.0],
    }
    df = literal_frame(
        spark, [(k, v) for k in amounts for v in amounts[k]], "key INT, amount DOUBLE"
    )
    result = order_statistics(
        df, ["key"], "amount", lambda n: {"low": (n / 5).cast("int") + 1, "top": n}
    )
    assert set(result.collect()) == {
        (k, len(v), sorted(v)[len(v) // 5], max(v)) for k, v in amounts.items()
    }


def test_row_numbers_are_contiguous_when_key_spans_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sizes = {None: 900, 1: 1, 2: 40}
    df = literal_frame(
        spark, [(key, n) for key in sizes for n in range(sizes[key])], "key INT, n INT"
    )
    assert set(with_position_and_next(df, ["key"], ["n"], next_of="n").collect()) == {
        (key, n, n + 1, n + 1 if n + 1 < size else None)
        for key, size in sizes.items()
        for n in range(size)
    }


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(200)] + [(500, n) for n in range(501, 700)]
    edges += [tuple(rng.sample(range(1000, 1200), 2)) for _ in range(90)]
    labels = connected_components(
        literal_frame(spark, [*edges, (9999, 9999)], "a INT, b INT")
    )
    assert group_by_label(labels.collect()) == reference_components(edges)


def test_dense_near_duplicate_clusters_match_pairwise_comparison(spark):
    rng = random.Random(3)

    def jitter(timestamp: str):
        return at(timestamp) + timedelta(
            seconds=rng.randrange(-70, 70), microseconds=rng.choice([0, 0, 1])
        )

    records = {
        (jitter("2023-02-01 00:00"), jitter("2023-02-01 00:30")) for _ in range(170)
    }
    edges = [
        (a, b)
        for a, b in itertools.combinations(records, 2)
        if max(abs(a[0] - b[0]), abs(a[1] - b[1])) <= timedelta(seconds=5)
    ]
    result = repeats.cluster_near_duplicates(
        make_df(spark, (trip(start, **{DROPOFF: end}) for start, end in records))
    )
    assert values(
        result, PICKUP, DROPOFF, "first_pickup", "first_dropoff", "cluster_size"
    ) == sorted(
        (*record, *min(cluster), len(cluster))
        for cluster in reference_components(edges)
        for record in cluster
    )


def test_page_rank_handles_self_loop_and_dangling_node(spark):
    edges = [(1, 1, 2), (1, 2, 5), (2, 3, 1), (2, 1, 1), (-4, 3, 7)]
    graph = literal_frame(spark, edges, "source BIGINT, target BIGINT, weight BIGINT")
    assert dict(networks.page_rank(graph).collect()) == pytest.approx(
        reference_pagerank(edges, 0.85), abs=1e-11
    )


def test_shortest_paths_break_ties_by_hop_count(spark):
    edges = [
        (1, 2, 60),
        (2, 3, 60),
        (1, 3, 120),
        (3, 4, 60),
        (1, 4, 500),
        (4, 1, 70),
        (8, 9, 61),
    ]
    graph = literal_frame(spark, edges, "source BIGINT, target BIGINT, length BIGINT")
    assert sorted(networks.shortest_paths(graph).collect()) == floyd_warshall(edges)


def test_zone_flow_rank_matches_reference_pagerank(spark, each_data_dir):
    routes = compare.query_duckdb(
        each_data_dir,
        "SELECT PULocationID a, DOLocationID b, count(*) n FROM valid WHERE a + b IS NOT NULL GROUP BY ALL",
    )
    zones = analyses.zone_flow_rank(spark, each_data_dir).collect()
    expected = reference_pagerank(list(routes.itertuples(index=False)), 0.85)
    assert {zone.location_id: zone.score for zone in zones} == pytest.approx(
        expected, abs=1e-10
    )
    for zone in zones:
        assert zone.departures == routes.n[routes.a == zone.location_id].sum()
        assert zone.arrivals == routes.n[routes.b == zone.location_id].sum()


def test_travel_times_are_shortest_paths_over_median_durations(spark, each_data_dir):
    route_medians = compare.query_duckdb(
        each_data_dir,
        """SELECT PULocationID a, DOLocationID b, list_sort(list(s))[(count(*) + 1) // 2] AS seconds
           FROM (SELECT *, (epoch_us(dropoff) - epoch_us(pickup)) // 1000000 AS s FROM valid)
           WHERE a <> b AND s BETWEEN 60 AND 10800 GROUP BY a, b HAVING count(*) >= 3 ORDER BY a, b""",
    )
    edges = list(route_medians.itertuples(index=False))
    travel_times = sorted(analyses.zone_travel_times(spark, each_data_dir).collect())
    assert [row[:4] for row in travel_times] == floyd_warshall(edges)
    assert [
        (*row[:2], row.direct_seconds) for row in travel_times if row.direct_seconds
    ] == edges


def test_large_upsert_avoids_shuffling_unmatched_trips(spark, configure, monkeypatch):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    timestamps = [f"TIMESTAMP_NTZ '2023-01-10' AS {name}" for name in (PICKUP, DROPOFF)]
    trips = spark.range(4000, numPartitions=1).selectExpr(
        "nullif(id % 2000, 0) AS VendorID", *timestamps, "id"
    )
    updates = spark.range(100).selectExpr(
        "int(nullif(id, 0)) AS VendorID", *timestamps, "-1L AS id"
    )

    merged = corrections.upsert(trips, updates)
    assert values(merged, "id") == [-1] * 100 + [
        n for n in range(4000) if n % 2000 >= 100
    ]
    assert max(map(len, merged.rdd.glom().collect())) > 3700


def test_next_pickup_wait_scans_dropoffs_and_pickups_separately(spark, awkward_dir):
    plan = compare.get_query_plan(analyses.zone_next_pickup_wait(spark, awkward_dir))
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    zone_columns_read = sorted(
        ("PULocationID" in scan, "DOLocationID" in scan) for scan in scans
    )
    assert zone_columns_read == [(False, True), (True, False)]
