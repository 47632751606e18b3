"""Compare operators with brute-force implementations on random rows with many ties and one hot key."""

from __future__ import annotations

import heapq
import itertools
import random
import re
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import asc, desc, parse_json, spark_partition_id, to_json

from stagelake.operators import differences, graphs, joins, ranking, timelines
from stagelake.operators.execution import setting
from stagelake.operators.numbering import with_sequence, with_file_row_index
from stagelake.operators.profiling import profile_paths
from stagelake.sources.scratch import materialize
from tests.helpers import at, collect_row_counts, create_df

START = at("2019-03-09 22:00")
MINUTE = timedelta(minutes=1)
KEYS = ["hot"] * 4 + ["a", "b", None]


@pytest.fixture(params=[1, 2])
def rng(request):
    return random.Random(request.param)


def group_rows(rows):
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(tuple(rest))
    return groups.items()


def test_top_per_group_and_lower_median(spark, rng):
    rows = [(rng.choice(KEYS), rng.randrange(30)) for _ in range(300)] + [("single", 5)]
    df = create_df(spark, "k string, x bigint", rows).repartition(5)
    sorted_groups = [
        (key, sorted(x for (x,) in values)) for key, values in group_rows(rows)
    ]

    top = ranking.top_per_group(df, ["k"], [asc("x")], 7)
    assert collect_row_counts(top) == collect_row_counts(
        (k, x, n) for k, xs in sorted_groups for n, x in enumerate(xs[:7], 1)
    )
    medians = ranking.lower_median(df, ["k"], "x")
    assert collect_row_counts(medians) == collect_row_counts(
        (k, xs[(len(xs) - 1) // 2]) for k, xs in sorted_groups
    )


def test_salted_sort_spreads_ties_across_partitions(spark):
    df = spark.range(4000, numPartitions=4).selectExpr("least(id, 100) AS x")
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        sorted_rows = (
            ranking.salted_sort(df, [desc("x")])
            .select("x", spark_partition_id())
            .collect()
        )
    assert [x for x, _ in sorted_rows] == [100] * 3900 + list(range(99, -1, -1))
    assert max(Counter(partition_id for _, partition_id in sorted_rows).values()) < 1000


def test_sequence_ids_are_gapless_and_stable_after_repartitioning(spark):
    indexed_df = with_file_row_index(materialize(spark.range(1000).repartition(7)))
    numbered = collect_row_counts(with_sequence(indexed_df, "n", start=10, step=5))
    assert sorted(n for _, n in numbered.elements()) == list(range(10, 5010, 5))
    with setting(spark, "spark.sql.files.maxPartitionBytes", "300"):
        assert (
            collect_row_counts(
                with_sequence(indexed_df.repartition(3), "n", start=10, step=5)
            )
            == numbered
        )


def test_find_missing_rows_handles_heavily_duplicated_rows(spark, rng, monkeypatch):
    monkeypatch.setattr(differences, "COPIES_PER_ROW", 7)
    before = [(rng.choice(KEYS), rng.choice([1, None])) for _ in range(300)] + [
        ("gone", 1)
    ] * 14
    after = before[:60] + [("new", 1)]
    snapshots = [
        create_df(spark, "k string, x bigint", rows) for rows in (before, after)
    ]
    assert collect_row_counts(
        differences.find_missing_rows(*snapshots)
    ) == collect_row_counts(set(before) - set(after))
    assert collect_row_counts(
        differences.find_missing_rows(*snapshots, keep_copies=True)
    ) == collect_row_counts(before) - collect_row_counts(after)


def test_change_feed_ignores_json_key_order_and_whitespace(spark):
    before, after = (
        create_df(spark, "v string", zip(json_strings)).select(
            parse_json("v").alias("v")
        )
        for json_strings in (['{"a":1,"b":2}', "[1]"], ['{"b": 2, "a": 1}'])
    )
    changes = differences.build_change_feed(before, after).select(
        to_json("v"), "change_type"
    )
    assert collect_row_counts(changes) == {("[1]", "delete"): 1}


def test_pattern_join_matches_regex_reference(spark):
    def generate_strings(alphabet, max_length):
        return [
            "".join(chars)
            for n in range(max_length + 1)
            for chars in itertools.product(alphabet, repeat=n)
        ]

    texts = [
        *generate_strings("a\\%", 3),
        "a long program name",
        "a long program",
        "a\nb",
    ]
    patterns = [
        *generate_strings("a\\%_", 3),
        "a long program n%",
        "a long program",
        "A%",
    ]
    regexes = {p: re.escape(p).replace("%", ".*").replace("_", ".") for p in patterns}
    joined = joins.pattern_join(
        create_df(spark, "t string", zip([*texts, None])),
        "t",
        create_df(spark, "p string", zip([*patterns, None])),
        "p",
    )
    assert collect_row_counts(joined) == collect_row_counts(
        (t, p)
        for t in texts
        for p in patterns
        if re.fullmatch(regexes[p], t, re.DOTALL)
    )


@pytest.mark.parametrize("tolerance", [20 * MINUTE, 150 * MINUTE])
def test_as_of_join(spark, rng, tolerance):
    events = [(START + rng.randrange(300) * 10 * MINUTE,) for _ in range(400)] + [
        (None,)
    ] * 2
    readings = [
        (START + rng.randrange(30) * 100 * MINUTE, n, rng.choice([None, n]))
        for n in range(25)
    ]
    expected = []
    for (event_time,) in events:
        candidates = [
            r
            for r in readings
            if event_time and event_time - tolerance <= r[0] <= event_time
        ]
        reading_time, _, value = max(candidates, default=(None, None, None))
        expected.append((event_time, reading_time, value))
    joined = joins.as_of_join(
        create_df(spark, "ts timestamp_ntz", events),
        "ts",
        create_df(
            spark,
            "seen timestamp_ntz, line int, value int",
            [*readings, (None, 99, 99)],
        ),
        "seen",
        tolerance,
        ["line"],
    )
    assert collect_row_counts(joined) == collect_row_counts(expected)


def test_lag_crosses_time_bucket_boundaries(spark, rng):
    rows = [
        (
            rng.choice(KEYS),
            START + rng.randrange(60) * 20 * MINUTE,
            n,
            rng.choice([None, n]),
        )
        for n in range(150)
    ]
    expected = []
    for key, values in group_rows(rows):
        values.sort()
        expected += [
            (key, *row, prev_row[2])
            for row, prev_row in zip(values, [(0, 0, None), *values])
        ]
    df = create_df(spark, "k string, ts timestamp_ntz, n int, value int", rows)
    actual = timelines.with_lag(
        df, ["k"], ["ts", "n"], "value", "previous", 60 * MINUTE
    )
    assert collect_row_counts(actual) == collect_row_counts(expected)


def test_sessionization_is_independent_of_batching(spark, rng):
    gap = 30 * MINUTE
    rows = [
        (rng.choice(KEYS), START + rng.randrange(200) * 10 * MINUTE, 1)
        for _ in range(160)
    ]
    expected = []
    for key, events in group_rows(rows):
        sessions = []
        for event_time, _ in sorted(events):
            if sessions and event_time - sessions[-1][-1] <= gap:
                sessions[-1].append(event_time)
            else:
                sessions.append([event_time])
        expected += [(key, times[0], times[-1], len(times)) for times in sessions]

    def build_spans(events):
        df = create_df(spark, "k string, ts timestamp_ntz, n int", events)
        return timelines.build_activity_spans(df, ["k"], "ts", gap, ["n"])

    first_batch_sessions = timelines.merge_spans(
        build_spans(rows[:80]), ["k"], gap, ["n"]
    )
    merged = timelines.merge_spans(
        first_batch_sessions.union(build_spans(rows[80:])), ["k"], gap, ["n"]
    )
    assert collect_row_counts(merged) == collect_row_counts(expected)


def test_peak_concurrency_treats_endpoints_as_inclusive(spark, rng):
    starts = [START + rng.randrange(40) * 5 * MINUTE for _ in range(80)]
    rows = [
        (rng.choice(KEYS), start, start + rng.randrange(4) * 5 * MINUTE)
        for start in starts
    ]
    expected = []
    for key, spans in group_rows(rows):
        negated_peak, peak_time = min(
            (-sum(a <= t <= b for a, b in spans), t) for t, _ in spans
        )
        expected.append((key, len(spans), -negated_peak, peak_time))
    df = create_df(
        spark, "k string, start_time timestamp_ntz, end_time timestamp_ntz", rows
    )
    assert collect_row_counts(
        timelines.compute_peak_concurrency(df, ["k"])
    ) == collect_row_counts(expected)


def test_pagerank_converges_with_dangling_nodes_and_closed_cycles(spark):
    rng, num_nodes = random.Random(3), 14
    weights = Counter((rng.randrange(8), rng.randrange(12)) for _ in range(60))
    weights.update([(12, 13), (13, 12), *((0, node) for node in range(13))])
    adjacency = np.zeros((num_nodes, num_nodes))
    for (source, target), weight in weights.items():
        adjacency[target, source] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    exact = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * adjacency / adjacency.sum(axis=0),
        [0.15 / num_nodes] * num_nodes,
    )

    edges = create_df(
        spark,
        "source bigint, target bigint, weight bigint",
        [(*e, w) for e, w in weights.items()],
    )
    ranks = graphs.page_rank(edges).orderBy("node").collect()
    assert [row.score for row in ranks] == pytest.approx(exact, rel=1e-4)
    assert sum(row.score for row in ranks) == pytest.approx(1, abs=1e-12)
    assert sum(row.out_weight for row in ranks) == weights.total()


def test_shortest_paths_prefer_fewer_hops_and_follow_long_chains(spark, rng):
    edges = [(n, n + 1, 1) for n in range(14)] + [(0, 2, 2), (30, 0, 1)]
    edges += [
        (rng.randrange(20), rng.randrange(20), rng.randrange(5, 20)) for _ in range(30)
    ]
    expected, heap = {}, [(0, 0, 0)]
    while heap:
        cost, hops, node = heapq.heappop(heap)
        if node not in expected:
            expected[node] = (node, cost, hops)
            for _, target, edge_cost in (edge for edge in edges if edge[0] == node):
                heapq.heappush(heap, (cost + edge_cost, hops + 1, target))
    actual = graphs.shortest_paths(
        create_df(spark, "source bigint, target bigint, cost bigint", edges),
        create_df(spark, "node bigint", [(0,)]),
    )
    assert collect_row_counts(actual) == collect_row_counts(expected.values())


def test_connected_components_of_long_chains_and_cycles(spark):
    nodes = random.Random(4).sample(range(1000), 140)
    chain = nodes[:70]
    chain_with_cycle = nodes[70:139]
    isolated = nodes[139:]
    edges = [
        *zip(chain, [*chain[1:], None]),
        *zip(chain_with_cycle, [*chain_with_cycle[1:], chain_with_cycle[30]]),
        (*isolated, None),
    ]
    components_df = graphs.successor_components(
        create_df(spark, "node bigint, successor bigint", edges)
    )
    components = group_rows(components_df.select("component", "node").collect())
    assert {frozenset(n for (n,) in members) for _, members in components} == set(
        map(frozenset, (chain, chain_with_cycle, isolated))
    )


def test_path_profile_merges_identical_path_strings(spark):
    json_strings = [
        '{"a.b":1,"a":{"b":2.5,"c":[[],[null,"[1]"]]}}',
        '{"a":{"b":true}}',
        "[",
        "7",
    ]
    assert collect_row_counts(
        profile_paths(create_df(spark, "v string", zip(json_strings)), "v")
    ) == collect_row_counts(
        [
            ("$", "object", 2, 2),
            ("$", "number", 1, 1),
            ("$.a", "object", 2, 2),
            ("$.a.b", "number", 2, 1),
            ("$.a.b", "boolean", 1, 1),
            ("$.a.c", "array", 1, 1),
            ("$.a.c[]", "array", 2, 1),
            ("$.a.c[][]", "null", 1, 1),
            ("$.a.c[][]", "string", 1, 1),
        ]
    )
