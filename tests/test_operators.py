"""Test the generic operators against brute-force implementations, using skewed keys and edge-case inputs."""

import random
from datetime import timedelta
from fractions import Fraction
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from meterhouse.accounts.relations import agency_hierarchy_spend
from meterhouse.operators import (
    graphs,
    hierarchies,
    intervals,
    relational,
    running,
    similarity,
)
from tests.support import at, sort_rows, organization, collect_sorted_rows


@pytest.fixture
def dice():
    return random.Random(3)


def test_skew_join_splits_hot_key_despite_downstream_group_by(spark, setting, capsys):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 > 0, 0, id % 100) AS key", "id"
    )
    joined_df = relational.join_totals(
        skewed_df, skewed_df.groupBy("key").agg(F.max("id").alias("top")), "key"
    )
    top_counts_df = joined_df.groupBy("key").agg(
        F.count_if(F.col("id") == F.col("top"))
    )
    assert collect_sorted_rows(top_counts_df) == [(key, 1) for key in range(100)]
    top_counts_df.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_continue_across_partitions(spark, setting, dice, keys):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (
            dice.choice([0, 0, 0, None, None, dice.randrange(20)]),
            id,
            dice.randrange(-5, 9),
        )
        for id in range(300)
    ]
    df = spark.createDataFrame(rows, "key INT, id INT, amount INT")
    totals_df = running.add_running_totals(
        df, keys, [F.desc("id")], rank=F.lit(1), total=F.col("amount")
    )

    def compute_rank_and_total(key, id):
        amounts = [
            row[2] for row in rows if row[1] >= id and (row[0] == key or not keys)
        ]
        return len(amounts), sum(amounts)

    assert collect_sorted_rows(totals_df) == sort_rows(
        row + compute_rank_and_total(*row[:2]) for row in rows
    )


def test_spells_match_sequential_interval_merge_per_key(spark, dice):
    starts = [
        at("2024-01-01") + timedelta(hours=3 * dice.randrange(500)) for _ in range(500)
    ]
    rows = sorted(
        (
            dice.choice([0, 0, 1, 2]),
            t,
            t + timedelta(hours=dice.choice([0, 3, 3, 6, 6, 60])),
        )
        for t in starts
    )
    expected, spells = [], {}
    for key, start, end in rows:
        spell_start, spell_end = (
            spells[key] if key in spells and start <= spells[key][1] else (start, end)
        )
        spells[key] = spell_start, max(spell_end, end)
        expected.append((key, start, end, spell_start))
    df = spark.createDataFrame(
        rows, "key INT, begins TIMESTAMP_NTZ, ends TIMESTAMP_NTZ"
    )
    assert (
        collect_sorted_rows(intervals.assign_spells(df, ["key"], "begins", "ends"))
        == expected
    )


@pytest.fixture
def parents():
    long_chain = {node: node + 1 for node in range(37)} | {37: None}
    star = dict.fromkeys(range(100, 140), 20)
    cycles = {
        50: 50,
        51: 50,
        60: 61,
        61: 60,
        70: 71,
        71: 72,
        72: 73,
        73: 74,
        74: 70,
        75: 72,
        76: 75,
    }
    dangling_chain = {node: node + 1 for node in range(80, 90)}
    return long_chain | star | cycles | dangling_chain


def get_ancestor_path(parents, node):
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path


def test_resolved_roots_match_ancestor_traversal(spark, parents):
    def get_expected_row(node):
        path = get_ancestor_path(parents, node)
        if parents[path[-1]] in (None, path[-1]):
            return node, "ok", path[-1], len(path) - 1
        return node, "cycle" if parents[path[-1]] in parents else "dangling", None, None

    df = spark.createDataFrame(list(parents.items()), "node LONG, parent LONG")
    assert collect_sorted_rows(graphs.resolve_roots(df)) == sort_rows(
        map(get_expected_row, parents)
    )


def test_cycles_and_reachability_match_ancestor_traversal(spark, parents):
    edges_df = spark.createDataFrame(
        list(parents.items()), "node LONG, above LONG"
    ).dropna()
    cycles = [
        path
        for path in (get_ancestor_path(parents, node) for node in parents)
        if parents[path[-1]] == path[0]
    ]
    assert collect_sorted_rows(hierarchies.cycle_members(edges_df)) == [
        (path[0], min(path), path.index(min(path))) for path in cycles
    ]
    reachable_df = hierarchies.reachable_nodes(
        edges_df, spark.createDataFrame([(101,), (76,)], "node LONG")
    )
    assert [node for (node,) in collect_sorted_rows(reachable_df)] == sorted(
        get_ancestor_path(parents, 101) + get_ancestor_path(parents, 76)
    )


def test_hierarchy_handles_long_cycle_without_transitive_closure(spark, source):
    """This cycle's 400 million node pairs are too many for a test. One extra client is a child of organization 0."""
    cycle_length = 20_000
    source_dir = source(
        organizations=[
            organization(n, agency_id=(n + 1) % cycle_length)
            for n in range(-1, cycle_length)
        ]
    )
    trees = collect_sorted_rows(
        agency_hierarchy_spend(spark, source_dir),
        "organization_id",
        "tree_size",
        "tree_depth",
    )
    assert trees == [
        (n, cycle_length + 1, max(cycle_length - 1, n + 1)) for n in range(cycle_length)
    ]


def test_path_ring_and_star_each_form_one_connected_component(spark, dice):
    ids = dice.sample(range(1000), 150)
    path, ring, star = ids[:70], ids[70:90], ids[90:]
    edges = [
        *pairwise(path),
        *pairwise(ring + ring[:2]),
        *((star[0], leaf) for leaf in star[1:]),
    ]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "high LONG, low LONG"
    )
    expected = [
        (node, min(component))
        for component in (path, ring, star)
        for node in component
        if node != min(component)
    ]
    assert collect_sorted_rows(graphs.lowest_connected(edges_df)) == sort_rows(expected)


def is_within_one_edit(a, b):
    return a == b or any(
        a[:i] == b[:i] and (a[i + 1 :] in (b[i:], b[i + 1 :]) or a[i:] == b[i + 1 :])
        for i in range(len(a) + 1)
    )


def test_one_edit_matches_are_found_at_every_position(spark, dice):
    texts, chunk_length = ["", "a"], similarity.CHUNK_LENGTH
    for length in (
        3,
        chunk_length - 1,
        chunk_length,
        chunk_length + 1,
        2 * chunk_length,
        2 * chunk_length + 2,
    ):
        for position in {
            0,
            1,
            chunk_length - 1,
            chunk_length,
            chunk_length + 1,
            length - 1,
            length,
        }:
            for inserted, num_deleted in (
                ("x", 0),
                ("x", 1),
                ("", 1),
                ("xy", 2),
                ("xy", 0),
                ("", 0),
            ):
                text = "".join(dice.choices("ab🌿", k=length))
                texts += [
                    text,
                    text[:position] + inserted + text[position + num_deleted :],
                ]
    dice.shuffle(texts)

    def find_first_match(text):
        candidate_ids = (
            id
            for id, other in enumerate(texts)
            if len(text) < 20 or other[:9] == text[:9] or other[-9:] == text[-9:]
        )
        return next(id for id in candidate_ids if is_within_one_edit(text, texts[id]))

    matches_df = similarity.find_lowest_id_within_one_edit(
        spark.createDataFrame(list(enumerate(texts)), "id LONG, text STRING")
    )
    assert collect_sorted_rows(matches_df) == list(
        enumerate(map(find_first_match, texts))
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5)])
def test_similar_sets_match_brute_force_jaccard(spark, dice, threshold):
    item_pools = [dice.sample(range(4, 70), 14) for _ in range(6)]
    sets = [
        {
            *dice.sample(dice.choice(item_pools), dice.randrange(1, 15)),
            *range(dice.randrange(5)),
        }
        for _ in range(120)
    ]
    expected = [
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if min(len(a), len(b)) >= 5 and len(a & b) >= threshold * len(a | b)
    ]
    members_df = spark.createDataFrame(
        [(i, item) for i, items in enumerate(sets) for item in items] * 2,
        "owner INT, item INT",
    )
    assert (
        expected
        and collect_sorted_rows(
            similarity.find_similar_sets(members_df, threshold, min_size=5)
        )
        == expected
    )
