"""Tests comparing the generic operators with brute-force results on skewed data."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import groupby, permutations

import pytest
from pyspark.sql import functions as F

from reeltally.operators.components import connected_components
from reeltally.operators.cooccurrence import (
    count_partners,
    prepare_memberships,
    page_rank,
)
from reeltally.operators.history import build_validity_periods
from reeltally.operators.joins import lookup, lookup_and_replicate, lookup_skewed
from reeltally.operators.merge import greatest_per_key, get_rows_to_insert
from reeltally.operators.numbering import sort_into_partitions, with_row_number
from reeltally.operators.ranking import exact_median, filter_top_ranked, with_rank
from reeltally.operators.similarity import edit_distance_join
from reeltally.operators.skew import apply_by_group_size
from tests.brute_force import find_near_pairs
from tests.support import create_dataframe, collect_row_counts


@pytest.fixture
def rng():
    return random.Random(11)


@pytest.fixture
def scores(rng):
    values = (rng.choice([7, rng.randrange(-9, 9), None]) for _ in range(90))
    hot_key_rows = [(rng.choice(["a", None]), value) for value in values]
    return [
        *hot_key_rows,
        ("pair", 1),
        ("pair", 4),
        ("single", 2),
        *(("even", n) for n in range(8)),
    ]


def expected_rank(rows, value):
    return 1 + sum(
        other is not None and (value is None or other > value) for _, other in rows
    )


def get_group_rows(rows, name):
    return [row for row in rows if row[0] == name]


def test_lookup_matches_nulls_only_on_request(any_size):
    df = create_dataframe(any_size, [("a",), ("",), (None,)], "key string")
    lookup_df = create_dataframe(
        any_size, [("a", 1), (None, 2)], "key string, value int"
    )
    assert collect_row_counts(lookup(df, lookup_df, "key")) == Counter([("a", 1)])
    assert collect_row_counts(
        lookup(df, lookup_df, "key", match_nulls=True)
    ) == Counter([("a", 1), (None, 2)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(large, scores, how):
    df = create_dataframe(large, scores, "name string, value int").repartition(5)
    lookup_df = create_dataframe(
        large, [("a", 1), ("a", 2), ("pair", 3), (None, 4)], "name string, other int"
    )
    expected = collect_row_counts(df.join(lookup_df, "name", how))
    assert collect_row_counts(lookup_skewed(df, lookup_df, "name", how)) == expected


def test_insert_only_merge_keeps_duplicates_and_null_keys(spark):
    source = [
        ("old", 1),
        ("old", 2),
        ("new", 1),
        ("new", 1),
        ("old", None),
        (None, None),
    ]
    target = [("old", 1), ("old", 1), ("old", None), (None, None)]
    dfs = (
        create_dataframe(spark, rows, "a string, b int") for rows in (source, target)
    )
    assert collect_row_counts(get_rows_to_insert(*dfs, ["a", "b"])) == Counter(
        source[1:]
    )


def test_greatest_per_key_ranks_null_lowest(spark):
    candidates = [(1, 5, None, 8), (1, 5, "a", 9), (1, None, "z", 3)]
    df = create_dataframe(spark, candidates, "k int, a int, b string, t int")
    assert collect_row_counts(
        greatest_per_key(df, ["k"], ["a", "b"], ["t"])
    ) == Counter([(1, 5, "a", 3)])


@pytest.mark.parametrize("most", [3, 1000, 1001, 25_000])
def test_lookup_and_replicate_produces_exact_copy_counts(spark, most):
    df = create_dataframe(
        spark, [("a",), ("b",), ("b",), ("unmatched",)], "name string"
    )
    lookup_df = create_dataframe(
        spark, [("a", 1), ("b", most)], "name string, times bigint"
    )
    assert collect_row_counts(lookup_and_replicate(df, lookup_df, "name", "times")) == {
        ("a",): 1,
        ("b",): 2 * most,
    }


def test_only_oversized_groups_are_routed_as_hot_keys(large, scores):
    routed_df = apply_by_group_size(
        create_dataframe(large, scores, "name string, value int"),
        ["name"],
        ordinary=lambda df: df.withColumn("hot", F.lit(False)),
        hot=lambda df: df.withColumn("hot", F.lit(True)),
    )
    assert collect_row_counts(routed_df) == Counter(
        (*row, row[0] not in ("pair", "single")) for row in scores
    )


def test_sort_distributes_identical_rows_across_partitions(large):
    duplicates_df = large.range(900).selectExpr("'same' AS value")
    assert (
        max(
            collect_row_counts(
                sort_into_partitions(duplicates_df, ["value"]), "_slice"
            ).values()
        )
        < 450
    )


def test_row_numbers_follow_sort_order_without_gaps(any_size, rng):
    values = [rng.choice([5, rng.randrange(40)]) for _ in range(100)]
    df = create_dataframe(any_size, [(value,) for value in values], "value int")
    numbered_df = with_row_number(df, ["value"], "number", start=41)
    assert collect_row_counts(numbered_df, "number", "value") == Counter(
        enumerate(sorted(values), start=41)
    )


def test_ties_share_a_rank_and_nulls_rank_last(any_size, scores):
    df = create_dataframe(any_size, scores, "name string, value int")
    global_ranks = [
        (name, value, expected_rank(scores, value)) for name, value in scores
    ]
    group_ranks = [
        (name, value, expected_rank(get_group_rows(scores, name), value))
        for name, value in scores
    ]
    assert collect_row_counts(with_rank(df, "value", "rank")) == Counter(global_ranks)
    assert collect_row_counts(with_rank(df, "value", "rank", ["name"])) == Counter(
        group_ranks
    )
    top_ranked_df = filter_top_ranked(df, "value", "rank", ["name"], top=3)
    assert collect_row_counts(top_ranked_df) == Counter(
        row for row in group_ranks if row[2] <= 3
    )


def test_medians_are_exact(any_size, scores):
    df = create_dataframe(any_size, scores, "name string, value int")
    medians_df = exact_median(df, "value", "median", ["name"])
    non_null_rows = [row for row in scores if row[1] is not None]
    assert dict(medians_df.collect()) == {
        name: statistics.median(
            value for _, value in get_group_rows(non_null_rows, name)
        )
        for name, _ in non_null_rows
    }


def test_validity_periods_start_only_when_values_change(any_size, rng):
    timelines = {
        "busy": [rng.choice([1, 1, 1, 2, None]) for _ in range(60)],
        "still": [None] * 200 + [3],
        "brief": [1, 2, 1],
    }
    observations = [
        (key, *entry)
        for key, values in timelines.items()
        for entry in enumerate(values)
    ]
    expected = []
    for key, values in timelines.items():
        changes = [
            next(group)
            for _, group in groupby(enumerate(values), key=lambda entry: entry[1])
        ]
        end_times = [time for time, _ in changes[1:]] + [None]
        for version, ((start, value), end) in enumerate(
            zip(changes, end_times), start=1
        ):
            expected.append((key, version, value, start, end, end is None))
    df = create_dataframe(any_size, observations, "key string, time int, value int")
    assert collect_row_counts(
        build_validity_periods(df, "key", "time", ["value"])
    ) == Counter(expected)


def test_connected_components_handles_long_chains_and_hubs(spark, rng):
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((250, spoke) for spoke in range(200, 250)),
        (300, 300),
    ]
    components_df = connected_components(
        create_dataframe(spark, edges + edges[:5], "a int, b int")
    )
    expected = dict.fromkeys(range(1, 100), 0) | dict.fromkeys(range(201, 251), 200)
    assert collect_row_counts(components_df) == Counter(expected.items())


@pytest.mark.parametrize("crowded_above", [2, 1000])
def test_edit_distance_join_matches_brute_force(spark, rng, crowded_above):
    def generate_strings():
        suffixes = ("".join(rng.choices("ab🎞", k=rng.randrange(7))) for _ in range(80))
        return {rng.choice(["", "THE RETURN OF "]) + suffix for suffix in suffixes}

    probes = generate_strings()
    targets = generate_strings()
    dfs = (
        create_dataframe(spark, [(t,) for t in side], "text string")
        for side in (probes, targets)
    )
    pairs_df = edit_distance_join(*dfs, max_distance=2, crowded_above=crowded_above)
    assert collect_row_counts(pairs_df) == Counter(find_near_pairs(probes, targets, 2))


@pytest.fixture
def teams(rng):
    sizes = [1, 1, 2, 2, 3, 3, 3, 4, 9, 12, 20]
    return [
        {*rng.sample(range(1, 40), size), *rng.choice([[], [0]])} for size in sizes
    ] + [{99}]


def compute_edge_weights(teams):
    weights = defaultdict(Counter)
    for team in teams:
        for member, partner in permutations(team, 2):
            weights[member][partner] += 1
    return weights


def create_memberships_df(spark, teams):
    rows = [
        (str(team_id), str(member))
        for team_id, team in enumerate(teams)
        for member in team
    ]
    return prepare_memberships(
        create_dataframe(spark, rows, "team string, member string")
    )


@pytest.mark.parametrize("small_team", [1, 4, 100])
def test_counts_distinct_partners_across_small_and_large_teams(
    spark, teams, small_team
):
    counts_df = count_partners(create_memberships_df(spark, teams), small_team)
    assert dict(counts_df.collect()) == {
        str(m): len(edges) for m, edges in compute_edge_weights(teams).items()
    }


def test_page_rank_matches_power_iteration_over_explicit_edges(spark, teams):
    weights = compute_edge_weights(teams)
    expected = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(6):
        contributions = {
            member: expected[member] / edges.total()
            for member, edges in weights.items()
        }
        expected = {
            member: 0.15 / len(weights)
            + 0.85 * sum(contributions[p] * weight for p, weight in edges.items())
            for member, edges in weights.items()
        }
    scores_df = page_rank(
        create_memberships_df(spark, teams), iterations=6, damping=0.85
    )
    assert {
        int(member): score for member, score in scores_df.collect()
    } == pytest.approx(expected)
