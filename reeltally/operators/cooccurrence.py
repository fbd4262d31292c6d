"""Metrics on the co-occurrence graph that connects members who share a team.

A team of n members implies O(n^2) edges, so these operators work on memberships instead: distinct
rows of ``team`` and ``member``, with a ``team_size`` of at least 2.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.operators.joins import (
    find_hot_keys,
    lookup,
    lookup_skewed,
    union_by_name,
)
from reeltally.operators.reuse import materialize

# Maximum team size for which edges are enumerated explicitly.
MAX_SMALL_TEAM_SIZE = 32

_CHECKPOINT_INTERVAL = 5


def prepare_memberships(memberships: DataFrame) -> DataFrame:
    """Add ``team_size`` to distinct ``team`` and ``member`` rows, dropping single-member teams."""
    memberships = materialize(memberships)
    team_sizes = memberships.groupBy("team").agg(F.expr("count(*) AS team_size"))
    return materialize(
        lookup_skewed(memberships, team_sizes.filter("team_size > 1"), "team")
    )


def page_rank(memberships: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute a PageRank ``score`` per ``member``, weighting edges by the number of shared teams.

    In each iteration, a member contributes its score divided by its weighted degree to each of its
    teams, and receives each team's total minus its own contribution. The cost is linear in the
    number of memberships. Iterations between checkpoints reuse one shuffle of the memberships by
    member and one by team, with hot members and teams salted.
    """
    member_stats = memberships.groupBy("member").agg(
        F.expr("sum(team_size - 1) AS strength"), F.expr("count(*) AS teams")
    )
    # A negatively weighted self-loop per member cancels out its own contributions.
    team_flows = lookup_skewed(memberships, member_stats, "member").selectExpr(
        "member",
        "team AS pot",
        "false AS private",
        "1D / strength AS pays",
        "1D AS receives",
    )
    self_flows = member_stats.selectExpr(
        "member", "member", "true", "1D / strength", "-1D * teams"
    )
    flows = materialize(team_flows.union(self_flows))
    members = flows.filter("private")
    uniform_score = 1 / max(members.count(), 1)
    join_by_member, join_by_group = (
        _make_flow_joiner(flows, keys) for keys in (["member"], ["pot", "private"])
    )

    contribution_sum = F.expr("sum(score * pays) AS amount")
    updated_score = (1 - damping) * uniform_score + damping * F.expr(
        "sum(amount * receives)"
    )
    scores = members.select("member", F.lit(uniform_score).alias("score"))
    for iteration in range(1, iterations + 1):
        group_totals = (
            join_by_member(scores).groupBy("pot", "private").agg(contribution_sum)
        )
        scores = (
            join_by_group(group_totals)
            .groupBy("member")
            .agg(updated_score.alias("score"))
        )
        if iteration % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
    return scores


def _make_flow_joiner(
    flows: DataFrame, keys: list[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function joining a uniquely keyed table to ``flows``, reusing the flows' shuffle."""
    hot_keys = F.broadcast(materialize(find_hot_keys(flows, keys, "salts")))
    # Filter nulls explicitly, or each join would infer its own filters and prevent shuffle reuse.
    flows = flows.filter(
        "member IS NOT NULL AND pot IS NOT NULL AND private IS NOT NULL"
    )
    if hot_keys.isEmpty():
        return lambda lookup_df: flows.join(lookup_df, keys)

    def add_salt(side_df: DataFrame, salt_sql: str) -> DataFrame:
        with_salt_counts = side_df.join(hot_keys, keys, "left").fillna(1, "salts")
        return with_salt_counts.withColumn("salt", F.expr(salt_sql)).drop("salts")

    salted_flows = add_salt(flows, "pmod(xxhash64(member, pot), salts)")
    all_salts_sql = "explode(sequence(0L, salts - 1))"
    return lambda lookup_df: salted_flows.join(
        add_salt(lookup_df, all_salts_sql), [*keys, "salt"]
    )


def count_partners(
    memberships: DataFrame, max_small_team_size: int = MAX_SMALL_TEAM_SIZE
) -> DataFrame:
    """Return each ``member`` and ``partners``, the exact count of its distinct teammates.

    Large teams are counted in aggregate: a member's largest team by its size, and the rest by the
    additional signature groups they contain. Partners from small teams are enumerated, at most
    ``max_small_team_size`` per membership, and counted unless a large team already covers them.
    """
    large_memberships = memberships.filter(F.col("team_size") > max_small_team_size)
    signatures = materialize(_compute_membership_signatures(large_memberships))
    group_memberships = materialize(
        lookup(large_memberships, signatures, "member")
        .groupBy("circle", "home", "team")
        .agg(F.expr("count(*) AS members"))
    )
    team_groups = group_memberships.selectExpr("team AS home", "circle AS other")
    secondary_pairs = lookup(
        group_memberships.filter("team != home").drop("members"),
        group_memberships.selectExpr("team", "circle AS other", "members"),
        "team",
    )
    secondary_only_pairs = materialize(
        lookup(
            secondary_pairs.drop("team").distinct(),
            team_groups,
            ["home", "other"],
            "left_anti",
        )
    )
    secondary_counts = secondary_only_pairs.groupBy("circle").agg(
        F.expr("sum(members) AS added")
    )
    large_team_counts = lookup(
        signatures, secondary_counts, "circle", "left"
    ).selectExpr("member", "home_size - 1 + coalesce(added, 0) AS partners")

    edges = _build_partner_edges(
        memberships.filter(F.col("team_size") <= max_small_team_size)
    )
    partner_signatures = signatures.selectExpr("member AS partner", "circle AS other")
    edges_with_signatures = lookup(
        lookup(edges, signatures, "member"), partner_signatures, "partner"
    )
    duplicate_edges = [
        lookup(edges_with_signatures, team_groups, ["home", "other"], "left_semi"),
        lookup(
            edges_with_signatures,
            secondary_only_pairs,
            ["circle", "other"],
            "left_semi",
        ),
    ]
    small_team_counts = edges.selectExpr("member", "1L AS partners")
    corrections = union_by_name(duplicate_edges).selectExpr("member", "-1L AS partners")
    partial_counts = union_by_name([large_team_counts, small_team_counts, corrections])
    return partial_counts.groupBy("member").agg(F.expr("sum(partners) AS partners"))


def _compute_membership_signatures(memberships: DataFrame) -> DataFrame:
    """Return each member's largest team (``home``) and a 128-bit hash of its teams (``circle``).

    Members with the same signature belong to the same teams, so they are processed as one group.
    """
    return memberships.groupBy("member").agg(
        F.expr(
            "concat(bit_xor(xxhash64(1, team)), ':', bit_xor(xxhash64(2, team))) AS circle"
        ),
        F.expr("max(struct(team_size, team)).team AS home"),
        F.expr("max(team_size) AS home_size"),
    )


def _build_partner_edges(memberships: DataFrame) -> DataFrame:
    teams = memberships.groupBy("team").agg(F.expr("collect_list(member) AS members"))
    return materialize(
        teams.selectExpr("explode(members) AS member", "members")
        .selectExpr("member", "explode(array_remove(members, member)) AS partner")
        .distinct()
    )
