"""An exact edit distance join that avoids a cross join.

If a string is split into k + 1 segments, k edits leave one intact and near its position (Li et al.,
"Pass-Join: A Partition-based Method for Similarity Joins", 2011), so strings are bucketed by
segment. Common phrases in titles skew some buckets. Instead of being truncated or compared
pairwise, an oversized bucket has its shared segment removed and is split again on the remainder.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.operators.joins import lookup, union_by_name
from reeltally.operators.reuse import evaluate_once, materialize

# A bucket is split further while its probe and target counts both exceed this threshold.
BUCKET_SPLIT_THRESHOLD = 128


def edit_distance_join(
    probes: DataFrame,
    targets: DataFrame,
    max_distance: int,
    crowded_above: int = BUCKET_SPLIT_THRESHOLD,
) -> DataFrame:
    """Return the ``probe``/``target`` pairs with Levenshtein ``distance`` up to ``max_distance``.

    Both inputs must have one column of distinct, non-null strings. Edits count in code points.
    """
    lengths = f"sequence(greatest(length(text) - {max_distance}, 0), length(text) + {max_distance})"
    probe_entries = probes.toDF("text").selectExpr(
        "*", "true AS probing", f"explode({lengths}) AS size"
    )
    target_entries = targets.toDF("text").selectExpr(
        "*", "false AS probing", "length(text) AS size"
    )
    entries = union_by_name([probe_entries, target_entries]).selectExpr(
        "*", "text AS rest", "xxhash64(size) AS bucket"
    )

    final_entries = []
    while True:
        entries = materialize(_split_buckets(entries, max_distance))
        # Once the edits could rewrite the whole remainder, splitting can't separate the strings.
        oversized_expr = f"""
            least(count_if(probing), count_if(NOT probing)) > {crowded_above}
            AND max(size) > {max_distance} AS crowded"""
        buckets = materialize(
            entries.groupBy("bucket")
            .agg(
                F.expr(oversized_expr),
                F.expr("bool_or(probing) AND NOT bool_and(probing) AS mixed"),
            )
            .filter("mixed")
        )
        final_entries.append(
            lookup(entries, buckets.filter("NOT crowded"), "bucket", "left_semi")
        )
        if buckets.filter("crowded").isEmpty():
            return _compare_candidates(union_by_name(final_entries), max_distance)
        entries = lookup(entries, buckets.filter("crowded"), "bucket", "left_semi")


def _split_buckets(entries: DataFrame, max_distance: int) -> DataFrame:
    """Assign each entry to one sub-bucket per segment of its ``rest``, removing that segment.

    ``size`` is the length of the targets' ``rest`` in the bucket. A probe is tried at every shift
    that ``part`` edits before the segment and the remaining edits after it could cause.
    """
    length_diff = "(length(rest) - size)"
    min_shift = f"greatest(-part, {length_diff} - ({max_distance} - part))"
    max_shift = f"least(part, {length_diff} + ({max_distance} - part))"
    segments = (
        entries.selectExpr("*", f"explode(sequence(0, {max_distance})) AS part")
        .selectExpr(
            "*",
            f"explode(if(probing, sequence({min_shift}, {max_shift}), array(0))) AS shift",
        )
        .selectExpr(
            "*",
            f"int(part * size DIV {max_distance + 1}) + shift AS start",
            f"int((part + 1) * size DIV {max_distance + 1}) + shift AS stop",
        )
        .filter("start >= 0 AND stop <= length(rest)")
    )
    return segments.selectExpr(
        "text",
        "probing",
        "size - (stop - start) AS size",
        "concat(left(rest, start), substring(rest, stop + 1)) AS rest",
        "xxhash64(bucket, part, substring(rest, start + 1, stop - start)) AS bucket",
    )


def _compare_candidates(entries: DataFrame, max_distance: int) -> DataFrame:
    """Compare probes and targets per bucket, pruning cheaply on the shorter remainders first."""
    probes = entries.filter("probing").selectExpr("bucket", "text AS probe", "rest")
    targets = entries.filter("NOT probing").selectExpr(
        "bucket", "text AS target", "rest AS other"
    )
    candidates = probes.join(targets, "bucket").filter(
        F.levenshtein("rest", "other", max_distance) >= 0
    )
    distance = evaluate_once(F.levenshtein("probe", "target", max_distance)).alias(
        "distance"
    )
    return (
        candidates.select("probe", "target", distance)
        .filter("distance >= 0")
        .distinct()
    )
