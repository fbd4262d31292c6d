"""Detection of near-duplicate cliques without pairwise comparison.

A core is any set of c shingles. Two rows containing a and b of those shingles overlap in at least
a + b - c. A row is close to the core if this bound meets the similarity threshold for two rows with
its size and core overlap. Both the bound and the required overlap are additive over the two rows,
so any two close rows are similar. They form a clique whose edges can be counted in aggregate. A
poorly chosen core only makes the clique smaller.

Input rows are materialized and have ``row_id``, ``size``, ``columns`` (their shingles), ``copies``
(the number of documents they represent) and ``home``. The ``home`` is a blocking key: one of the
row's shingles, which similar rows tend to agree on.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.llm.corpus import materialize_and_clean_shuffle
from reeltally.operators.joins import lookup_skewed


def with_cliques(df: DataFrame, percent: int, crowd: int) -> DataFrame:
    """Add a nullable ``clique`` column. Rows in the same clique are at least ``percent`` similar.

    Each ``home`` block with more than ``crowd`` rows defines a core: the shingles present in a
    majority of its rows.
    """
    block_sizes = materialize_and_clean_shuffle(
        df.groupBy("home").agg(F.count("*").alias("residents"))
    )
    large_blocks = block_sizes.filter(F.col("residents") > crowd)
    if large_blocks.isEmpty():
        return df.withColumn("clique", F.lit(None).cast("bigint"))

    def is_close(candidate: Column) -> Column:
        overlap = F.size(F.array_intersect("columns", candidate.core)).cast("bigint")
        return (100 + percent) * (
            2 * overlap - F.size(candidate.core)
        ) >= 2 * percent * F.col("size")

    with_candidates = lookup_skewed(
        df, _candidate_cores(df, block_sizes, large_blocks), "home", "left"
    )
    clique_id = F.get(F.filter("offers", is_close), 0)["clique"]
    return materialize_and_clean_shuffle(
        with_candidates.withColumn("clique", clique_id).drop("offers")
    )


def clique_links(df: DataFrame) -> DataFrame:
    """Return ``row_id``, ``root`` and ``links`` for each clique member.

    ``root`` is the clique's smallest ``row_id``; ``links`` counts the documents in its other rows.
    """
    members = df.filter("clique IS NOT NULL").select("clique", "row_id", "copies")
    cliques = members.groupBy("clique").agg(
        F.min("row_id").alias("root"), F.sum("copies").alias("documents")
    )
    with_totals = lookup_skewed(members, cliques, "clique", scatter_by="row_id")
    return with_totals.selectExpr("row_id", "root", "documents - copies AS links")


def _candidate_cores(
    df: DataFrame, block_sizes: DataFrame, large_blocks: DataFrame
) -> DataFrame:
    """Return up to two candidate cores for each blocking key.

    The first comes from the largest block whose core contains the key, and captures near-duplicates
    that an edit moved out of that block. The second comes from the key's own block.
    """
    shingles = lookup_skewed(df.select("home", "columns"), large_blocks, "home")
    shingles = shingles.selectExpr(
        "home AS clique", "residents", "explode(columns) AS shingle"
    )
    shingle_counts = shingles.groupBy("clique", "residents", "shingle").count()
    core_shingles = materialize_and_clean_shuffle(
        shingle_counts.filter("2 * count > residents")
    )
    cores = core_shingles.groupBy("clique", "residents").agg(
        F.collect_list("shingle").alias("core")
    )

    largest_block = F.max(F.struct("residents", "clique"))["clique"].alias("clique")
    largest_block_pairs = core_shingles.groupBy(F.col("shingle").alias("home")).agg(
        largest_block
    )
    self_pairs = large_blocks.selectExpr("home", "home AS clique")
    pairs = (
        largest_block_pairs.join(block_sizes, "home", "left_semi")
        .union(self_pairs)
        .distinct()
    )
    candidates = F.sort_array(
        F.collect_list(F.struct("residents", "clique", "core")), asc=False
    )
    return materialize_and_clean_shuffle(
        lookup_skewed(pairs, cores, "clique")
        .groupBy("home")
        .agg(candidates.alias("offers"))
    )
