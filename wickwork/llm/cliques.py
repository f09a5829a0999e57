"""Find cliques of near-duplicates and count their links without pairwise comparisons.

Jaccard distance satisfies the triangle inequality. Sets within half the distance threshold of a common
*centroid* therefore form a clique, in which each set's link count is the sum of the other sets' ``copies``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.llm.tables import Materializer, skew_join
from wickwork.operators.frames import evaluate_once, alias_columns


def find_cliques(
    shingle_sets: DataFrame, percent: int, materialize: Materializer
) -> DataFrame:
    """Return ``(key, root, links)`` for the sets near their family's centroid; ``root`` is their minimum key.

    ``shingle_sets`` has one ``(key, family, size, shared, copies)`` row per distinct set. The centroid holds the
    shingles in a majority of the family's sets, so it is under twice their mean size. Any two sets with the same root
    are at least ``percent`` similar, however the families were assigned; a poor assignment only excludes more sets.
    """
    family_sizes = materialize(
        shingle_sets.groupBy("family").agg(F.count("*").alias("members"))
    )
    shingle_counts = (
        shingle_sets.select("family", F.explode("shared").alias("shingle"))
        .groupBy("family", "shingle")
        .count()
    )
    centroids = materialize(
        skew_join(shingle_counts, family_sizes, ["family"], "members", ["shingle"])
        .filter(2 * F.col("count") > F.col("members"))
        .groupBy("family", "members")
        .agg(F.collect_list("shingle").alias("centre"))
    )

    with_centroids = skew_join(shingle_sets, centroids, ["family"], "members", ["key"])
    with_overlap = evaluate_once(
        with_centroids,
        overlap=F.size(F.array_intersect("shared", "centre")).cast("long"),
    )
    union_size = F.col("size") + F.size("centre") - F.col("overlap")
    clique_members = materialize(
        with_overlap.filter(
            200 * F.col("overlap") >= (100 + percent) * union_size
        ).select("key", "family", "copies")
    )

    totals = materialize(
        clique_members.groupBy("family").agg(
            *alias_columns(
                root=F.min("key"), total=F.sum("copies"), members=F.count("*")
            )
        )
    )
    with_totals = skew_join(clique_members, totals, ["family"], "members", ["key"])
    return materialize(
        with_totals.select(
            "key", "root", (F.col("total") - F.col("copies")).alias("links")
        )
    )
