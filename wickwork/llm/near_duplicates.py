"""An exact Jaccard self-join on word shingles, as a grouped prefix join (Bouros, Ge and Mamoulis, 2012).

1. Shingles are ordered rarest first. Two similar sets must then share a shingle in their *prefixes*.
2. Sets with the same size and prefix collapse into a *group*, and only groups are indexed.
3. Groups that share a prefix shingle are routed to one *bucket* (the ``home`` column), keyed by the mode of
   their maximum prefix hashes. Similar groups tend to have the same maximum, and each group is shuffled once
   per bucket, however many of its shingles map to it.
4. Each bucket filters its pairs of groups, expands the candidates to their members and verifies those. It
   returns a spanning forest and counts, not pairs. A skewed bucket is split into blocks, compared pairwise.

A skewed bucket has a *core* whose members need not be compared with each other; only the rest are compared
with all members. When links are counted, the core is a clique, whose link count follows from its size. When
only clusters are needed, it is a component found by a first pass over overlapping blocks. Both are exact.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.functions.numbers import floor_div
from wickwork.llm.cliques import find_cliques
from wickwork.llm.group_join import connect_block, count_block
from wickwork.llm.shingles import build_ordered_shingle_sets
from wickwork.llm.tables import (
    Materializer,
    skew_join,
    with_surrogate_key,
    save,
    unpack_rows,
    join_document_results,
    workspace,
)
from wickwork.operators.frames import evaluate_once, alias_columns, union_all
from wickwork.operators.graph import connected_components
from wickwork.runtime import scratch_scope, create_intermediate_folder

BLOCK_SHINGLES = 250_000

_BLOCK_MEMBERS = 1_000
_LINKS_PER_TASK = 1_000_000
_BLOCK_COLUMNS = ("home", "block", "group", "size", "shared", "root")
_COUNTED_BLOCK_COLUMNS = (*_BLOCK_COLUMNS, "key", "side", "copies", "places")
_SKEWED_BUCKET_CONDITION = "array_max(homes.blocks) > 1"


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 75,
    count_links: bool = True,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Assign each document to a cluster of near duplicates.

    Words are split on ASCII whitespace, and A-Z is lowercased. Two documents are linked if their sets of
    ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``; shingles are compared
    by 64-bit hashes. Added columns:

    - ``n_shingles``, the size of the shingle set;
    - ``component_id``, the smallest ``doc_id`` in the document's connected component, including its own;
    - ``is_representative``, true for exactly one row per cluster, which has that smallest id;
    - ``n_links``, the number of other documents it is linked to, if ``count_links`` is enabled.

    ``block_shingles`` limits how much a task compares at once and does not affect the result.

    Returns one row per input row. A text shorter than ``shingle_words`` is one shingle; a null or empty one
    has no shingles or links. Long texts are never truncated. Rows are separate documents even if their ids
    are equal or null, and null ids sort last.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingles need at least one word, and the similarity must be from 1 to 100"
        )
    rows = with_surrogate_key(documents)
    output_dir = create_intermediate_folder(documents.sparkSession)
    with scratch_scope(), workspace(documents.sparkSession) as materialize:
        doc_stats, sets = build_ordered_shingle_sets(
            rows.select("key", "row.text"), shingle_words, percent, materialize
        )
        members, copies = _deduplicate_sets(sets, materialize)
        members = _assign_buckets(members, percent, block_shingles, materialize)
        if count_links:
            roots, degrees = _cluster_and_count_links(
                members, copies, percent, materialize
            )
            doc_stats = doc_stats.join(degrees, "key", "left").fillna({"n_links": 0})
        else:
            roots = _cluster_sets(members, copies, percent, materialize)
        doc_ids = rows.select(
            *alias_columns(root=F.col("key"), root_id=F.col("row.doc_id"))
        )
        clusters = materialize(roots.groupBy("root").count().join(doc_ids, "root"))
        roots_with_ids = skew_join(roots, clusters, ["root"], "count", ["key"])
        results = save(doc_stats.join(roots_with_ids, "key", "left"), output_dir.path)
    is_root = F.col("root").isNull()
    return unpack_rows(
        join_document_results(rows, results),
        *(["n_links"] if count_links else []),
        n_shingles=F.col("size"),
        component_id=F.when(is_root, F.col("row.doc_id")).otherwise(F.col("root_id")),
        is_representative=is_root,
    )


def _deduplicate_sets(
    sets: DataFrame, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct sets with ``copies`` counts, and ``(key, root)`` links from duplicates to them."""
    distinct_sets = sets.groupBy("content").agg(
        *alias_columns(root=F.min("key"), copies=F.count("*"))
    )
    key_to_root = materialize(
        skew_join(
            sets.select("key", "content"),
            materialize(distinct_sets),
            ["content"],
            "copies",
            ["key"],
        )
    )
    members = join_document_results(
        sets.drop("content"),
        key_to_root.filter("key = root").select("key", "copies"),
        "inner",
    )
    return materialize(members), key_to_root.filter("key != root").select("key", "root")


def _assign_buckets(
    members: DataFrame, percent: int, block_shingles: int, materialize: Materializer
) -> DataFrame:
    """Add each member's ``group`` and buckets (``homes``), with their block counts and prefix positions."""

    def get_prefix_length(numerator: int, denominator: int) -> Column:
        return F.size("shared") + floor_div(-numerator * F.col("size"), denominator) + 1

    # Fraction of a block's capacity that a member uses.
    load = F.least(
        F.greatest(F.size("shared") / block_shingles, F.lit(1 / _BLOCK_MEMBERS)),
        F.lit(0.5),
    )
    index_prefix_length = get_prefix_length(2 * percent, 100 + percent)
    aggregations = alias_columns(
        group=F.min("key"),
        members=F.count("*"),
        load=F.sum(load),
        indexed=F.max(index_prefix_length),
    )
    prefix = F.slice("shared", 1, get_prefix_length(percent, 100))
    groups = materialize(
        members.groupBy("signature", prefix.alias("prefix")).agg(*aggregations)
    )

    with_max_hash = evaluate_once(groups, vote=F.array_max("prefix"))
    postings = with_max_hash.select(
        "*", F.posexplode("prefix").alias("place", "shingle")
    )
    bucket = F.mode(
        F.when(F.col("place") < F.col("indexed"), F.col("vote")), deterministic=True
    )
    shingles = postings.groupBy("shingle").agg(
        *alias_columns(home=bucket, sets=F.sum("members"))
    )
    assignments = materialize(
        skew_join(
            postings,
            materialize(shingles.filter("home is not null and sets > 1")),
            ["shingle"],
            "sets",
            ["group"],
        )
        .groupBy("group", "home")
        .agg(F.collect_list("place").alias("places"))
        .join(groups.select("group", "signature", "members", "load"), "group")
    )
    buckets = materialize(
        assignments.groupBy("home").agg(
            *alias_columns(groups=F.count("*"), blocks=F.ceil(F.sum("load")))
        )
    )
    buckets_by_group = (
        skew_join(assignments, buckets, ["home"], "groups", ["group"])
        .groupBy("signature", "group", "members")
        .agg(F.collect_list(F.struct("home", "blocks", "places")).alias("homes"))
    )
    return materialize(
        skew_join(
            members, materialize(buckets_by_group), ["signature"], "members", ["key"]
        )
    ).withColumn("load", load)


def _cluster_and_count_links(
    members: DataFrame, copies: DataFrame, percent: int, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return ``(key, root)`` as in :func:`_cluster_sets`, and ``(key, n_links)`` for linked documents."""

    def join_block(block: pa.Table) -> pa.Table:
        return count_block(block, percent)

    skewed_members = members.filter(_SKEWED_BUCKET_CONDITION)
    largest_bucket = F.array_max(
        F.transform("homes", lambda bucket: F.array(bucket["blocks"], bucket["home"]))
    )[1]
    clique_candidates = skewed_members.select(
        "key", "size", "shared", "copies", largest_bucket.alias("family")
    )
    cliques = find_cliques(clique_candidates, percent, materialize)
    labelled = materialize(_with_roots(skewed_members, cliques))

    all_members = labelled.unionByName(
        members.filter(f"not {_SKEWED_BUCKET_CONDITION}").withColumn(
            "root", F.col("key")
        )
    )
    small_bucket_members = all_members.select("*", F.inline("homes")).filter(
        "blocks = 1"
    )
    blocks = _assign_block_pairs(
        small_bucket_members, F.lit(1), F.lit(False), F.lit(0)
    ), _pair_skewed_bucket_blocks(labelled, materialize)
    grouped = union_all(df.select(*_COUNTED_BLOCK_COLUMNS) for df in blocks).groupBy(
        "home", "block"
    )
    matches = materialize(
        grouped.applyInArrow(join_block, "key long, root long, links long")
    ).union(cliques)

    link_counts = union_all(
        [
            matches.select(F.col("key").alias("root"), "links"),
            copies.withColumn("links", F.lit(1)),
        ]
    )
    degrees = materialize(
        link_counts.groupBy("root").agg(
            *alias_columns(n_links=F.sum("links"), copies=F.count("key"))
        )
    )
    duplicate_degrees = skew_join(copies, degrees, ["root"], "copies", ["key"]).select(
        "key", "n_links"
    )
    return _find_connected_components(
        copies.union(matches.drop("links"))
    ), duplicate_degrees.union(degrees.select("root", "n_links"))


def _cluster_sets(
    members: DataFrame, copies: DataFrame, percent: int, materialize: Materializer
) -> DataFrame:
    """Return ``(key, root)`` for every non-root set, where ``root`` is the smallest key in its component."""

    def join_block(block: pa.Table) -> pa.Table:
        return connect_block(block, percent)

    def find_links(blocks: DataFrame) -> DataFrame:
        return materialize(
            blocks.select(*_BLOCK_COLUMNS)
            .groupBy("home", "block")
            .applyInArrow(join_block, "key long, root long")
        )

    bucket_members = members.select("*", F.col("key").alias("root"), F.inline("homes"))
    block_ids = F.array(
        *(
            F.pmod(F.xxhash64("key", "home", F.lit(seed)), F.col("blocks"))
            for seed in (0, 1)
        )
    )
    roots = _find_connected_components(
        copies.union(
            find_links(
                bucket_members.withColumn(
                    "block", F.explode(F.array_distinct(block_ids))
                )
            )
        )
    )

    skewed_members = members.filter(_SKEWED_BUCKET_CONDITION)
    if skewed_members.isEmpty():
        return roots
    missed_links = find_links(
        _pair_skewed_bucket_blocks(
            materialize(_with_roots(skewed_members, roots)), materialize
        )
    )
    return (
        roots
        if missed_links.isEmpty()
        else _find_connected_components(roots.union(missed_links))
    )


def _with_roots(members: DataFrame, roots: DataFrame) -> DataFrame:
    return members.join(roots.select("key", "root"), "key", "left").withColumn(
        "root", F.coalesce("root", "key")
    )


def _pair_skewed_bucket_blocks(
    labelled: DataFrame, materialize: Materializer
) -> DataFrame:
    """Build block pairs for skewed buckets, using the ``root`` with the highest load as each bucket's core."""
    bucket_members = (
        labelled.select("*", F.inline("homes"))
        .drop("homes", "members")
        .filter("blocks > 1")
    )
    component_loads = bucket_members.groupBy("home", "root").agg(
        *alias_columns(load=F.sum("load"), members=F.count("*"))
    )
    cores = component_loads.groupBy("home").agg(
        *alias_columns(
            core=F.max_by("root", "load"),
            inner=F.ceil(F.max("load")),
            outer=F.ceil(F.sum("load") - F.max("load")),
            members=F.sum("members"),
        )
    )
    with_cores = skew_join(
        bucket_members,
        materialize(cores.filter(F.col("outer") > 0)),
        ["home"],
        "members",
        ["key"],
    )
    return _assign_block_pairs(
        with_cores, F.col("outer"), F.col("root") == F.col("core"), F.col("inner")
    )


def _assign_block_pairs(
    bucket_members: DataFrame, outer: Column, in_core: Column, inner: Column
) -> DataFrame:
    """Replicate a bucket's members across block pairs, so any two are compared unless both are in its core.

    The core, a known connected component, is hashed into ``inner`` blocks and the rest into ``outer`` blocks.
    """
    key_hash = F.xxhash64("key")
    block_id = F.when(in_core, outer + F.pmod(key_hash, inner)).otherwise(
        F.pmod(key_hash, outer)
    )
    other_block_ids = F.sequence(
        F.lit(0), F.when(in_core, outer).otherwise(outer + inner) - 1
    )
    pairs = F.transform(
        other_block_ids, lambda other: F.sort_array(F.array("side", other))
    )
    return bucket_members.withColumn("side", block_id).withColumn(
        "block", F.explode(pairs)
    )


def _find_connected_components(links: DataFrame) -> DataFrame:
    """Contract the ``(key, root)`` links within bounded partitions, then merge components across them."""
    forests = links.coalesce(
        max(math.ceil(links.count() / _LINKS_PER_TASK), 1)
    ).mapInArrow(_contract_edges, "a long, b long")
    return connected_components(forests).withColumnRenamed("node", "key")


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["key"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    nodes, edges = np.unique(
        np.hstack([np.empty((2, 0), np.int64), *endpoints]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    edges = edges.reshape(2, -1)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    yield pa.record_batch({"a": nodes, "b": nodes[roots]})
