"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets collapse into one *node*, so exact duplicates add no further work.
2. MinHash LSH banding assigns similar nodes to shared buckets.
3. A bucket of n nodes yields a star of n - 1 candidate edges around its most central node (the *hub*) instead of all
   pairs. Candidates are verified against the full sets, and the connected components form groups.
4. A star misses an edge between two nodes that are both dissimilar to its hub. For buckets that still span several
   groups, an exact prefix filter on the nodes' differences from the hub finds those edges. Bucket size is not capped.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    bit_or,
    bit_xor,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from billherald.llm.batches import as_list_array, map_column
from billherald.llm.documents import DOCUMENT_KEY, get_key_columns, select_keyed_texts
from billherald.llm.minhash import compute_band_buckets, compute_shingle_sets
from billherald.operators.linking import connected_components
from billherald.operators.skew import lookup, top_k
from billherald.session import materialize, scratch_scope

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80
# Two sets with a similarity of 0.8 share no bucket with a probability of (1 - 0.8^6)^48, about one in two million.
BANDS, BINS_PER_BAND = 48, 6

_DIFFERENCE_KEY = ("hub", "shingle")
# 64-bit columns that together form a bitmap of a node's differences from its hub.
_BITMAP_COLUMNS = [f"bits_{i}" for i in range(8)]


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_SIMILARITY_PERCENT,
    bands: int = BANDS,
    bins_per_band: int = BINS_PER_BAND,
) -> DataFrame:
    """Assign each document to a group of near-duplicates.

    Returns ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``is_representative`` per row.

    Texts are split on ASCII whitespace, with A-Z lowercased. Two documents are linked if their shingle sets have a
    Jaccard similarity of at least ``min_percent``; a threshold below the default requires fewer bins per band.
    ``component_id`` is the minimum id in the connected component, and that document is the group's representative.

    A text shorter than a shingle forms a single shingle. Null and blank texts have no shingles and are never linked.
    Rows that share an id are separate documents, with ties broken by text hash; null ids sort last. Duplicate rows
    get the same result.

    Texts are not truncated, extra columns are ignored, and empty input gives an empty result.
    """
    with scratch_scope(documents.sparkSession) as persist_result:
        texts = select_keyed_texts(documents)
        sketches = materialize(
            _compute_sketches(texts, shingle_words, bands, bins_per_band), "sketches"
        )
        members = materialize(_with_node_ids(sketches.drop("buckets")), "nodes")
        distinct_nodes = members.filter("row = node")
        star_edges = materialize(
            _build_star_edges(
                sketches.join(
                    distinct_nodes.filter("n_shingles > 0"), "row", "left_semi"
                )
            ),
            "stars",
        )

        candidates = star_edges.select("node", col("hub").alias("other")).distinct()
        candidate_nodes = distinct_nodes.join(
            candidates.select(explode(array("node", "other")).alias("node")),
            "node",
            "semi",
        )
        sets = materialize(
            _compute_node_shingles(texts, candidate_nodes, shingle_words),
            "shingle-sets",
        )
        groups = connected_components(
            materialize(_confirm(candidates, sets, min_percent), "links")
        )

        prefixes = materialize(
            _build_prefix_index(
                _find_unresolved_nodes(star_edges, groups), sets, min_percent
            ),
            "prefixes",
        )
        cross_group_edges = materialize(
            _confirm(_find_cross_group_pairs(prefixes, min_percent), sets, min_percent),
            "links",
        )
        if not cross_group_edges.isEmpty():
            groups = connected_components(groups.union(cross_group_edges))
        return persist_result(_with_components(members, groups), "near-duplicates")


def drop_near_duplicates(documents: DataFrame, **settings: int) -> DataFrame:
    """Keep one row, with all its columns, per group from :func:`group_near_duplicates`.

    Among rows with the same id and text, the one with the lowest row hash is kept. Null and empty texts are never
    linked, and texts are not truncated. Extra columns may have any names, and empty input gives an empty result.
    """
    duplicates = group_near_duplicates(documents, **settings).filter(
        "NOT is_representative"
    )
    keyed = documents.select(
        struct(*get_key_columns(documents)).alias("key"), struct("*").alias("document")
    )
    # Each task deduplicates locally first, and the join reuses this partitioning, so texts are shuffled only once.
    deduplicated = top_k(
        keyed, ["key"], [xxhash64(col("document").cast("string"))], 1, "copy"
    )
    return deduplicated.join(
        duplicates.select(struct(*DOCUMENT_KEY).alias("key")).distinct(),
        "key",
        "left_anti",
    ).select("document.*")


def _compute_sketches(
    texts: DataFrame, shingle_words: int, bands: int, bins_per_band: int
) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> dict:
        shingles, offsets = compute_shingle_sets(batch, shingle_words)
        buckets = compute_band_buckets(shingles, offsets, bands, bins_per_band)
        return {
            "n_shingles": np.diff(offsets),
            "digest": [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(offsets)
            ],
            "buckets": as_list_array(buckets.ravel(), bands * np.arange(len(offsets))),
        }

    sketches = map_column(
        texts,
        "text",
        sketch_batch,
        "n_shingles long, digest binary, buckets array<long>",
    )
    return sketches.withColumn("row", monotonically_increasing_id())


def _with_node_ids(sketches: DataFrame) -> DataFrame:
    """Add ``node``: the minimum row id with the same shingle set, or the row's own id if its set is empty."""
    node_ids = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("row").alias("node"))
    )
    return (
        lookup(sketches, node_ids, ["digest"])
        .withColumn("node", coalesce("node", "row"))
        .drop("digest")
    )


def _build_star_edges(sketches: DataFrame) -> DataFrame:
    """Pair the ``hub`` of each ``bucket`` with every other node in it.

    The hub is the node with the largest total bucket size, which tends to be the original among edited copies.
    """
    node_buckets = sketches.select(
        col("row").alias("node"), explode("buckets").alias("bucket")
    )
    bucket_sizes = (
        node_buckets.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    )
    shared_buckets = materialize(
        lookup(node_buckets, bucket_sizes, ["bucket"], "inner"), "shared-buckets"
    )
    centralities = shared_buckets.groupBy("node").agg(F.sum("size").alias("centrality"))
    hub = max_by("node", struct("centrality", "node")).alias("hub")
    hubs = shared_buckets.join(centralities, "node").groupBy("bucket").agg(hub)
    return lookup(shared_buckets.drop("size"), hubs, ["bucket"], "inner").filter(
        "node != hub"
    )


def _compute_node_shingles(
    texts: DataFrame, nodes: DataFrame, shingle_words: int
) -> DataFrame:
    def shingle_batch(batch: pa.Array) -> dict:
        return {"shingles": as_list_array(*compute_shingle_sets(batch, shingle_words))}

    node_texts = lookup(
        texts,
        nodes.select(*DOCUMENT_KEY, "node"),
        DOCUMENT_KEY,
        "inner",
        nulls_match=True,
    )
    return map_column(
        node_texts.select("node", "text").distinct(),
        "text",
        shingle_batch,
        "shingles array<long>",
    )


def _with_shingle_sets(pairs: DataFrame, sets: DataFrame, other: str) -> DataFrame:
    return lookup(
        lookup(pairs, sets, ["node"], "inner"),
        sets.toDF(other, "other_shingles"),
        [other],
        "inner",
    )


def _confirm(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Return the (``node``, ``other``) pairs that meet the exact Jaccard threshold, as (``high``, ``low``) edges."""
    overlap = size(array_intersect("shingles", "other_shingles")).cast("long")
    total_size = size("shingles").cast("long") + size("other_shingles")
    verified_pairs = _with_shingle_sets(pairs, sets, "other").filter(
        (100 + min_percent) * overlap >= min_percent * total_size
    )
    return verified_pairs.select(
        greatest("node", "other").alias("high"), least("node", "other").alias("low")
    )


def _with_groups(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    return lookup(nodes, groups.toDF("node", "group"), ["node"]).withColumn(
        "group", coalesce("group", "node")
    )


def _find_unresolved_nodes(star_edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Return ``hub``, ``node`` and ``group`` for buckets whose non-hub nodes span multiple groups."""
    labeled_edges = _with_groups(star_edges, groups)
    unresolved_buckets = (
        labeled_edges.groupBy("bucket")
        .agg((F.min("group") != F.max("group")).alias("divided"))
        .filter("divided")
    )
    return (
        lookup(labeled_edges, unresolved_buckets, ["bucket"], "left_semi")
        .select("hub", "node", "group")
        .distinct()
    )


def _build_prefix_index(
    nodes: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Build a prefix index over each node's symmetric difference with its hub, to find cross-group edges.

    For a threshold of p percent, a node's ``cost`` is 100 per missing hub shingle plus p per added shingle. The node
    matches the hub if its cost is at most (100 - p) per hub shingle; ``excess`` is the cost minus that limit. Two nodes
    match if and only if (100 + p) times their number of shared differences is at least the cost of one plus the excess
    of the other.

    Edited copies must therefore share edits, not just the original text. With differences ordered rarest first, the
    first shared one must have enough differences remaining (``left``; Xiao et al., "Efficient Similarity Joins", 2008)
    for the node to be either the ``nearer`` of the pair to the hub, or the ``farther``, which never matches the hub.
    """
    missing = array_except("other_shingles", "shingles")
    added = array_except("shingles", "other_shingles")
    hub_comparisons = _with_shingle_sets(nodes, sets, "hub").withColumns(
        {"lacking": missing, "added": added}
    )
    cost = 100 * size("lacking").cast("long") + min_percent * size("added").cast("long")
    differences = hub_comparisons.select(
        *nodes.columns,
        cost.alias("cost"),
        (cost - (100 - min_percent) * size("other_shingles").cast("long")).alias(
            "excess"
        ),
        concat("lacking", "added").alias("shingle"),
    )
    exploded_differences = materialize(differences, "differences").withColumn(
        "shingle", explode("shingle")
    )

    # Only differences that occur in multiple groups can be shared by a cross-group pair.
    spans_groups = expr("min(group) != max(group) AS bridges")
    frequencies = (
        exploded_differences.groupBy(*_DIFFERENCE_KEY)
        .agg(count("*").alias("holders"), spans_groups)
        .filter("bridges")
        .drop("bridges")
    )
    node_window = Window.partitionBy("hub", "node")
    bit_mask = expr("shiftleft(1L, int(shingle & 63))")
    bitmap_index = pmod(shiftright("shingle", 6), lit(len(_BITMAP_COLUMNS)))
    window_columns = {
        name: bit_or(when(bitmap_index == i, bit_mask).otherwise(0)).over(node_window)
        for i, name in enumerate(_BITMAP_COLUMNS)
    }
    window_columns["n_differences"] = count("*").over(node_window)
    window_columns["left"] = (
        row_number()
        .over(node_window.orderBy(desc("holders"), desc("shingle")))
        .cast("long")
    )
    ranked = lookup(
        exploded_differences, frequencies, _DIFFERENCE_KEY, "inner"
    ).withColumns(window_columns)
    prefix_flags = {
        "nearer": (100 + min_percent) * col("left")
        >= expr("cost + greatest(excess, 1)"),
        "farther": expr("excess > 0 AND 100 * left >= excess"),
    }
    return ranked.withColumns(prefix_flags).filter("nearer OR farther")


def _find_cross_group_pairs(prefixes: DataFrame, min_percent: int) -> DataFrame:
    """Return candidate pairs of nodes that belong to different groups and share a difference in their prefixes.

    Each differing bit between two bitmaps implies a difference that only one node has (Sandes et al., "Bitmap Filter",
    2020). This prunes most pairs within the join, before they are shuffled or joined with their shingle sets.
    """
    # Differences with the same node set yield the same pairs, and the rarest passes every filter that the others do.
    node_set_hashes = prefixes.groupBy(*_DIFFERENCE_KEY, "holders").agg(
        bit_xor(xxhash64("node")).alias("company"),
        expr("any(nearer) AND any(farther) AS gives_pairs"),
    )
    rarest_shingle = F.min(struct("holders", "shingle"))["shingle"].alias("shingle")
    required_keys = (
        node_set_hashes.filter("gives_pairs")
        .groupBy("hub", "company")
        .agg(rarest_shingle)
    )
    pruned_prefixes = lookup(
        prefixes, required_keys.select(*_DIFFERENCE_KEY), _DIFFERENCE_KEY, "left_semi"
    )

    aliased_columns = (
        f"{name} AS other_{name}"
        for name in ("group", "excess", "left", "n_differences", *_BITMAP_COLUMNS)
    )
    other_nodes = pruned_prefixes.filter("farther").selectExpr(
        *_DIFFERENCE_KEY, "node AS other", *aliased_columns
    )
    other_groups = other_nodes.select(*_DIFFERENCE_KEY, "other_group").distinct()
    probes = lookup(
        pruned_prefixes.filter("nearer"), other_groups, _DIFFERENCE_KEY, "inner"
    ).filter("group != other_group")
    pairs = lookup(
        probes, other_nodes, [*_DIFFERENCE_KEY, "other_group"], "inner"
    ).filter("excess <= other_excess")
    hamming_distance_sql = " + ".join(
        f"bit_count({name} ^ other_{name})" for name in _BITMAP_COLUMNS
    )
    max_overlap = expr(
        f"least(left, other_left, (n_differences + other_n_differences - ({hamming_distance_sql})) div 2)"
    )
    candidates = pairs.filter(
        (100 + min_percent) * max_overlap >= expr("cost + other_excess")
    )
    return candidates.selectExpr(
        "least(node, other) AS node", "greatest(node, other) AS other"
    ).distinct()


def _with_components(members: DataFrame, groups: DataFrame) -> DataFrame:
    labeled_members = _with_groups(members, groups).withColumn(
        "order", struct(isnull("doc_id").alias("last"), *DOCUMENT_KEY)
    )
    representatives = labeled_members.groupBy("group").agg(
        F.min("order").alias("leader")
    )
    return lookup(labeled_members, representatives, ["group"], "inner").selectExpr(
        *DOCUMENT_KEY,
        "n_shingles",
        "leader.doc_id AS component_id",
        "order = leader AS is_representative",
    )
