"""Near-duplicate detection: MinHash LSH candidates, odd sketch filtering, exact Jaccard verification.

Candidate pairs are never materialized as rows. Shingle sets are compared in tiles of bounded size,
and each tile emits only a spanning forest of its edges:

1. Documents with identical shingle sets are collapsed into one node.
2. A normal-sized bucket is a single tile. A hot bucket is split into several tiles, each of which
   also gets the bucket's most central node. This connects a large cluster in linear time.
3. In hot buckets, nodes with too many unique shingles to reach the threshold with any other node
   are pruned. This clears buckets filled by a common passage, again in linear time.
4. When a large component shares a bucket with many other nodes, each of those is compared with the
   union of its shingle sets. This separates large, mutually similar clusters in linear time.
5. Nodes still outside a bucket's largest component are compared with each other and with that
   component, block by block, so every pair in a bucket is covered.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.minhash import JaccardSimilarity, estimate_similarities
from tillroll.llm.support.components import connected_components
from tillroll.llm.support.documents import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    join_results,
    hint_shuffle_hash,
    select_with_doc_key,
    select_one_per_key,
    text_bytes,
)
from tillroll.llm.support.grouping import salted_left_join, with_group_summary
from tillroll.llm.support.staging import stage, staged
from tillroll.llm.support.tasks import Rows, make_batch_udf, map_groups, map_rows

# Target block size. A long text counts as one extra node per `SHINGLES_PER_NODE` shingles.
NODES_PER_BLOCK = 96
SHINGLES_PER_NODE = 20_000
# Above this many blocks, testing against a component's union is cheaper than comparing each block.
LARGE_COMPONENT_BLOCKS = 8

_TILE_KEYS = ["bucket", "row_block", "column_block"]
_TILE_SCHEMA = "bucket long, row_block long, column_block long"
_SIGNATURE_SCHEMA = "node binary, n_shingles long, buckets array<long>, sketch binary"
_MEMBER_COLUMNS = ["node", "band", "buckets", "sketch"]


def mark_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Add `n_shingles`, `component_id` (the minimum id in the connected component) and `kept`.

    Every edge is verified on the full shingle sets. The false negative rate is about two in a
    million for pairs exactly at the threshold, and far lower for more similar pairs. The first
    document in each component is kept.

    A text without words has no shingles and matches nothing, not even an identical text. If all ids
    in a component are null, `component_id` is null. Duplicate rows get the same result. Other
    columns follow the package conventions.
    """
    results = _compute_dedup_results(docs, similarity).select(
        *DOC_KEY_COLUMNS, "n_shingles", "component_id", "kept"
    )
    return join_results(docs, results)


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Return one unchanged row per component, from those `mark_near_duplicates` marks as `kept`."""
    return select_one_per_key(
        docs, _compute_dedup_results(docs, similarity).filter("kept")
    )


def _compute_dedup_results(docs: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    texts = select_with_doc_key(
        docs, F.col("doc_id").cast("long"), text_bytes().alias("text")
    )
    schema = f"{DOC_KEY_SCHEMA}, doc_id long, {_SIGNATURE_SCHEMA}"
    with staged(
        map_rows(texts, partial(_compute_signatures, similarity), schema)
    ) as signatures:
        roots = _find_component_roots(signatures, texts, similarity)
        documents = signatures.groupBy(
            *DOC_KEY_COLUMNS, "doc_id", "node", "n_shingles"
        ).agg(F.count("*").alias("n_rows"))
        with_roots = salted_left_join(
            documents, roots, ["node"], spread_by=DOC_KEY_COLUMNS
        )
        with_roots = stage(
            with_roots.withColumn("root", F.coalesce("root", "node")).drop("node")
        )

    first_doc = F.min(F.struct(*DOC_KEY_COLUMNS, "doc_id")).alias("first")
    current_doc = F.struct(*DOC_KEY_COLUMNS, "doc_id")
    canonical_doc = F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(
        current_doc
    )
    return with_group_summary(
        with_roots, ["root"], [first_doc], spread_by=DOC_KEY_COLUMNS
    ).withColumns(
        {"component_id": canonical_doc["doc_id"], "kept": canonical_doc == current_doc}
    )


def _compute_signatures(similarity: JaccardSimilarity, rows: Rows) -> Rows:
    for *doc_fields, text in rows:
        shingles = similarity.shingles(text)
        signature = similarity.sign(shingles) if len(shingles) else (None, None)
        yield *doc_fields, xxhash.xxh3_128_digest(shingles), len(shingles), *signature


def _find_component_roots(
    signatures: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return `(node, root)` for every node connected to a node with a smaller id."""
    with (
        staged(
            signatures.filter("n_shingles > 0").drop("doc_id").dropDuplicates(["node"])
        ) as nodes,
        staged(_find_candidates(nodes)) as candidates,
        staged(_get_node_texts(candidates, texts)) as node_texts,
    ):
        members = candidates.select("*", F.inline("shared")).drop(
            "shared", *DOC_KEY_COLUMNS
        )
        hot_members = members.filter("n_blocks > 1")
        centres = stage(_select_bucket_centres(hot_members))
        tiles = _build_bucket_tiles(members, centres)
        roots = connected_components(
            _find_verified_edges(tiles, node_texts, similarity)
        )
        if centres.isEmpty():
            return roots
        matchable = _prune_unmatchable_members(hot_members, node_texts, similarity)
        matchable = _isolate_large_components(matchable, roots, node_texts, similarity)
        edges = stage(
            _find_verified_edges(
                _build_cross_block_tiles(matchable, roots), node_texts, similarity
            )
        )
        return roots if edges.isEmpty() else connected_components(edges.union(roots))


def _node_weight() -> Column:
    return 1 + F.floor(F.col("n_shingles") / SHINGLES_PER_NODE)


def _assign_block(n_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("bucket", "node"), n_blocks_col)


def _find_candidates(nodes: DataFrame) -> DataFrame:
    """Return the nodes that share an LSH bucket, each with a list of its shared buckets.

    A node's `centrality` is the total size of its shared buckets across all bands.
    """
    bucket_entries = nodes.select(
        "node", "n_shingles", F.posexplode("buckets").alias("band", "bucket")
    )
    size_aggs = [
        F.count("*").alias("size"),
        F.ceil(F.sum(_node_weight()) / NODES_PER_BLOCK).alias("n_blocks"),
    ]
    shared_buckets = (
        with_group_summary(
            bucket_entries, ["bucket"], size_aggs, spread_by=["node"], having="size > 1"
        )
        .groupBy("node")
        .agg(
            F.collect_list(F.struct("band", "bucket", "n_blocks")).alias("shared"),
            F.sum("size").alias("centrality"),
        )
    )
    return nodes.join(shared_buckets, "node")


def _get_node_texts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the text of one representative document per node."""
    candidate_texts = texts.join(
        hint_shuffle_hash(candidates.select(*DOC_KEY_COLUMNS, "node")), DOC_KEY_COLUMNS
    )
    return candidate_texts.dropDuplicates(DOC_KEY_COLUMNS).select("node", "text")


def _select_bucket_centres(hot_members: DataFrame) -> DataFrame:
    centre = F.max_by(
        F.struct(*_MEMBER_COLUMNS, "n_blocks"), F.struct("centrality", "node")
    )
    return (
        hot_members.groupBy("bucket")
        .agg(centre.alias("centre"))
        .select("bucket", "centre.*")
    )


def _build_bucket_tiles(members: DataFrame, centres: DataFrame) -> DataFrame:
    """Build one tile per block, replicating each hot bucket's centre to all of its blocks.

    Within a tile, nodes with the same `side` are not compared. Here each node has its own `side`.
    """
    assigned = members.select(
        "bucket", _assign_block("n_blocks").alias("block"), *_MEMBER_COLUMNS
    )
    replicated_centres = (
        centres.withColumn("block", F.expr("explode(sequence(0L, n_blocks - 1))"))
        .filter(F.col("block") != _assign_block("n_blocks"))
        .select(assigned.columns)
    )
    return assigned.union(replicated_centres).selectExpr(
        "bucket",
        "block AS row_block",
        "block AS column_block",
        "node AS side",
        *_MEMBER_COLUMNS,
    )


def _explode_shingles(
    nodes: DataFrame, node_texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Explode each distinct row of `nodes` into one row per `shingle` of its node."""

    def compute_shingle_sets(texts: pa.Array) -> list[np.ndarray]:
        return [similarity.shingles(text).view(np.int64) for text in texts.to_pylist()]

    shingles_udf = make_batch_udf(
        nodes.sparkSession, lambda: compute_shingle_sets, "array<long>"
    )
    return (
        node_texts.join(hint_shuffle_hash(nodes.distinct()), "node")
        .select(*nodes.columns, shingles_udf(F.col("text")).alias("shingles"))
        .select(*nodes.columns, F.explode("shingles").alias("shingle"))
    )


def _prune_unmatchable_members(
    hot_members: DataFrame, node_texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Drop members of hot buckets that cannot reach the threshold with any other member.

    A shingle is private if no other node in these buckets has it. The intersection of two nodes
    excludes their private shingles while the union includes them, which bounds their similarity.
    """
    private_counts = (
        _explode_shingles(hot_members.select("node"), node_texts, similarity)
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.first("node").alias("node"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(F.count("*").alias("n_private"))
    )
    with_counts = stage(
        hot_members.join(private_counts, "node", "left").fillna(0, "n_private")
    )
    min_private = [F.min("n_private").alias("fewest")]
    can_match = f"100 * (n_shingles - n_private) >= {similarity.percent} * (n_shingles + fewest)"
    return stage(
        with_group_summary(with_counts, ["bucket"], min_private, ["node"]).filter(
            can_match
        )
    )


def _with_component_roots(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Add `side`, the root of the node's current component."""
    side = F.coalesce("root", "node").alias("side")
    return members.join(roots, "node", "left").select(*members.columns, side)


def _aggregate_component_weights(with_roots: DataFrame) -> DataFrame:
    aggs = F.sum(_node_weight()).alias("load"), F.min("n_shingles").alias("smallest")
    return with_roots.groupBy("bucket", "side").agg(*aggs)


def _isolate_large_components(
    hot_members: DataFrame,
    roots: DataFrame,
    node_texts: DataFrame,
    similarity: JaccardSimilarity,
) -> DataFrame:
    """Move each large component (`mass`) that shares a bucket with many other nodes to a new bucket.

    A node's overlap with any member of a component is at most its overlap with the union of their
    shingle sets. The node is copied to the new bucket only if that overlap could reach the
    threshold, given the size of the smallest member. Each pair of large components is probed in
    one direction only.
    """
    with_roots = _with_component_roots(hot_members, roots)
    weight_threshold = LARGE_COMPONENT_BLOCKS * NODES_PER_BLOCK
    large_component = F.when(
        F.col("load") > weight_threshold,
        F.struct(F.col("side").alias("mass"), "smallest"),
    )
    buckets_to_split = stage(
        _aggregate_component_weights(with_roots)
        .groupBy("bucket")
        .agg(
            F.collect_list(large_component).alias("masses"),
            F.expr("sum(load) - max(load) AS outside"),
        )
        .filter(f"size(masses) > 0 AND outside > {weight_threshold}")
    )
    if buckets_to_split.isEmpty():
        return hot_members
    in_large_component = F.expr("array_contains(masses.mass, side) IS TRUE AS in_mass")
    flagged = stage(
        salted_left_join(
            with_roots, buckets_to_split, ["bucket"], spread_by=["node"]
        ).select("*", in_large_component)
    )
    new_bucket = F.xxhash64("bucket", "mass")
    rebucketed = flagged.select("*", F.inline("masses")).withColumn(
        "bucket", new_bucket
    )
    component_members = rebucketed.filter("side = mass")
    probes = rebucketed.filter("side < mass OR NOT in_mass")

    can_match = f"100 * overlap >= {similarity.percent} * (n_shingles + unshared)"
    matchable_probes = (
        probes.join(
            _count_shingle_overlaps(probes, component_members, node_texts, similarity),
            ["node", "mass"],
        )
        .withColumn("unshared", F.expr("greatest(smallest - overlap, 0)"))
        .filter(can_match)
    )
    parts = flagged.filter("NOT in_mass"), component_members, matchable_probes
    return reduce(DataFrame.union, (part.select(hot_members.columns) for part in parts))


def _count_shingle_overlaps(
    probes: DataFrame,
    component_members: DataFrame,
    node_texts: DataFrame,
    similarity: JaccardSimilarity,
) -> DataFrame:
    """Return `(node, mass, overlap)`, counting each probe node's shingles found in component `mass`."""
    pair_keys = ["node", "mass"]
    join_keys = ["mass", "shingle"]
    component_shingles = (
        _explode_shingles(component_members.select(pair_keys), node_texts, similarity)
        .groupBy(join_keys)
        .count()
    )
    with staged(
        _explode_shingles(probes.select(pair_keys), node_texts, similarity)
    ) as probe_shingles:
        joined = salted_left_join(
            probe_shingles, component_shingles, join_keys, spread_by=["node"]
        )
        return stage(joined.groupBy(pair_keys).agg(F.count("count").alias("overlap")))


def _build_cross_block_tiles(hot_members: DataFrame, roots: DataFrame) -> DataFrame:
    """Build tiles covering all pairs in a hot bucket, except those within its largest component.

    Nodes outside that component fill the first (outer) blocks, and the component fills the rest.
    Row block `r` is always an outer block and is paired with every column block from `r` onwards.
    """
    with_roots = stage(_with_component_roots(hot_members, roots))
    layout_aggs = [
        F.max_by("side", F.struct("load", "side")).alias("core"),
        F.ceil(F.max("load") / NODES_PER_BLOCK).alias("core_blocks"),
        F.ceil((F.sum("load") - F.max("load")) / NODES_PER_BLOCK).alias("outer_blocks"),
    ]
    layouts = (
        _aggregate_component_weights(with_roots).groupBy("bucket").agg(*layout_aggs)
    )
    unresolved_buckets = salted_left_join(
        with_roots, layouts, ["bucket"], spread_by=["node"]
    ).filter("outer_blocks > 0")

    is_outer = F.col("side") != F.col("core")
    outer_blocks = F.col("outer_blocks")
    own_block = F.when(is_outer, _assign_block("outer_blocks")).otherwise(
        outer_blocks + _assign_block("core_blocks")
    )
    n_partners = outer_blocks + F.when(is_outer, F.col("core_blocks")).otherwise(0)
    partner_block = F.explode(F.sequence(F.lit(0), n_partners - 1))
    return unresolved_buckets.select(
        "*", own_block.alias("own"), partner_block.alias("partner")
    ).selectExpr(
        "bucket",
        "least(own, partner) AS row_block",
        "greatest(own, partner) AS column_block",
        # Off-diagonal tiles skip pairs within a block; that block's diagonal tile covers them.
        "IF(own = partner, side, binary(string(own))) AS side",
        *_MEMBER_COLUMNS,
    )


def _find_verified_edges(
    tiles: DataFrame, node_texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return verified edges `(node, other)`, joining text only for nodes that pass the sketch filter."""
    earlier_buckets = F.slice("buckets", 1, F.col("band")).alias("earlier_buckets")
    sketches = tiles.select(*_TILE_KEYS, "node", "side", earlier_buckets, "sketch")
    schema = f"{_TILE_SCHEMA}, node binary, seat int, partners array<int>"
    candidates = map_groups(
        sketches, _TILE_KEYS, partial(_filter_pairs_by_sketch, similarity), schema
    )
    with_texts = salted_left_join(
        stage(candidates), node_texts, ["node"], spread_by=_TILE_KEYS
    )
    tile_members = with_texts.select(*_TILE_KEYS, "seat", "node", "partners", "text")
    return map_groups(
        tile_members,
        _TILE_KEYS,
        partial(_verify_candidate_pairs, similarity),
        "node binary, other binary",
    )


def _filter_pairs_by_sketch(
    similarity: JaccardSimilarity, tile: tuple, members: Rows
) -> Rows:
    """Index a tile's nodes (`seat`) and list, for each, the higher indexes that pass the sketch filter."""
    nodes, sides, earlier_buckets, sketches = zip(*sorted(members))
    side_ids = np.array([sides.index(side) for side in sides])
    bucket_matrix = np.array(earlier_buckets, np.int64)
    # Compare each pair only in the first band where it collides.
    pair_mask = (side_ids[:, None] != side_ids) & (
        bucket_matrix[:, None] != bucket_matrix
    ).all(axis=2)
    left, right = np.nonzero(pair_mask)
    if not len(left):
        return
    left, right = left[left < right], right[left < right]
    sketch_words = np.frombuffer(b"".join(sketches), np.uint64).reshape(len(nodes), -1)
    is_candidate = (
        estimate_similarities(sketch_words[left], sketch_words[right])
        >= similarity.lowest_estimate
    )
    left = left[is_candidate]
    right = right[is_candidate]
    for index in {*left.tolist(), *right.tolist()}:
        yield *tile, nodes[index], index, right[left == index].tolist()


def _verify_candidate_pairs(
    similarity: JaccardSimilarity, _tile: tuple, members: Rows
) -> Rows:
    """Compare full shingle sets and return edges from each node to its component's minimum node.

    Pairs that are already connected are skipped.
    """
    nodes, candidates, shingle_sets = {}, {}, {}
    for index, node, candidate_indexes, text in members:
        nodes[index], candidates[index], shingle_sets[index] = (
            node,
            candidate_indexes,
            similarity.shingles(text),
        )
    labels = np.arange(max(nodes) + 1)
    for index in sorted(nodes):
        others = np.array(candidates[index], np.intp)
        others = others[labels[others] != labels[index]]
        if len(others):
            matches = others[
                similarity.alike(
                    shingle_sets[index], [shingle_sets[other] for other in others]
                )
            ]
            merged_labels = labels[[index, *matches]]
            labels[np.isin(labels, merged_labels)] = merged_labels.min()
    return [
        (nodes[index], nodes[labels[index]])
        for index in nodes
        if labels[index] != index
    ]
