"""Exact Jaccard self-join on word shingles, using the pigeonhole principle on parity sketches.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Sketch blocks are shuffled by key, and only those shared by multiple sets are retained.
3. Each set keeps its k + 1 rarest blocks per size band. Similar sets must share one of these, so a set with k + 1
   unique blocks is pruned, no matter how much boilerplate it contains.
4. Sets connected by these blocks form clusters, which are split into tiles of bounded size and verified.

No step enumerates all pairs in a group, and full shingle sets are shuffled only for texts that reach step 4.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    inline,
    struct,
)

from cellgauge.llm.arrays import mix64, mark_run_starts, shift_array
from cellgauge.llm.frames import (
    map_texts,
    filter_by_row_keys,
    iter_row_chunks,
    document_row_key,
    to_utf8_bytes,
)
from cellgauge.llm.parity_sketches import JaccardSimilarity
from cellgauge.operators.graphs import connected_components
from cellgauge.operators.skew import salted_lookup
from cellgauge.runtime import (
    release_materialized,
    materialize,
    materialize_with_aggregates,
    get_shuffle_partitions,
    repartition_by_keys,
)

# Target number of shingles per tile. Each set counts as at least 1/1024 of a tile.
TILE_SHINGLES = 1 << 19

_MAX_SETS_PER_TILE = 1024
_SHINGLES_PER_BUCKET = 1 << 18
_BLOCK_BUFFER_SIZE = 1 << 18
# `spare` is k + 1 minus the set's block count. Adding its shared block count gives the number of blocks to keep.
_BLOCK_DTYPE = np.dtype(
    [("block", "i8"), ("doc_id", "i8"), ("spare", "i4"), ("band", "i1")]
)


def find_jaccard_components(
    documents: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return `(doc_id, n_shingles, component_id, kept)` per document, labeling each component by its lowest id.

    Words are split on ASCII whitespace and A-Z is lowercased; shingles are compared by their 64-bit hashes. A text
    with fewer words than the shingle size forms a single shingle. Null texts and texts without words have no
    shingles and are never linked. Rows that share an id, including a null id, are treated as one document,
    represented by the text with the most shingles. A null id is never linked. The input is scanned three times, so
    pass a materialized table.
    """
    return _compute_components(
        documents,
        *_summarize_shingle_sets(documents, similarity),
        similarity,
        tile_shingles,
    ).drop("text_hash")


def drop_near_duplicates(
    documents: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep the document with the lowest id in each component of `find_jaccard_components`, preserving all columns.

    Of rows that share an id, one with the representative text is kept. All rows with a null id are kept.
    """
    summaries, total_shingles = _summarize_shingle_sets(documents, similarity)
    retained_keys = (
        _compute_components(
            documents, summaries, total_shingles, similarity, TILE_SHINGLES
        )
        .filter("kept")
        .select(_row_key_struct())
    )
    non_null_keys = summaries.filter("doc_id IS NOT NULL").select(
        _row_key_struct().alias("key")
    )
    retained = filter_by_row_keys(
        documents, non_null_keys.subtract(retained_keys), "left_anti"
    )
    if non_null_keys.groupBy("key").count().filter("count > 1").isEmpty():
        return retained
    return (
        retained.filter("doc_id IS NOT NULL")
        .dropDuplicates(["doc_id"])
        .union(retained.filter("doc_id IS NULL"))
    )


def _summarize_shingle_sets(
    documents: DataFrame, similarity: JaccardSimilarity
) -> tuple[DataFrame, int]:
    """Return each row's key with the size and digest of its shingle set, along with the total shingle count."""
    schema = "doc_id long, text_hash long, n_shingles long, digest binary"
    summaries = _select_keyed_texts(documents).mapInArrow(
        partial(_summarize_batches, similarity), schema
    )
    summaries, stats = materialize_with_aggregates(
        summaries, "shingle-sets", shingles=F.sum("n_shingles")
    )
    return summaries, stats["shingles"] or 0


def _compute_components(
    documents: DataFrame,
    summaries: DataFrame,
    total_shingles: int,
    similarity: JaccardSimilarity,
    tile_shingles: int,
) -> DataFrame:
    largest_per_id = summaries.groupBy("doc_id").agg(
        expr("max(struct(n_shingles, digest, text_hash)) AS text")
    )
    sets = materialize(largest_per_id.select("doc_id", "text.*"), "shingle-sets")
    valid_sets = sets.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    digest_groups = salted_lookup(
        valid_sets,
        valid_sets.groupBy("digest").agg(F.min("doc_id").alias("other")),
        ["digest"],
    )
    digest_groups = materialize(digest_groups.drop("digest"), "equal-sets")
    representatives = digest_groups.filter("doc_id = other")

    excluded_keys = summaries.select(_row_key_struct()).subtract(
        representatives.select(_row_key_struct())
    )
    blocks = _select_rarest_blocks(
        _find_shared_blocks(
            _select_keyed_texts(
                filter_by_row_keys(documents, excluded_keys, "left_anti")
            ),
            similarity,
            total_shingles,
        )
    )
    candidates = _candidates(documents, representatives, blocks, similarity)
    links = _verify_candidates(candidates, similarity, tile_shingles)
    components = connected_components(
        links.union(digest_groups.select("doc_id", "other"))
    )
    release_materialized(digest_groups, blocks, candidates)
    return sets.join(components, expr("doc_id = node"), "left").selectExpr(
        "doc_id",
        "text_hash",
        "n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "component IS NULL AS kept",
    )


def _row_key_struct() -> Column:
    return struct("doc_id", "text_hash")


def _select_keyed_texts(documents: DataFrame) -> DataFrame:
    return documents.select(
        document_row_key().alias("key"), to_utf8_bytes("text").alias("text")
    ).select("key.*", "text")


def _find_shared_blocks(
    texts: DataFrame, similarity: JaccardSimilarity, total_shingles: int
) -> DataFrame:
    """Return the blocks whose key occurs more than once.

    Blocks are packed by key bucket for the shuffle, which costs about 12 bytes per block.
    """
    buckets = max(
        math.ceil(total_shingles / _SHINGLES_PER_BUCKET),
        4 * get_shuffle_partitions(texts.sparkSession),
    )
    packed_blocks = texts.select("doc_id", "text").mapInArrow(
        partial(_emit_packed_blocks, similarity, buckets),
        "bucket long, shared boolean, blocks binary",
    )
    by_bucket = repartition_by_keys(packed_blocks, "bucket").groupBy("bucket")
    return by_bucket.applyInArrow(
        _filter_shared_blocks, "block long, doc_id long, spare int, band byte"
    )


def _select_rarest_blocks(shared_blocks: DataFrame) -> DataFrame:
    """Return `(doc_id, block)` for each set's k + 1 rarest blocks per band, keeping those shared with another set."""
    sketches = shared_blocks.groupBy("doc_id", "band", "spare").agg(
        collect_set("block").alias("blocks")
    )
    candidate_sketches = sketches.withColumn(
        "keep", expr("spare + size(blocks)")
    ).filter("keep > 0")
    doc_blocks = materialize(
        candidate_sketches.select(
            "doc_id", "band", "keep", explode("blocks").alias("block")
        ),
        "blocks",
    )
    by_sketch = salted_lookup(
        doc_blocks, doc_blocks.groupBy("block").count(), ["block"]
    ).groupBy("doc_id", "band", "keep")
    rarest = by_sketch.agg(
        expr("slice(sort_array(collect_list(struct(count, block))), 1, keep) AS rarest")
    )
    blocks = materialize(
        rarest.select("doc_id", inline("rarest")).filter("count > 1").drop("count"),
        "blocks",
    )
    release_materialized(doc_blocks)
    return blocks


def _candidates(
    documents: DataFrame,
    representatives: DataFrame,
    blocks: DataFrame,
    similarity: JaccardSimilarity,
) -> DataFrame:
    """Return `(doc_id, cluster, blocks, shingles)` for the sets that share one of their rarest blocks."""
    block_edges = salted_lookup(
        blocks, blocks.groupBy("block").agg(F.min("doc_id").alias("other")), ["block"]
    )
    non_root_nodes = connected_components(
        block_edges.selectExpr("doc_id AS node", "other").distinct()
    )
    members = non_root_nodes.union(
        non_root_nodes.select("component", "component").distinct()
    ).toDF("doc_id", "cluster")

    def serialize_shingle_sets(texts: list[str]) -> pa.Array:
        return pa.array([shingles.tobytes() for shingles in similarity.sets(texts)])

    texts = filter_by_row_keys(
        documents,
        representatives.join(members, "doc_id", "left_semi").select(_row_key_struct()),
        "left_semi",
    )
    shingles = map_texts(
        "text", lambda chunks: map(serialize_shingle_sets, chunks), "binary"
    )
    sets = texts.select(
        col("doc_id").cast("long"), shingles.alias("shingles")
    ).dropDuplicates(["doc_id"])
    member_blocks = members.join(
        blocks.groupBy("doc_id").agg(collect_list("block").alias("blocks")), "doc_id"
    )
    return materialize(member_blocks.join(sets, "doc_id"), "candidates")


def _verify_candidates(
    candidates: DataFrame, similarity: JaccardSimilarity, tile_shingles: int
) -> DataFrame:
    """Return `(node, other)` links that form the same connected components as the full set of similar pairs.

    The first pass compares each tile with the first tile of its cluster. This takes linear work, fully resolves
    clusters of up to two tiles, and collapses a large group of near-duplicates into one component.
    """
    tile_fraction = expr(
        f"least(greatest(length(shingles) / 8 / {tile_shingles}, 1 / {_MAX_SETS_PER_TILE}), 1)"
    )
    sized_candidates = candidates.withColumn("fill", tile_fraction)
    clusters, stats = materialize_with_aggregates(
        sized_candidates.groupBy("cluster").agg(ceil(F.sum("fill")).alias("tiles")),
        "clusters",
        tiles=F.max("tiles"),
    )
    tiled = salted_lookup(sized_candidates, clusters, ["cluster"]).withColumn(
        "tile", expr("pmod(xxhash64(doc_id), tiles)")
    )
    partner_expr = "explode(IF(tile = 0, sequence(1L, greatest(tiles - 1, 1)), array(0L))) AS partner"
    links = _run_comparisons(
        tiled.selectExpr("*", "cluster AS group", "doc_id AS label", partner_expr),
        similarity,
    )
    if (stats["tiles"] or 0) <= 2:
        return links

    components = connected_components(links)
    remaining = tiled.filter("tiles > 2 AND tile > 0").join(
        components, expr("doc_id = node"), "left"
    )
    comparisons = _plan_remaining_comparisons(
        remaining.withColumn("label", coalesce("component", "doc_id"))
    )
    return _run_comparisons(comparisons.join(candidates, "doc_id"), similarity).union(
        components
    )


def _plan_remaining_comparisons(sets: DataFrame) -> DataFrame:
    """Plan comparisons between the sets outside each group's largest component and the whole group.

    Returns `(doc_id, label, group, tile, partner)`. A dense cluster forms a single group. A sparse cluster, such as
    unrelated texts chained together by boilerplate, forms one group per block. Each cluster uses whichever strategy
    shuffles fewer shingles.
    """
    memberships = sets.selectExpr(
        "doc_id",
        "label",
        "fill",
        "cluster",
        "explode(array_append(blocks, NULL)) AS block",
    )
    memberships = materialize(
        memberships.withColumn("group", struct("cluster", "block")).drop(
            "cluster", "block"
        ),
        "groups",
    )
    component_sizes = (
        memberships.groupBy("group", "label")
        .agg(F.sum("fill").alias("fill"))
        .groupBy("group")
    )
    group_sizes = component_sizes.agg(
        expr("max(struct(fill, label)) AS largest"), F.sum("fill").alias("total")
    )
    tile_count_exprs = (
        "ceil(total - largest.fill) AS loose",
        "ceil(largest.fill) AS settled",
    )
    groups = materialize(
        group_sizes.selectExpr("*", "group.cluster", *tile_count_exprs).filter(
            "loose > 0"
        ),
        "groups",
    )
    strategies = groups.groupBy("cluster").agg(
        expr("sum(total * loose * IF(group.block IS NULL, -1, 1)) < 0 AS by_block")
    )
    selected_groups = salted_lookup(groups, strategies, ["cluster"]).filter(
        "by_block = (group.block IS NOT NULL)"
    )
    tile_expr = "IF(label = largest.label, loose + pmod(xxhash64(doc_id, 1), settled), pmod(xxhash64(doc_id, 1), loose))"
    partners = "sequence(0L, IF(tile < loose, loose + settled, loose) - 1)"
    tiled = salted_lookup(memberships, selected_groups, ["group"]).withColumn(
        "tile", expr(tile_expr)
    )
    return tiled.selectExpr(
        "doc_id", "label", "group", "tile", f"explode({partners}) AS partner"
    )


def _run_comparisons(
    comparisons: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    pairs = comparisons.filter("tile <> partner").selectExpr(
        "struct(group, least(tile, partner) AS low, greatest(tile, partner) AS high) AS pair",
        *("doc_id", "label", "blocks", "shingles"),
    )
    by_pair = repartition_by_keys(pairs, "pair").groupBy("pair")
    return materialize(
        by_pair.applyInArrow(
            lambda pair: _link_tile_pair(similarity, pair), "node long, other long"
        ),
        "links",
    )


def _summarize_batches(
    similarity: JaccardSimilarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_row_chunks(batches):
        sets = similarity.sets(texts)
        digests = [hashlib.sha256(shingles).digest()[:16] for shingles in sets]
        summary_columns = {"n_shingles": list(map(len, sets)), "digest": digests}
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "text_hash": rows["text_hash"],
                **summary_columns,
            }
        )


def _emit_packed_blocks(
    similarity: JaccardSimilarity, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, count = [], 0
    for rows, texts in iter_row_chunks(batches):
        for doc_id, shingles in zip(rows["doc_id"].to_pylist(), similarity.sets(texts)):
            for band, keys, max_distance in similarity.sketches(shingles):
                buffer.append(
                    np.array(
                        (0, doc_id, max_distance + 1 - len(keys), band), _BLOCK_DTYPE
                    ).repeat(len(keys))
                )
                buffer[-1]["block"] = keys
                count += len(keys)
        if count >= _BLOCK_BUFFER_SIZE:
            yield from _pack_blocks_by_bucket(_concat_blocks(buffer), buckets)
            buffer, count = [], 0
    yield from _pack_blocks_by_bucket(_concat_blocks(buffer), buckets)


def _pack_blocks_by_bucket(
    blocks: np.ndarray, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition blocks by key. Blocks already known to be shared are bucketed by `doc_id` to avoid hot keys."""
    for subset, is_shared, partition_key in zip(
        _split_surplus_blocks(blocks), (False, True), ("block", "doc_id")
    ):
        if len(subset):
            bucket_ids = (
                mix64(subset[partition_key].astype(np.uint64)).view(np.int64) % buckets
            )
            order = np.argsort(bucket_ids)
            run_starts = np.flatnonzero(mark_run_starts(bucket_ids[order]))
            packed = [
                part.tobytes() for part in np.split(subset.take(order), run_starts[1:])
            ]
            yield pa.record_batch(
                {
                    "bucket": bucket_ids[order[run_starts]],
                    "shared": [is_shared] * len(run_starts),
                    "blocks": packed,
                }
            )


def _filter_shared_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer = []
    count = 0
    limit = 4 * _BLOCK_BUFFER_SIZE
    for batch in batches:
        yield _blocks_to_record_batch(
            _concat_blocks(batch["blocks"].filter(batch["shared"]).to_pylist())
        )
        buffer.append(
            _concat_blocks(
                batch["blocks"].filter(pc.invert(batch["shared"])).to_pylist()
            )
        )
        count += len(buffer[-1])
        if count >= limit:
            pending, surplus = _split_surplus_blocks(_concat_blocks(buffer))
            yield _blocks_to_record_batch(surplus)
            buffer = [pending]
            count = len(pending)
            limit = max(limit, 2 * len(pending))
    blocks = _concat_blocks(buffer)
    order = np.argsort(blocks["block"])
    is_duplicate = ~mark_run_starts(blocks["block"][order])
    yield _blocks_to_record_batch(
        blocks.take(order[is_duplicate | shift_array(is_duplicate, -1)])
    )


def _split_surplus_blocks(blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split blocks into at most two per key, which is enough to detect a shared key, and the remainder."""
    order = np.argsort(blocks["block"])
    is_duplicate = ~mark_run_starts(blocks["block"][order])
    is_surplus = is_duplicate & shift_array(is_duplicate, 1)
    return blocks.take(order[~is_surplus]), blocks.take(order[is_surplus])


def _concat_blocks(parts: Sequence[bytes | np.ndarray]) -> np.ndarray:
    return np.frombuffer(b"".join(parts), _BLOCK_DTYPE)


def _blocks_to_record_batch(blocks: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({name: blocks[name].copy() for name in _BLOCK_DTYPE.names})


def _link_tile_pair(similarity: JaccardSimilarity, pair: pa.Table) -> pa.Table:
    pair = pair.sort_by("doc_id")
    sets = [
        np.frombuffer(shingles, np.uint64) for shingles in pair["shingles"].to_pylist()
    ]
    keys = [blocks.values.to_numpy() for blocks in pair["blocks"]]
    edges = np.array(
        list(similarity.spanning_links(sets, keys, pair["label"].to_numpy())), np.intp
    ).reshape(-1, 2)
    ids = pair["doc_id"].to_numpy()
    return pa.table({"node": ids[edges[:, 0]], "other": ids[edges[:, 1]]})
