"""Exact Jaccard self-join on word shingles, using a pigeonhole join of parity sketches.

1. Each text is sketched in its size band (see ``parity_sketch``), and blocks shared by different
   texts are found without shuffling any text.
2. Each text drops its most frequent blocks, up to its number of spare blocks, which removes
   boilerplate from the join. Texts that still share a block form a bucket.
3. Buckets with the same smallest member are merged into a cell, so a text is shuffled once for all
   its candidates there. Within a cell, pairs are pruned by Hamming distance and the rest are
   verified on the actual shingles.
4. A cell too large for one task is first connected through random tiles, at linear cost. Only the
   members outside its largest component are then compared with all the others.

No link is lost, and pairs are never materialized as rows: a tile returns at most one edge per
member.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.buffers import (
    Batches,
    rebatch_by_bytes,
    byte_lengths,
    run_start_mask,
    sizes_to_offsets,
    rebatch_preserving_groups,
)
from tallyhouse.llm.corpus import (
    digest,
    limit_arrow_batches,
    restore_original_columns,
    pack_original_columns,
    text_or_empty,
)
from tallyhouse.llm.parity_sketch import (
    ShingleSets,
    generate_block_keys,
    merge_linked_labels,
    build_shingle_sets,
)
from tallyhouse.llm.repeated_keys import Records, find_duplicate_keys
from tallyhouse.llm.tiles import with_parts, with_tiles
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup_join, sparse_join
from tallyhouse.session import drops_spent_stages, materialize, get_shuffle_partitions

_BATCH_BYTES = 1 << 19

# Overhead added to each text's size when packing tiles, which also caps the texts per tile.
_BYTES_PER_MEMBER = 1024


@drops_spent_stages
def jaccard_components(
    docs: DataFrame, words: int = 5, threshold: float = 0.8, tile_bytes: int = 2 << 20
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id) for every row of ``docs``.

    A text's shingle set holds its distinct n-grams of ``words`` words, with A-Z lowercased; a
    shorter text is a single shingle. Two documents are linked when the Jaccard similarity of their
    sets is at least ``threshold``. ``component_id`` is the smallest doc_id in the connected
    component. ``tile_bytes`` limits how much text a task compares at once and does not affect the
    result. ``docs`` is read three times and must have the same row order on a retry, so pass a
    stored or materialized table.

    A text that is null or has no words has no shingles and no links. A row with a null doc_id has
    no links and a null component. Duplicate rows are all returned. Components are identified by
    id, so different texts with the same minimum doc_id are treated as one. Texts are never
    truncated, other columns are ignored, and empty input returns no rows.
    """
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word at least, and the threshold must be in (0, 1]"
        )
    limit_arrow_batches(docs.sparkSession)
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty()).withColumns(
        {"digest": digest("text"), "owner": F.xxhash64("text").bitwiseOR(3)}
    )
    profiles = materialize(_build_text_profiles(texts, words, min_jaccard))
    nodes = materialize(
        profiles.filter("doc_id IS NOT NULL AND n_shingles > 0")
        .groupBy("digest", "owner", "weight", "spare", "spare_above")
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    )
    cells = _build_candidate_cells(
        _find_shared_blocks(texts, words, min_jaccard), nodes
    )
    roots = _find_verified_roots(cells, texts, words, min_jaccard, tile_bytes)

    duplicates = nodes.join(roots, "node", "left").filter(
        "copies > 1 OR root IS NOT NULL"
    )
    root_lookup = materialize(
        duplicates.select("digest", F.coalesce("root", "node").alias("first"))
    )
    component_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("first", "doc_id"))
    return lookup_join(
        profiles, root_lookup, ["digest"], "left", spread_by="doc_id"
    ).select("doc_id", "n_shingles", component_id.alias("component_id"))


@drops_spent_stages
def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest doc_id in each component of ``jaccard_components``.

    All columns are preserved. If several rows share that id, the one with the smallest text is
    kept. Rows with a null id belong to no component and are all kept.
    """
    components = jaccard_components(docs, words, threshold).filter("doc_id IS NOT NULL")
    id_stats = components.groupBy("doc_id").agg(
        F.bool_or(F.col("doc_id") == F.col("component_id")).alias("leads"),
        F.count("*").alias("rows"),
    )
    affected_ids = materialize(id_stats.filter("NOT leads OR rows > 1").drop("rows"))
    packed_df = pack_original_columns(docs).withColumn(
        "doc_id", F.col("original.doc_id").cast("long")
    )
    deduped_df = sparse_join(
        packed_df, affected_ids, ["doc_id"], "left_anti", "doc_id"
    ).select("original")
    duplicate_root_ids = affected_ids.filter("leads")
    if not duplicate_root_ids.isEmpty():
        tied_rows = sparse_join(
            packed_df, duplicate_root_ids, ["doc_id"], "left_semi", "doc_id"
        ).groupBy("doc_id")
        deduped_df = deduped_df.union(
            tied_rows.agg(F.min_by("original", "text")).drop("doc_id")
        )
    return restore_original_columns(deduped_df, {})


def _build_text_profiles(
    texts: DataFrame, words: int, min_jaccard: Fraction
) -> DataFrame:
    """Replace each text with its weight, shingle count and both sketches' spare block counts."""

    def compute_profiles(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
            shingle_sets = build_shingle_sets(batch["text"], words)
            own_band, next_band = generate_block_keys(shingle_sets, min_jaccard)
            yield pa.record_batch(
                {name: batch[name] for name in ("doc_id", "digest", "owner")}
                | {
                    "weight": byte_lengths(batch["text"]) + _BYTES_PER_MEMBER,
                    "n_shingles": shingle_sets.sizes,
                    "spare": own_band.spare,
                    "spare_above": next_band.spare,
                }
            )

    stats_schema = "weight long, n_shingles long, spare long, spare_above long"
    return texts.mapInArrow(
        compute_profiles, f"doc_id long, digest binary, owner long, {stats_schema}"
    )


def _find_shared_blocks(
    texts: DataFrame, words: int, min_jaccard: Fraction
) -> DataFrame:
    """Return (key, owner) for blocks shared between texts. Next-band sketches use owner - 2."""

    def emit_block_keys(batches: Batches) -> Iterator[Records]:
        for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
            owners = batch["owner"].to_numpy()
            for band_offset, blocks in enumerate(
                generate_block_keys(
                    build_shingle_sets(batch["text"], words), min_jaccard
                )
            ):
                yield blocks.keys, owners[blocks.rows] - 2 * band_offset

    return find_duplicate_keys(
        texts.select("owner", "text"), emit_block_keys, within_owner=False
    )


def _build_candidate_cells(shared_blocks: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return (cell, node, digest, weight) such that any two linked texts share a cell."""
    sketches = nodes.selectExpr(
        "node", "stack(2, owner, spare, owner - 2, spare_above) AS (owner, spare)"
    )
    keys_by_sketch = shared_blocks.groupBy("owner").agg(
        F.collect_set("key").alias("keys")
    )
    candidates = keys_by_sketch.join(sketches, "owner").filter(
        F.size("keys") > F.col("spare")
    )
    blocks = materialize(
        candidates.select("node", "owner", "spare", F.explode("keys").alias("key"))
    )

    frequencies = materialize(blocks.groupBy("key").count().filter("count > 1"))
    frequency_window = Window.partitionBy("node", "owner").orderBy(
        F.desc("count"), "key"
    )
    ranked = lookup_join(blocks, frequencies, ["key"], spread_by="node").withColumn(
        "place", F.row_number().over(frequency_window)
    )
    members = materialize(ranked.filter("place > spare").select("key", "node"))

    buckets = members.groupBy("key").agg(
        F.min("node").alias("cell"), F.max("node").alias("last")
    )
    shared_buckets = materialize(buckets.filter("cell < last").drop("last"))
    cells = (
        lookup_join(members, shared_buckets, ["key"], spread_by="node")
        .drop("key")
        .distinct()
    )
    return materialize(cells.join(nodes.select("node", "digest", "weight"), "node"))


def _find_verified_roots(
    cells: DataFrame,
    texts: DataFrame,
    words: int,
    min_jaccard: Fraction,
    tile_bytes: int,
) -> DataFrame:
    """Return (node, root) for every text that is connected to one with a smaller id."""
    join_keys = ["node", "digest"]
    node_texts = texts.select(F.col("doc_id").alias("node"), "digest", "text")
    matched_df = sparse_join(
        node_texts, cells.select(*join_keys), join_keys, "left_semi", spread_by="node"
    )
    candidates = materialize(matched_df.distinct())

    def find_links(tiled_df: DataFrame) -> DataFrame:
        assignments = tiled_df.select(
            *join_keys, "label", F.xxhash64("cell", "tile").alias("tile")
        )
        return _find_tile_links(
            assignments.join(candidates, join_keys).drop(*join_keys), words, min_jaccard
        )

    tile_counts = cells.groupBy("cell").agg(
        F.ceil(F.sum("weight") / tile_bytes).alias("tiles")
    )
    oversized_cells = materialize(tile_counts.filter("tiles > 1"))
    sized_cells = lookup_join(
        cells, oversized_cells, ["cell"], "left", spread_by="node"
    )
    # Assign each member to two random tiles so that tiles overlap and their components merge.
    tile_ids = [
        F.pmod(F.xxhash64("digest", "cell", F.lit(salt)), F.col("tiles"))
        for salt in (0, 1)
    ]
    random_tiles = sized_cells.withColumn(
        "tile", F.explode(F.array_distinct(F.array(*tile_ids)))
    )
    initial_links = find_links(random_tiles.withColumn("label", F.col("node")))
    roots = connected_components(initial_links, "node", "root")
    if oversized_cells.isEmpty():
        return roots

    members_with_roots = sized_cells.filter("tiles > 1").join(roots, "node", "left")
    members = materialize(
        members_with_roots.withColumn("label", F.coalesce("root", "node"))
    )
    component_sizes = members.groupBy("cell", "label").count()
    largest_components = materialize(
        component_sizes.groupBy("cell").agg(F.max_by("label", "count").alias("main"))
    )
    flagged_df = lookup_join(
        members, largest_components, ["cell"], spread_by="node"
    ).withColumn("settled", F.col("label") == F.col("main"))
    remaining_links = find_links(
        with_tiles(with_parts(flagged_df, "cell", F.col("weight"), tile_bytes))
    )
    return connected_components(roots.unionByName(remaining_links), "node", "root")


def _find_tile_links(
    tiled_df: DataFrame, words: int, min_jaccard: Fraction
) -> DataFrame:
    """Return (node, root) for each label that is linked to a smaller one within a tile."""

    def compare_texts(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_preserving_groups(batches, "tile", "text", _BATCH_BYTES):
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            hashes, sizes = build_shingle_sets(batch["text"], words)
            offsets = sizes_to_offsets(sizes)
            labels = batch["label"].to_numpy()
            roots = labels.copy()
            tile_starts = np.flatnonzero(
                run_start_mask(batch["tile"].to_numpy())
            ).tolist()
            for start, end in pairwise([*tile_starts, len(batch)]):
                tile = slice(start, end)
                shingle_sets = ShingleSets(
                    hashes[offsets[start] : offsets[end]], sizes[tile]
                )
                roots[tile] = merge_linked_labels(
                    texts[tile], shingle_sets, labels[tile], words, min_jaccard
                )
            yield pa.record_batch({"node": labels, "root": roots}).filter(
                roots != labels
            )

    partitioned_df = tiled_df.repartition(
        get_shuffle_partitions(tiled_df.sparkSession), "tile"
    )
    return partitioned_df.sortWithinPartitions("tile", "label").mapInArrow(
        compare_texts, "node long, root long"
    )
