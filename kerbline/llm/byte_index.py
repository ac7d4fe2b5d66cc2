"""Cluster 64-bit fingerprints by Hamming distance, using an inverted index of their bytes.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight byte
positions. The index has a posting list for each (position, byte) key. Matches per pair are counted
over these lists, and the exact distance is computed only for pairs that reach that minimum.

Each posting list holds 1/256 of all fingerprints, far too many to count pairwise. The index is
therefore sharded on a few byte positions, using several masks chosen so that every pair with enough
matches shares a shard. The unit of work is a tile: one or two size-bounded blocks of a shard.

A shard with many blocks is skewed by near-duplicates of one text. The first pass compares only
within each block, which already merges nearly all of them into one component, the shard's core.
Pairs within the core are already connected, so the second pass compares only non-core members,
against the core and each other. No edge between different components is missed.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.arrays import segment_positions, lengths_to_offsets, slice_by_budget
from kerbline.operators.graph import connected_components
from kerbline.operators.joins import lookup_join
from kerbline.workspace import Workspace

POSITIONS = 8
BLOCK_ROWS = 256
TALLY_CELLS = 1 << 20
SHARD = ("mask", "shard")
TILE = (*SHARD, "first_block", "second_block")
MEMBER = (*TILE, "component", "fingerprint")


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    workspace: Workspace,
    shard_bytes: int | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Label each ``fingerprint`` with its connected ``component``, identified by its minimum value.

    Args:
        fingerprints: distinct values in the column ``fingerprint``.
        shard_bytes: number of bytes in the shard key. Defaults to enough for an average shard to
            fit in one block. Like ``block_rows``, it affects performance but never the result.
    """
    if not 0 <= max_distance < POSITIONS:
        raise ValueError(
            f"Equal bytes are guaranteed only up to 7 bits, not {max_distance}"
        )
    min_matches = POSITIONS - max_distance
    if shard_bytes is None:
        shard_bytes = math.ceil(
            math.log(2 + 2 * fingerprints.count() / block_rows, 256)
        )
    masks = shard_masks(min_matches, min(shard_bytes, min_matches))

    nodes = fingerprints.select(F.col("fingerprint").alias("node"))
    singletons = _assign_shards(nodes.withColumn("component", F.col("node")), masks)
    shard_sizes = singletons.groupBy(*SHARD).agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    skewed_shards = workspace.materialize(shard_sizes.filter("blocks > 1"))
    block_edges = _spanning_links(
        _single_block_tiles(singletons, skewed_shards), max_distance
    )
    initial_components = workspace.materialize(
        connected_components(nodes, block_edges, workspace)
    )

    members = lookup_join(
        _assign_shards(initial_components, masks), skewed_shards, SHARD, "left_semi"
    )
    cross_block_edges = _spanning_links(
        _block_pair_tiles(members, block_rows), max_distance
    )
    roots = initial_components.filter("node = component").select("node")
    root_mapping = connected_components(roots, cross_block_edges, workspace).select(
        "node", "component"
    )
    merged = lookup_join(
        initial_components, root_mapping.toDF("component", "whole"), ["component"]
    )
    return merged.select("node", "whole").toDF("fingerprint", "component")


def shard_masks(min_matches: int, shard_bytes: int) -> list[int]:
    """Choose masks of ``shard_bytes`` bytes so that any ``min_matches`` positions contain one."""
    candidates = [
        set(combo) for combo in itertools.combinations(range(POSITIONS), shard_bytes)
    ]
    uncovered = [
        set(matches)
        for matches in itertools.combinations(range(POSITIONS), min_matches)
    ]
    masks = []
    while uncovered:
        best = max(
            candidates, key=lambda combo: sum(combo <= matches for matches in uncovered)
        )
        uncovered = [matches for matches in uncovered if not best <= matches]
        mask = bytes(0xFF * (position in best) for position in range(POSITIONS))
        masks.append(int.from_bytes(mask, "little", signed=True))
    return masks


def _assign_shards(nodes: DataFrame, masks: list[int]) -> DataFrame:
    mask_col = F.explode(F.array(*(F.lit(mask).cast("long") for mask in masks))).alias(
        "mask"
    )
    members = nodes.select(F.col("node").alias("fingerprint"), "component", mask_col)
    return members.withColumn("shard", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _block_id(num_blocks: Column) -> Column:
    """Hash members to blocks, salting by mask so that skewed shards' blocks overlap across masks."""
    return F.pmod(F.xxhash64("fingerprint", "mask"), num_blocks)


def _assign_tiles(members: DataFrame, left: Column, right: Column) -> DataFrame:
    blocks = {
        "first_block": F.least(left, right),
        "second_block": F.greatest(left, right),
    }
    return members.withColumns(blocks).select(*MEMBER)


def _single_block_tiles(members: DataFrame, skewed_shards: DataFrame) -> DataFrame:
    """Build one tile per block of each shard."""
    block = _block_id(F.coalesce("blocks", F.lit(1)))
    return _assign_tiles(lookup_join(members, skewed_shards, SHARD), block, block)


def _block_pair_tiles(members: DataFrame, block_rows: int) -> DataFrame:
    """Build one tile per block pair in a shard, skipping pairs within its largest component."""
    component_sizes = members.groupBy(*SHARD, "component").count()
    core = F.max(F.struct("count", "component"))
    layouts = component_sizes.groupBy(*SHARD).agg(
        core["component"].alias("core"),
        F.ceil(core["count"] / block_rows).alias("core_blocks"),
        F.ceil((F.sum("count") - core["count"]) / block_rows).alias("rest_blocks"),
    )
    in_core = F.col("component") == F.col("core")
    core_blocks = F.col("core_blocks")
    rest_blocks = F.col("rest_blocks")
    core_block_id = F.when(in_core, rest_blocks + _block_id(core_blocks))
    num_partners = F.when(in_core, rest_blocks).otherwise(rest_blocks + core_blocks)
    paired = lookup_join(
        members, layouts.filter(rest_blocks > 0), SHARD, "inner"
    ).withColumn("partner", F.explode(F.sequence(F.lit(0), num_partners - 1)))
    return _assign_tiles(
        paired, core_block_id.otherwise(_block_id(rest_blocks)), F.col("partner")
    )


def _spanning_links(tiles: DataFrame, max_distance: int) -> DataFrame:
    """Return spanning edges between components. A tile always emits fewer edges than members."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members in _iter_tile_batches(batches):
            *_, components, fingerprints = members
            left, right = _find_candidate_pairs(members, POSITIONS - max_distance)
            is_match = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= max_distance
            )
            roots = components[
                _find_component_roots(
                    len(fingerprints), left[is_match], right[is_match]
                )
            ]
            has_edge = roots != components
            yield pa.record_batch(
                {"node": components[has_edge], "neighbour": roots[has_edge]}
            )

    sorted_tiles = tiles.repartition(*TILE).sortWithinPartitions(*TILE)
    return sorted_tiles.mapInArrow(find_edges, "node BIGINT, neighbour BIGINT")


def _run_lengths(keys: np.ndarray) -> np.ndarray:
    """Return the length of each run of identical consecutive columns in a matrix."""
    boundaries = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
    return np.diff(boundaries, prepend=0, append=keys.shape[1])


def _remaining_in_run(lengths: np.ndarray) -> np.ndarray:
    return np.repeat(lengths, lengths) - segment_positions(lengths) - 1


def _iter_tile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield matrices with one column per member, batching complete tiles by ``TALLY_CELLS``."""
    pending = np.empty((len(MEMBER), 0), np.int64)
    for batch in batches:
        members = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        tile_sizes = _run_lengths(members[: len(TILE)])[:-1]
        offsets = lengths_to_offsets(tile_sizes)
        for tile_slice in slice_by_budget(
            tile_sizes * (tile_sizes + 1) // 2, TALLY_CELLS
        ):
            yield members[:, offsets[tile_slice.start] : offsets[tile_slice.stop]]
        pending = members[:, offsets[-1] :]
    yield pending


def _find_candidate_pairs(
    members: np.ndarray, min_matches: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find member pairs in the same tile that match in at least ``min_matches`` byte positions."""
    masks = members[0]
    fingerprints = members[-1]
    tile_sizes = _run_lengths(members[: len(TILE)])
    tile_ids = np.repeat(np.arange(len(tile_sizes)), tile_sizes)
    num_partners = _remaining_in_run(tile_sizes)
    pair_offsets = lengths_to_offsets(num_partners)
    # Every pair already matches on the bytes of its shard key.
    match_counts = np.repeat(np.bitwise_count(masks.view(np.uint64)) // 8, num_partners)
    for shift in range(0, 8 * POSITIONS, 8):
        unmasked = np.flatnonzero((masks >> shift) & 0xFF == 0)
        keys = tile_ids[unmasked] << 8 | (fingerprints[unmasked] >> shift) & 0xFF
        order = np.argsort(keys, kind="stable")
        postings = unmasked[order]
        remaining = _remaining_in_run(_run_lengths(keys[None, order]))
        left_pos = np.repeat(np.arange(len(postings)), remaining)
        left = postings[left_pos]
        right = postings[left_pos + 1 + segment_positions(remaining)]
        match_counts[pair_offsets[left] + right - left - 1] += 1
    pair_indices = np.flatnonzero(match_counts >= min_matches)
    left = np.searchsorted(pair_offsets, pair_indices, "right") - 1
    return left, left + 1 + pair_indices - pair_offsets[left]


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the lowest index in each node's connected component, given the edge endpoints."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots
