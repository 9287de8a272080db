"""Cluster near-duplicate documents by SimHash Hamming distance, using deletion variants.

When two fingerprints within distance k are split into k // 2 + 1 segments, some segment differs in
at most one bit. That segment matches either exactly or after replacing a single bit with a
wildcard. An equi-join on these signatures generates candidate pairs with no false negatives, and
distances are then verified on the full fingerprints.

Three optimisations keep large clusters cheap. Exact duplicates share one fingerprint. Fingerprints
with an equal segment are shuffled as tiles of bounded size that share their signatures. Finally,
each task emits only spanning forests of its verified edges, which preserves connectivity.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list

from signalyard.llm.arrays import (
    Words,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
    slice_by_bytes,
)
from signalyard.llm.documents import (
    document_key,
    pack_columns,
    unpack_columns,
    use_small_batches,
)
from signalyard.llm.groups import (
    repartition_for_compute,
    hint_shuffle_hash,
    with_connected_components,
    with_group_salt,
)
from signalyard.scaling.graphs import label_components
from signalyard.scratch import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 2**15
_COMPARISON_BATCH_SIZE = 2**20
_MAX_JOIN_COMPARISONS = 64


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = 8192,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its cluster's minimum id).

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Null, empty
    and blank texts have fingerprint 0 and are matched normally; long texts are not truncated.
    Duplicate rows are preserved. ``component_id`` is null only if every id in the cluster is
    null. Empty input produces empty output, and other columns are ignored.
    """
    fingerprints, clusters = _cluster_documents(
        docs, shingle_words, max_distance, tile_size
    )
    return fingerprints.join(clusters, "node").selectExpr(
        "key.doc_id", "node AS fingerprint", "component_first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = 8192,
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` cluster, with all its columns.

    The row with the smallest id is kept. Ties are broken by text hash, then arbitrarily.
    """
    _, clusters = _cluster_documents(docs, shingle_words, max_distance, tile_size)
    canonical_keys = clusters.filter("first = component_first").select(
        col("first").alias("key")
    )
    canonical_docs = pack_columns(docs, key=document_key()).join(
        hint_shuffle_hash(canonical_keys), "key", "left_semi"
    )
    return unpack_columns(canonical_docs.dropDuplicates(["key"]))


def shingle_fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute a text's SimHash fingerprint from the XXH64 hashes of its shingles.

    A bit is set if it is set in more than half of the hashes, counting repeated shingles. A
    shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces. A text
    with fewer words forms a single shingle.
    """

    @arrow_udf("long")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slice_by_bytes(texts):
                yield pa.array(
                    _compute_fingerprints(
                        Words(pc.ascii_lower(texts[chunk])), shingle_words
                    )
                )

    return fingerprint(text)


def build_similarity_edges(
    nodes: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Build a reduced edge list over the distinct fingerprints in ``node``.

    The edges produce the same connected components as all pairs within ``max_distance`` would.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}")
    tiles = _build_tiles(nodes, max_distance // 2 + 1, tile_size)

    # Most candidates are false positives between small tiles, so filter those out in the join.
    match_condition = f"a != b AND bit_count(a ^ b) <= {max_distance}"
    candidate_pairs = (
        _build_signatures(tiles, hidden_bit=0)
        .withColumnRenamed("members", "others")
        .hint("merge")
        .join(_build_signatures(tiles, hidden_bit=1), ["variant", "wildcard", "low"])
        .filter(
            f"size(members) > {_MAX_JOIN_COMPARISONS} / size(others)"
            f" OR exists(members, a -> exists(others, b -> {match_condition}))"
        )
        .select("members", "others")
    )
    return repartition_for_compute(candidate_pairs, "members", "others").mapInArrow(
        partial(_verify_candidates, max_distance), "source long, target long"
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints (``node``) and the minimum document key per node and cluster."""
    use_small_batches(docs.sparkSession)
    fingerprint_col = shingle_fingerprint(col("text"), shingle_words)
    fingerprints = materialize(
        docs.select(document_key().alias("key"), fingerprint_col.alias("node"))
    )
    nodes = materialize(fingerprints.groupBy("node").agg(F.min("key").alias("first")))
    return fingerprints, with_connected_components(
        nodes, build_similarity_edges(nodes, max_distance, tile_size)
    )


def _compute_fingerprints(words: Words, shingle_words: int) -> np.ndarray:
    joined = pc.binary_join(to_list_array(words.flat, np.array([len(words.flat)])), " ")
    text_bytes = joined.cast(pa.binary())[0].as_py()
    byte_offsets = lengths_to_offsets(pc.binary_length(words.flat).to_numpy() + 1)

    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
    shingle_starts = concat_ranges(words.starts, shingle_counts)
    rows = parent_indices(shingle_counts)
    byte_starts = byte_offsets[shingle_starts]
    byte_stops = byte_offsets[shingle_starts + widths[rows]] - 1

    bit_counts = np.zeros((len(words.counts), FINGERPRINT_BITS), np.int64)
    digest = xxhash.xxh64_intdigest
    for offset in range(0, len(rows), _SHINGLE_BATCH_SIZE):
        chunk = slice(offset, offset + _SHINGLE_BATCH_SIZE)
        bounds = zip(byte_starts[chunk].tolist(), byte_stops[chunk].tolist())
        hashes = np.array(
            [digest(text_bytes[start:stop], HASH_SEED) for start, stop in bounds], "<u8"
        )
        bits = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .astype(np.uint16)
        )
        run_starts, _ = find_runs(rows[chunk])
        # Sum four 16-bit counters at a time by viewing them as one 64-bit integer.
        bit_counts[rows[chunk][run_starts]] += np.add.reduceat(
            bits.view(np.uint64), run_starts
        ).view(np.uint16)
    return np.packbits(2 * bit_counts > shingle_counts[:, None]).view("<i8")


def _build_tiles(nodes: DataFrame, segment_count: int, tile_size: int) -> DataFrame:
    """Group fingerprints into ``members`` lists by the ``value`` of bits ``low`` to ``high``."""
    bounds = [FINGERPRINT_BITS * i // segment_count for i in range(segment_count + 1)]
    segment_exprs = (
        f"struct({low} AS low, {stop - 1} AS high,"
        f" shiftrightunsigned(shiftleft(node, {FINGERPRINT_BITS - stop}), {FINGERPRINT_BITS - stop + low}) AS value)"
        for low, stop in pairwise(bounds)
    )
    segments = nodes.selectExpr("node", f"inline(array({', '.join(segment_exprs)}))")
    salted = with_group_salt(segments, ["value", "low"], "node", tile_size)
    members = collect_list("node").alias("members")
    return materialize(
        salted.groupBy("value", "low", "high", "part").agg(members).drop("part")
    )


def _build_signatures(tiles: DataFrame, hidden_bit: int) -> DataFrame:
    """Build each tile's join keys: its exact segment and variants masking a ``hidden_bit`` value.

    Matching variants that mask the same bit value come from equal segments, which the exact
    signature already pairs. Variants masking a 0 therefore only need to join those masking a 1.
    """
    return (
        tiles.selectExpr("*", "explode(sequence(-1, high - low)) AS wildcard")
        .filter(
            f"wildcard < 0 OR shiftrightunsigned(value, wildcard) & 1 = {hidden_bit}"
        )
        .selectExpr(
            "if(wildcard < 0, value, value | shiftleft(1L, wildcard)) AS variant",
            "wildcard",
            "low",
            "members",
        )
    )


def _verify_candidates(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forests = [
            _build_spanning_forest(
                left_tile.values.to_numpy(), right_tile.values.to_numpy(), max_distance
            )
            for left_tile, right_tile in zip(batch["members"], batch["others"])
        ]
        sources, targets = np.concatenate(forests, axis=1)
        yield pa.record_batch({"source": sources, "target": targets})


def _build_spanning_forest(
    left_tile: np.ndarray, right_tile: np.ndarray, max_distance: int
) -> np.ndarray:
    """Compare two tiles and return an edge from each non-root fingerprint to its component root."""
    nodes = np.concatenate([left_tile, right_tile])
    roots = np.arange(len(left_tile) + len(right_tile))
    batch_size = max(1, _COMPARISON_BATCH_SIZE // len(right_tile))
    for offset in range(0, len(left_tile), batch_size):
        differing_bits = (
            left_tile[offset : offset + batch_size, None] ^ right_tile
        ).view(np.uint64)
        left_idx, right_idx = np.nonzero(
            np.bitwise_count(differing_bits) <= max_distance
        )
        roots = label_components(
            len(nodes), roots[left_idx + offset], roots[right_idx + len(left_tile)]
        )[roots]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]
