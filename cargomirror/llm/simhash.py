"""Near-duplicate detection with SimHash (Charikar; Manku, Jain and Das Sarma).

Fingerprints are deduplicated first. Spark then distributes them into size-bounded buckets so that any two
within the Hamming distance threshold share a bucket. A Gray-order index links the fingerprints in each bucket,
and the buckets' spanning forests are merged into connected components. No step enumerates all pairs in a group.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargomirror.frames import union_all
from cargomirror.llm.arrays import (
    map_chunks,
    list_array,
    sizes_to_offsets,
    concat_ranges,
    split_words,
)
from cargomirror.llm.corpus import (
    document_key,
    isolate_columns,
    restore_columns,
    text_or_empty,
)
from cargomirror.llm.hamming_index import find_component_roots
from cargomirror.operators.graphs import connected_components
from cargomirror.operators.joins import join_exact
from cargomirror.scratch import checkpoint_reliably

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Buckets with more fingerprints than this are split again. Each task indexes about this many at a time.
MAX_INDEX_SIZE = 50_000

# Mask for four 16-bit counters packed into a 64-bit word, and the maximum number of additions without overflow.
_LANES = np.uint64(0x0001000100010001)
_LANE_CAPACITY = 2**16 - 1


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash fingerprint of a text as a signed long.

    The text is split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in the XXH64 hash of
    more than half of the shingles, including duplicates. A text with fewer than ``shingle_words`` words is a
    single shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return map_chunks(
            texts, lambda chunk: _compute_fingerprints(chunk, shingle_words)
        )

    return fingerprint(F.coalesce(text, F.lit("")))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_index_size: int = MAX_INDEX_SIZE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every input row. Other columns are ignored.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and ``component_id`` is the
    smallest id in the connected component. Null and empty texts have fingerprint 0 and are linked like any other.
    Rows with a null or duplicate id are linked by text only; a group whose ids are all null has a null
    ``component_id``. Empty input gives an empty result.
    """
    members_df = _assign_groups(docs, shingle_words, max_distance, max_index_size)
    component_ids_df = members_df.groupBy("group").agg(
        F.min("doc_id").alias("component_id")
    )
    return join_exact(members_df, component_ids_df, ["group"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_index_size: int = MAX_INDEX_SIZE,
) -> DataFrame:
    """Keep exactly one unmodified row per group in ``near_duplicate_groups``, choosing the smallest id, nulls last."""
    min_keys_df = (
        _assign_groups(docs, shingle_words, max_distance, max_index_size)
        .groupBy("group")
        .agg(F.min("key").alias("key"))
    )
    deduplicated_df = isolate_columns(docs, key=document_key()).dropDuplicates(["key"])
    return restore_columns(deduplicated_df.join(min_keys_df, "key", "left_semi"), docs)


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_index_size: int = MAX_INDEX_SIZE
) -> DataFrame:
    """Return ``(a, b)`` edges between ``fingerprint`` values.

    Two values are connected if and only if a chain of fingerprints joins them with each step within ``max_distance``.
    """
    if not 0 <= max_distance < 64 or max_index_size < 2**max_distance:
        raise ValueError(
            "max_distance must be from 0 to 63, and largest_index at least 2 to its power"
        )

    def build_spanning_forest(partition: pa.Table) -> pa.Table:
        # Sort so a retried task picks the same edges, since some of the first attempt's output may be in use.
        partition = partition.sort_by("fingerprint")
        values = partition["fingerprint"].to_numpy()
        roots = values[
            find_component_roots(
                values.view(np.uint64), partition["bucket"].to_numpy(), max_distance
            )
        ]
        return pa.table({"a": values[values != roots], "b": roots[values != roots]})

    distinct_df = checkpoint_reliably(fingerprints.select("fingerprint").distinct())
    initial_masks = (
        distinct_df.sparkSession.range(1)
        .select(_band_masks(F.lit(-1).cast("long"), max_distance))
        .first()[0]
    )
    bucketed_df = _explode_into_buckets(
        distinct_df.withColumns(
            {"bucket": F.lit(0), "masks": F.lit(initial_masks).cast("array<long>")}
        )
    )
    indexable_dfs, total_rows = [], 0
    while True:
        bucket_stats_df = bucketed_df.groupBy("bucket").agg(
            F.count("*").alias("size"),
            F.bit_or("fingerprint")
            .bitwiseXOR(F.bit_and("fingerprint"))
            .alias("varying"),
        )
        row_count, max_bucket_size = bucket_stats_df.agg(
            F.zeroifnull(F.sum("size")), F.zeroifnull(F.max("size"))
        ).first()
        total_rows += row_count
        if max_bucket_size <= max_index_size:
            break
        masks = _band_masks(F.col("varying"), max_distance).alias("masks")
        oversized_df = bucket_stats_df.filter(F.col("size") > max_index_size).select(
            "bucket", masks
        )
        with_masks_df = checkpoint_reliably(
            join_exact(bucketed_df, oversized_df, ["bucket"], "left")
        )
        indexable_dfs.append(with_masks_df.filter("masks IS NULL").drop("masks"))
        bucketed_df = _explode_into_buckets(with_masks_df)

    num_partitions = max(
        total_rows // max_index_size + 1,
        fingerprints.sparkSession.sparkContext.defaultParallelism,
    )
    partitioned_df = union_all([*indexable_dfs, bucketed_df]).withColumn(
        "cell", F.pmod("bucket", F.lit(num_partitions))
    )
    return partitioned_df.groupBy("cell").applyInArrow(
        build_spanning_forest, "a long, b long"
    )


def _band_masks(varying_bits: Column, max_distance: int) -> Column:
    """Split ``varying_bits`` into ``max_distance + 1`` band masks, so near-duplicates match on at least one band."""
    single_bits = F.array(
        *[F.shiftleft(F.lit(1).cast("long"), position) for position in range(64)]
    )
    bits = F.filter(single_bits, lambda bit: varying_bits.bitwiseAND(bit) != 0)

    def build_mask(band: Column) -> Column:
        band_bits = F.filter(bits, lambda _, index: index % (max_distance + 1) == band)
        return F.aggregate(
            band_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(max_distance)), build_mask)


def _explode_into_buckets(df: DataFrame) -> DataFrame:
    """Explode ``masks`` and assign each row a new bucket based on the fingerprint's masked bits."""
    exploded_df = df.withColumn("mask", F.explode("masks"))
    return exploded_df.select(
        "fingerprint",
        F.xxhash64(
            "bucket", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
        ).alias("bucket"),
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, max_index_size: int
) -> DataFrame:
    """Return ``(doc_id, key, fingerprint, group)``, where each group is identified by one of its fingerprints."""
    fingerprints_df = checkpoint_reliably(
        docs.select(
            "doc_id",
            document_key().alias("key"),
            simhash(text_or_empty(), shingle_words).alias("fingerprint"),
        )
    )
    components_df = connected_components(
        link_fingerprints(fingerprints_df, max_distance, max_index_size)
    )
    joined_df = fingerprints_df.join(
        components_df, F.col("fingerprint") == F.col("node"), "left"
    )
    return joined_df.select(
        *fingerprints_df.columns, F.coalesce("component", "fingerprint").alias("group")
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, offsets = split_words(pc.ascii_lower(texts))
    data = pc.binary_join(
        list_array(np.array([0, len(words)]), words.view(pa.binary())), b" "
    )[0].as_py()
    word_starts = sizes_to_offsets(pc.binary_length(words).to_numpy() + 1)
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    first_word = concat_ranges(offsets[:-1], shingle_counts)
    end_word = first_word + np.repeat(
        np.minimum(word_counts, shingle_words), shingle_counts
    )
    shingles = map(
        data.__getitem__,
        map(
            slice,
            memoryview(word_starts[first_word]),
            memoryview(word_starts[end_word] - 1),
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
        np.uint64,
        len(first_word),
    )
    majority_bits = (
        2 * _bit_counts(hashes, sizes_to_offsets(shingle_counts))
        > shingle_counts[:, None]
    )
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )


def _bit_counts(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count, per text, how many hashes have each bit set. Each addition counts four bit positions at once."""
    boundaries = np.union1d(offsets, np.arange(0, len(hashes), _LANE_CAPACITY))
    sums = np.zeros((len(boundaries), 64), np.int64)
    for shift in range(16 if len(hashes) else 0):
        sums[1:, shift::16] = (
            np.add.reduceat(hashes >> shift & _LANES, boundaries[:-1])
            .view("<u2")
            .reshape(-1, 4)
        )
    return np.diff(sums.cumsum(axis=0)[np.searchsorted(boundaries, offsets)], axis=0)
