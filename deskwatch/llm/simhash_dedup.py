"""Near-duplicate document detection using SimHash and covering locality-sensitive hashing.

The masks follow Pagh, "Locality-sensitive Hashing without False Negatives" (2016).
"""

from functools import reduce
from itertools import batched, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.llm.bloom import BloomLookup
from deskwatch.llm.documents import (
    KEY_ROW_BYTES,
    join_document_columns,
    document_key,
    unique_column_name,
)
from deskwatch.operators.graphs import connected_components
from deskwatch.operators.skew import (
    broadcast_if_small,
    hash_salt,
    salted_join,
    with_group_values,
)
from deskwatch.scratch import materialize

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_BUCKET_COLUMNS = ["mask", "bucket"]
# The number of hash tables doubles with each additional bit of Hamming distance.
MAX_DISTANCE = 6


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash fingerprint of UTF-8 text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, with A to Z lowercased. Text shorter than ``shingle_words`` is one shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for hashes in batched(
        map(xxhash.xxh64_digest, shingles, repeat(_SEED)), _SHINGLE_BATCH_SIZE
    ):
        bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def _fingerprint(shingle_words: int) -> Column:
    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            (simhash(text.as_py() or b"", shingle_words) for text in texts), pa.int64()
        )

    return fingerprint(F.col("text").cast("binary"))


def build_covering_masks(distance: int, base_mask: int = 0) -> list[int]:
    """Build a covering family of signed masks that extend ``base_mask``.

    For any ``distance`` bits outside ``base_mask``, at least one mask excludes them all. Each free
    bit is assigned a non-zero binary vector of length ``distance + 1``, and mask ``v`` includes the
    bits whose vector has an odd dot product with ``v``. Since ``distance`` vectors cannot span that
    space, some ``v`` is orthogonal to all of them.
    """
    vectors = sorted(range(1, 2 ** (distance + 1)), key=int.bit_count)
    bits = [*(1 << index for index in range(63)), -(1 << 63)]
    free_bits = [bit for bit in bits if not base_mask & bit]
    assignments = [
        (bit, vectors[index % len(vectors)]) for index, bit in enumerate(free_bits)
    ]
    return [
        base_mask
        | sum(
            bit for bit, vector in assignments if (vector & mask_vector).bit_count() % 2
        )
        for mask_vector in vectors
    ]


def _split_buckets(members: DataFrame, masks: list[int], distance: int) -> DataFrame:
    """Rehash each fingerprint with every covering mask that extends its current mask."""
    map_entries = ", ".join(
        f"{mask}L, array({', '.join(f'{extended}L' for extended in build_covering_masks(distance, mask))})"
        for mask in masks
    )
    hashed = members.select(
        "fingerprint", F.explode(F.expr(f"map({map_entries})[mask]")).alias("mask")
    )
    return hashed.withColumn("bucket", F.expr("fingerprint & mask"))


def _find_pairs_within_buckets(members: DataFrame, distance: int) -> DataFrame:
    def is_near(other: Column) -> Column:
        return (other < F.col("src")) & (
            F.bit_count(other.bitwiseXOR(F.col("src"))) <= distance
        )

    return (
        members.groupBy(_BUCKET_COLUMNS)
        .agg(F.collect_list("fingerprint").alias("peers"))
        .filter(F.size("peers") > 1)
        .select(F.explode("peers").alias("src"), "peers")
        .select("src", F.explode(F.filter("peers", is_near)).alias("dst"))
    )


def find_similar_fingerprints(
    fingerprints: DataFrame, distance: int, bucket_limit: int = 64
) -> DataFrame:
    """Find all (``src``, ``dst``) pairs of distinct ``fingerprint`` values within ``distance``.

    A pair appears once per hash table in which it collides. Buckets larger than ``bucket_limit``
    are never collected. Their members agree on the masked bits, so they are split with covering
    masks over the remaining bits, which loses no pairs. Splitting terminates because the number of
    free bits bounds the number of distinct members.
    """
    if not 0 <= distance <= MAX_DISTANCE or bucket_limit < 2**distance:
        raise ValueError(
            f"need a distance up to {MAX_DISTANCE}, and buckets of 2**distance"
        )
    hashed = _split_buckets(
        fingerprints.select("fingerprint", F.expr("0L AS mask")), [0], distance
    )
    small_buckets = []
    while True:
        oversized = materialize(
            hashed.groupBy(_BUCKET_COLUMNS)
            .count()
            .filter(F.col("count") > bucket_limit)
        )
        masks = [mask for (mask,) in oversized.select("mask").distinct().collect()]
        if not masks:
            edges = (
                _find_pairs_within_buckets(members, distance)
                for members in [*small_buckets, hashed]
            )
            return reduce(DataFrame.unionByName, edges)
        oversized = broadcast_if_small(oversized, F.lit(KEY_ROW_BYTES))
        small_buckets.append(hashed.join(oversized, _BUCKET_COLUMNS, "left_anti"))
        rehashed = _split_buckets(
            hashed.join(oversized, _BUCKET_COLUMNS, "left_semi"), masks, distance
        )
        # Different masks can extend to the same mask, so deduplicate to avoid double counting.
        hashed = materialize(rehashed.distinct())


def _compute_components(
    docs: DataFrame, shingle_words: int, distance: int
) -> DataFrame:
    """Return ``key``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints are deduplicated before the similarity search.
    """
    fingerprints = materialize(
        docs.select(
            document_key().alias("key"),
            _fingerprint(shingle_words).alias("fingerprint"),
        )
    )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key.doc_id").alias("doc_id"))
    )
    components = connected_components(find_similar_fingerprints(distinct, distance))
    members = materialize(
        distinct.join(components, F.col("fingerprint") == F.col("node"), "left")
    )
    min_id_agg = {"lowest": (F.min, F.col("doc_id"))}
    with_min_id = with_group_values(
        members, ["component"], hash_salt("fingerprint"), min_id_agg
    )
    lookup = with_min_id.select(
        "fingerprint", F.coalesce("lowest", "doc_id").alias("component_id")
    )
    return salted_join(fingerprints, materialize(lookup), "fingerprint")


def find_simhash_components(
    docs: DataFrame, shingle_words: int = 3, distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (signed) and ``component_id`` for every row of ``docs``.

    Documents are connected if their fingerprints differ in at most ``distance`` bits, and
    ``component_id`` is the smallest id in the component. Null and blank texts have fingerprint 0
    and are matched like any other. Duplicate rows are preserved. Rows with a null id are matched
    but never supply the ``component_id``, so it is null for a component with only such rows. Other
    columns are ignored, and empty input produces empty output.
    """
    components = _compute_components(docs, shingle_words, distance)
    return components.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, distance: int = 2
) -> DataFrame:
    """Keep the rows whose id equals their ``component_id`` from ``find_simhash_components``.

    Rows are returned unchanged, deduplicated by id and text. A component with only null ids keeps
    one row per distinct text. A Bloom filter of the ids with rows to drop lets almost all other
    texts skip the shuffle.
    """
    is_canonical = F.col("component_id").eqNullSafe(F.col("key.doc_id")).alias("stays")
    key_counts = materialize(
        _compute_components(docs, shingle_words, distance)
        .groupBy("key", is_canonical)
        .count()
    )
    hash_column = unique_column_name(docs, "_id")
    index_column = unique_column_name(docs, "repeat")
    duplicate_ids = key_counts.filter("count > 1 OR NOT stays").select(
        F.xxhash64("key.doc_id").alias(hash_column)
    )
    bloom = BloomLookup(duplicate_ids, hash_column)
    hashed_docs = docs.withColumn(hash_column, F.xxhash64("doc_id"))
    canonical_keys = key_counts.filter("stays").select("key")
    numbered = join_document_columns(
        bloom.possible_hits(hashed_docs),
        document_key(),
        canonical_keys,
        lambda _, index: {index_column: index},
    )
    deduplicated = numbered.filter(F.col(index_column) == 0).drop(index_column)
    return bloom.sure_misses(hashed_docs).unionByName(deduplicated).drop(hash_column)
