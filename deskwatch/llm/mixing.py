"""Mix sources to target weights using systematic sampling. Sizes are measured in words."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.llm.documents import (
    KEY_ROW_BYTES,
    join_document_columns,
    document_key,
    deterministic_uniform,
    unique_column_name,
)
from deskwatch.llm.prefix_sums import with_prefix_sums
from deskwatch.operators.skew import broadcast_if_small
from deskwatch.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = (
        docs.select("source").distinct().withColumn("unnamed", F.col("source").isNull())
    )
    ranked = with_prefix_sums(sources, ["unnamed", "source"], {"rank": F.lit(1)})
    weights = F.lit([float(weight) for weight in weight_cycle])
    return ranked.select(
        "source", weights[F.col("rank") % len(weight_cycle)].alias("weight")
    )


def _source_key() -> Column:
    """Wrap ``source`` in a struct to get a null-safe join key."""
    return F.struct("source").alias("source_key")


def _allocate_source_targets(
    sources: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Add a ``target`` word count proportional to weight and capped at each source's capacity.

    Uses water-filling: the excess from capped sources is redistributed, which may cap more of them.
    """
    capacity = F.col("source_size") * float(max_repeats)
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = capacity <= weight * words_per_weight
        remaining_words, uncapped_weight = sources.agg(
            F.sum(
                F.col("source_size") * share - F.when(is_capped, capacity).otherwise(0)
            ),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or remaining_words / uncapped_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(capacity, weight * words_per_weight)
            )
        words_per_weight = remaining_words / uncapped_weight


def _build_mix_entries(
    docs: DataFrame, weights: DataFrame, share: float, max_repeats: int, seed: int
) -> DataFrame:
    """Return one row per distinct document, with source statistics and in-source size ``rank``."""
    if share < 0 or max_repeats < 1:
        raise ValueError(
            "a mix needs a share of at least 0 and max_repeats of at least 1"
        )
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)
    ).cast("long")
    entries = materialize(
        docs.select(
            document_key("source").alias("key"), _source_key(), word_count.alias("size")
        )
        .groupBy("key", "source_key", "size")
        .agg(F.count("*").alias("rows"))
    )
    source_sizes = entries.groupBy("source_key").agg(
        F.expr("sum(size * rows) AS source_size")
    )
    source_weights = weights.groupBy(_source_key()).agg(F.max("weight").alias("weight"))
    source_stats = source_sizes.join(source_weights, "source_key", "left").withColumns(
        {
            "weight": F.greatest(F.col("weight").cast("double"), F.lit(0.0)),
            "offset": deterministic_uniform("source_key", F.lit(seed)),
        }
    )
    targets = _allocate_source_targets(
        materialize(source_stats), float(share), max_repeats
    )
    row_bytes = (
        F.coalesce(F.octet_length("source_key.source"), F.lit(0)) + KEY_ROW_BYTES
    )
    with_targets = entries.join(broadcast_if_small(targets, row_bytes), "source_key")
    return with_prefix_sums(
        with_targets, ["size", "key"], {"rank": F.col("rows")}, within=["source_key"]
    )


def _copy_count(entry: Column, duplicate_index: Column) -> Column:
    """Count the integers that the source's running total of expected copies crosses at this row.

    Every document in a source has the same expected count, so the total is rank times that count.
    The integer part is added separately so that rounding error cannot produce an extra copy.
    """
    expected = F.coalesce(
        F.try_divide(entry["target"], entry["source_size"]), F.lit(0.0)
    )
    base_copies = F.floor(expected)
    rank = entry["rank"] + duplicate_index
    before, after = (
        F.floor(entry["offset"] + n * (expected - base_copies))
        for n in (rank, rank + 1)
    )
    return (base_copies + after - before).cast("int")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to every document.

    The mix contains ``share`` of the total word count, allocated by ``weights`` (``source``,
    ``weight``). Each target is capped at ``max_repeats`` times the source size, and the excess is
    redistributed by weight. Documents are sampled in size order, so a source deviates from its
    target by at most the size of its longest document. Results are deterministic for a ``seed``.

    Null is treated as a separate source, and sources without a positive weight get no copies. Null
    and empty texts have size 0. Duplicate rows are sampled as separate documents, size ties are
    broken by hash, and existing output columns are overwritten. Empty input returns no rows.
    """

    def build_plan_columns(entry: Column, duplicate_index: Column) -> dict[str, Column]:
        stats = {name: entry[name] for name in ("size", "source_size", "target")}
        return {**stats, "copies": _copy_count(entry, duplicate_index)}

    entries = _build_mix_entries(docs, weights, share, max_repeats, seed)
    return join_document_columns(
        docs, document_key("source"), entries, build_plan_columns
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row of ``docs`` unchanged, once per copy assigned by ``plan_mix``."""
    copies_col = unique_column_name(docs, "copies")
    entries = _build_mix_entries(docs, weights, share, max_repeats, seed)
    planned = join_document_columns(
        docs,
        document_key("source"),
        entries,
        lambda *args: {copies_col: _copy_count(*args)},
    )
    return planned.withColumn(
        copies_col, F.explode(F.array_repeat(F.lit(0), copies_col))
    ).drop(copies_col)
