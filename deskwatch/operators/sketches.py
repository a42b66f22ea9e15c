"""Dashboard estimates from mergeable sketches, in one scan with no task holding a whole group."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskwatch.functions.amounts import sum_counts
from deskwatch.functions.clock import year_month
from deskwatch.operators.ledger import comment_family, has_comment, with_trading_day
from deskwatch.operators.ranking import top_n
from deskwatch.operators.skew import hash_salt
from deskwatch.scratch import materialize

# Distinct-count sketches of 2**14 entries have a standard error of about 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a percentile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
_PERCENTILES = (10, 50, 90, 99)
# Error bound for comment counts as a fraction of the minimum share, and the number of counters
# per tracked item that the bound assumes.
_COUNT_ERROR = 0.05
_COUNTERS_PER_HEAVY_HITTER = 6
_MERGE_GROUPS = 64
_FAMILIES_PER_TILE = 500


def estimate_active_accounts(
    ledger: DataFrame, segments: Mapping[str, Column], days: int = 7
) -> DataFrame:
    """Estimate distinct logins per segment for each active day and its trailing ``days`` window."""
    segment_names = F.array(
        *(F.when(condition, name) for name, condition in segments.items())
    )
    is_same_day = F.col("ahead") == 0
    return (
        with_trading_day(ledger.filter(F.col("login").isNotNull()))
        .select("login", "trading_day", F.explode(segment_names).alias("segment"))
        .filter(F.col("segment").isNotNull())
        .groupBy("segment", "trading_day")
        .agg(F.hll_sketch_agg("login", _SKETCH_BITS).alias("logins"))
        .withColumn("ahead", F.explode(F.lit(list(range(days)))))
        .groupBy("segment", F.date_add("trading_day", "ahead").alias("trading_day"))
        .agg(
            F.max(F.when(is_same_day, F.hll_sketch_estimate("logins"))).alias(
                "day_accounts"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("logins")).alias("week_accounts"),
        )
        .filter(F.col("day_accounts").isNotNull())
    )


def estimate_hold_quantiles(ledger: DataFrame) -> DataFrame:
    """Estimate percentiles of the stored hold time per symbol and close month."""
    fractions = [percent / 100 for percent in _PERCENTILES]
    quantiles = F.percentile_approx("ticket_time", fractions, _QUANTILE_ACCURACY)
    return (
        ledger.filter(F.col("close_time").isNotNull() & (F.col("ticket_time") >= 0))
        .groupBy("symbol", year_month("close_time").alias("close_month"))
        .agg(
            F.count("*").alias("trades"),
            *(
                quantiles[i].alias(f"p{percent}")
                for i, percent in enumerate(_PERCENTILES)
            ),
        )
    )


def find_frequent_comments(ledger: DataFrame, min_share: float) -> DataFrame:
    """Return the lowercased comments that appear in at least ``min_share`` of commented rows.

    The threshold is lowered by 10%, more than the count error, to avoid false negatives. Per-task
    sketches are merged into a fixed number of groups, whose top-k counts are then summed.
    """
    top_k = math.ceil(1 / (_COUNT_ERROR * min_share))
    sketch = F.expr(
        f"approx_top_k(signature, {top_k}, {_COUNTERS_PER_HEAVY_HITTER * top_k})"
    )
    groups = materialize(
        ledger.filter(has_comment())
        .select(
            F.lower("comment").alias("signature"),
            (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(F.count("*").alias("comments"), sketch.alias("leading"))
    )
    (comment_count,) = groups.agg(sum_counts("comments")).first()
    return (
        groups.select(F.inline("leading"))
        .groupBy(F.col("item").alias("signature"))
        .agg(F.sum("count").alias("trade_count"))
        .filter(
            F.col("trade_count") >= comment_count * min_share * (1 - 2 * _COUNT_ERROR)
        )
    )


def build_kmv_sketches(ledger: DataFrame, sketch_size: int) -> DataFrame:
    """Build a k-minimum-values (KMV) sketch of logins per comment family, one row per hash.

    ``part`` is the fraction of the hash space that the sketch covers.
    """
    hashes = (
        ledger.filter(F.col("login").isNotNull() & has_comment())
        .select(comment_family().alias("family"), F.xxhash64("login").alias("hash"))
        .dropna()
        .distinct()
    )
    is_overflow = F.col("place") > sketch_size
    theta = F.max(F.when(is_overflow, F.col("hash") / 2.0**64 + 0.5)).over(
        Window.partitionBy("family")
    )
    # Spark does not push a limit this large below the shuffle, so take the top N per salt first.
    order, limit = [F.asc("hash")], sketch_size + 1
    per_salt = top_n(
        hashes.withColumn("lane", hash_salt("hash")), order, limit, ["family", "lane"]
    )
    min_hashes = top_n(
        per_salt.select(hashes.columns), order, limit, by=["family"], rank="place"
    )
    return (
        min_hashes.withColumn("part", F.coalesce(theta, F.lit(1.0)))
        .filter(~is_overflow)
        .drop("place")
    )


def _join_family_pairs(
    df: DataFrame, num_tiles: int, on: Sequence[str] = ()
) -> DataFrame:
    """Self-join rows of different families, distributed over a grid of tiles by family hash."""

    def replicate_side(side: str, other_side: str) -> DataFrame:
        return df.select(
            *(
                F.col(name).alias(name if name in on else f"{name}_{side}")
                for name in df.columns
            ),
            F.pmod(F.hash("family"), F.lit(num_tiles)).alias(f"tile_{side}"),
            F.explode(F.sequence(F.lit(0), F.lit(num_tiles - 1))).alias(
                f"tile_{other_side}"
            ),
        )

    pairs = replicate_side("a", "b").join(
        replicate_side("b", "a").hint("merge"), [*on, "tile_a", "tile_b"]
    )
    return pairs.filter(F.col("family_a") < F.col("family_b"))


def estimate_family_overlap(
    ledger: DataFrame, sketch_size: int = 2**_SKETCH_BITS
) -> DataFrame:
    """Estimate the login union and intersection sizes for every pair of comment families.

    The families' KMV sketches are joined on the login hash, so only families that share a login
    are compared. The result still includes every pair: those without a match are filled in from
    the per-family counts.
    """
    hashes = materialize(build_kmv_sketches(ledger, sketch_size))
    accounts = (F.count("*") / F.max("part")).alias("accounts")
    families = materialize(hashes.groupBy("family").agg(accounts))
    max_families_per_login = (
        hashes.groupBy("hash").count().agg(F.max("count")).first()[0] or 0
    )
    overlaps = (
        _join_family_pairs(
            hashes, 1 + max_families_per_login // _FAMILIES_PER_TILE, ["hash"]
        )
        .groupBy("family_a", "family_b")
        .agg((F.count("*") / F.min(F.least("part_a", "part_b"))).alias("shared"))
    )
    intersection_size = F.least(
        F.coalesce("shared", F.lit(0.0)), "accounts_a", "accounts_b"
    )
    union_size = F.col("accounts_a") + F.col("accounts_b") - intersection_size
    return (
        _join_family_pairs(families, 1 + families.count() // _FAMILIES_PER_TILE)
        .join(overlaps, ["family_a", "family_b"], "left")
        .select(
            "family_a",
            "family_b",
            F.rint(union_size).cast("long").alias("union_accounts"),
            F.rint(intersection_size).cast("long").alias("shared_accounts"),
        )
    )
