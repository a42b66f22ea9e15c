"""Detect accounts that repeatedly open the same trades within seconds of each other.

A *slot* identifies a symbol, side and second. Each trade entry *covers* the slots from its open
time through the allowed lag. A match is a follower entry in a slot that the leader covers.

Links are found by an exact set-similarity join:

1. An account's entry count determines its *level*. A pair whose higher level is ``n`` requires
   enough matches that, with slots hashed into ``2**n`` small buckets, one bucket must contain
   ``min_followed``. Buckets nest across levels, so each account is bucketed only at its own level.
2. Cold slots are ordered before hot slots. If the first of those matches is cold, it is found by
   sorting entries by time. Each entry is shuffled once, with the rest of its bucket, and compared
   with its neighbours within the partition, so shuffle size per entry does not grow with volume.
3. Otherwise all of the matches are hot, and buckets are joined on signatures of two hot slots. A
   single spike, such as a news release, therefore generates no candidate pairs.
4. Only pairs that share ``min_followed`` slots become candidates. Their matches are then counted
   exactly.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from deskwatch.functions.amounts import is_true
from deskwatch.functions.clock import to_epoch_seconds
from deskwatch.operators.skew import SkewAwareLookup, find_hot_keys, salted_join
from deskwatch.scratch import materialize, staged
from deskwatch.settings import CopyRules

# Above this many accounts per slot, a signature join is cheaper than pairwise comparison.
HOT_SLOT_THRESHOLD = 512

# Block length in lag windows. About one entry in this many overlaps the next block.
_BLOCK_SPANS = 32
# Slots are shuffled as fingerprints modulo this value. Collisions can only add false positives.
_MARKS = 2**30

_PAIR_COLUMNS = ["follower", "leader", "follower_entries", "leader_entries"]


def _get_entry_slots(ledger: DataFrame) -> DataFrame:
    """Return each login's distinct slots, numbered by second within each symbol and side."""
    base_slot = F.shiftright(F.xxhash64("symbol", "cmd"), 1)
    slot = (base_slot + to_epoch_seconds(F.col("open_time"))).alias("slot")
    valid_trades = ledger.dropna(subset=["login", "symbol", "cmd", "open_time"])
    return valid_trades.select("login", slot).distinct()


def _block(slot: Column, rules: CopyRules) -> Column:
    return slot - F.pmod(slot, F.lit(_BLOCK_SPANS * (rules.lag_seconds + 1)))


def _blocks_within_lag(slot: Column, rules: CopyRules) -> Column:
    return F.array_distinct(
        F.array(_block(slot, rules), _block(slot + rules.lag_seconds, rules))
    )


def _lag_window(rules: CopyRules) -> WindowSpec:
    return (
        Window.partitionBy("block").orderBy("slot").rangeBetween(-rules.lag_seconds, 0)
    )


def _lag_offsets(rules: CopyRules) -> Column:
    return F.lit(list(range(rules.lag_seconds + 1)))


def _expand_slots_by_lag(
    slots_col: str, rules: CopyRules, add_lag: Callable[[Column, Column], Column]
) -> Column:
    slots_by_lag = F.transform(
        _lag_offsets(rules),
        lambda lag: F.transform(slots_col, lambda slot: add_lag(slot, lag)),
    )
    return F.flatten(slots_by_lag)


def _find_hot_slots_within_lag(
    entries: DataFrame, rules: CopyRules, hot_threshold: int
) -> DataFrame:
    """Map each ``slot`` to the hot slots that an entry in it covers, as ``crowds``.

    ``only_crowds`` flags slots that cover only hot slots. Slots that cover none are omitted, and a
    slot without entries is never hot.
    """
    slot, lag = F.col("slot"), F.col("lag")
    saturates_lag_window = F.bool_or((lag == 0) & (F.col("count") > hot_threshold))
    return (
        entries.groupBy("slot")
        .count()
        .withColumn("block", F.explode(_blocks_within_lag(slot, rules)))
        .withColumn("crowd", F.sum("count").over(_lag_window(rules)))
        .filter(
            (F.col("crowd") > hot_threshold) & (F.col("block") == _block(slot, rules))
        )
        .withColumn("lag", F.explode(_lag_offsets(rules)))
        .withColumn("reached", F.struct("crowd", "slot", (lag == 0).alias("entered")))
        .groupBy((slot - lag).alias("slot"))
        .agg(
            F.collect_list("reached").alias("crowds"),
            (saturates_lag_window | (F.count("*") > rules.lag_seconds)).alias(
                "only_crowds"
            ),
        )
    )


def _required_matches(entry_count: Column, rules: CopyRules) -> Column:
    return F.greatest(F.ceil(entry_count / rules.one_in), F.lit(rules.min_followed))


def _required_pair_matches(rules: CopyRules) -> Column:
    return _required_matches(F.greatest("follower_entries", "leader_entries"), rules)


def _is_eligible_pair(rules: CopyRules) -> Column:
    max_matches = F.least(
        "follower_entries", F.col("leader_entries") * (rules.lag_seconds + 1)
    )
    return (F.col("follower") != F.col("leader")) & (
        max_matches >= _required_pair_matches(rules)
    )


def _bucket_count(entry_count: Column, rules: CopyRules) -> Column:
    """Return the largest power-of-two count that guarantees ``min_followed`` in some bucket."""
    max_buckets = F.floor(
        (_required_matches(entry_count, rules) - 1) / (rules.min_followed - 1)
    )
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.length(F.bin(max_buckets)) - 1
    )


def _bucket_id(slot: Column, rules: CopyRules) -> Column:
    return F.pmod(F.xxhash64(_block(slot, rules)), F.col("lists"))


def _hot_slots_by_role(hot_slots: Column) -> Column:
    sorted_slots = F.sort_array(hot_slots)
    return F.struct(
        F.filter(sorted_slots, lambda hot_slot: hot_slot["entered"])["slot"].alias(
            "follower"
        ),
        F.array_distinct(sorted_slots["slot"]).alias("leader"),
    )


def build_slot_buckets(
    ledger: DataFrame, rules: CopyRules, hot_threshold: int = HOT_SLOT_THRESHOLD
) -> DataFrame:
    """Materialize one row per login and bucket. Buckets stay small regardless of trade count.

    ``slots`` holds the entries that cover a slot in the bucket. The first ``clear`` entries cover
    no hot slots and are in time order; the last ``lost`` entries cover only hot slots. ``crowds``
    holds the covered hot slots in ascending order of frequency.
    """
    slot = F.col("slot")
    covered_buckets = F.array(
        _bucket_id(slot, rules), _bucket_id(slot + rules.lag_seconds, rules)
    )
    any_hot = F.col("crowds").isNotNull()
    all_hot = is_true(F.col("only_crowds"))
    sort_key = F.struct(
        (any_hot.cast("int") + all_hot.cast("int")).alias("part"), "slot"
    )
    with (
        staged(_get_entry_slots(ledger)) as entries,
        staged(_find_hot_slots_within_lag(entries, rules, hot_threshold)) as hot_slots,
    ):
        entry_counts = (
            entries.groupBy("login")
            .agg(F.count("*").alias("entries"))
            .filter(F.col("entries") * (rules.lag_seconds + 1) >= rules.min_followed)
            .withColumn("lists", _bucket_count(F.col("entries"), rules))
        )
        enriched_entries = SkewAwareLookup(
            hot_slots, ["slot"], 64 + 48 * F.size("crowds")
        ).join(entries, "left")
        return materialize(
            salted_join(
                enriched_entries,
                entry_counts,
                "login",
                hot=find_hot_keys(entries, "login"),
            )
            .withColumn("list", F.explode(F.array_distinct(covered_buckets)))
            .repartition("login", "list")
            .groupBy("login", "list", "entries", "lists")
            .agg(
                F.sort_array(F.collect_list(sort_key))["slot"].alias("slots"),
                F.count_if(~any_hot).cast("int").alias("clear"),
                F.count_if(all_hot).cast("int").alias("lost"),
                _hot_slots_by_role(F.flatten(F.collect_list("crowds"))).alias("crowds"),
            )
        )


def _find_cold_slot_candidates(buckets: DataFrame, rules: CopyRules) -> DataFrame:
    """Find pairs with at least ``min_followed`` matches starting from a shared cold slot."""
    slot = F.col("slot")
    position = F.col("place")
    fingerprints = F.col("marks")
    suffix_start = F.when(position < F.col("clear"), position).otherwise(0) + 1
    timeline = (
        buckets.withColumn(
            "marks", F.transform("slots", lambda s: F.pmod(s, _MARKS).cast("int"))
        )
        .select("*", F.posexplode("slots").alias("place", "slot"))
        .filter(position < F.size("slots") - F.col("lost"))
        .withColumn("block", F.explode(_blocks_within_lag(slot, rules)))
        .filter(_bucket_id(F.col("block"), rules) == F.col("list"))
        .select(
            "block",
            (slot - F.col("block")).alias("slot"),
            "login",
            "entries",
            F.slice(fingerprints, suffix_start, F.size(fingerprints)).alias("marks"),
            (~F.array_contains("crowds.follower", slot)).alias("quiet"),
        )
        .filter(F.size(fingerprints) * (rules.lag_seconds + 1) >= rules.min_followed)
        .repartition("block")
        .sortWithinPartitions("block", "slot")
    )
    covered_fingerprints = _expand_slots_by_lag(
        "marks", rules, lambda fingerprint, lag: (fingerprint + lag) % _MARKS
    )
    leader = F.struct(
        F.col("login").alias("leader"),
        F.col("entries").alias("leader_entries"),
        "present",
    )
    match_count = F.col("repeats") + F.size(F.array_intersect("present", fingerprints))
    return (
        timeline.withColumn("present", covered_fingerprints)
        .withColumn("leaders", F.collect_list(leader).over(_lag_window(rules)))
        .filter(
            F.col("quiet") & (slot >= 0) & (F.size(fingerprints) >= rules.min_followed)
        )
        .select(
            F.col("login").alias("follower"),
            F.col("entries").alias("follower_entries"),
            fingerprints,
            (F.size(fingerprints) - F.size(F.array_distinct(fingerprints))).alias(
                "repeats"
            ),
            "leaders",
        )
        .select("*", F.inline("leaders"))
        .filter(_is_eligible_pair(rules) & (match_count >= rules.min_followed))
        .select(*_PAIR_COLUMNS)
    )


def _build_signatures(buckets: DataFrame, role: str, rules: CopyRules) -> DataFrame:
    """Hash each hot-slot pair that could start a bucket's matches, keeping the slots after it."""
    slots = F.col(f"crowds.{role}")
    first_index = F.col("first")
    second_index = F.col("second")
    max_first_index = F.size(slots) - rules.min_followed
    return (
        buckets.filter(max_first_index >= 0)
        .withColumn("first", F.explode(F.sequence(F.lit(0), max_first_index)))
        .withColumn(
            "second", F.explode(F.sequence(first_index + 1, max_first_index + 1))
        )
        .select(
            F.xxhash64(slots[first_index], slots[second_index]).alias("signature"),
            F.col("login").alias(role),
            F.col("entries").alias(f"{role}_entries"),
            F.slice(slots, second_index + 2, F.size(slots)).alias(f"{role}_rest"),
        )
    )


def _find_hot_slot_candidates(buckets: DataFrame, rules: CopyRules) -> DataFrame:
    """Find pairs with at least ``min_followed`` matches among the hot slots of one bucket."""
    # Force a sort-merge join: Spark's size estimate ignores the explode, so a broadcast is unsafe.
    leader_signatures = _build_signatures(buckets, "leader", rules).hint("merge")
    match_count = 2 + F.size(F.array_intersect("leader_rest", "follower_rest"))
    return (
        salted_join(
            _build_signatures(buckets, "follower", rules),
            leader_signatures,
            "signature",
        )
        .filter(_is_eligible_pair(rules) & (match_count >= rules.min_followed))
        .select(*_PAIR_COLUMNS)
    )


def find_candidate_pairs(buckets: DataFrame, rules: CopyRules) -> DataFrame:
    """Find login pairs with compatible entry counts and ``min_followed`` matches in one bucket."""
    return (
        _find_cold_slot_candidates(buckets, rules)
        .union(_find_hot_slot_candidates(buckets, rules))
        .distinct()
    )


def find_copy_links(
    ledger: DataFrame,
    rules: CopyRules = CopyRules(),
    hot_threshold: int = HOT_SLOT_THRESHOLD,
) -> DataFrame:
    """Return one row per follower-leader pair that satisfies ``rules``, with its match count.

    Simultaneous entries count in both directions, so a pair can appear both ways. The result does
    not depend on ``hot_threshold``.
    """
    buckets = build_slot_buckets(ledger, rules, hot_threshold)
    candidates = (
        find_candidate_pairs(buckets, rules)
        .withColumn(
            "lists",
            _bucket_count(F.greatest("follower_entries", "leader_entries"), rules),
        )
        .withColumn("pair_list", F.explode(F.sequence(F.lit(0), F.col("lists") - 1)))
    )
    for role in ("follower", "leader"):
        role_bucket_id = F.col("pair_list") % _bucket_count(
            F.col(f"{role}_entries"), rules
        )
        role_buckets = buckets.selectExpr(
            f"login AS {role}", "list", f"slots AS {role}_slots"
        )
        candidates = candidates.withColumn("list", role_bucket_id).join(
            role_buckets, [role, "list"]
        )
    covered_slots = _expand_slots_by_lag(
        "leader_slots", rules, lambda slot, lag: slot + lag
    )
    shared_slots = F.array_intersect(covered_slots, "follower_slots")
    matches = F.filter(
        shared_slots, lambda slot: _bucket_id(slot, rules) == F.col("pair_list")
    )
    return (
        candidates.groupBy(*_PAIR_COLUMNS)
        .agg(F.sum(F.size(matches)).alias("followed"))
        .filter(F.col("followed") >= _required_pair_matches(rules))
        .select("follower", "leader", "followed", "follower_entries", "leader_entries")
    )
