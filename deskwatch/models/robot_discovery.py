"""Cluster free-text order comments into robot families without hand-written patterns.

Comments are normalized to templates. Two templates are linked if their names match exactly or
differ by one typo *and* their trades have similar hold times. The hold-time check excludes manual
comments that only resemble a robot's name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.functions.amounts import is_true, sum_money
from deskwatch.models.features import log_hold, log_lots
from deskwatch.operators.graphs import connected_components
from deskwatch.operators.skew import hash_salt, with_group_values
from deskwatch.scratch import materialize

# Tags such as [sl] and [tp] are added by the server when an order closes, not by its author.
_SERVER_TAG = r"\[[^\]]*\]"
# Tokens also split at boundaries between Latin and other scripts. N is the number placeholder.
_WORD = r"[\p{IsLatin}&&[^N]]+|[\p{L}&&[^\p{IsLatin}]]+"
# Minimum name length for fuzzy matching; shorter names produce too many false matches.
_MIN_FUZZY_NAME = 6
_MAX_ADDITION_BYTES = 3

# Log hold-time distributions differ if their means or log standard deviations are further apart
# than these margins plus three standard errors.
_MEAN_MARGIN = 1.0
_SPREAD_MARGIN = 0.3
_STANDARD_ERRORS = 3
_MIN_SPREAD = 0.1

# Thresholds for classifying a family as a robot. Only trades with a valid hold time count.
_MIN_ROBOT_TRADES = 30
_MIN_ROBOT_REGULARITY = 1.3


def comment_template() -> Column:
    """Normalize a comment: lowercase it, strip server tags and replace each number with ``N``.

    Comments without letters keep their numbers, since nothing else identifies the robot.
    """
    untagged = F.regexp_replace(
        F.lower(F.coalesce("comment", F.lit(""))), _SERVER_TAG, ""
    )
    masked = F.regexp_replace(untagged, r"\d+(?:\.\d+)?", "N")
    return F.rtrim(F.when(untagged.rlike(r"\p{L}"), masked).otherwise(untagged))


def _describe_templates(trades: DataFrame) -> DataFrame:
    return (
        trades.groupBy(comment_template().alias("template"))
        .agg(
            F.count("*").alias("trades"),
            F.count_distinct("login").alias("accounts"),
            sum_money("profit_usd").alias("total_profit"),
            F.avg(log_lots()).alias("log_lots"),
            F.struct(
                F.count(log_hold()).alias("n"),
                F.avg(log_hold()).alias("mean"),
                F.greatest(F.stddev_pop(log_hold()), F.lit(_MIN_SPREAD)).alias(
                    "spread"
                ),
            ).alias("hold"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _with_template_names(templates: DataFrame) -> DataFrame:
    """Add ``name``: the most distinctive token, or the template itself if it has no tokens.

    Tokens that appear on their own in some comment take priority. Ties go to the longest token in
    bytes, which skips short affixes such as "EA", "my" or "pro".
    """
    tokens = F.regexp_extract_all("template", F.lit(_WORD), 0)
    word_count = F.size(F.filter(tokens, lambda token: F.octet_length(token) > 1))
    exploded = templates.select(
        "node", word_count.alias("words"), F.explode(tokens).alias("word")
    )
    num_bytes = F.octet_length("word")
    standalone_agg = {
        "stands_alone": (
            F.max,
            (F.col("words") == 1) & (num_bytes > _MAX_ADDITION_BYTES),
        )
    }
    names = (
        with_group_values(exploded, ["word"], hash_salt("node"), standalone_agg)
        .groupBy("node")
        .agg(F.max(F.struct("stands_alone", num_bytes, "word"))["word"].alias("name"))
    )
    return templates.join(names, "node", "left").withColumn(
        "name", F.coalesce("name", "template")
    )


def _name_variants() -> Column:
    """Return hashes of the name and, if it allows fuzzy matching, its one-character deletions."""
    name, length = F.col("name"), F.length("name")
    allow_fuzzy = (length >= _MIN_FUZZY_NAME) & name.rlike(r"\p{L}")
    positions = F.sequence(F.when(allow_fuzzy, 1).otherwise(length + 1), length + 1)
    variants = F.transform(
        positions, lambda pos: F.xxhash64(F.overlay(name, F.lit(""), pos, 1))
    )
    return F.array_distinct(variants)


def _standard_error_factor(left: Column, right: Column) -> Column:
    return F.sqrt(
        F.try_divide(F.lit(1), left["n"]) + F.try_divide(F.lit(1), right["n"])
    )


def _has_lower_spread(left: Column, right: Column) -> Column:
    margin = _SPREAD_MARGIN + _STANDARD_ERRORS * _standard_error_factor(left, right)
    return is_true((left["n"] > 2) & (F.log(right["spread"] / left["spread"]) > margin))


def _hold_times_differ(left: Column, right: Column) -> Column:
    std_error = F.greatest(left["spread"], right["spread"]) * _standard_error_factor(
        left, right
    )
    means_differ = (
        F.abs(left["mean"] - right["mean"])
        > _MEAN_MARGIN + _STANDARD_ERRORS * std_error
    )
    return (
        is_true(means_differ)
        | _has_lower_spread(left, right)
        | _has_lower_spread(right, left)
    )


def _link_templates(templates: DataFrame) -> DataFrame:
    """Link each template to the most traded one per name variant, unless their hold times differ.

    Using a single anchor per variant avoids generating all pairs.
    """
    anchor_agg = {"anchor": (F.max, F.struct("trades", "template", "node", "hold"))}
    return (
        materialize(_with_template_names(templates))
        .withColumn("variant", F.explode(_name_variants()))
        .transform(with_group_values, ["variant"], hash_salt("node"), anchor_agg)
        .filter(~_hold_times_differ(F.col("hold"), F.col("anchor.hold")))
        .select(F.col("node").alias("src"), F.col("anchor.node").alias("dst"))
    )


def discover_families(trades: DataFrame) -> DataFrame:
    """Return one row per non-empty comment template, with its assigned ``family``.

    A family is named after its most traded template. ``hold_regularity`` is the log hold-time
    standard deviation of uncommented trades divided by the family's pooled standard deviation:
    about 1 for manual trading and well above 1 for robots.
    """
    template_stats = materialize(_describe_templates(trades))
    baseline = (
        template_stats.filter(F.col("template") == "").select("hold.spread").first()
    )
    templates = template_stats.filter(F.col("template") != "")
    hold = F.col("hold")
    clustered = templates.join(
        connected_components(_link_templates(templates)), "node", "left"
    )
    families = with_group_values(
        clustered.withColumn("component", F.coalesce("component", "node")),
        ["component"],
        hash_salt("node"),
        {
            "head": (F.max, F.struct("trades", "template")),
            "family_trades": (F.sum, F.col("trades")),
            "timed": (F.sum, hold["n"]),
            "squares": (F.sum, hold["n"] * hold["spread"] ** 2),
        },
    )
    pooled_stddev = F.sqrt(F.try_divide("squares", "timed"))
    regularity = F.lit(baseline and baseline.spread) / pooled_stddev
    is_robot = (F.col("timed") >= _MIN_ROBOT_TRADES) & (
        regularity >= _MIN_ROBOT_REGULARITY
    )
    return families.select(
        F.col("head.template").alias("family"),
        "template",
        "trades",
        "accounts",
        "total_profit",
        F.expm1(hold["mean"]).alias("typical_hold_seconds"),
        F.exp("log_lots").alias("typical_lots"),
        "family_trades",
        regularity.alias("hold_regularity"),
        is_true(is_robot).alias("is_robot"),
    )
