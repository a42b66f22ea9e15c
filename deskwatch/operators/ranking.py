"""Top-n lists and leaderboards."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranking_order(
    measures: Sequence[Column | str], tiebreakers: Sequence[str]
) -> list[Column]:
    """Build a sort order of ``measures`` descending, then ``tiebreakers`` ascending, nulls last."""
    return [*map(F.desc_nulls_last, measures), *map(F.asc_nulls_last, tiebreakers)]


def top_n(
    df: DataFrame,
    order: Sequence[Column],
    n: int | None,
    by: Sequence[str],
    rank: str = "board_rank",
) -> DataFrame:
    """Return the top ``n`` rows of each ``by`` group, ranked from 1 without gaps or ties.

    Each task keeps only its local top rows before the shuffle, regardless of group size. If ``n``
    is ``None``, all rows are ranked, which is only suitable for groups of bounded size.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    other_cols = (name for name in df.columns if name not in by)
    ranked = df.select(*by, row_number.alias(rank), *other_cols)
    return ranked if n is None else ranked.filter(F.col(rank) <= n)


def rank_boards(
    df: DataFrame,
    boards: Mapping[str, str],
    tiebreakers: Sequence[str],
    n: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build ``top_n`` leaderboards in one pass over ``df``. ``boards`` maps names to measures."""
    entries = (
        F.struct(F.lit(name).alias("board"), F.col(measure).alias("_measure"))
        for name, measure in boards.items()
    )
    exploded = df.select("*", F.inline(F.array(*entries)))
    return top_n(
        exploded, ranking_order(["_measure"], tiebreakers), n, [*by, "board"]
    ).drop("_measure")
