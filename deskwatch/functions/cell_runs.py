"""Run-length encoded table rows: one entry per cell, regardless of how many columns it spans.

A row is a struct of ``cells`` (texts), ``first_places`` (zero-based start positions), ``spans`` and
``width`` (the sum of the spans). A cell spanning millions of columns costs no more than any other.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The maximum long value. Cell offsets saturate here instead of overflowing.
MAX_ROW_WIDTH = 2**63 - 1


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func``, evaluating ``value`` once; Spark does not reuse subexpressions in lambdas."""
    return F.get(F.transform(F.array(value), func), 0)


def _cell_offsets(spans: Column) -> Column:
    """Return the start offset of each cell, followed by the row's exclusive end offset.

    The prefix sum doubles its stride at each step, so a million cells take only twenty steps.
    """

    def prefix_sum_step(sums: Column, stride: Column) -> Column:
        def saturating_add(value: Column, index: Column) -> Column:
            return value + F.least(
                F.coalesce(F.get(sums, index - stride), F.lit(0)), MAX_ROW_WIDTH - value
            )

        return F.transform(sums, saturating_add)

    steps = F.sequence(F.lit(0), F.log2(F.size(spans) + 1).cast("int"))
    strides = F.transform(
        steps, lambda step: F.call_function("shiftleft", F.lit(1), step)
    )
    return F.aggregate(strides, F.concat(F.array(F.lit(0)), spans), prefix_sum_step)


def _build_runs_struct(cells: Column, offsets: Column, spans: Column) -> Column:
    return F.struct(
        cells.alias("cells"),
        F.slice(offsets, 1, F.size(cells)).alias("first_places"),
        spans.alias("spans"),
        F.element_at(offsets, -1).alias("width"),
    )


def _build_unit_span_runs(cells: Column) -> Column:
    offsets = F.sequence(F.lit(0).cast("long"), F.size(cells))
    return _build_runs_struct(
        cells, offsets, F.array_repeat(F.lit(1).cast("long"), F.size(cells))
    )


def build_cell_runs(cells: Column, spans: Column | None = None) -> Column:
    """Build a row struct from cell texts and spans. If ``spans`` is null, every span is 1."""
    if spans is None:
        return let(cells, _build_unit_span_runs)

    def build_runs(row: Column) -> Column:
        texts, widths = row["cells"], row["spans"]
        spanned_runs = let(
            _cell_offsets(widths),
            lambda offsets: _build_runs_struct(texts, offsets, widths),
        )
        return F.when(widths.isNull(), _build_unit_span_runs(texts)).otherwise(
            spanned_runs
        )

    return let(F.struct(cells.alias("cells"), spans.alias("spans")), build_runs)


def get_cell_text(runs: Column, position: Column) -> Column:
    """Return the text of the cell covering ``position``, or null past the end of the row."""
    num_started = F.size(
        F.filter(runs["first_places"], lambda start: start <= position)
    )
    cell_index = F.when(runs["width"] == F.size(runs["cells"]), position).otherwise(
        num_started - 1
    )
    return F.when(
        position < runs["width"], F.get(runs["cells"], cell_index.try_cast("int"))
    )


def find_cell_position(runs: Column, text: str) -> Column:
    """Return the start position of the first cell equal to ``text``, or null if none matches."""
    return F.get(
        runs["first_places"], (F.array_position(runs["cells"], text) - 1).cast("int")
    )
