"""Helpers for inspecting a query's executed physical plan and its metrics."""

from collections.abc import Iterator

from pyspark.sql import DataFrame


def _walk_plan(node) -> Iterator:
    yield node
    class_name = node.getClass().getSimpleName()
    if class_name == "AdaptiveSparkPlanExec":
        yield from _walk_plan(node.executedPlan())
    elif class_name.endswith("QueryStageExec"):
        yield from _walk_plan(node.plan())
    for child_idx in range(node.children().size()):
        yield from _walk_plan(node.children().apply(child_idx))


def _find_executed_nodes(df: DataFrame, name_prefix: str) -> list:
    df.collect()
    nodes = _walk_plan(df._jdf.queryExecution().executedPlan())
    return [node for node in nodes if node.nodeName().startswith(name_prefix)]


def get_scan_metric(df: DataFrame, column: str, metric: str = "numOutputRows") -> int:
    """Sum a metric, such as rows or files read after pruning, over Parquet scans of ``column``."""
    scans = (
        scan
        for scan in _find_executed_nodes(df, "Scan parquet")
        if column in scan.schema().names()
    )
    return sum(scan.metrics().apply(metric).value() for scan in scans)


def get_shuffled_columns(df: DataFrame) -> set[str]:
    """Return the names of all shuffled columns."""
    return {
        name
        for node in _find_executed_nodes(df, "Exchange")
        for name in node.schema().names()
    }


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Return the number of rows written by each shuffle, starting with the final shuffle."""
    exchanges = _find_executed_nodes(df, "Exchange")
    return [node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges]
