"""Size-limited sampling of labelled documents for classifier training."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskwatch.llm.documents import (
    KEY_ROW_BYTES,
    document_key,
    text_bytes,
    deterministic_uniform,
)
from deskwatch.operators.skew import broadcast_if_small
from deskwatch.scratch import materialize, staged


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of documents and total text bytes in a sample."""

    rows: int
    text_bytes: int


def deduplicate_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return the maximum ``label`` for each ``doc_id``, ignoring null ids and labels."""
    non_null_labels = labels.select(
        "doc_id", F.col(label_column).alias("label")
    ).dropna()
    return non_null_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Sample whole documents within ``limits``, balanced by label.

    Returns ``text``, ``label``, ``weight`` and ``position``. ``labels`` comes from
    ``deduplicate_labels``. Each label gets a roughly equal quota so that rare classes are
    represented, and ``weight`` is the number of labelled documents a row represents. Texts larger
    than a tenth of the byte limit are excluded. The sample and its order (``position``) depend only
    on ids and texts, not on partitioning.
    """
    doc_sizes = docs.select(
        "doc_id", document_key().alias("key"), text_bytes().alias("size")
    )
    eligible = doc_sizes.filter(F.col("size") <= limits.text_bytes // 10).distinct()
    priority_window = Window.orderBy("priority", "key")
    with staged(eligible.join(labels, "doc_id")) as labelled:
        label_counts = labelled.groupBy("label").agg(F.count("*").alias("peers"))
        sampled = materialize(
            labelled.join(
                broadcast_if_small(label_counts, F.lit(KEY_ROW_BYTES)), "label"
            )
            .withColumn("priority", deterministic_uniform("key") * F.col("peers"))
            .orderBy("priority", "key")
            .limit(limits.rows)
            .withColumn("position", F.row_number().over(priority_window))
            .withColumn("filled", F.sum("size").over(priority_window))
            .filter(F.col("filled") <= limits.text_bytes)
            .withColumn(
                "weight",
                F.col("peers") / F.count("*").over(Window.partitionBy("label")),
            )
            .select("key", "label", "weight", "position")
        )
    texts = docs.select(document_key().alias("key"), "text")
    return texts.join(F.broadcast(sampled), "key").drop("key").distinct()
