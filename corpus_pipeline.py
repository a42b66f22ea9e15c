"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory holding the auxiliary
tables, and processes the full output of the previous stage. See the operator docstrings for how
null, empty and duplicate rows are handled. Extra columns in ``docs`` are passed through.
"""

from pyspark.sql import DataFrame, SparkSession

from deskwatch.llm import queries
from deskwatch.llm.decontamination import drop_contaminated
from deskwatch.llm.mixing import assign_round_robin_weights, mix_sources
from deskwatch.llm.quality import drop_low_quality
from deskwatch.llm.sharding import assign_shards
from deskwatch.llm.simhash_dedup import drop_near_duplicates
from deskwatch.scratch import rolling_materializer


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules. If no document has a label, all are kept."""
    model = queries.quality_model(spark, docs, sf_dir)
    return drop_low_quality(docs, model, queries.SCORE_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate group. Texts with no words form one group."""
    return drop_near_duplicates(docs, shingle_words=3, distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents quoting a benchmark item of 8 or more words. Null and empty texts are kept."""
    return drop_contaminated(
        docs, queries.read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights. Copies keep their id."""
    return mix_sources(docs, assign_round_robin_weights(docs, queries.SOURCE_WEIGHTS))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` to every row, including upsampled copies."""
    return assign_shards(docs, queries.SHARDS)


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, keeping each output materialized until the next is done."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    materialize = rolling_materializer()
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
