"""Queries that run the corpus operators on a data directory with production settings.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding, label) and ``pages``
(page_id, url).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskwatch.llm.decontamination import find_benchmark_leaks, with_item_frequency
from deskwatch.llm.documents import in_fold
from deskwatch.llm.embedding_dedup import find_embedding_components
from deskwatch.llm.importance import fit_importance, rank_by_importance
from deskwatch.llm.language_id import fit_language_model, identify_languages
from deskwatch.llm.merkle import audit_copy, build_manifest
from deskwatch.llm.mixing import assign_round_robin_weights, plan_mix
from deskwatch.llm.quality import fit_quality_rules, score_quality
from deskwatch.llm.rule_ensemble import RuleEnsemble
from deskwatch.llm.secret_features import get_common_words
from deskwatch.llm.secret_scan import fit_secret_forest, label_candidates, scan_secrets
from deskwatch.llm.sharding import assign_shards
from deskwatch.llm.simhash_dedup import find_simhash_components
from deskwatch.llm.token_counts import count_document_tokens
from deskwatch.llm.toxicity import (
    calibrate_thresholds,
    fit_toxicity_model,
    flag_toxic,
    score_toxicity,
)
from deskwatch.llm.url_filter import ALLOW, BLOCK, classify_urls
from deskwatch.scratch import materialize
from deskwatch.sources.tables import table_path

SCORE_THRESHOLD = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 24
# Hold-out split for each model, as (number of folds, held-out fold).
LANGUAGE_HOLD_OUT = (5, 0)
QUALITY_HOLD_OUT = (5, 0)
TOXICITY_HOLD_OUT = (4, 2)
# Calibrate thresholds on a separate fold, since the network is overconfident on its training data.
TOXICITY_CALIBRATION = (8, 0)
# Crawl rules as (host, path prefix, verdict). A host also matches its subdomains.
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def _prediction_columns(hold_out: tuple[int, int]) -> list[Column | str]:
    predicted = (F.col("score") >= SCORE_THRESHOLD).cast("int")
    return [
        "doc_id",
        in_fold(*hold_out).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main language, its word share and the number of language switches."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(*LANGUAGE_HOLD_OUT)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    switches = F.greatest(F.size("spans") - 1, F.lit(0)).alias("switches")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", switches
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a corpus-sized mix, including copies."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark items quoted in documents, with position, similarity and item frequency."""
    docs = read_corpus_table(spark, data_dir, "documents")
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return with_item_frequency(find_benchmark_leaks(docs, benchmark))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is toxic.

    ``predicted`` uses a global threshold, while ``flagged`` uses the per-language ``threshold``.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~in_fold(*TOXICITY_HOLD_OUT)
    )
    is_calibration = in_fold(*TOXICITY_CALIBRATION)
    scored = score_toxicity(
        docs, fit_toxicity_model(docs, labels.filter(~is_calibration))
    )
    scores = materialize(scored.select("doc_id", "lang", "score"))
    thresholds = calibrate_thresholds(
        scores, labels.filter(is_calibration), SCORE_THRESHOLD
    )
    flagged = flag_toxic(scores, thresholds, SCORE_THRESHOLD)
    return flagged.select(
        *_prediction_columns(TOXICITY_HOLD_OUT), "threshold", "flagged"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id among its near duplicates."""
    components = find_simhash_components(
        read_corpus_table(spark, data_dir, "documents")
    )
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label and the representative to keep."""
    return find_embedding_components(read_corpus_table(spark, data_dir, "embeddings"))


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> RuleEnsemble:
    """Fit quality rules on the labelled rows of ``docs``, excluding the hold-out fold."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return fit_quality_rules(docs, labels.filter(~in_fold(*QUALITY_HOLD_OUT)))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it passes the filter."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_quality(docs, quality_model(spark, docs, data_dir))
    return scored.select(_prediction_columns(QUALITY_HOLD_OUT))


def leaked_secrets(
    spark: SparkSession, data_dir: str, reviewed: DataFrame
) -> DataFrame:
    """Scan all documents for credentials with a model trained on the ``reviewed`` texts.

    Each document's ``source`` is used as its path.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    return scan_secrets(
        docs, fit_secret_forest(label_candidates(reviewed), get_common_words(docs))
    )


def token_lengths(
    spark: SparkSession, token_dir: str, doc_index: DataFrame, separator: int
) -> DataFrame:
    """Count the tokens per document in a directory of flat token files.

    ``doc_index`` maps each ``file_name`` and zero-based ``document`` index to a ``doc_id``.
    """
    counts = count_document_tokens(spark, token_dir, separator)
    return doc_index.join(counts, ["file_name", "document"]).select(
        "doc_id", "n_tokens", "terminated"
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum.

    ``law`` is the balancing criterion. ``grown_shard`` is always null, because adding a shard moves
    every boundary when shards are balanced by bytes.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    checksummed = docs.withColumn("text_crc32", F.crc32(F.col("text").cast("binary")))
    return assign_shards(checksummed, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, blocklist_path: str | None = None
) -> DataFrame:
    """Return each page's allow/block verdict and the matching rule.

    ``blocklist_path`` points to a table of ``url`` values that are blocked when no rule matches.
    """
    rule_structs = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(0, 1, 1, 1)
        .select(F.inline(rule_structs))
        .toDF("host", "path", "verdict")
    )
    blocklist = None if blocklist_path is None else spark.read.parquet(blocklist_path)
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, rules, blocklist).drop("url")


def importance_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's similarity to the benchmark and rank in a 25% importance sample."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_importance(docs, read_corpus_table(spark, data_dir, "benchmark"))
    return rank_by_importance(docs, model).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def copy_audit(spark: SparkSession, data_dir: str, replica: DataFrame) -> DataFrame:
    """Return each document's Merkle manifest entry and whether it is unchanged in ``replica``."""
    audited = audit_copy(
        build_manifest(read_corpus_table(spark, data_dir, "documents")), replica
    )
    proof = F.sha2(F.array_join("proof", ""), 256).alias("proof_sha256")
    return audited.select(
        "doc_id", "leaf", "subroot", "root", proof, "folded_root", "verified"
    )
