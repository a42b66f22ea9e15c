"""Detect benchmark items in documents using only built-in DataFrame functions.

Uses the prefix filter of Chaudhuri et al. (2006): enough shingles of each item are indexed that a
passage containing none of them cannot reach the similarity threshold. The scan outputs only the
words around each hit, and every passage in those excerpts is compared with its item by shingle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskwatch.llm.bloom import BloomLookup
from deskwatch.llm.documents import KEY_ROW_BYTES, document_key, unique_column_name
from deskwatch.operators.skew import broadcast_if_small, hash_salt, with_group_values
from deskwatch.scratch import materialize

_WORD_CHARACTERS = r"\p{L}\p{M}\p{N}"
# Scripts written without spaces between words: Thai and Lao, Myanmar, Khmer, kana and Han.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3005-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
_WORD_PATTERN = (
    rf"[A-Z[{_WORD_CHARACTERS}&&[^{_UNSPACED_SCRIPT_RANGES}]]]+|[{_WORD_CHARACTERS}]"
)
# An excerpt is the slice of a document, starting at word index ``begin``, to search for an item.
_EXCERPT_COLUMNS = ["key", "item", "item_words", "begin", "excerpt"]


@dataclass(frozen=True)
class DecontaminationConfig:
    """Thresholds for matching passages to benchmark items and for dropping documents."""

    shingle_words: int = 5
    # Minimum weighted fraction of the item's shingles that a passage must contain.
    min_similarity: float = 0.8
    # Shorter items, such as "A" or "None of the above", can appear in any text. They are still
    # reported, but never cause a document to be dropped.
    min_words_to_drop: int = 8
    # Maximum index rows to broadcast. For a larger index, only a Bloom filter is broadcast.
    max_index_rows: int = 2_000_000


def _word_hashes() -> Column:
    """Hash each word of ``text``. Uppercasing, unlike lowercasing, makes a sharp s match "SS"."""
    words = F.regexp_extract_all(F.upper("text"), F.lit(_WORD_PATTERN), 0)
    return F.transform(words, lambda word: F.xxhash64(word)).alias("words")


def _span(size: int) -> Column:
    """Return the shingle length in words, capped at the item length."""
    return F.least(F.lit(size), "item_words")


def _shingle_starts(words: str, size: int) -> Column:
    last_start = F.size(words) - _span(size)
    return F.when(last_start >= 0, F.sequence(F.lit(0), last_start))


def _shingle_hash_at(words: str, start: Column, size: int) -> Column:
    return F.xxhash64(
        *(F.when(_span(size) > n, F.get(words, start + n)) for n in range(size))
    )


def _explode_shingles(rows: DataFrame, words: str, size: int) -> DataFrame:
    """Explode the ``words`` array into one row per shingle, adding ``start`` and ``shingle``."""
    with_starts = rows.withColumn("start", F.explode(_shingle_starts(words, size)))
    return with_starts.withColumn(
        "shingle", _shingle_hash_at(words, F.col("start"), size)
    )


def _passage_margin() -> Column:
    """Return the number of words a passage may extend beyond its item at each end."""
    return (F.col("item_words") / 8).cast("int")


def _max_passage_words() -> Column:
    return F.col("item_words") + 2 * _passage_margin()


def _extract_excerpts(hits: DataFrame) -> DataFrame:
    excerpt = F.slice("words", F.col("begin") + 1, 3 * _max_passage_words())
    return materialize(
        hits.withColumn("excerpt", excerpt).select(_EXCERPT_COLUMNS).distinct()
    )


def _with_words(hits: DataFrame, texts: DataFrame) -> DataFrame:
    """Join ``words`` back onto hits shuffled without it, tokenizing only the matching texts."""
    doc_hash = F.xxhash64("key").alias("document")
    hit_set = F.collect_set(F.struct("item", "item_words", "begin")).alias("hits")
    hits_by_doc = materialize(hits.groupBy(doc_hash).agg(hit_set))
    matched_docs = BloomLookup(hits_by_doc, "document", broadcast_bytes=0).hits(
        texts.select("*", doc_hash)
    )
    return matched_docs.select("key", "hits", _word_hashes()).select(
        "key", "words", F.inline("hits")
    )


def _find_candidate_excerpts(
    texts: DataFrame, weights: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    """Find, in a single search, excerpts covering every passage that meets the similarity threshold.

    An item's anchors are its rarest shingles, enough that the remaining weight is below the
    threshold. Excerpts start at multiples of the passage length so that nearby hits share one.
    """
    rarest_first = Window.partitionBy("item").orderBy(F.desc("weight"), "shingle")
    remaining_weight = (
        F.col("item_weight") - F.sum("weight").over(rarest_first) + F.col("weight")
    )
    anchors = materialize(
        weights.withColumn("share", remaining_weight / F.col("item_weight"))
        .filter(F.col("share") >= config.min_similarity)
        .select("shingle", "item", "item_words")
    )
    span_counts = anchors.groupBy(_span(config.shingle_words)).count().collect()
    shingle_lengths = F.lit([span for span, _ in span_counts] or [config.shingle_words])
    probes = (
        texts.select("key", _word_hashes())
        .withColumn("item_words", F.explode(shingle_lengths))
        .transform(_explode_shingles, "words", config.shingle_words)
        .drop("item_words")
    )
    start = F.col("start")
    passage_length = _max_passage_words()
    begin = F.greatest(start - start % passage_length - passage_length, F.lit(0))
    if sum(row_count for _, row_count in span_counts) <= config.max_index_rows:
        return _extract_excerpts(
            probes.join(F.broadcast(anchors), "shingle").withColumn("begin", begin)
        )
    index = BloomLookup(anchors, "shingle", broadcast_bytes=0)
    hits = index.hits(materialize(index.possible_hits(probes.drop("words"))))
    return _extract_excerpts(_with_words(hits.withColumn("begin", begin), texts))


def _compute_shingle_weights(items: DataFrame, size: int) -> DataFrame:
    """Return ``item``, ``shingle``, ``weight`` and ``item_weight``, downweighting shared shingles.

    Weights are inverse item frequencies, stored as integer thousandths so that sums are exact.
    ``offset`` is the shingle's first position among the item's ``item_words`` words.
    """
    shingles = (
        _explode_shingles(items, "words", size)
        .groupBy("item", "item_words", "shingle")
        .agg(F.min("start").alias("offset"))
    )
    aggregations = {"holders": (F.sum, F.lit(1))}
    idf = F.ceil(1000 * F.log1p(items.count() / F.col("holders")))
    with_frequency = with_group_values(
        shingles, ["shingle"], hash_salt("item"), aggregations
    )
    weighted = with_frequency.select(*shingles.columns, idf.alias("weight"))
    item_weight = F.expr("sum(weight) OVER (PARTITION BY item)")
    return materialize(weighted.withColumn("item_weight", item_weight))


def _select_best_passages(
    matches: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    """Return ``similarity`` and ``first_word`` of the best qualifying passage per document and item.

    A passage is a sliding window. A shingle counts from when it enters the window, or its previous
    occurrence leaves, until it leaves itself, so one running sum scores all passages.
    """
    position = F.col("place")
    pair_keys = ["key", "item"]
    previous_position = F.lag(position).over(
        Window.partitionBy(*pair_keys, "offset").orderBy(position)
    )
    entry_position = F.greatest(
        position - _max_passage_words() + _span(config.shingle_words),
        previous_position + 1,
    )
    running_weight = F.sum("change").over(Window.partitionBy(pair_keys).orderBy("edge"))
    best_passage = F.min(F.struct((-F.col("held")).alias("lack"), "edge")).over(
        Window.partitionBy(pair_keys)
    )
    aligned_count = F.count("*").over(Window.partitionBy(*pair_keys, "first_word"))
    first_match = F.min(F.struct("offset", -F.col("in_line"), "first_word"))
    return (
        matches.withColumn("enters", entry_position)
        .selectExpr(
            "*", "stack(2, enters, weight, place + 1, -weight) AS (edge, change)"
        )
        .withColumn("held", running_weight)
        .withColumn("best", best_passage)
        .withColumn("similarity", -F.col("best.lack") / F.col("item_weight"))
        .filter((F.col("similarity") >= config.min_similarity) & (F.col("change") > 0))
        .withColumn("into", position - F.col("best.edge"))
        .filter(
            F.col("into").between(0, _max_passage_words() - _span(config.shingle_words))
        )
        .withColumn("first_word", F.greatest(position - F.col("offset"), F.lit(0)))
        .withColumn("in_line", aligned_count)
        .groupBy(pair_keys)
        .agg(
            F.max("similarity").alias("similarity"),
            first_match["first_word"].alias("first_word"),
        )
    )


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    if config.shingle_words < 1 or config.min_similarity <= 0:
        raise ValueError("need a positive shingle size and similarity")
    items_with_ids = materialize(
        benchmark.select("item_id", _word_hashes())
        .withColumns({"item": F.xxhash64("words"), "item_words": F.size("words")})
        .filter(F.col("item_words") > 0)
        .distinct()
    )
    items = items_with_ids.drop("item_id").distinct()
    row_bytes = F.lit(KEY_ROW_BYTES)
    weights = _compute_shingle_weights(items, config.shingle_words)
    texts = docs.select(document_key().alias("key"), "text")
    excerpts = _find_candidate_excerpts(texts, weights, config)
    matches = (
        _explode_shingles(excerpts, "excerpt", config.shingle_words)
        .selectExpr("key", "item", "shingle", "begin + start AS place")
        .join(broadcast_if_small(weights, row_bytes), ["item", "shingle"])
        .distinct()
    )
    item_lookup = broadcast_if_small(items_with_ids.drop("words"), row_bytes)
    return _select_best_passages(matches, config).join(item_lookup, "item")


def find_benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``first_word``, ``item_words`` and ``similarity`` per leak.

    ``benchmark`` must have ``item_id`` and ``text``. The result has one row per document and item,
    for the best passage, which starts at the zero-based word index ``first_word``. Case, spacing
    and punctuation are ignored, and in scripts without spaces each character is a word. A passage
    may be up to 25% longer than its item. Every passage that meets the similarity threshold is
    found, regardless of its position or how it was edited, even for single-word items.

    Texts and items that are null or have no words match nothing. Null ids are reported as is.
    Rows with the same id and text count once, and ties go to the earliest passage. Other columns
    are ignored. The result is empty if either input is empty.
    """
    leaks = _find_leaks(docs, benchmark, config)
    return leaks.select(
        "key.doc_id", "item_id", "first_word", "item_words", "similarity"
    )


def with_item_frequency(leaks: DataFrame) -> DataFrame:
    """Add ``item_leaks``, the total row count per item. A high count indicates a common phrase."""
    keyed_leaks = materialize(leaks).withColumn("item", F.struct("item_id"))
    aggregations = {"item_leaks": (F.sum, F.lit(1))}
    return with_group_values(
        keyed_leaks, ["item"], hash_salt("doc_id"), aggregations
    ).drop("item")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop rows matching an item of at least ``min_words_to_drop`` words. Others are unchanged."""
    key_col = unique_column_name(docs, "key")
    leaks = _find_leaks(docs, benchmark, config).filter(
        F.col("item_words") >= config.min_words_to_drop
    )
    contaminated_keys = materialize(leaks.select(F.col("key").alias(key_col)))
    contaminated_keys = broadcast_if_small(contaminated_keys, F.lit(KEY_ROW_BYTES))
    return (
        docs.withColumn(key_col, document_key())
        .join(contaminated_keys, key_col, "left_anti")
        .drop(key_col)
    )
