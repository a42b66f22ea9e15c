"""Helpers for keying documents and joining back results computed on narrow projections."""

from collections.abc import Callable, Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskwatch.operators.skew import find_hot_keys
from deskwatch.scratch import materialize

# Estimated size of a broadcast row holding a key and a few numeric columns.
KEY_ROW_BYTES = 128
# Row ids that differ only in this many low bits share a salt (lane): about 16,000 rows at most.
_LANE_BITS = 14


def document_key(*extra_cols: str) -> Column:
    """Build a non-null join key that distinguishes rows unless they have the same id and text."""
    return F.struct(F.xxhash64("text").alias("text_hash"), "doc_id", *extra_cols)


def in_fold(num_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of the ``doc_id`` string modulo ``num_folds`` is ``fold``. False if null."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)


def text_bytes() -> Column:
    """Return the UTF-8 byte length of ``text``, or 0 if it is null."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def deterministic_uniform(*cols: Column | str) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1) that is stable across runs."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(1 << 53)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_document_columns(
    docs: DataFrame,
    key: Column,
    entries: DataFrame,
    build_columns: Callable[[Column, Column], Mapping[str, Column]],
) -> DataFrame:
    """Inner join ``docs`` to ``entries`` on the key, adding or replacing columns.

    ``entries`` has one row per ``key``. ``build_columns`` receives that row as a struct, and the
    document's zero-based index among the rows with the same key. Documents are shuffled once.

    A single id, including null, may be a hot key. Those rows are salted, materialized and numbered
    within each salt, so that only the per-salt counts are sent to a single task.
    """
    temp_names = (
        unique_column_name(docs, name)
        for name in ("_key", "_entry", "_lane", "_before")
    )
    key_col, entry_col, salt_col, offset_col = temp_names
    # Cast before the join. A cast inside it would stop the window from reusing the partitioning.
    keyed_docs = docs.withColumn(key_col, key.cast(entries.schema["key"].dataType))
    entry_structs = entries.select(
        F.col("key").alias(key_col), F.struct("*").alias(entry_col)
    )

    def join_entries(
        df: DataFrame, lookup: DataFrame, join_keys: list[str], offset: Column
    ) -> DataFrame:
        duplicate_index = (
            offset
            + F.row_number().over(Window.partitionBy(join_keys).orderBy(join_keys))
            - 1
        )
        new_columns = dict(build_columns(F.col(entry_col), duplicate_index))
        return df.join(lookup, join_keys).withColumns(new_columns).drop(*lookup.columns)

    hot_keys = find_hot_keys(docs, "doc_id")
    if not hot_keys:
        return join_entries(keyed_docs, entry_structs, [key_col], F.lit(0))
    is_hot = F.coalesce(F.col("doc_id").isin(hot_keys), F.col("doc_id").isNull())
    row_id = F.monotonically_increasing_id()
    salted_docs = materialize(
        keyed_docs.filter(is_hot).withColumn(salt_col, F.shiftright(row_id, _LANE_BITS))
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy(key_col).orderBy(salt_col)
    ) - F.col("count")
    offsets = (
        salted_docs.groupBy(key_col, salt_col)
        .count()
        .select(key_col, salt_col, preceding_count.alias(offset_col))
    )
    hot_joined = join_entries(
        salted_docs,
        offsets.join(entry_structs, key_col),
        [key_col, salt_col],
        F.col(offset_col),
    )
    return join_entries(
        keyed_docs.filter(~is_hot), entry_structs, [key_col], F.lit(0)
    ).unionByName(hot_joined)
