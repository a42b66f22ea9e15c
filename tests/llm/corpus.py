"""Small test corpora. All text, including toxic and low-quality content, is synthetic."""

from collections import Counter
from collections.abc import Iterable
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.compare import collect_tuples
from tests.support.tables import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "ka": ["ka", "ki", "to", "ru", "mi", "na", "so", "ya"],
    "sv": ["sk", "år", "ön", "fj", "ll", "gr", "yt", "ve"],
    "ру": ["ра", "бо", "ни", "ст", "ве", "ло", "ки", "му"],
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key _key _entry score stats _stats size rank copies repeat fingerprint words item shard"
    " slot label weight path value spans lang_pred threshold component_id node"
    " _lane _before count number first_rank host rule verdict entry _found _block _words _row"
    " _salt n_features _rank tree position digest block leaf proof"
).split()


def generate_text(rng: Random, num_words: int, lang: str = "ka") -> str:
    """Generate random sentences in a synthetic language."""

    def generate_word(position: int) -> str:
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        return {0: word.capitalize(), 8: f"{word}."}.get(position % 9, word)

    return " ".join(map(generate_word, range(num_words)))


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from tuples of ID, text and optional language and source."""
    return create_df(spark, DOCUMENTS_SCHEMA, rows)


def load_corpus_views(data_dir: str, *table_names: str) -> dict[str, pa.Table]:
    """Load corpus tables from ``data_dir`` as Arrow tables for use in SQL queries."""
    return {name: pq.read_table(f"{data_dir}/{name}.parquet") for name in table_names}


def make_edge_case_rows(rng: Random) -> list[tuple]:
    """Return rows covering nulls in every column, blank texts, a very long text and a duplicate."""
    duplicate_row = (-5, generate_text(rng, 40), "ka", "web")
    return [
        (-1, None, "ka", "web"),
        (-2, "", None, "web"),
        (-3, " \t\n ", "sv", None),
        (-4, generate_text(rng, 60_000), "ka", "books"),
        duplicate_row,
        duplicate_row,
        (None, generate_text(rng, 30), "ka", "web"),
        (None, None, None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add string columns whose names could collide with an operator's internal columns."""
    return df.withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def assert_rows_are_unchanged(result: DataFrame, docs: DataFrame) -> Counter:
    """Assert that ``result`` contains only rows from ``docs``, and return its row count per ID."""
    rows = collect_tuples(result)
    assert result.dtypes == docs.dtypes and set(rows) <= set(collect_tuples(docs))
    return Counter(row[0] for row in rows)


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using naive set unions."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
