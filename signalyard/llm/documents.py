"""Column expressions for document tables with ``doc_id`` and ``text`` columns.

Ids may be null or duplicated, so documents are keyed by both id and text. Operators that pass
through the caller's columns pack them into a struct to avoid collisions with internal columns.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    get,
    isnull,
    length,
    lit,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    xxhash64,
)

# In Java regexes, whitespace is exactly the space character and ASCII codes 9 to 13.
WORD_PATTERN = r"\S+"
_WORD_WITH_SPACING_PATTERN = r"\s*\S+\s*"

# The type of a materialized key. Any other type would make joins cast and reshuffle.
_KEY_TYPE = "struct<lacks_id: boolean, doc_id: long, text_hash: long>"

# Spark's defaults suit short rows. A text batch is held in several copies, mostly off-heap:
# in the reader, the Arrow vectors, the socket buffer and the Python worker.
TEXT_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 2**20),
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def use_small_batches(spark: SparkSession) -> None:
    """Set small Parquet and Arrow batch sizes for the session, unless already configured."""
    for name, value in TEXT_BATCH_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def split_words(text: Column) -> Column:
    """Split a text on ASCII whitespace, returning an empty array for null."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``func`` references it for each array element."""
    return transform(array(value), func)[0]


def join_slice(items: Column, start: Column, stop: Column, separator: str) -> Column:
    """Join the strings in the array range ``[start, stop)``, which must not be empty.

    Avoids ``slice``, which would copy the whole array on every call inside a lambda.
    """
    indices = sequence(start, stop - 1)
    return array_join(transform(indices, lambda index: get(items, index)), separator)


def extract_word_spans(text: Column, spans: Column) -> Column:
    """Extract the words in each span's ``[start, stop)`` range, preserving whitespace."""

    def join_spans(words: Column) -> Column:
        parts = transform(
            spans, lambda span: join_slice(words, span["start"], span["stop"], "")
        )
        return array_join(parts, "")

    return bind(
        regexp_extract_all(text, lit(_WORD_WITH_SPACING_PATTERN), 0), join_spans
    )


def document_key() -> Column:
    """Return a non-null document key that sorts by id, with null ids last."""
    return struct(isnull("doc_id"), "doc_id", xxhash64("text")).cast(_KEY_TYPE)


def pack_columns(docs: DataFrame, **columns: Column) -> DataFrame:
    """Pack all columns into a ``row`` struct and add the given top-level columns."""
    extra_columns = (column.alias(name) for name, column in columns.items())
    return docs.select(struct("*").alias("row"), *extra_columns)


def unpack_columns(packed_df: DataFrame, **results: Column) -> DataFrame:
    """Unpack the ``row`` struct. ``results`` replace columns of the same name or are appended.

    Replacing ``text`` also recomputes ``n_chars``, if that column exists.
    """
    row = col("row")
    for name, column in results.items():
        row = row.withField(name, column)
    docs = packed_df.select(row.alias("row")).select("row.*")
    if "text" in results and "n_chars" in docs.columns:
        return docs.withColumn("n_chars", length("text").cast("long"))
    return docs
