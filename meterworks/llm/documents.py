"""Helpers for keying documents and joining operator results back to their rows."""

from collections.abc import Callable, Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.sources.scratch import materialize
from meterworks.sources.sizes import broadcast_if_small

# IDs may be null or duplicated, so the join key covers both ID and text. Rows with the same key
# get the same results.
ROW_KEY = ["_id_hash", "_text_hash"]


def row_key() -> list[Column]:
    """Return the expressions for a document's ``ROW_KEY`` columns, which are never null."""
    return [
        F.xxhash64(source).alias(name)
        for source, name in zip(("doc_id", "text"), ROW_KEY)
    ]


def sanitize_text(column: str = "text") -> Column:
    """Convert the column to valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses the much faster built-in ``lower``."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def held_out() -> Column:
    """Return whether a document is in the 20% held-out test split, or null if its ID is null."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return all columns except those in ``names``, matched case-insensitively."""
    excluded = {name.lower() for name in names}
    escaped_names = (
        name.replace("`", "``") for name in df.columns if name.lower() not in excluded
    )
    return [F.col(f"`{name}`") for name in escaped_names]


def join_on_row_key(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join a materialized table with at most one row per ``ROW_KEY`` onto the documents."""
    result_cols = [name for name in results.columns if name not in ROW_KEY]
    packed = docs.select(
        F.struct(*columns_except(docs, result_cols)).alias("_row"), *row_key()
    )
    return packed.join(broadcast_if_small(results), ROW_KEY, "left").select(
        "_row.*", *result_cols
    )


def filter_documents(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Return the original rows for which the operator's output satisfies ``condition``."""
    packed = docs.select(F.struct("*").alias("_original"), "doc_id", "text")
    return operator(packed).filter(condition).select("_original.*")


def rewrite_text(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], new_text: Column
) -> DataFrame:
    """Replace ``text`` with ``new_text``, evaluated on the operator's output, where it is not null.

    Also updates ``n_chars`` to match, if that column exists.
    """
    packed = docs.select(F.struct("*").alias("_original"), "doc_id", "text")
    row = F.col("_original").withField("text", F.coalesce(new_text, "text"))
    if "n_chars" in docs.columns:
        length = F.length(new_text).cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", F.coalesce(length, "_original.n_chars"))
    return operator(packed).select(row.alias("_original")).select("_original.*")


def deduplicate_rows(keyed_docs: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Keep one row per ``ROW_KEY``, shuffling only the rows that have duplicates.

    Pass ``keys``, a narrower table with the key of every row, to avoid an extra scan of the text.
    """
    counts = (keyed_docs if keys is None else keys).groupBy(ROW_KEY).count()
    duplicate_keys = materialize(counts.filter(F.col("count") > 1).select(ROW_KEY))
    if duplicate_keys.isEmpty():
        return keyed_docs
    duplicate_keys = broadcast_if_small(duplicate_keys)
    deduplicated = keyed_docs.join(duplicate_keys, ROW_KEY, "left_semi").dropDuplicates(
        ROW_KEY
    )
    return keyed_docs.join(duplicate_keys, ROW_KEY, "left_anti").unionByName(
        deduplicated
    )


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``start``-``end`` intervals into a ``spans`` array for each group within a document.

    With starts and ends sorted independently, a new span begins exactly where a start is greater
    than the previous end.
    """
    starts, ends = F.col("starts"), F.col("ends")
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
    )
    merged_ends = F.filter(
        ends, lambda end, i: (i + 1 == F.size(ends)) | (F.get(starts, i + 1) > end)
    )
    merged = F.arrays_zip(merged_starts, merged_ends).cast(
        "array<struct<start: int, end: int>>"
    )
    bounds = (
        F.sort_array(F.collect_list(name)).alias(f"{name}s")
        for name in ("start", "end")
    )
    return spans.groupBy(*keys).agg(*bounds).select(*keys, merged.alias("spans"))


def total_span_length(spans: Column) -> Column:
    """Return the total length of an array of non-overlapping spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
