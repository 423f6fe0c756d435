"""Flag or drop documents that share a word n-gram with a benchmark item."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.llm.contamination.index import (
    WORD_PATTERN,
    build_postings,
    find_phrases,
    words,
)
from meterworks.llm.documents import (
    ROW_KEY,
    ascii_lower,
    total_span_length,
    join_on_row_key,
    filter_documents,
    merge_spans,
    sanitize_text,
)
from meterworks.llm.steps import stored
from meterworks.operators.joins import join_lookup
from meterworks.sources.scratch import materialize

WINDOW_WORDS = 10


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Add ``n_words``, ``hit_spans``, ``n_hit``, ``item_ids`` and ``contaminated``.

    Searches for every ``window`` consecutive words of each item, or the whole item if it is
    shorter, allowing up to ``slop`` intervening words. Spans are word offsets covering all matches,
    and ``item_ids`` holds the sorted, distinct IDs of the matched items. Null text has no words.
    Items with a null ID contribute to the spans but are omitted from ``item_ids``.
    """
    contamination = _find_contamination(docs, benchmark, window, slop)
    spans = F.coalesce("hit_spans", F.array())
    return join_on_row_key(docs, contamination).withColumns(
        {
            "hit_spans": spans,
            "item_ids": F.coalesce("item_ids", F.array()),
            "n_words": F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN)).cast(
                "long"
            ),
            "n_hit": total_span_length(spans),
            "contaminated": F.size(spans) > 0,
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop the documents that ``flag_contamination`` marks as contaminated."""
    is_clean = ~F.col("contaminated")
    return filter_documents(
        docs, lambda df: flag_contamination(df, benchmark, window, slop), is_clean
    )


@stored
def _find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int, slop: int
) -> DataFrame:
    windows = materialize(_windows(benchmark, window))
    phrases = windows.select("phrase_id", "terms").distinct()
    matches = find_phrases(materialize(build_postings(docs)), phrases, slop)

    matched_items = (
        join_lookup(
            matches.select(*ROW_KEY, "phrase_id").distinct(),
            windows.drop("terms"),
            ["phrase_id"],
        )
        .groupBy(ROW_KEY)
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    return (
        merge_spans(matches, ROW_KEY)
        .withColumnRenamed("spans", "hit_spans")
        .join(matched_items, ROW_KEY)
    )


def _windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the distinct sliding windows of words in each benchmark item.

    Identical windows share a ``phrase_id``, so each is searched for only once.
    """
    last_start = F.greatest(F.size("words") - window + 1, F.lit(1))
    terms = F.slice("words", F.col("first"), window)
    return (
        benchmark.select("item_id", words(ascii_lower(sanitize_text())).alias("words"))
        .withColumn("first", F.explode(F.sequence(F.lit(1), last_start)))
        .select("item_id", F.xxhash64(terms).alias("phrase_id"), terms.alias("terms"))
        .distinct()
    )
