"""Count corpus frequencies of query terms so that searches can start from the rarest term."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.operators.joins import join_lookup
from meterworks.sources.scratch import materialize
from meterworks.sources.sizes import is_broadcastable


def with_term_counts(
    query_terms: DataFrame, occurrences: DataFrame, term_col: str
) -> DataFrame:
    """Add a ``count`` column with each query term's number of occurrences, or 0 if it has none."""
    counts = materialize(
        prefilter_occurrences(occurrences, query_terms, term_col)
        .groupBy(term_col)
        .count()
    )
    return join_lookup(query_terms, counts, [term_col], "left").fillna(0, "count")


def prefilter_occurrences(
    occurrences: DataFrame, query_terms: DataFrame, term_col: str
) -> DataFrame:
    """Filter occurrences to the query terms, only if they can be broadcast to avoid a shuffle."""
    distinct_terms = query_terms.select(term_col).distinct()
    if not is_broadcastable(distinct_terms):
        return occurrences
    return occurrences.join(F.broadcast(distinct_terms), term_col, "left_semi")
