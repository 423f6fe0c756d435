"""Positional inverted index over documents, with batch phrase search.

The index is a postings table that keeps the input's partitioning by document. Building it needs no
shuffle, and frequent terms cause no skew. Persist the index to reuse it across searches.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterworks.llm.documents import (
    ROW_KEY,
    ascii_lower,
    deduplicate_rows,
    row_key,
    sanitize_text,
)
from meterworks.llm.rarity import prefilter_occurrences, with_term_counts
from meterworks.llm.steps import stored
from meterworks.operators.joins import join_lookup
from meterworks.sources.scratch import materialize
from meterworks.sources.sizes import broadcast_if_small

# Matches runs of ASCII letters, ASCII digits and any non-ASCII characters.
WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"

_CANDIDATE_KEY = [*ROW_KEY, "phrase_id", "start"]


def words(text: Column) -> Column:
    """Tokenize text into words, preserving case. An index term is an ASCII-lowercased word."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def build_postings(docs: DataFrame) -> DataFrame:
    """Return the ``term`` at each document ``position``. Duplicate rows are indexed once."""
    unique_docs = deduplicate_rows(docs.select("doc_id", "text", *row_key()))
    tokens = unique_docs.select(
        "*", F.posexplode(words(sanitize_text())).alias("position", "word")
    )
    return tokens.select(
        ascii_lower(F.col("word")).alias("term"), "doc_id", *ROW_KEY, "position"
    )


@stored
def find_phrases(postings: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Find all occurrences of each phrase, given as a unique ``phrase_id`` and a ``terms`` array.

    Terms must appear in order, with at most ``slop`` intervening words in total. Returns one row
    per document, phrase and ``start``, with the earliest ``end`` (exclusive) and the number of
    intervening words as ``gaps`` (0 for an exact match). Empty phrases never match.

    Subtracting a term's offset from its positions gives the candidate phrase starts. Candidates
    from the two rarest terms are intersected first, so the longer postings lists of the other
    terms are joined only for the remaining documents.
    """
    phrase_terms = _rank_terms_by_rarity(postings, phrases)
    rank = F.col("rank")
    shifts = F.explode(F.lit(list(range(slop + 1))))
    is_first = rank == 1
    is_second = rank == F.least("length", F.lit(2))
    candidates = materialize(
        join_lookup(postings, phrase_terms.filter(rank <= 2), ["term"])
        .withColumn("shift", shifts)
        .withColumn("start", F.col("position") - F.col("offset") - F.col("shift"))
        .select(
            *_CANDIDATE_KEY, is_first.alias("is_first"), is_second.alias("is_second")
        )
        # Partition by document so that its rows stay together and compress well in the shuffle.
        .repartition(*ROW_KEY)
        .groupBy(_CANDIDATE_KEY)
        .agg((F.bool_or("is_first") & F.bool_or("is_second")).alias("agreed"))
        .filter("agreed")
        .select(_CANDIDATE_KEY)
    )

    candidate_docs = broadcast_if_small(
        materialize(candidates.select(ROW_KEY).distinct())
    )
    expected_postings = (
        join_lookup(candidates, phrase_terms, ["phrase_id"])
        .withColumn("shift", shifts)
        .withColumn("position", F.col("start") + F.col("offset") + F.col("shift"))
    )
    actual_postings = prefilter_occurrences(
        postings.join(candidate_docs, ROW_KEY, "left_semi"), phrase_terms, "term"
    )
    return (
        expected_postings.join(actual_postings, [*ROW_KEY, "position", "term"])
        .groupBy("doc_id", *_CANDIDATE_KEY, "length")
        .agg(
            _greedy_match_end(F.collect_list(F.struct("offset", "shift"))).alias(
                "chain"
            )
        )
        .filter(F.col("chain.offset") == F.col("length") - 1)
        .select(
            "doc_id",
            *_CANDIDATE_KEY,
            (F.col("start") + F.col("length") + F.col("chain.shift")).alias("end"),
            F.col("chain.shift").alias("gaps"),
        )
    )


def _rank_terms_by_rarity(postings: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return each phrase's terms with their ``offset`` and ``rank``, where rank 1 is the rarest.

    Phrases with a term that is missing from the corpus are dropped.
    """
    length = F.size("terms").alias("length")
    exploded_terms = F.posexplode("terms").alias("offset", "term")
    phrase_terms = materialize(phrases.select("phrase_id", length, exploded_terms))
    phrase_window = Window.partitionBy("phrase_id")
    return materialize(
        with_term_counts(phrase_terms, postings, "term")
        .withColumn(
            "rank", F.row_number().over(phrase_window.orderBy("count", "offset"))
        )
        .withColumn("least", F.min("count").over(phrase_window))
        .filter(F.col("least") > 0)
        .select(*phrase_terms.columns, "rank")
    )


def _greedy_match_end(hits: Column) -> Column:
    """Greedily match terms in order and return the last matched hit.

    Matching starts at the first term with shift 0 and takes the earliest hit of each next term.
    """

    def extend_match(last_hit: Column, hit: Column) -> Column:
        in_order = F.when(hit.offset == 0, hit.shift == 0).otherwise(
            hit.shift >= last_hit.shift
        )
        return F.when((hit.offset == last_hit.offset + 1) & in_order, hit).otherwise(
            last_hit
        )

    initial = F.struct(F.lit(-1).alias("offset"), F.lit(0).alias("shift"))
    return F.aggregate(F.sort_array(hits), initial, extend_match)
