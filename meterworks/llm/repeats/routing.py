"""Select reference excerpts and route probe excerpts to the shards they may match.

Matching every document against automata of the whole corpus would take quadratic time. Instead,
each window gets a seed: its minimizer, the smallest hash of any shorter n-gram within it. Identical
windows share a seed, and consecutive windows usually do too; such a run forms a passage. A passage
whose seed appears in no other document has no duplicates and is skipped. The rest are matched
against the first document with the same seed.

This resolves passages identical to the first occurrence. The others may also match each other, so
they are routed again with full-window hashes as seeds. Each seed is only aggregated to its first
document, so even one shared by a third of the corpus does not cause skew.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from meterworks.llm.batches import to_list_array, to_utf8_bytes, with_arrow_columns
from meterworks.llm.documents import ROW_KEY, total_span_length, merge_spans
from meterworks.operators.joins import find_hot_keys
from meterworks.sources.scratch import materialize
from meterworks.sources.sizes import broadcast_if_small

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# References are sharded in chunks of this many windows so that no single document can skew a shard.
_WINDOWS_PER_CHUNK = 10_000
_PASSAGE_FIELDS = ("start", "end", "seed", "wording")


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def route_to_shards(texts: DataFrame, window: int, shard_words: int) -> DataFrame:
    """Return excerpts of distinct documents, tagged with ``shard`` and ``is_reference``.

    Every window that also occurs in a document with a smaller id is covered by an excerpt routed to
    a shard containing such an occurrence. Each shard has about ``shard_words`` reference words.
    """
    full_texts = texts.withColumn("offset", F.lit(0))
    coarse_passages = _assign_passage_owners(
        _extract_passages(full_texts, window, seed_words=(window + 1) // 2)
    )
    candidate_keys = broadcast_if_small(
        materialize(coarse_passages.select(ROW_KEY).distinct())
    )
    candidate_docs = materialize(texts.join(candidate_keys, ROW_KEY, "left_semi"))

    unresolved = _extract_excerpts(
        candidate_docs, merge_spans(coarse_passages.filter("differs"), ROW_KEY)
    )
    passages = coarse_passages.union(
        _assign_passage_owners(_extract_passages(unresolved, window, seed_words=window))
    )

    references = merge_spans(passages.filter("is_reference"), ROW_KEY)
    num_shards = (
        references.agg(F.sum(total_span_length(F.col("spans")))).first()[0] or 0
    ) // shard_words + 1
    routed = passages.filter(F.col("is_reference") | F.col("is_later"))
    routed = routed.withColumn("shard", F.pmod("owner", F.lit(num_shards)))
    return _extract_excerpts(
        candidate_docs, merge_spans(routed, [*ROW_KEY, "shard", "is_reference"])
    )


def _extract_passages(excerpts: DataFrame, window: int, seed_words: int) -> DataFrame:
    """Return one row per passage with its document span, ``seed`` and ``wording`` content hash."""
    coefficients = (
        np.random.default_rng(0).integers(2**64, size=window, dtype=np.uint64) | 1
    )

    def split_batch(texts: pa.Array) -> list[pa.Array]:
        passage_arrays = [
            _split_passages(text.split(), coefficients, seed_words)
            for text in to_utf8_bytes(texts)
        ]
        structs = pa.StructArray.from_arrays(
            list(np.hstack(passage_arrays)), _PASSAGE_FIELDS
        )
        return [
            to_list_array(structs, [passages.shape[1] for passages in passage_arrays])
        ]

    schema = f"passages array<struct<{', '.join(f'{name}: long' for name in _PASSAGE_FIELDS)}>>"
    passages_df = with_arrow_columns(excerpts, F.col("text"), split_batch, schema)
    passages_df = passages_df.select(*ROW_KEY, "doc_id", "offset", F.inline("passages"))
    bounds = {
        name: (F.col(name) + F.col("offset")).cast("int") for name in ("start", "end")
    }
    return materialize(passages_df.withColumns(bounds).drop("offset"))


def _split_passages(
    words: list[bytes], coefficients: np.ndarray, seed_words: int
) -> np.ndarray:
    window = len(coefficients)
    if len(words) < window:
        return np.empty((len(_PASSAGE_FIELDS), 0), np.int64)
    word_hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    ngram_hashes = np.convolve(word_hashes, coefficients[:seed_words], "valid").view(
        np.int64
    )
    seeds = sliding_window_view(ngram_hashes, len(words) - window + 1).min(axis=0)
    is_start = np.append(True, seeds[1:] != seeds[:-1])
    is_start[::_WINDOWS_PER_CHUNK] = True
    starts = np.flatnonzero(is_start)
    window_hashes = np.convolve(word_hashes, coefficients, "valid").view(np.int64)
    content_hashes = np.add.reduceat(window_hashes ^ window_hashes >> 32, starts)
    ends = np.append(starts[1:], len(seeds)) + window - 1
    return np.stack([starts, ends, seeds[starts], content_hashes])


def _assign_passage_owners(passages: DataFrame) -> DataFrame:
    """Keep passages with a shared seed, setting ``owner`` to its chunk in the first document."""
    chunk_id = F.xxhash64(*ROW_KEY, F.floor(F.col("start") / _WINDOWS_PER_CHUNK))
    # Both ``min_by`` calls see rows in the same order, so they break doc_id ties the same way.
    aggregations = {
        "first": F.min("doc_id"),
        "last": F.max("doc_id"),
        "owner": F.min_by(chunk_id, "doc_id"),
        "first_wording": F.min_by("wording", "doc_id"),
    }
    # Aggregate the few hot seeds and broadcast the results. All other seeds take a single shuffle.
    hot_seeds = F.broadcast(find_hot_keys(passages, ["seed"], passages.count()))
    hot_groups = passages.join(hot_seeds, "seed", "left_semi").groupBy("seed")
    hot_stats = materialize(
        hot_groups.agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    window_exprs = {
        name: expr.over(Window.partitionBy("seed"))
        for name, expr in aggregations.items()
    }
    cold_passages = (
        passages.join(hot_seeds, "seed", "left_anti")
        .repartition("seed")
        .withColumns(window_exprs)
    )
    return materialize(
        cold_passages.unionByName(passages.join(F.broadcast(hot_stats), "seed"))
        .filter(F.col("first") < F.col("last"))
        .select(
            *ROW_KEY,
            "start",
            "end",
            "owner",
            (chunk_id == F.col("owner")).alias("is_reference"),
            (F.col("doc_id") > F.col("first")).alias("is_later"),
            (F.col("wording") != F.col("first_wording")).alias("differs"),
        )
    )


def _extract_excerpts(texts: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Return the ``text`` and ``offset`` of each span, splitting each document only once."""
    extra_cols = [name for name in spans_df.columns if name not in (*ROW_KEY, "spans")]
    requests = F.collect_list(F.struct(*extra_cols, "start", "end")).alias("requests")
    requests_by_doc = (
        spans_df.select("*", F.inline("spans")).groupBy(ROW_KEY).agg(requests)
    )
    start = F.col("start")
    excerpt = F.array_join(F.slice("words", start + 1, F.col("end") - start), " ")
    return (
        texts.join(requests_by_doc, ROW_KEY)
        .withColumn("words", words(F.col("text")))
        .select(*ROW_KEY, "doc_id", "words", F.inline("requests"))
        .select(
            *ROW_KEY,
            "doc_id",
            *extra_cols,
            start.alias("offset"),
            excerpt.alias("text"),
        )
    )
