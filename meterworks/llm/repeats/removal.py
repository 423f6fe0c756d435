"""Substring deduplication by matching documents against suffix automata of reference shards.

Automata for the most heavily probed shards are broadcast, up to a fixed word budget, so their probe
excerpts need no shuffle. For a small corpus, all automata fit. Probes for each remaining shard are
shuffled to a task that builds its automaton, or salted across several tasks if there are many.
"""

import pickle
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.llm.batches import to_utf8_bytes
from meterworks.llm.documents import (
    ROW_KEY,
    total_span_length,
    deduplicate_rows,
    join_on_row_key,
    merge_spans,
    row_key,
    sanitize_text,
)
from meterworks.llm.repeats.automaton import SuffixAutomaton
from meterworks.llm.repeats.routing import WORD_PATTERN, route_to_shards
from meterworks.llm.steps import stored
from meterworks.operators.joins import join_lookup
from meterworks.sources.scratch import materialize

WINDOW_WORDS = 50
# An automaton uses about 400 bytes per word in memory, and a tenth of that in a broadcast.
SHARD_WORDS = 100_000
BROADCAST_WORDS = 1_000_000

_PROBE_WORDS_PER_SHARD_WORD = 20
_SPANS_SCHEMA = "_id_hash long, _text_hash long, start long, end long"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    shard_words: int = SHARD_WORDS,
    broadcast_words: int = BROADCAST_WORDS,
) -> DataFrame:
    """Add ``n_words``, ``removed_spans``, ``n_removed`` and the deduplicated ``kept_text``.

    A word and its trailing whitespace are removed if it is part of ``window`` consecutive words
    that also appear in a document with a smaller ``doc_id``. Matches are computed on the original
    input and do not depend on ``shard_words`` or ``broadcast_words``. Span offsets are in words.

    Rows with the same id are not matched against each other, and rows with a null id are excluded
    from matching on both sides. Null text has zero words and remains null.
    """
    spans = F.coalesce("removed_spans", F.array())
    return join_on_row_key(
        docs, _repeats(docs, window, shard_words, broadcast_words)
    ).withColumns(
        {
            "removed_spans": spans,
            "n_words": F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN)).cast(
                "long"
            ),
            "n_removed": total_span_length(spans),
            "kept_text": F.when(F.size(spans) > 0, _remove_spans(spans)).otherwise(
                F.col("text")
            ),
        }
    )


@stored
def _repeats(
    docs: DataFrame, window: int, shard_words: int, broadcast_words: int
) -> DataFrame:
    texts = docs.select("doc_id", *row_key(), sanitize_text().alias("text")).dropna()
    excerpts = materialize(
        route_to_shards(deduplicate_rows(texts), window, shard_words)
    )
    is_reference = F.col("is_reference")
    word_count = F.regexp_count("text", F.lit(" ")) + 1
    shard_stats = materialize(
        excerpts.groupBy("shard").agg(
            F.sum(F.when(is_reference, word_count)).alias("held"),
            F.sum(F.when(~is_reference, word_count)).alias("visiting"),
        )
    )
    hot_shards = shard_stats.orderBy(F.desc("visiting"), "shard").take(
        broadcast_words // shard_words
    )
    cumulative_words = accumulate(row.held for row in hot_shards)
    broadcast_shards = [
        row.shard
        for row, total in zip(hot_shards, cumulative_words)
        if total <= broadcast_words
    ]

    is_broadcast = F.col("shard").isin(broadcast_shards)
    num_tasks = F.ceil(F.col("visiting") / (shard_words * _PROBE_WORDS_PER_SHARD_WORD))
    spans = _match_broadcast(excerpts.filter(is_broadcast), window).union(
        _match_partitioned(
            excerpts.filter(~is_broadcast),
            shard_stats.withColumn("tasks", num_tasks),
            window,
        )
    )
    return merge_spans(spans, ROW_KEY).withColumnRenamed("spans", "removed_spans")


def _match_broadcast(excerpts: DataFrame, window: int) -> DataFrame:
    def build_serialized_automaton(references: pa.Table) -> pa.Table:
        serialized = pickle.dumps(tuple(_build_automaton(references)))
        return pa.table({"shard": references["shard"][:1], "automaton": [serialized]})

    references_by_shard = excerpts.filter("is_reference").groupBy("shard")
    automaton_rows = references_by_shard.applyInArrow(
        build_serialized_automaton, "shard long, automaton binary"
    ).collect()
    automata = excerpts.sparkSession.sparkContext.broadcast(dict(automaton_rows))

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(maxsize=1)
        def load_automaton(shard: int) -> SuffixAutomaton:
            return SuffixAutomaton(*pickle.loads(automata.value[shard]))

        for batch in batches:
            for shard in batch["shard"].unique().to_pylist():
                yield _spans(
                    load_automaton(shard),
                    batch.filter(pc.equal(batch["shard"], shard)),
                    window,
                )

    probes = excerpts.filter(~F.col("is_reference"))
    return probes.sortWithinPartitions("shard").mapInArrow(match_batches, _SPANS_SCHEMA)


def _match_partitioned(
    excerpts: DataFrame, shard_stats: DataFrame, window: int
) -> DataFrame:
    def match_group(group: pa.Table) -> pa.Table:
        automaton = _build_automaton(group.filter(group["is_reference"]))
        return pa.table(
            _spans(automaton, group.filter(pc.invert(group["is_reference"])), window)
        )

    all_salts = F.sequence(F.lit(0), F.col("tasks") - 1)
    probe_salt = F.array(F.pmod(F.xxhash64(*ROW_KEY), "tasks"))
    salt = F.explode(F.when(F.col("is_reference"), all_salts).otherwise(probe_salt))
    salted = join_lookup(excerpts, shard_stats, ["shard"], salt_by=ROW_KEY).withColumn(
        "task", salt
    )
    return salted.groupBy("shard", "task").applyInArrow(match_group, _SPANS_SCHEMA)


def _build_automaton(references: pa.Table) -> SuffixAutomaton:
    passages = (text.split() for text in to_utf8_bytes(references["text"]))
    return SuffixAutomaton.of(
        zip(references["doc_id"].to_pylist(), passages, strict=True)
    )


def _spans(
    automaton: SuffixAutomaton, probes: pa.Table | pa.RecordBatch, window: int
) -> pa.RecordBatch:
    columns = (probes[name].to_pylist() for name in (*ROW_KEY, "doc_id", "offset"))
    spans = [
        (*key, offset + start, offset + end)
        for text, *key, doc_id, offset in zip(
            to_utf8_bytes(probes["text"]), *columns, strict=True
        )
        for start, end in automaton.repeated_spans(text.split(), doc_id, window)
    ]
    span_type = pa.struct(dict.fromkeys((*ROW_KEY, "start", "end"), pa.int64()))
    return pa.RecordBatch.from_struct_array(pa.array(spans, span_type))


def _remove_spans(spans: Column) -> Column:
    """Return the text with the given word spans removed."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])

    def join_remaining_words(words: Column) -> Column:
        ends = F.concat(spans["start"], F.array(F.size(words)))
        slices = F.zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )
        return F.array_join(F.flatten(slices), "")

    # Wrap the tokens in a single-element array so the text is split once rather than once per span.
    tokens = F.regexp_extract_all(
        sanitize_text(), F.lit(rf"(?:\A\s+)?{WORD_PATTERN}\s*"), 0
    )
    return F.transform(F.array(tokens), join_remaining_words)[0]
