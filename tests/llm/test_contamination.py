"""Test phrase and proximity search against a brute-force scan of every start position."""

import random

import pytest

from meterworks.llm.contamination.index import build_postings, find_phrases
from meterworks.llm.contamination.leaks import drop_contaminated
from meterworks.session import default_settings
from meterworks.sources.sizes import BROADCAST_ROWS_CONF_KEY
from meterworks.sources.tables import create_small_dataframe
from tests.llm.corpus import collect_column_by_id, documents


def find_earliest_match_end(
    words: list[str], start: int, phrase: list[str]
) -> int | None:
    if not phrase or words[start] != phrase[0]:
        return None
    end = start
    for term in phrase:
        if term not in words[end:]:
            return None
        end = words.index(term, end) + 1
    return end


@pytest.mark.parametrize(
    ("slop", "settings"),
    [(0, {BROADCAST_ROWS_CONF_KEY: "0"}), (2, {})],
    ids=["exact", "proximity"],
)
def test_phrase_search_matches_brute_force(spark, slop, settings):
    rng = random.Random(slop)
    texts = [
        rng.choices("abcde", [8, 4, 2, 1, 1], k=rng.randint(0, 40)) for _ in range(40)
    ]
    phrases = [[], ["z", "a"], *(rng.choices("abcde", k=1 + n % 5) for n in range(30))]
    expected = [
        (doc_id, phrase_id, start, end, gaps)
        for doc_id, words in enumerate(texts)
        for phrase_id, phrase in enumerate(phrases)
        for start in range(len(words))
        if (end := find_earliest_match_end(words, start, phrase))
        if (gaps := end - start - len(phrase)) <= slop
    ]
    phrases_df = create_small_dataframe(
        spark, "phrase_id long, terms array<string>", enumerate(phrases)
    )
    with default_settings(spark, settings):
        matches_df = find_phrases(
            build_postings(documents(spark, map(", ".join, texts))), phrases_df, slop
        )
    assert (
        sorted(
            matches_df.select("doc_id", "phrase_id", "start", "end", "gaps").collect()
        )
        == expected
    )


def test_slop_matches_benchmark_item_with_inserted_word(spark):
    docs_df = documents(
        spark, ["What is, really, TWO plus two?", "Two plus two is what?", None]
    )
    benchmark_df = create_small_dataframe(
        spark, "item_id string, text string", [("sums", "what is two plus two")]
    )
    assert collect_column_by_id(
        drop_contaminated(docs_df, benchmark_df, slop=1), "doc_id"
    ) == [1, 2]
