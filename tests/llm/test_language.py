"""Test trigram profiles against their hypervector definition, and language identification."""

from collections import Counter

import numpy as np
import pytest

from meterworks.llm import language
from meterworks.llm.language import (
    LetterEncoder,
    fit_language_model,
    identify_languages,
    letter_vector,
)
from meterworks.sources.tables import create_small_dataframe
from tests.llm.corpus import collect_column_by_id, documents, prose


def make_labelled_df(spark, rows):
    return create_small_dataframe(spark, "text string, lang string", rows)


def test_profile_is_weighted_sum_of_rotated_letter_vector_products():
    text = f"{prose(0, 3000)}, 42 ÜBER\n{prose(1, 50, 'ru')}"
    normalized = f" {prose(0, 3000)} über {prose(1, 50, 'ru')} "
    signs = {
        letter: 1 - 2 * letter_vector(ord(letter), 100).astype(int)
        for letter in set(normalized)
    }
    expected = sum(
        round(count**0.5)
        * np.roll(signs[first], 2)
        * np.roll(signs[middle], 1)
        * signs[last]
        for (first, middle, last), count in Counter(
            zip(normalized, normalized[1:], normalized[2:])
        ).items()
    )
    for batch in ([text], ["αβγ", text]):
        encoder = LetterEncoder(batch, 100)
        assert encoder.bundle(*encoder.trigrams(text)).tolist() == expected.tolist()


def test_prototypes_are_partition_independent_and_classify_short_texts(spark):
    languages = ["de", "en", "ru"]
    train_df = make_labelled_df(
        spark,
        [(prose(seed, 80, lang), lang) for lang in languages for seed in range(9)],
    )
    model = fit_language_model(train_df.repartition(5))
    assert (
        model.prototypes == fit_language_model(train_df.coalesce(1)).prototypes
    ).all()
    test_df = documents(
        spark, [*(prose(99, 3, lang) for lang in languages), "12 !", "\u0301", None]
    )
    assert collect_column_by_id(identify_languages(test_df, model), "lang_pred") == [
        *languages,
        "und",
        "und",
        "und",
    ]


def test_ties_break_alphabetically_and_training_ignores_texts_without_letters(spark):
    model = fit_language_model(
        make_labelled_df(spark, [("same", "b"), ("same", "a"), ("1", "c"), ("x", None)])
    )
    assert model.languages == ["a", "b"]
    (row,) = identify_languages(documents(spark, ["Same!"]), model).collect()
    assert (row.lang_pred, row.score) == ("a", pytest.approx(1))


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1 different"):
        fit_language_model(make_labelled_df(spark, [("one", "en"), ("eins", "de")]))
