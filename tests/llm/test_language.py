import re

import numpy as np
import pytest

from listenlab.llm import language
from listenlab.llm.language import NgramEncoder, train_language_identifier
from tests.llm.support import make_documents_df, with_conflicting_columns
from tests.support import assert_rows_equal, make_df, collect_tuples

# Synthetic sentences written for these tests.
TRAINING_SAMPLES = [
    (
        "en",
        "The weather this morning was rather cold, and the children walked through the woods.",
    ),
    (
        "en",
        "Nothing that they had thought about would have changed what the others were doing.",
    ),
    (
        "de",
        "Das Wetter war heute ziemlich schlecht, und die Kinder gingen durch den dichten Wald.",
    ),
    (
        "de",
        "Nichts, worüber sie nachgedacht hatten, hätte sich für die anderen geändert.",
    ),
    ("ru", "Погода сегодня утром была довольно холодной, и дети шли через лес."),
]


def make_labelled_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "lang string, text string", rows)
    ).repartition(3)


def reference_profile(encoder, text):
    normalized = " ".join(["", *re.findall(r"[^\W\d_]+", text.lower()), ""]).ljust(
        encoder.ngram
    )
    packed = encoder.letter_vectors(np.array([ord(letter) for letter in normalized]))
    vectors = 1 - 2 * np.unpackbits(packed, axis=1).astype(int)
    n = encoder.ngram
    profile = np.zeros(encoder.dimensions, int)
    for i in range(len(normalized) - n + 1 if normalized.strip() else 0):
        profile += np.prod(
            [np.roll(vectors[i + j], 8 * (n - 1 - j)) for j in range(n)], axis=0
        )
    return profile


@pytest.fixture(scope="module")
def identifier(spark):
    invalid_rows = [(None, "unlabelled"), ("en", None), ("xx", "123")]
    return train_language_identifier(
        make_labelled_df(spark, TRAINING_SAMPLES + TRAINING_SAMPLES[:1] + invalid_rows)
    )


@pytest.mark.parametrize("ngram", [1, 3, 4])
def test_profile_is_sum_of_ngram_vectors(monkeypatch, ngram):
    monkeypatch.setattr(language, "_NGRAMS_PER_STEP", 16)
    encoder = NgramEncoder(dimensions=128, ngram=ngram)
    texts = ["", "a", "42!", *(text for _, text in TRAINING_SAMPLES), "漢字 🌙 abc"]
    profiles = encoder.profiles([text.encode() for text in texts])
    assert np.array_equal(
        profiles, [reference_profile(encoder, text) for text in texts]
    )


def test_prototype_is_sum_of_training_profiles_for_language(identifier):
    assert identifier.languages == ("de", "en", "ru")
    texts = [
        text for lang, text in TRAINING_SAMPLES + TRAINING_SAMPLES[:1] if lang == "en"
    ]
    expected = sum(reference_profile(identifier.encoder, text) for text in texts)
    assert np.array_equal(identifier.prototypes[1], expected)


def test_identifies_language_of_unseen_and_edge_case_texts(spark, identifier):
    expected = [
        ("THEY WALKED WITH THE OTHER CHILDREN", "en"),
        ("die anderen Kinder hatten nichts " * 30_000, "de"),
        ("дети шли утром", "ru"),
        ("дети шли утром", "ru"),
        *((text, "und") for text in (None, "", " \n", "12 + 3 = 15 🌙")),
    ]
    predictions = identifier.identify(
        make_documents_df(spark, [(None, text) for text, _ in expected])
    )
    assert_rows_equal(predictions.select("text", "lang_pred"), expected)
    for lang, score in collect_tuples(predictions, "lang_pred", "score"):
        assert score == 0 if lang == "und" else 0.2 < score <= 1


def test_keep_recognized_filters_by_language(spark, identifier):
    rows = list(
        enumerate(["the woods", "die Kinder", "これは日本語の文章です", "1234", None])
    )
    docs = make_documents_df(spark, rows)
    assert_rows_equal(
        identifier.keep_recognized(docs),
        collect_tuples(make_documents_df(spark, rows[:2])),
    )
    assert collect_tuples(
        identifier.keep_recognized(docs, languages=["de"]), "doc_id"
    ) == [(1,)]
    assert (
        identifier.keep_recognized(make_documents_df(spark, [(1, "Qux.")])).count() == 1
    )
    assert_rows_equal(identifier.identify(make_documents_df(spark, [])), [])


def test_ties_break_alphabetically_and_empty_training_set_predicts_und(spark):
    docs = make_documents_df(spark, [(1, "same words")])
    tied_model = train_language_identifier(
        make_labelled_df(spark, [("b", "same words"), ("a", "same words")])
    )
    assert_rows_equal(
        tied_model.identify(docs).select("lang_pred", "score"), [("a", 1.0)]
    )
    empty_model = train_language_identifier(make_labelled_df(spark, []))
    assert_rows_equal(
        empty_model.identify(docs).select("lang_pred", "score"), [("und", 0.0)]
    )
    assert_rows_equal(empty_model.keep_recognized(docs), [])
