"""Tests for language identification: exact inference and accuracy on held-out text.

The small tests use two synthetic languages.
"""

from __future__ import annotations

import zlib
from itertools import pairwise, product
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import lit

from assayer.llm.crf import forward_backward, forward_backward_chunked
from assayer.llm.jobs import document_languages
from assayer.llm.language_id import (
    identify_language,
    filter_by_language,
    label_words,
    train_language_model,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, with_conflicting_columns
from tests.support import assert_same_rows, column, frame, records, get_sample_dir

SYLLABLES = {"hill": "kra tor ung zek bru sch ma", "sea": "lia mé ou ain sol vi ma"}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (prose(150, seed, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(30)
    ]
    return frame(
        spark,
        "text string, lang string",
        [*rows, rows[0], (None, "sea"), ("123", "digits"), ("words", None)],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, documents_per_language=25)


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(1)
    lengths = np.array([2, 5, 1, 3])
    emissions = rng.normal(size=(3, lengths.sum()))
    transitions = rng.normal(size=(3, 3))
    expected = np.zeros_like(emissions)
    expected_pairs = np.zeros_like(transitions)
    for chain in np.split(np.arange(lengths.sum()), np.cumsum(lengths)[:-1]):
        paths = list(product(range(3), repeat=len(chain)))
        weights = np.exp(
            [
                emissions[path, chain].sum()
                + sum(map(transitions.item, pairwise(path)))
                for path in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            expected[path, chain] += probability
            for pair in pairwise(path):
                expected_pairs[pair] += probability

    marginals, pairs = forward_backward(emissions, transitions, lengths)
    assert marginals == pytest.approx(expected) and pairs == pytest.approx(
        expected_pairs
    )


@pytest.mark.parametrize("stickiness", [0, 3, 12])
@pytest.mark.parametrize("piece_words", [1, 4, 64])
def test_chunked_forward_backward_matches_unchunked(piece_words, stickiness):
    rng = np.random.default_rng(2)
    lengths = np.array([9, 1, 4, 200, 65])
    emissions = rng.normal(size=(3, lengths.sum()))
    transitions = rng.normal(size=(3, 3)) + stickiness * np.eye(3)
    expected, _ = forward_backward(emissions, transitions, lengths)
    assert forward_backward_chunked(
        emissions, transitions, lengths, piece_words
    ) == pytest.approx(expected, abs=1e-3)


def test_job_is_accurate_on_held_out_documents(spark):
    true_langs = {
        row["doc_id"]: row["lang"]
        for row in records(get_sample_dir("sf0.01"), "documents")
    }
    rows = document_languages(spark, get_sample_dir("sf0.01")).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(n, zlib.crc32(str(n).encode()) % 3 == 1) for n in true_langs],
    )
    assert (
        mean(row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out)
        >= 0.99
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_labels_code_switched_text_and_disambiguates_shared_words_by_context(
    spark, model
):
    segments = [
        (lang, prose(8, seed, SYLLABLES[lang]).split())
        for seed in range(100, 140)
        for lang in SYLLABLES
    ]
    true_langs = [lang for lang, words in segments for _ in range(len(words) + 1)]
    text = " ".join(" ".join([*words[:4], "ma", *words[4:]]) for _, words in segments)
    words = label_words(documents(spark, [(1, text)]), model).first().words

    results = [
        (word.word, word.lang == lang)
        for word, lang in zip(words, true_langs, strict=True)
    ]
    assert mean(is_correct for _, is_correct in results) >= 0.98
    assert mean(is_correct for word, is_correct in results if word == "ma") >= 0.9


def test_word_probability_is_independent_of_position(spark, model):
    texts = ["kratorung " * num_words + "ma" for num_words in range(250, 262)]
    labelled_texts = label_words(documents(spark, enumerate(texts)), model).collect()
    probabilities = [row.words[-1].probability for row in labelled_texts]
    assert max(probabilities) - min(probabilities) < 1e-3


def test_edge_case_rows_get_known_language_unless_they_have_no_letters(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (7, "́")])
    ).withColumn("score", lit("replaced"))
    rows = identify_language(docs, model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 1
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    assert identify_language(documents(spark, []), model).collect() == []


def test_filters_by_language_and_score_of_full_text(spark, model):
    hill_text, sea_text = (
        prose(2000, 77, syllables) for syllables in SYLLABLES.values()
    )
    docs = documents(
        spark,
        [
            (1, hill_text),
            (2, hill_text + sea_text * 20),
            (3, hill_text + sea_text),
            (4, "1 + 1"),
            (5, None),
        ],
    )
    assert column(filter_by_language(docs, model, min_score=0.8), "doc_id") == [1, 2]
    assert column(
        filter_by_language(docs, model, ["sea"], min_score=0.8), "doc_id"
    ) == [2]


def test_identical_texts_get_identical_predictions_in_large_batch(spark, model):
    texts = {lang: prose(5000, 5, syllables) for lang, syllables in SYLLABLES.items()}
    docs = frame(spark, "lang string, text string", list(texts.items()) * 200)
    counts_df = (
        identify_language(docs, model)
        .groupBy("lang", "lang_pred", "score")
        .count()
        .drop("score")
    )
    assert_same_rows(counts_df.collect(), [(lang, lang, 200) for lang in SYLLABLES])


def test_training_is_independent_of_partitioning(labelled, model):
    retrained = train_language_model(
        with_conflicting_columns(labelled).repartition(5), documents_per_language=25
    )
    assert retrained.languages == model.languages == ("hill", "sea")
    assert np.array_equal(retrained.labeller.weights, model.labeller.weights)


@pytest.mark.parametrize(
    ("rows", "answer"), [([], ("und", 0)), ([("a", "solo")], ("solo", 1))]
)
def test_handles_empty_or_single_row_training_set(spark, rows, answer):
    model = train_language_model(frame(spark, "text string, lang string", rows))
    docs = documents(spark, [(1, "word"), (2, "")], partitions=1)
    assert (
        tuple(identify_language(docs, model).filter("doc_id = 1").first()[2:]) == answer
    )
    assert column(filter_by_language(docs, model), "doc_id") == [1]
