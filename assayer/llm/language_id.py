"""Word-level language identification with a conditional random field (CRF), aggregated per document.

The CRF is trained on a bounded sample of labelled documents. Each has a single language label, so their
passages are concatenated into sequences with occasional language switches, from which the transitions
are learned. The model is then broadcast to label every word of every text without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    ceil,
    col,
    create_map,
    explode,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    row_number,
    size,
    xxhash64,
)

from assayer.functions.columns import helper_name, named
from assayer.llm.crf import WordLabeller
from assayer.llm.frames import text_or_empty
from assayer.llm.tasks import make_arrow_udf, lengths_to_offsets, slice_batch
from assayer.runtime import spread

UNDETERMINED = "und"
# Each language adds half a megabyte of weights, so this bounds the broadcast size.
MAX_LANGUAGES = 256

_LETTER = r"\p{L}"
_WORD_SEPARATOR = r"[^\p{L}\p{M}]+"
# A training passage starts at a letter, spans about 80 characters, and extends to the end of a word.
_PASSAGE = r"(?s)\p{L}.{0,80}\p{L}{0,40}"
_PASSAGES_PER_SEQUENCE = 4
_OVERSAMPLE_MARGIN = 16
# Inference uses dozens of times the memory of the input texts, so each batch is processed in slices.
_BYTES_PER_BATCH = 2**20


@dataclass(frozen=True)
class LanguageModel:
    """The trained languages in ascending order and their CRF labeller, which is None if there are no languages."""

    languages: tuple[str, ...]
    labeller: WordLabeller | None


def train_language_model(
    docs: DataFrame,
    *,
    documents_per_language: int = 600,
    passages_per_document: int = 8,
    seed: int = 0,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Train a model on the rows that have a language label and at least one letter. Duplicate rows count once.

    At most ``documents_per_language`` texts per language are sampled by hash. Each contributes at most
    ``passages_per_document`` passages of up to 121 characters, spaced evenly across the text.
    The result is independent of row order. If no rows are usable, the model has no languages.
    """
    rows = docs.select(
        named(language_column).cast("string").alias("language"),
        _to_valid_utf8(text_column).alias("text"),
    )
    labelled = rows.filter(col("language").isNotNull() & col("text").rlike(_LETTER))
    sample = _sample_passages(
        labelled, documents_per_language, passages_per_document, seed
    )
    words, word_counts = _words(sample["passage"].combine_chunks())
    if not len(words):
        return LanguageModel((), None)
    languages, labels = np.unique(sample["language"].to_numpy(), return_inverse=True)

    # Half of the passages form monolingual sequences, and the other half form mixed-language sequences.
    rng = np.random.default_rng(seed)
    monolingual, mixed = np.array_split(rng.permutation(np.flatnonzero(word_counts)), 2)
    passage_indices = np.concatenate(
        [monolingual[np.argsort(labels[monolingual], kind="stable")], mixed]
    )
    sequences = np.split(
        passage_indices,
        range(_PASSAGES_PER_SEQUENCE, len(passage_indices), _PASSAGES_PER_SEQUENCE),
    )
    rng.shuffle(sequences)
    order = np.concatenate(sequences)
    lengths = np.array([word_counts[sequence].sum() for sequence in sequences])
    training_words = (
        pa.LargeListArray.from_arrays(lengths_to_offsets(word_counts), words)
        .take(order)
        .flatten()
    )
    labeller = WordLabeller.fit(
        training_words,
        np.repeat(labels[order], word_counts[order]),
        lengths,
        len(languages),
    )
    return LanguageModel(tuple(languages), labeller)


def identify_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the language with the largest expected fraction of words, and that fraction as ``score``.

    Predictions depend only on the text, and ties resolve to the first language. The result is ``und``
    with a score of 0 if the text has no letters or the model has no languages.
    """
    prediction_col = helper_name("verdict")
    scored = _with_prediction(
        docs,
        model,
        text_column,
        prediction_col,
        _detect_document_languages,
        "lang string, score double",
    )
    return scored.withColumns(
        {
            "lang_pred": col(prediction_col)["lang"],
            "score": col(prediction_col)["score"],
        }
    ).drop(prediction_col)


def label_words(
    docs: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    output: str = "words",
) -> DataFrame:
    """Add an array of words in text order: the lowercased ``word``, its most likely ``lang`` and its ``probability``."""
    result_type = "array<struct<word string, lang string, probability double>>"
    return _with_prediction(
        docs, model, text_column, output, _detect_word_languages, result_type
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    *,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows predicted to be in one of ``languages`` with a score of at least ``min_score``, unchanged.

    ``languages`` defaults to all of the model's languages. Texts without letters are always dropped.
    If the model has no languages, all other rows are kept.
    """
    if model.labeller is None:
        return docs.filter(text_or_empty(text_column).rlike(_LETTER))
    prediction_col = helper_name("verdict")
    scored = _with_prediction(
        docs,
        model,
        text_column,
        prediction_col,
        _detect_document_languages,
        "lang string, score double",
    )
    is_target_language = col(prediction_col)["lang"].isin(
        list(model.languages if languages is None else languages)
    )
    score = col(prediction_col)["score"]
    return scored.filter(is_target_language & (score > 0) & (score >= min_score)).drop(
        prediction_col
    )


def _sample_passages(
    labelled: DataFrame, max_documents: int, max_passages: int, seed: int
) -> pa.Table:
    """Sample passages per language. Texts are first downsampled to about twice the sample size to bound the shuffle."""
    hashed = labelled.withColumn("draw", xxhash64(lit(seed), "text") / 2.0**64 + 0.5)
    doc_counts = (
        hashed.groupBy("language")
        .agg(approx_count_distinct("draw"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"a model can learn at most {MAX_LANGUAGES} languages")
    target_count = 2 * (max_documents + _OVERSAMPLE_MARGIN)
    fractions = create_map(
        *(
            lit(item)
            for language, count in doc_counts
            for item in (language, target_count / count)
        )
    )
    downsampled = hashed.filter(
        col("draw") <= fractions.cast("map<string, double>")[col("language")]
    )

    extracted = downsampled.select(
        "language",
        "draw",
        regexp_extract_all("text", lit(_PASSAGE), 0).alias("passages"),
    )
    stride = ceil(size("passages") / max_passages)
    candidates = extracted.withColumn(
        "passages", F.filter("passages", lambda _, index: index % stride == 0)
    ).distinct()
    ranked = candidates.withColumn(
        "rank", row_number().over(Window.partitionBy("language").orderBy("draw"))
    )
    sample = ranked.filter(col("rank") <= max_documents).select(
        "language", explode("passages").alias("passage")
    )
    return sample.toArrow().sort_by(
        [("language", "ascending"), ("passage", "ascending")]
    )


def _to_valid_utf8(column: str) -> Column:
    return make_valid_utf8(text_or_empty(column))


def _with_prediction(
    docs: DataFrame,
    model: LanguageModel,
    text_column: str,
    output: str,
    kernel: Callable,
    result_type: str,
) -> DataFrame:
    spark = docs.sparkSession
    predict_udf = make_arrow_udf(
        spark,
        partial(_apply_in_slices, kernel, spark.sparkContext.broadcast(model)),
        result_type,
    )
    return spread(docs).withColumn(output, predict_udf(_to_valid_utf8(text_column)))


def _apply_in_slices(
    kernel: Callable, model: Broadcast[LanguageModel], texts: pa.Array
) -> pa.Array:
    slices = list(
        slice_batch(texts, pc.binary_length(texts).to_numpy(), _BYTES_PER_BATCH)
    ) or [texts]
    return pa.concat_arrays([kernel(model, batch) for batch in slices])


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the lowercased words of all texts, and the word count of each text."""
    cleaned_texts = pc.if_else(
        pc.match_substring_regex(texts, _LETTER), texts, ""
    ).cast(pa.string())
    tokens = pc.split_pattern_regex(pc.utf8_lower(cleaned_texts), _WORD_SEPARATOR)
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    row_indices = pc.list_parent_indices(tokens).to_numpy()[is_word]
    return tokens.flatten().filter(is_word), np.bincount(
        row_indices, minlength=len(texts)
    )


def _compute_word_probabilities(
    model: LanguageModel, words: pa.Array, word_counts: np.ndarray
) -> np.ndarray:
    """Return a (languages, words) probability matrix, or one row of zeros for `UNDETERMINED` if the model is empty."""
    if model.labeller is None or not len(words):
        return np.zeros((1, len(words)), np.float32)
    return model.labeller.probabilities(words, word_counts[word_counts > 0])


def _detect_document_languages(
    model: Broadcast[LanguageModel], texts: pa.Array
) -> pa.Array:
    words, word_counts = _words(texts)
    row_indices = np.repeat(np.arange(len(texts)), word_counts)
    totals = np.array(
        [
            np.bincount(row_indices, probs, len(texts))
            for probs in _compute_word_probabilities(model.value, words, word_counts)
        ]
    )
    languages = pa.array([*model.value.languages, UNDETERMINED])
    best_indices = np.where(word_counts > 0, totals.argmax(axis=0), len(languages) - 1)
    scores = np.minimum(totals.max(axis=0) / np.maximum(word_counts, 1), 1.0).round(4)
    return pa.StructArray.from_arrays(
        [languages.take(best_indices), scores], ["lang", "score"]
    )


def _detect_word_languages(
    model: Broadcast[LanguageModel], texts: pa.Array
) -> pa.Array:
    words, word_counts = _words(texts)
    probabilities = _compute_word_probabilities(model.value, words, word_counts)
    languages = pa.array([*model.value.languages, UNDETERMINED]).take(
        probabilities.argmax(axis=0)
    )
    confidence = np.minimum(probabilities.max(axis=0), 1.0, dtype=np.float64).round(4)
    labelled = pa.StructArray.from_arrays(
        [words, languages, confidence], ["word", "lang", "probability"]
    )
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(word_counts), pa.int32()), labelled
    )
