"""A quality score for texts: an additive model over counts of characters, words and lines."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.additive_model import AdditiveModel, fit
from shelfmark.llm.common import id_hash_mod, labelled_sample, read

FEATURES = ("log_bytes", "log_words", "word_length", "upper", "digits", "sentence_marks", "other_marks", "non_ascii",
            "distinct_words", "top_word", "repeated_lines", "line_length", "marked_words", "lone_marks")
TRAIN_ROWS = 20_000
HELD_OUT_FOLD = (4, 2)
ACCEPT_FROM = 0.7

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LOWER = (_BYTES >= 97) & (_BYTES <= 122)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_SENTENCE = np.isin(_BYTES, list(b".,;:?'\"()-"))
_OTHER = (_BYTES > 32) & (_BYTES < 127) & ~(_UPPER | _LOWER | _DIGIT | _SENTENCE)
_MARKS = bytes(_BYTES[_OTHER].tolist())


def text_features(text: bytes | None) -> list[float]:
    """The values named in ``FEATURES``; a null text counts as empty."""
    text = text or b""
    words = text.split()
    count = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    n, n_words = max(len(text), 1), max(len(words), 1)
    letters = max(int(count[_UPPER | _LOWER].sum()), 1)
    common = Counter(words)
    lines = [line for line in text.split(b"\n") if line]
    marked = sum(k for w, k in common.items() if w[-1:] in _MARKS)
    lone = sum(k for w, k in common.items() if not w.strip(_MARKS))
    return [np.log1p(len(text)), np.log1p(len(words)), len(text) / n_words, count[_UPPER].sum() / letters,
            count[_DIGIT].sum() / n, count[_SENTENCE].sum() / n, count[_OTHER].sum() / n, count[128:].sum() / n,
            len(common) / n_words ** 0.8, max(common.values(), default=0) / n_words,
            1 - len(set(lines)) / max(len(lines), 1), np.log1p(n / max(len(lines), 1)), marked / n_words, lone / n_words]


def _matrix(texts: pa.Array) -> np.ndarray:
    return np.array([text_features(t) for t in texts.to_pylist()], float).reshape(-1, len(FEATURES))


def fit_quality_model(docs: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> AdditiveModel:
    """Learn from at most ``train_rows`` labelled documents; only their feature rows reach the driver."""

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array(list(_matrix(texts)), pa.list_(pa.float64()))

    sample = labelled_sample(docs, labels, "quality", train_rows, "quality")
    rows = sample.select(features(F.col("text").cast("binary")).alias("x"), "label").collect()
    # Sorted, so that the order in which tasks end can't change the model.
    data = np.array(sorted([*r.x, r.label] for r in rows), float).reshape(-1, len(FEATURES) + 1)
    return fit(data[:, :-1], data[:, -1])


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """The probability that a text is of good quality, for empty and null texts too."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(_matrix(texts)), pa.float64())

    return score.asNondeterministic()(text.cast("binary"))


def training_labels(labels: DataFrame) -> DataFrame:
    """The labels of the folds that the model may learn from."""
    modulus, held_out = HELD_OUT_FOLD
    return labels.where(id_hash_mod(F.col("doc_id"), modulus) != held_out)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document; ``held_out`` marks those never learned from."""
    docs = read(spark, folder, "documents")
    model = fit_quality_model(docs, training_labels(read(spark, folder, "labels")))
    modulus, held_out = HELD_OUT_FOLD
    return (docs.select("doc_id", quality_score(F.col("text"), model).alias("score"))
            .select("doc_id", (id_hash_mod(F.col("doc_id"), modulus) == held_out).alias("held_out"), "score",
                    (F.col("score") >= ACCEPT_FROM).cast("int").alias("predicted")))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` that a model trained on ``labels`` scores ``ACCEPT_FROM`` or more."""
    model = fit_quality_model(docs, training_labels(labels))
    return docs.where(quality_score(F.col("text"), model) >= ACCEPT_FROM)
