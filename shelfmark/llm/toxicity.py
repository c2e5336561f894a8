"""Toxic spans and document scores from a conditional random field.

Documents are labelled, words aren't, so words are tagged first: within toxic documents, a
word is tagged if it or its beginning occurs far more often in toxic documents than in others.
The random field learns from these tags and gives every word of a text its probability of
being toxic in context. A logistic curve over their sum of squares and their maximum, fitted to the
document labels, turns them into the document's score.
"""

from __future__ import annotations

import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm import chain_crf
from shelfmark.llm.common import id_hash_mod, labelled_sample, read

TRAIN_ROWS = 10_000
TRAIN_WORDS = 80
SEGMENT_WORDS = 40
HELD_OUT_FOLD = (5, 0)
TOXIC_FROM = 0.5
#: A beginning is telling if seen in so many toxic documents, and so many times as often as in others.
LEAST_DOCUMENTS, LEAST_RATIO = 3, 20
RESULT = "score double, spans array<struct<start: long, end: long, probability: double>>"

_WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    """The lower-case words of a text, one for each word of the text as given."""
    text = text or ""
    lower = text.lower()
    if len(lower) != len(text):  # some capitals have lower-case forms of two characters
        lower = "".join(c if len(c.lower()) > 1 else c.lower() for c in text)
    return _WORD.findall(lower)


class ToxicityModel:
    def __init__(self, crf: chain_crf.ChainCrf, curve: tuple[float, ...]):
        self.crf, self.curve = crf, curve

    def tag(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The probabilities of all words, end to end, and the number of words of each text."""
        logits = [self.crf.logits(words_of(t)) for t in texts]
        lengths = np.array([len(x) for x in logits], np.int64)
        return self.crf.marginals(np.concatenate([np.zeros(0), *logits]), lengths), lengths

    @staticmethod
    def summary(p: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Per text the logs of its squared probabilities' sum and of the highest probability.

        Squares keep the many small probabilities of a long text from adding up.
        """
        out = np.zeros((len(lengths), 2))
        some = lengths > 0
        if some.any():
            first = (np.cumsum(lengths) - lengths)[some]
            out[some] = np.column_stack([np.add.reduceat(p * p, first), np.maximum.reduceat(p, first)])
        return np.log(out + 1e-3)

    def score(self, summary: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.curve[0] + summary @ np.array(self.curve[1:]))))

    @staticmethod
    def spans(text: str, p: np.ndarray) -> list[dict]:
        """Words that are toxic rather than not, by their offsets in ``text``."""
        toxic = np.flatnonzero(p >= TOXIC_FROM)
        if not len(toxic):
            return []
        places = [m.span() for m in _WORD.finditer(text)]
        return [{"start": places[k][0], "end": places[k][1], "probability": float(p[k])} for k in toxic]


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> tuple[float, ...]:
    """Newton's method for a small regularised logistic regression.

    Examples of label 1, the rarer, weigh somewhat more: by the fourth root of the labels' ratio.
    """
    weight = np.where(y > 0, (max((y <= 0).sum(), 1) / max((y > 0).sum(), 1)) ** 0.25, 1.0)
    x = np.column_stack([np.ones(len(x)), x])
    w, pull = np.zeros(x.shape[1]), np.eye(x.shape[1]) * ridge
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + pull, x.T @ (weight * (y - p)) - pull @ w)
    return tuple(w.tolist())


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> ToxicityModel:
    """Learn from at most ``train_rows`` labelled documents.

    Telling words are counted over their whole texts. The random field is fitted to segments of
    at most ``TRAIN_WORDS`` words of each, those with telling words first, then any by a hash.
    Without toxic examples every score is near zero.
    """
    sample = labelled_sample(docs, labels, "toxic", train_rows, "toxicity")
    telling = {r.key for r in telling_keys(sample).collect()}

    @F.arrow_udf("array<struct<words: string, tags: array<int>>>")
    def segments(texts: pa.Array, toxic: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("words", pa.string()), ("tags", pa.list_(pa.int32()))]))
        return pa.array([tagged_segments(t, y, telling) for t, y in zip(texts.to_pylist(), toxic.to_pylist(), strict=True)],
                        kind)

    rows = sample.select(F.explode(segments("text", "label")).alias("s")).select("s.*").collect()
    rows.sort()
    crf = chain_crf.fit([r.words.split(" ") for r in rows], [np.array(r.tags) for r in rows])
    model = ToxicityModel(crf, (0.0, 0.0, 0.0))

    @F.arrow_udf("array<double>")
    def summary(texts: pa.Array) -> pa.Array:
        return pa.array(list(model.summary(*model.tag(texts.to_pylist()))), pa.list_(pa.float64()))

    seen = sorted((*r.x, r.label) for r in sample.select(summary("text").alias("x"), "label").collect())
    data = np.array(seen, float).reshape(-1, 3)
    return ToxicityModel(crf, _logistic(data[:, :2], data[:, 2]) if data[:, 2].any() else (-5.0, 0.0, 0.0))


def telling_keys(sample: DataFrame) -> DataFrame:
    """The words and beginnings that mark toxic documents in a labelled sample: (key)."""

    def count(batches):
        for batch in batches:
            seen = Counter(), Counter()
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist(), strict=True):
                seen[label > 0].update({k for w in set(words_of(text)) for k in chain_crf.keys_of(w)})
            keys = sorted(seen[0].keys() | seen[1].keys())
            yield pa.RecordBatch.from_pydict({"key": keys, "other": [seen[0][k] for k in keys],
                                              "toxic": [seen[1][k] for k in keys]})

    of = sample.agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("other")).first()
    share = max(of.toxic or 0, 1) / max(of.other or 0, 1)
    return (sample.select("text", "label").mapInArrow(count, "key string, other long, toxic long").groupBy("key")
            .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
            .where((F.col("toxic") >= LEAST_DOCUMENTS)
                   & (F.col("toxic") >= LEAST_RATIO * share * (F.col("other") + 0.5))).select("key"))


def tagged_segments(text: str | None, toxic: int, telling: set[str]) -> list[dict]:
    """The segments of a text to learn from, with a tag for each word. Those of harmless texts show telling words in harmless use."""
    words = words_of(text)
    tells = [int(not telling.isdisjoint(chain_crf.keys_of(w))) for w in words]
    parts = [(" ".join(words[k:k + SEGMENT_WORDS]), tells[k:k + SEGMENT_WORDS]) for k in range(0, len(words), SEGMENT_WORDS)]
    parts.sort(key=lambda p: (-sum(p[1]), crc32(p[0].encode())))
    return [{"words": w, "tags": [t * int(toxic > 0) for t in tells]} for w, tells in parts[:TRAIN_WORDS // SEGMENT_WORDS]]


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """For each text, also empty or null ones, its score and the offsets of its toxic words."""

    @F.arrow_udf(RESULT)
    def tagged(texts: pa.Array) -> pa.Array:
        texts = texts.to_pylist()
        p, lengths = model.tag(texts)
        scores, ends = model.score(model.summary(p, lengths)), np.cumsum(lengths)
        spans = [model.spans(t or "", p[e - n:e]) for t, e, n in zip(texts, ends, lengths, strict=True)]
        span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("probability", pa.float64())])
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(spans, pa.list_(span))],
                                          names=["score", "spans"])

    return tagged.asNondeterministic()(text)


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score and toxic words of every document; ``held_out`` marks those never learned from."""
    docs = read(spark, folder, "documents")
    modulus, held_out = HELD_OUT_FOLD
    labels = read(spark, folder, "labels").where(id_hash_mod(F.col("doc_id"), modulus) != held_out)
    model = fit_toxicity_model(docs, labels)
    return (docs.select("doc_id", toxicity(F.col("text"), model).alias("t"))
            .select("doc_id", (id_hash_mod(F.col("doc_id"), modulus) == held_out).alias("held_out"), "t.score",
                    (F.col("t.score") >= TOXIC_FROM).cast("int").alias("predicted"), "t.spans"))
