"""Tell good documents from poor ones by co-training two views of them.

One classifier sees what the text looks like, the other only what the page's
metadata says.  In each round either view labels the unlabelled documents that
it is sure of for the other one.  The calibrated verdicts are then combined.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestage.llm.labelled import fit_logistic, labelled_sample, logits, sigmoid
from carestage.llm.words import chunks, hash_words, numbers
from carestage.sources.tables import read_table

#: Labelled and unlabelled documents that the classifiers are trained on, at most (each).
TRAINING_DOCUMENTS = 20_000
#: Exchanges of labels, and how sure a view must be of a label it passes on.
ROUNDS, SURE = 3, 0.97
#: Documents at or above this score are good.
GOOD = 0.5

_BYTES = np.arange(256)
_CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _CAPITAL | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_STOP = np.isin(_BYTES, [ord(c) for c in ".,;:?'\"-()"])
_SIGN = (_BYTES > 32) & (_BYTES < 127) & ~_LETTER & ~_DIGIT & ~_STOP
_N_TEXT, _N_METADATA = 11, 3


def text_features(texts: pa.Array) -> np.ndarray:
    """What each text looks like: a row of shares and sizes."""
    out = np.zeros((len(texts), _N_TEXT))
    for a, b in chunks(texts):
        words = hash_words(texts.slice(a, b - a))
        first, n = words.first, np.maximum(np.diff(words.first), 1)

        def total(values: np.ndarray, first: np.ndarray = first) -> np.ndarray:
            return np.diff(np.append(0, np.cumsum(values))[first])

        def each(kind: np.ndarray, data: np.ndarray = words.data, ends: tuple = (words.start, words.end)) -> np.ndarray:
            sums = np.append(0, np.cumsum(kind[data]))
            return sums[ends[1]] - sums[ends[0]]

        letters, length = each(_LETTER), words.end - words.start
        n_letters = np.maximum(total(letters), 1)
        again = np.append(words.hashes[1:] == words.hashes[:-1], False)
        counts = [np.unique(words.hashes[i:j], return_counts=True)[1] for i, j in zip(first, first[1:], strict=False)]
        out[a:b] = np.column_stack([
            np.log1p(np.diff(first)),
            total(length) / n,
            [len(c) for c in counts] / np.sqrt(n),
            [c.max() if len(c) else 0 for c in counts] / n,
            total(again) / n,
            total(each(_CAPITAL)) / n_letters,
            total(each(_DIGIT)) / n_letters,
            total(each(_SIGN)) / n,
            total(letters == 0) / n,
            total(length <= 3) / n,
            total(each(_STOP)) / n,
        ])
    return out


def _metadata(*columns: Column) -> list[Column]:
    """The page's length and hashes of its language and source, as numbers."""
    n_chars, lang, source = columns
    return [F.log1p(F.greatest(F.coalesce(n_chars, F.lit(0)), F.lit(0))).cast("double"), (F.pmod(F.xxhash64(lang), F.lit(16))).cast("double"), (F.pmod(F.xxhash64(source), F.lit(64))).cast("double")]


@dataclass
class View:
    """Logistic regression on binned features, with calibrated logits."""

    edges: list[np.ndarray]
    weights: np.ndarray | None = None
    scale: np.ndarray | None = None

    @classmethod
    def of(cls, x: np.ndarray) -> View:
        return cls([np.unique(np.quantile(c, np.linspace(0, 1, 17)[1:-1])) if len(c) else np.zeros(0) for c in x.T])

    def _bins(self, x: np.ndarray) -> np.ndarray:
        return np.hstack([np.eye(len(e) + 1)[np.searchsorted(e, c, "right")] for e, c in zip(self.edges, x.T, strict=True)])

    def fit(self, x: np.ndarray, y: np.ndarray) -> None:
        self.weights = fit_logistic(self._bins(x), y)

    def calibrate(self, x: np.ndarray, y: np.ndarray) -> None:
        """Fit the logits to documents that the view was not trained on."""
        self.scale = fit_logistic(logits(self._bins(x), self.weights)[:, None], y, l2=1e-2)

    def logits(self, x: np.ndarray) -> np.ndarray:
        return logits(logits(self._bins(x), self.weights)[:, None], self.scale)


@dataclass
class QualityModel:
    text: View
    metadata: View
    prior: float  # log-odds of a good document

    def score(self, text: np.ndarray, metadata: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Chance of being good by text, by metadata and by both."""
        a, b = self.text.logits(text), self.metadata.logits(metadata)
        return sigmoid(a), sigmoid(b), sigmoid(a + b - self.prior)


def co_train(text: np.ndarray, metadata: np.ndarray, y: np.ndarray, more_text: np.ndarray, more_metadata: np.ndarray, rounds: int = ROUNDS) -> QualityModel:
    """Train both views on labelled documents and on each other's sure labels."""
    held = numbers(11, len(y)) % np.uint64(4) == 0  # for calibration
    if len(set(y[held])) < 2 or len(set(y[~held])) < 2:
        held[:] = False
    known, check = (~held, held) if held.any() else (~held, ~held)
    views = View.of(text), View.of(metadata)
    labelled, pool = (text, metadata), (more_text, more_metadata)
    taught: list[np.ndarray] = [np.full(len(more_text), -1) for _ in views]  # by the other view
    for turn in range(rounds + 1):
        for view, x, more, labels in zip(views, labelled, pool, taught, strict=True):
            view.fit(np.vstack([x[known], more[labels >= 0]]), np.append(y[known], labels[labels >= 0]))
            view.calibrate(x[check], y[check])
        if turn < rounds and len(more_text):
            for view, more, labels in zip(views, pool, reversed(taught), strict=True):
                p = sigmoid(view.logits(more))
                labels[:] = np.where(p >= SURE, 1, np.where(p <= 1 - SURE, 0, -1))
    share = y.mean()
    return QualityModel(*views, float(np.log(share / (1 - share))))


def train_quality(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> QualityModel | None:
    """Train on at most ``limit`` labelled (quality 0 or 1) and as many other documents.

    Without documents of both labels there is nothing to learn: None.
    """
    docs = docs.select("doc_id", "text", "n_chars", "lang", "source")
    pool = docs.select("doc_id").where("doc_id IS NOT NULL").join(labels.select("doc_id"), "doc_id", "left_anti").withColumn("free", F.lit(-1))
    rows = labelled_sample(docs, labels, "quality", limit).unionByName(labelled_sample(docs, pool, "free", limit))
    seen = rows.select("y", _text_udf()(F.coalesce(F.col("text"), F.lit(""))).alias("text"), F.array(*_metadata(*map(F.col, ("n_chars", "lang", "source")))).alias("metadata")).collect()
    y, text, metadata = np.array([r.y for r in seen]), np.array([r.text for r in seen]).reshape(-1, _N_TEXT), np.array([r.metadata for r in seen]).reshape(-1, _N_METADATA)
    known = y >= 0
    if len(set(y[known])) < 2:
        return None
    return co_train(text[known], metadata[known], y[known], text[~known], metadata[~known])


def _text_udf():
    @F.arrow_udf("array<double>")
    def features(text: pa.Array) -> pa.Array:
        x = text_features(text)
        return pa.ListArray.from_arrays(np.arange(0, x.size + 1, _N_TEXT, dtype=np.int32), pa.array(x.ravel()))

    return features


def quality_scores(model: QualityModel | None, text: Column, n_chars: Column, lang: Column, source: Column) -> Column:
    """Struct (text, metadata, score): the chance that a document is good by each view and by both.

    NULL counts as empty text, as length 0 or as a language or source of its
    own.  Without a model every document is good.
    """
    kind = "struct<text:double, metadata:double, score:double>"
    if model is None:
        return F.struct(*(F.lit(1.0).alias(c) for c in ("text", "metadata", "score")))

    @F.arrow_udf(kind)
    def score(text: pa.Array, *metadata: pa.Array) -> pa.Array:
        found = model.score(text_features(text), np.column_stack([m.to_numpy(zero_copy_only=False) for m in metadata]))
        return pa.StructArray.from_arrays([pa.array(x) for x in found], ["text", "metadata", "score"])

    return score(F.coalesce(text, F.lit("")), *_metadata(n_chars, lang, source))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier, trained on ``labels``, calls good."""
    model = train_quality(docs, labels)
    return docs.where(quality_scores(model, *(docs[c] for c in ("text", "n_chars", "lang", "source")))["score"] >= GOOD)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each document the chance that it is good, by text, by metadata and by both, and the verdict."""
    docs = read_table(spark, sf_dir, "documents")
    model = train_quality(docs, read_table(spark, sf_dir, "labels"))
    scored = docs.select("doc_id", quality_scores(model, *(docs[c] for c in ("text", "n_chars", "lang", "source"))).alias("by"))
    return scored.select("doc_id", F.col("by.text").alias("text_score"), F.col("by.metadata").alias("metadata_score"), "by.score", (F.col("by.score") >= GOOD).alias("kept"))
