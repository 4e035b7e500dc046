"""Score documents for toxicity from the sentences in them.

Only whole documents are labelled.  A document is taken to be toxic if at
least one of its sentences is: its score is the noisy-or of the sentence
scores, and the sentence model is trained through that rule.  So the model
also tells which sentences are to blame.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestage.llm.labelled import labelled_sample, sigmoid
from carestage.llm.words import Words, chunks, hash_ranges, hash_words
from carestage.session import keep
from carestage.sources.tables import read_table

#: Labelled documents that the model is trained on, at most.
TRAINING_DOCUMENTS = 20_000
#: Word beginnings that the model knows, and documents each must occur in.
FEATURES, SUPPORT = 1_000, 3
#: Lengths of word beginnings in bytes; the last stands for the whole word.
_BEGINNINGS = (3, 4, 5, 6, 8, 1 << 20)
_ENDS_SENTENCE = np.isin(np.arange(256), [ord(c) for c in ".!?"])


def sentences(words: Words) -> np.ndarray:
    """The number of each word's sentence, counted over all texts.

    A sentence ends with a full stop, exclamation or question mark, at a line
    break or with the text.
    """
    n = len(words.hashes)
    breaks = np.zeros(n + 1, bool)
    breaks[1:] = _ENDS_SENTENCE[words.data[words.end - 1]] if n else False
    lines = np.append(0, np.cumsum(words.data == 10))
    breaks[1:n] |= lines[words.start[1:]] > lines[words.end[:-1]]
    breaks[words.first] = True
    return np.cumsum(breaks[:n]) - 1


def features(words: Words) -> np.ndarray:
    """Hashes of each word's beginnings, a row for each length."""
    return np.stack([hash_ranges(words.data, words.start, np.minimum(words.start + k, words.end)) for k in _BEGINNINGS]) if len(words.hashes) else np.zeros((len(_BEGINNINGS), 0), np.uint64)


@dataclass
class SentenceModel:
    """Weights of known word beginnings (sorted hashes) and of a sentence that has any.

    A sentence without known beginnings has a score of 0, so length alone
    makes no document toxic.
    """

    known: np.ndarray
    weights: np.ndarray
    base: float

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """(sentence, feature) pairs of the known beginnings, each pair once."""
        found = features(words)
        if not len(self.known) or not found.size:
            return np.zeros((2, 0), np.int64)
        place = np.minimum(np.searchsorted(self.known, found), len(self.known) - 1)
        hit = self.known[place] == found
        pairs = np.unique(np.broadcast_to(sentences(words), found.shape)[hit] * len(self.known) + place[hit])
        return pairs // len(self.known), pairs % len(self.known)

    def score(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score of each text, score of each sentence, and each sentence's text."""
        number = sentences(words)
        first_word = np.flatnonzero(np.diff(number, prepend=-1))
        text = np.searchsorted(words.first, first_word, "right") - 1
        sentence, feature = self.find(words)
        z = self.base + np.bincount(sentence, self.weights[feature], len(first_word))
        z[np.bincount(sentence, minlength=len(first_word)) == 0] = -np.inf
        clean = np.bincount(text, -np.logaddexp(0, z), len(words))
        return np.abs(np.expm1(clean)), np.exp(-np.logaddexp(0, -z)), text


def _frequencies(sample: DataFrame) -> DataFrame:
    """In how many toxic and other documents each word beginning occurs."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in chunks(batch["text"]):
                words = hash_words(batch["text"].slice(a, b - a), lower=True)
                found, y = features(words), batch["y"].to_numpy()[a:b]
                each = [np.unique(found[:, i:j]) for i, j in zip(words.first, words.first[1:], strict=False)]
                toxic, other = (np.unique(np.concatenate([np.zeros(0, np.uint64), *(e for e, t in zip(each, y, strict=True) if t == v)]), return_counts=True) for v in (1, 0))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.append(toxic[0], other[0]).view(np.int64)), pa.array(np.append(toxic[1], 0 * other[1])), pa.array(np.append(0 * toxic[1], other[1]))],
                    ["feature", "toxic", "other"],
                )

    return sample.select("text", "y").mapInArrow(tally, "feature long, toxic long, other long").groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def _bags(sample: DataFrame, model: SentenceModel) -> DataFrame:
    """Per document: y and its (sentence, feature) pairs."""

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in chunks(batch["text"]):
                words = hash_words(batch["text"].slice(a, b - a), lower=True)
                number = np.append(sentences(words), -1)
                n = [int(number[j - 1] - number[i] + 1) if j > i else 0 for i, j in zip(words.first, words.first[1:], strict=False)]
                sentence, feature = model.find(words)
                cuts = np.searchsorted(sentence, np.cumsum(n)[:-1])
                yield pa.RecordBatch.from_arrays(
                    [batch["y"].slice(a, b - a), pa.array([x.tolist() for x in np.split(sentence, cuts)], pa.list_(pa.int64())), pa.array([x.tolist() for x in np.split(feature, cuts)], pa.list_(pa.int64()))],
                    ["y", "sentences", "features"],
                )

    return sample.select("text", "y").mapInArrow(bags, "y int, sentences array<long>, features array<long>")


def _fit(bags: list, n_features: int, steps: int = 400, rate: float = 0.1, l2: float = 1e-4) -> tuple[np.ndarray, float]:
    """Maximise the likelihood of the document labels under the noisy-or (Adam)."""
    y = np.array([b.y for b in bags], float)
    doc = np.repeat(np.arange(len(bags)), [len(b.features) for b in bags])
    feature = np.array([f for b in bags for f in b.features], np.int64)
    _, first, sentence = np.unique(np.column_stack([doc, [s for b in bags for s in b.sentences]]).astype(np.int64), axis=0, return_index=True, return_inverse=True)
    sentence, owner = sentence.ravel(), doc[first]
    # each class counts as much as the other
    weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y).mean()) / len(y)
    w = np.append(np.zeros(n_features), -4.0)
    m, v = np.zeros((2, len(w)))
    for t in range(1, steps + 1):
        z = w[-1] + np.bincount(sentence, w[feature], len(owner))
        clean = np.bincount(owner, -np.logaddexp(0, z), len(y))
        p = np.maximum(-np.expm1(clean), 1e-12)
        pull = weight * np.where(y == 1, (1 - p) / p, -1)  # times a sentence's score: the slope at its logit
        slope = pull[owner] * sigmoid(z)
        g = np.append(np.bincount(feature, slope[sentence], n_features), slope.sum())
        g[:-1] -= l2 * w[:-1]
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w += rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-10)
    return w[:-1], float(w[-1])


def train_toxicity(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> SentenceModel:
    """Learn from at most ``limit`` labelled documents (doc_id, toxic 0 or 1).

    Without documents of both labels, the model calls nothing toxic.
    """
    sample = keep(labelled_sample(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), labels, "toxic", limit), "toxic-sample")
    sizes = {r.y: r["count"] for r in sample.groupBy("y").count().collect()}
    model = SentenceModel(np.zeros(0, np.uint64), np.zeros(0), -30.0)
    if not sizes.get(0) or not sizes.get(1):
        return model
    a, b = F.col("toxic") / sizes[1], F.col("other") / sizes[0]
    strength = (a - b) / F.sqrt((F.col("toxic") + F.col("other")) / sum(sizes.values()))
    best = _frequencies(sample).where(F.col("toxic") + F.col("other") >= SUPPORT).orderBy(strength.desc(), "feature").limit(FEATURES).select("feature").collect()
    model.known = np.sort(np.array([r.feature for r in best], np.int64).view(np.uint64))
    model.weights = np.zeros(len(model.known))
    model.weights, model.base = _fit(_bags(sample, model).collect(), len(model.known))
    return model


def score_toxicity(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """Score each row of ``docs``: doc_id, score, and its sentences that are likelier toxic than not."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in chunks(batch["text"]):
                texts = batch["text"].slice(a, b - a)
                words = hash_words(texts, lower=True)
                total, each, text = model.score(words)
                bad: list[list[str]] = [[] for _ in range(b - a)]
                if (each >= 0.5).any():
                    number, original = sentences(words), hash_words(texts).data
                    for s in np.flatnonzero(each >= 0.5):
                        i, j = np.searchsorted(number, [s, s + 1])
                        bad[text[s]].append(original[words.start[i] : words.end[j - 1]].tobytes().decode())
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(a, b - a), pa.array(total), pa.array(bad, pa.list_(pa.string()))], ["doc_id", "score", "sentences"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).mapInArrow(score, "doc_id long, score double, sentences array<string>")


def held_out(doc_id: str) -> Column:
    """A fifth of the documents, never used for training."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of each document, learned from four fifths of the labels."""
    docs, labels = (read_table(spark, sf_dir, t) for t in ("documents", "labels"))
    model = train_toxicity(docs, labels.where(~held_out("doc_id")))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences")
