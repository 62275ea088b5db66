"""Toxicity by multiple-instance learning.

Labels exist for documents, but what offends is a sentence.  Every sentence gets
a probability from the words in it, and a document is toxic unless all of its
sentences are harmless: ``1 - prod(1 - p)``, a noisy-or.  Training follows the
gradient of that document score, which gives most credit to the sentences that
explain the label, and the trained sentence scores then locate the offence.

A long harmless text must not add up to a toxic one.  So only sentences with words
that were found to matter count, those with the same such words once, and only if
they are no unlikely offence (``LEAST``).
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.rows import documents, stored

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")
#: Letters of a longer word that stand for all its inflections.
STEM = 5

#: Labelled documents that a model is trained on, at most.
SAMPLE = 10_000
#: Sentences less likely to offend than this don't count towards a document's score.
LEAST = 0.05
#: How far a word's share among toxic documents must exceed that among others,
#: in standard errors.
EVIDENCE = 3.0


def terms(text: str) -> set[str]:
    """The distinct words of a text in lower case, and the stems of long ones,
    marked by a hyphen."""
    words = set(WORD.findall(text.lower()))
    return words.union([w[:STEM] + "-" for w in words if len(w) > STEM])


@dataclass(frozen=True)
class Model:
    """Log-odds of a sentence: ``bias`` plus the ``weights`` of its distinct
    words and stems (``terms``)."""

    bias: float
    weights: dict[str, float]

    def harmless(self, log_odds: float) -> float:
        """The logarithm of the probability that a sentence doesn't offend."""
        return -math.log1p(math.exp(min(log_odds, 30.0)))

    def sentence_scores(self, text: str) -> list[tuple[int, int, float, frozenset[str]]]:
        """``start, end, probability, weighed words`` of each sentence that has any."""
        found = []
        for m in SENTENCE.finditer(text):
            known = frozenset(self.weights.keys() & terms(m[0]))
            if known:
                odds = self.bias + sum(self.weights[w] for w in sorted(known))
                found.append((m.start(), m.end(), -math.expm1(self.harmless(odds)), known))
        return found

    def score(self, text: str | None, at_least: float = 0.5) -> tuple[float, list[tuple[int, int, float]]]:
        """The document's probability and its sentences scored ``at_least``."""
        text = text or ""
        found = [] if self.weights.keys().isdisjoint(terms(text)) else self.sentence_scores(text)
        likely = {known: p for *_, p, known in found if p >= LEAST}
        fine = self.harmless(self.bias) + sum(math.log1p(-min(p, 1 - 1e-12)) for p in likely.values())
        return -math.expm1(fine), [s[:3] for s in found if s[2] >= at_least]


def fit(toxic: np.ndarray, document: np.ndarray, word: np.ndarray, sentence: np.ndarray,
        n_words: int, steps: int = 600, rate: float = 0.3, decay: float = 0.3) -> tuple[float, np.ndarray]:
    """Bias and word weights for documents with labels ``toxic``.  Sentence ``i``
    belongs to ``document[i]``; ``word[k]`` occurs in ``sentence[k]``.  All sentences
    without weighed words count as one."""
    share = min(max(float(toxic.mean()), 1e-3), 0.5) if len(toxic) else 1e-3
    theta = np.zeros(n_words + 1)
    theta[-1] = math.log(0.1 * share)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1 if len(toxic) else 1):
        odds = theta[-1] + np.bincount(sentence, theta[word], minlength=len(document))
        p, base = 1 / (1 + np.exp(-odds)), 1 / (1 + math.exp(-theta[-1]))
        fine = np.exp(np.bincount(document, np.log1p(-p), minlength=len(toxic)) + math.log1p(-base))
        credit = np.where(toxic == 1, fine / np.maximum(1 - fine, 1e-9), -1.0)
        pull = credit[document] * p
        slope = np.append(np.bincount(word, pull[sentence], minlength=n_words), pull.sum() + credit.sum() * base)
        slope[:-1] -= decay * theta[:-1]
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        theta += rate / math.sqrt(step) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return float(theta[-1]), theta[:-1]


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """A model from the ``toxic`` labels (0 or 1) of ``labels``, matched by ``doc_id``.

    At most ``sample`` labelled documents, picked by a hash of their id, are
    used.  Candidate words are those markedly more frequent in toxic documents;
    the driver fits their weights from the different sets of them that the
    sentences of a document hold.  Of equal texts with different labels, the toxic
    label counts.  Without labels of both kinds the model has no words.
    """
    schema = pa.schema({"doc_id": pa.int64(), "sentence": pa.int64(), "word": pa.string()})

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                found = SENTENCE.findall(text or "") or [""]
                rows += [(doc_id, i, w) for i, s in enumerate(found) for w in {"", *terms(s)}]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 3, schema.types)], schema=schema)

    picked = labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    picked = stored(picked.orderBy(F.xxhash64("doc_id")).limit(sample), "labelled_sample")
    texts = docs.select("doc_id", "text").join(picked, "doc_id").groupBy("text").agg(
        F.max(F.struct("toxic", "doc_id")).alias("one")).select("one.*", "text")
    words = stored(texts.select("doc_id", "text").mapInArrow(split, "doc_id long, sentence long, word string").join(
        texts.select("doc_id", "toxic"), "doc_id"), "sentence_words")

    frequency = words.select("doc_id", "toxic", "word").distinct().groupBy("word").agg(
        F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    labelled = words.filter("word = ''").select("doc_id", "toxic").distinct().orderBy("doc_id").toArrow()
    ids, toxic = labelled["doc_id"].to_numpy(), labelled["toxic"].to_numpy().astype(np.int64)
    n_bad, n_good = int(toxic.sum()), int((1 - toxic).sum())
    if not n_bad or not n_good:
        return Model(math.log((n_bad + 0.5) / (n_good + 0.5)), {})
    pooled = (F.col("bad") + F.col("good")) / (n_bad + n_good)
    evidence = (F.col("bad") / n_bad - F.col("good") / n_good) / F.sqrt(pooled * (1 - pooled) * (1 / n_bad + 1 / n_good))
    chosen = frequency.filter(f"word <> '' AND bad > 1 AND bad + good < {n_bad + n_good}").filter(evidence > EVIDENCE).select("word")
    chosen = stored(chosen, "weighed_words").orderBy("word").toArrow()["word"].to_pylist()

    number = docs.sparkSession.createDataFrame(list(enumerate(chosen)), "number long, word string")
    held = words.join(number, "word").groupBy("doc_id", "sentence").agg(F.sort_array(F.collect_set("number")).alias("held"))
    sets = held.select("doc_id", "held").distinct().orderBy("doc_id", "held").toArrow()
    held = sets["held"].combine_chunks()
    sentence = np.repeat(np.arange(len(held)), np.asarray(held.value_lengths(), np.int64))
    bias, weights = fit(toxic, np.searchsorted(ids, sets["doc_id"].to_numpy()), held.flatten().to_numpy(), sentence, len(chosen))
    return Model(bias, {w: float(x) for w, x in zip(chosen, weights) if abs(x) > 0.01})


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score, offending`` per row of ``docs``: the probability that
    the text is toxic and its sentences that more likely offend than not, as
    ``start, end, score`` in characters.  NULL and empty texts count as one
    sentence without words."""
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scored = [model.score(t) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([s for s, _ in scored], pa.float64()),
                 pa.array([[dict(zip(("start", "end", "score"), x)) for x in found] for _, found in scored], pa.list_(span))],
                ["doc_id", "score", "offending"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rate, "doc_id long, score double, offending array<struct<start int, end int, score double>>")


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, kept from training."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the documents table by a model trained on labels outside the
    held-out fifth."""
    docs, labels = documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    model = train(docs, labels.filter(~held_out(F.col("doc_id"))))
    return score(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "offending")
