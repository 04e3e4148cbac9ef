"""Toxic documents and the sentences that make them so, learned from document labels alone.

A document is a bag of sentences and toxic if one of them is.  A sentence's
score combines its words' weights by noisy-or, and a document's score its
sentences': 1 - (1 - leak) * product(1 - sentence score).  Weights are fitted to
document labels by expectation-maximisation; ``leak`` takes up labels that no
sentence explains.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.llm.work_tables import WorkFolder

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"\w+")
OUTPUT = "score double, offending array<struct<start:int,end:int,score:double>>"


def sentences(text: str) -> Iterator[tuple[int, int, set[str]]]:
    """Start, end and distinct lower-case words of each sentence."""
    for m in SENTENCE.finditer(text):
        yield m.start(), m.end(), set(WORD.findall(m.group().lower()))


class SentenceModel:
    """Word weights and leak of a fitted noisy-or."""

    def __init__(self, weights: dict[str, float], leak: float):
        self.weights = weights
        self.leak = leak

    def score(self, text: str | None, offending_from: float) -> tuple[float, list[tuple[int, int, float]]]:
        """The document's score, and the sentences that score ``offending_from`` or more."""
        total, offending = self.leak, []
        for start, end, words in sentences(text or ""):
            evidence = sum(map(self.weights.get, words, repeat(0.0)))
            if evidence:
                total += evidence
                if (p := float(-np.expm1(-evidence))) >= offending_from:
                    offending.append((start, end, p))
        return float(-np.expm1(-total)), offending


def fit_noisy_or(doc: np.ndarray, word: np.ndarray, count: np.ndarray, label: np.ndarray, words: int,
                 rounds: int = 300, prior: float = 0.5) -> tuple[np.ndarray, float]:
    """Weights per word and leak from (doc, word, sentences with it) entries and document labels.

    Each round shares a toxic document's expected number of causes among its
    words and the leak.  ``prior`` counts as so many sentences without effect.
    """
    weight, leak = np.full(words, 0.1), 0.01
    toxic = label > 0
    exposure = np.bincount(word, count, words) + prior
    for _ in range(rounds):
        load = leak + np.bincount(doc, count * weight[word], len(label))
        causes = np.where(toxic, 1 / -np.expm1(-load), 0)
        weight = weight * np.bincount(word, count * causes[doc], words) / exposure
        leak = leak * causes.sum() / (len(label) + prior)
    return np.where(weight < 0.01, 0, weight), leak


def train(docs: DataFrame, labels: DataFrame, may_learn: Column, work: WorkFolder,
          train_documents: int = 20_000, vocabulary: int = 2_000) -> SentenceModel:
    """Fit to at most ``train_documents`` labelled documents, chosen by a hash of their id.

    ``may_learn`` is a condition on ``labels``.  Repeated labels of a document
    count as toxic if one is; null labels are left out.  Word counts are taken
    in Spark; the driver gets counts of the ``vocabulary`` words that differ
    most between toxic and other documents.  Without labels nothing is toxic.
    """
    chosen = (
        labels.where(may_learn & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(train_documents)
    )
    # A few hundred kilobytes at most, by the limit above.
    chosen = work.save("training-labels", chosen)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        F.monotonically_increasing_id().alias("row"), "text", "toxic")

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, text, toxic in batch.itertuples(index=False):
                counts: dict[str, int] = {}
                for _, _, words in sentences(text or ""):
                    for w in words:
                        counts[w] = counts.get(w, 0) + 1
                yield pd.DataFrame({"row": row, "toxic": toxic, "word": ["", *counts], "n": [1, *counts.values()]})

    counts = work.save("word-counts", sample.mapInPandas(counted, "row long, toxic int, word string, n int"))
    a, b = F.count_if(F.col("toxic") > 0), F.count_if(F.col("toxic") <= 0)
    n_toxic, n_clean = counts.where("word = ''").agg(a, b).first()
    if not n_toxic:
        return SentenceModel({}, 0.0)
    share = F.lit(n_toxic / (n_toxic + n_clean))
    telling = (
        counts.where("word <> ''").groupBy("word").agg(a.alias("a"), (a + b).alias("n"))
        .where("n >= 3")
        # How far the word's toxic share lies above the usual one, in standard deviations.
        .withColumn("z", (F.col("a") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share) + 1e-9))
        .orderBy(F.desc("z"), "word").limit(vocabulary).select("word")
    )
    words = [r.word for r in telling.collect()]
    used = counts.join(F.broadcast(telling), "word").select("row", "word", "n").toPandas()
    rows = counts.where("word = ''").select("row", "toxic").toPandas()
    place, code = {r: i for i, r in enumerate(rows["row"])}, {w: i for i, w in enumerate(words)}
    weights, leak = fit_noisy_or(
        used["row"].map(place).to_numpy(dtype=np.int64), used["word"].map(code).to_numpy(dtype=np.int64),
        used["n"].to_numpy(dtype=float), rows["toxic"].to_numpy(), len(words))
    return SentenceModel({w: float(x) for w, x in zip(words, weights, strict=True) if x}, float(leak))


def with_toxicity(docs: DataFrame, model: SentenceModel, offending_from: float = 0.5) -> DataFrame:
    """``docs`` with a struct column ``toxicity``: the score (0 to 1), and start, end and score of offending sentences.

    Whole texts are scored; a null or empty text has the score of a text
    without evidence and no offending sentence.
    """

    @F.pandas_udf(OUTPUT)
    def scored(texts: pd.Series) -> pd.DataFrame:
        found = [model.score(t, offending_from) for t in texts]
        spans = [[{"start": s, "end": e, "score": p} for s, e, p in f[1]] for f in found]
        return pd.DataFrame({"score": [f[0] for f in found], "offending": spans})

    return docs.withColumn("toxicity", scored(docs["text"]))


def without_toxic(docs: DataFrame, model: SentenceModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score under ``threshold``, unchanged."""

    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t, 2.0)[0] < threshold for t in texts], dtype=bool)

    return docs.where(clean(docs["text"]))
