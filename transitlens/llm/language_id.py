"""Language identification with string kernels.

Two texts are alike if they share many distinct character n-grams of one to
three characters, whatever their counts: the blended-spectrum presence kernel.
The kernel is approximated on landmark texts (Nystrom), and a ridge regression
for each language against the others is fitted on that approximation.  Since
n-grams are hashed to a fixed number of columns, kernel values with all
landmarks and the regressions fold into one matrix, and a batch of documents is
scored by one product.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COLUMNS = 1 << 16
#: Odd multipliers that spread n-grams of one to three characters over 32 bits.
SPREAD = [np.uint32(m) for m in (2654435761, 2246822519, 3266489917)]
UNKNOWN = "und"
#: Documents scored by one matrix product.
TOGETHER = 64


def presence(text: str, row: np.ndarray) -> None:
    """Set the columns of the text's n-grams in ``row``."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    gram = np.zeros(len(chars), dtype=np.uint32)
    for n, spread in enumerate(SPREAD):
        if n >= len(chars):
            break
        gram = (gram[: len(chars) - n] + chars[n:]) * spread
        gram ^= gram >> np.uint32(15)
        row[gram >> np.uint32(16)] = 1


def presence_rows(texts: list[str]) -> np.ndarray:
    rows = np.zeros((len(texts), COLUMNS), dtype=np.uint8)
    for text, row in zip(texts, rows, strict=True):
        presence(text, row)
    return rows


def kernel(rows: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Shared distinct n-grams over the geometric mean of both texts' distinct n-grams."""
    norms = np.sqrt(rows.sum(1, dtype=float))[:, None] * np.sqrt(landmarks.sum(1, dtype=float))[None, :]
    flat = landmarks.astype(np.float32).T
    shared = np.concatenate([rows[i : i + TOGETHER].astype(np.float32) @ flat for i in range(0, len(rows), TOGETHER)])
    return shared / np.maximum(norms, 1)


class LanguageModel:
    """Languages and one weight column for each, over n-gram columns."""

    def __init__(self, languages: list[str], weights: np.ndarray, bias: np.ndarray):
        self.languages = languages
        self.weights = weights
        self.bias = bias

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))] if self.languages else []
        for at in range(0, len(known), TOGETHER):
            batch = known[at : at + TOGETHER]
            rows = presence_rows([texts[i] for i in batch])
            found = rows.astype(np.float32) @ self.weights / np.sqrt(rows.sum(1, dtype=float))[:, None] + self.bias
            for i, best, score in zip(batch, found.argmax(1), found.max(1), strict=True):
                names[i], scores[i] = self.languages[best], float(np.clip(score, 0, 1))
        return names, scores


def fit(rows: np.ndarray, languages: list[str], landmarks: int = 256, ridge: float = 0.001) -> LanguageModel:
    """Fit on presence rows of texts and their languages.  Landmarks are the first rows of each language in turn."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((COLUMNS, 0), np.float32), np.zeros(0))
    turn = pd.Series(languages).groupby(languages).cumcount().to_numpy()
    marks = rows[np.argsort(turn, kind="stable")[:landmarks]]
    values, vectors = np.linalg.eigh(kernel(marks, marks))
    kept = values > 1e-6 * values[-1]
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    features = kernel(rows, marks) @ whiten
    target = (np.array(languages)[:, None] == np.array(names)[None, :]).astype(float)
    # Languages count alike, however many of the texts are theirs.
    balance = (target / target.sum(0)).sum(1) * len(rows) / len(names)
    centre = (balance[:, None] * features).mean(0)
    level = (balance[:, None] * target).mean(0)
    centred = features - centre
    normal = centred.T @ (balance[:, None] * centred) + ridge * len(rows) * np.eye(features.shape[1])
    solved = np.linalg.solve(normal, centred.T @ (balance[:, None] * (target - level)))
    per_mark = whiten @ solved / np.sqrt(marks.sum(1, dtype=float))[:, None]
    weights = marks.T.astype(np.float32) @ per_mark.astype(np.float32)
    return LanguageModel(names, weights, level - centre @ solved)


def train(docs: DataFrame, may_learn: Column, train_documents: int = 2_000) -> LanguageModel:
    """Fit on about ``train_documents`` documents that ``may_learn`` allows, shared equally among their languages.

    They are chosen by a hash of id and text; a rarer language gives all it has.
    The driver gets each one's distinct n-gram columns as bits, never its text.
    """
    known = docs.where(may_learn & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "text", "lang")
    counts = {r.lang: r.n for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return fit(np.zeros((0, COLUMNS), np.uint8), [])
    share = F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, train_documents / len(counts) / n)])
    draw = F.pmod(F.xxhash64("doc_id", F.crc32("text")), F.lit(1 << 30)) / float(1 << 30)

    @F.pandas_udf("binary")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series([np.packbits(presence_rows([t])).tobytes() for t in texts])

    sample = known.where(draw < share[F.col("lang")]).select("lang", bits("text").alias("bits"), draw.alias("draw"))
    sample = sample.toPandas().sort_values(["draw", "lang"])
    rows = np.unpackbits(np.frombuffer(b"".join(sample["bits"]), np.uint8)).reshape(-1, COLUMNS)
    return fit(rows, sample["lang"].tolist())


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with a struct column ``language`` of ``name`` and ``score`` (0 to 1).

    A text that is null or has no letter gets ``und`` and 0.
    """

    @F.pandas_udf("name string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        names, scores = model.predict(texts.tolist())
        return pd.DataFrame({"name": names, "score": scores})

    return docs.withColumn("language", predicted(docs["text"]))
