"""Packing documents' tokens into fixed-length sequences by harmonic classes.

A sequence of ``capacity`` tokens takes exactly k pieces of class k: those longer
than capacity/(k+1) and no longer than capacity/k.  A piece's sequence follows
from its number in its class, so workers need not agree on open sequences.  To
leave little padding, documents are cut so that pieces nearly fill their class.
"""

from __future__ import annotations

import string
import zlib
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlens.llm.running_totals import running_totals
from transitlens.llm.work_tables import WorkFolder

#: Bytes of words and ids that a worker remembers.
REMEMBERED = 192 << 20
#: ASCII punctuation but the apostrophe, which may begin a token with letters.
STOPS = string.punctuation.replace("'", "").encode()
PIECES = "array<struct<start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint,ids:binary>>"


class WordIds:
    """Token ids as little-endian 32-bit bytes, for a lower-casing tokenizer that drops white space.

    Such a tokenizer treats words apart, so a word that is remembered isn't
    encoded again.  Unknown words are encoded in one text.  Words of letters end
    with a token that marks a word's end; others stand between special tokens.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.border, token = next(iter(self.tokenizer.get_added_tokens_decoder().items()))
        self.between = f" {token.content} "
        suffix = self.tokenizer.model.end_of_word_suffix
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.closes[[i for t, i in vocabulary.items() if suffix and t.endswith(suffix)]] = True
        #: Words since the memory was last half full, and those before: what is not met again in between is forgotten.
        self.known: dict[bytes, bytes] = {}
        self.earlier: dict[bytes, bytes] = {}
        self.size = 0

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")

    def _remember(self, words: list[str], ids: np.ndarray, ends: list[int], gap: int) -> None:
        """``words[i]`` has the ids up to ``ends[i]``, and ``gap`` ids lie between two words."""
        raw, start = ids.tobytes(), 0
        for word, end in zip(words, ends, strict=True):
            key = word.encode()
            self.known[key] = raw[4 * start : 4 * end]
            self.size += len(key) + 4 * (end - start) + 170
            start = end + gap

    def _learn(self, words: list[str]) -> None:
        plain = [w for w in words if w.isalpha()]
        ids = self._ids(" ".join(plain))
        ends = (np.flatnonzero(self.closes[ids]) + 1).tolist()
        if len(ends) == len(plain):
            self._remember(plain, ids, ends, 0)
            words = [w for w in words if not w.isalpha()]
        # Where a letter's lower case has more than letters, a word may end several times.
        if words:
            ids = self._ids(self.between.join(words))
            self._remember(words, ids, [*np.flatnonzero(ids == self.border).tolist(), len(ids)], 1)

    def encode(self, text: bytes) -> bytes:
        if b"<|" in text:  # may name a special token, which case and borders would change
            return self._ids(text.decode()).tobytes()
        words = text.lower().split()
        if self.size > REMEMBERED // 2:
            self.earlier, self.known, self.size = self.known, {}, 0
        known = self.known
        if new := set(words).difference(known):
            again = {w: self.earlier[w] for w in new if w in self.earlier}
            known.update(again)
            self.size += 250 * len(again)
            new.difference_update(again)
            # Stops after a letter are tokens of their own.
            parts = {w: (base, w[len(base) :]) for w in new if (base := w.rstrip(STOPS)) != w and base.decode().lower()[-1:].isalpha()}
            alone = (new - parts.keys()) | {p for pair in parts.values() for p in pair if p not in known}
            if alone:
                self._learn([w.decode() for w in alone])
            known.update({w: known[base] + known[stops] for w, (base, stops) in parts.items()})
            self.size += 250 * len(parts)
        return b"".join(map(known.__getitem__, words))


@cache
def word_ids(definition: str) -> WordIds:
    return WordIds(definition)


def cut(tokens: int, capacity: int, slack: float) -> list[int]:
    """Piece lengths of a document: whole sequences, then the largest class sizes until the rest nearly fills its own class."""
    lengths = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    while rest:
        k = capacity // rest
        if capacity // k - rest <= slack * rest:
            return [*lengths, rest]
        lengths.append(capacity // (k + 1))
        rest -= lengths[-1]
    return lengths


def pieces(text: F.Column, definition: str, end_id: int, capacity: int, slack: float, with_ids: bool) -> F.Column:
    end = end_id.to_bytes(4, "little")

    @F.pandas_udf(PIECES)
    def tokenized(texts: pd.Series) -> pd.Series:
        ids, out = word_ids(definition), []
        for text in texts:
            tokens = ids.encode(text or b"") + end
            start, found = 0, []
            for length in cut(len(tokens) // 4, capacity, slack):
                own = memoryview(tokens)[4 * start : 4 * (start + length)]
                found.append({"start": start, "length": length, "ids_crc32": zlib.crc32(own), "doc_tokens": len(tokens) // 4,
                              "ids": bytes(own) if with_ids else None})
                start += length
            out.append(found)
        return pd.Series(out)

    return tokenized(text.cast("binary"))


def first_fit(capacity: int):
    """Sequences for the pieces that are too few to fill one of their class, longest first."""

    def fit(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("length", "descending"), ("order", "ascending")])
        used: list[int] = []
        bins = []
        for length in rows["length"].to_pylist():
            at = next((i for i, u in enumerate(used) if u + length <= capacity), len(used))
            if at == len(used):
                used.append(0)
            used[at] += length
            bins.append(at * (capacity + 1))
        return rows.append_column("sequence_id", pa.array(bins, pa.int64()))

    return fit


def pack(docs: DataFrame, tokenizer_path: str, end_id: int = 2, capacity: int = 4096, slack: float = 0.01,
         with_ids: bool = False) -> DataFrame:
    """One row for each piece: where its tokens lie in its document and in its sequence.

    Columns: doc_id, start, length, ids_crc32 (of the ids as little-endian 32-bit
    numbers), doc_tokens, sequence_id, offset, and ``ids``, the numbers themselves,
    if ``with_ids`` asks for them.  A document is its token ids and
    ``end_id``; null texts are empty and still have that id.  Repeated rows are
    packed like others; an empty table gives no rows.  The pieces left when a
    class's last sequence isn't full, fewer than k for class k whatever the
    input, share sequences by first fit.
    """
    work = WorkFolder(docs.sparkSession, "packing")
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    found = docs.select("doc_id", F.explode(pieces(docs["text"], definition, end_id, capacity, slack, with_ids)).alias("piece"))
    cuts = work.save("pieces", found.select(
        "doc_id", "piece.*", F.floor(F.lit(capacity) / F.col("piece.length")).alias("class"),
        F.xxhash64("doc_id", "piece.start", "piece.ids_crc32").alias("order"), F.lit(1).alias("pieces")))
    numbered = work.save("numbered", running_totals(cuts, "class", "order", ["pieces"], work, "class-ranges"))
    full = cuts.groupBy("class").agg((F.count(F.lit(1)) - F.count(F.lit(1)) % F.col("class")).alias("full"))
    # One row for each class, of which there are fewer than twice the capacity's square root.
    placed = numbered.join(F.broadcast(full), "class")
    regular = placed.where("pieces_before < full").withColumn(
        "sequence_id", F.floor(F.col("pieces_before") / F.col("class")) * (capacity + 1) + F.col("class"))
    rest = placed.where("pieces_before >= full")
    schema = rest.withColumn("sequence_id", F.lit(0).cast("long")).schema
    together = regular.unionByName(rest.groupBy(F.lit("rest")).applyInArrow(first_fit(capacity), schema))
    earlier = Window.partitionBy("sequence_id").orderBy("order", "length").rowsBetween(Window.unboundedPreceding, -1)
    return together.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                           F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"), *["ids"] * with_ids)


def sequences(docs: DataFrame, tokenizer_path: str, pad_id: int = 0, end_id: int = 2, capacity: int = 4096,
              slack: float = 0.01) -> DataFrame:
    """The packed sequences themselves: ``sequence_id, ids, lengths``.

    ``ids`` is an array of ``capacity`` token ids that ends with ``pad_id`` where
    documents leave room; ``lengths`` are those of the pieces in it, for attention
    masks and positions that start anew.  An empty table gives no sequences.
    """
    placed = pack(docs, tokenizer_path, end_id, capacity, slack, with_ids=True)

    @F.pandas_udf("array<int>")
    def padded(parts: pd.Series) -> pd.Series:
        filled = np.full((len(parts), capacity), pad_id, "<i4")
        for row, own in zip(filled, parts, strict=True):
            ids = np.frombuffer(b"".join(own), "<i4")
            row[: len(ids)] = ids
        return pd.Series(list(filled))

    # A sequence has at most as many pieces as tokens.
    held = placed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias("pieces"))
    return held.select("sequence_id", padded("pieces.ids").alias("ids"), F.col("pieces.length").alias("lengths"))
