"""Finding benchmark items inside training documents.

Word sequences of the benchmark items are looked up in every document. Each one
found leads to a passage of the document and an item; a Smith-Waterman alignment
of their words then tells whole and edited copies from chance matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.functions.joins import broadcast_if_small
from wattgrid.llm.common import staged, table

SEED_WORDS = 4
MARGIN = 10  # words of a passage beyond both ends of the item
MIN_SCORE = 0.5
MIN_SHORT_SCORE = 0.75  # for items of which SEED_WORDS words alone would reach MIN_SCORE
ITEMS_AT_ONCE = 50_000  # items that are sent to every task, and their bytes; more are searched in further passes
ITEM_BYTES_AT_ONCE = 8 << 20
BYTES_AT_ONCE = 1 << 20
FOUND = pa.schema([("key", pa.int64()), ("item", pa.int32()), ("first_word", pa.int32()), ("passage", pa.string())])

_random = np.random.default_rng(7)
_ODD = [int(x) | 1 for x in _random.integers(1 << 62, 1 << 63, size=SEED_WORDS + 1, dtype=np.uint64)]
_BYTE = _random.integers(1, 1 << 63, size=256, dtype=np.uint64)
_PLAIN = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]  # capitals count as small letters


def powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


class Words:
    """Word places and word-sequence hashes of several texts at once.

    A word is a run of ASCII letters and digits and of all other characters
    beyond ASCII. Its hash is a polynomial in its bytes, taken from running sums.
    """

    _powers = _inverse = np.zeros(0, dtype=np.uint64)

    def __init__(self, texts: list[bytes]):
        self.data = b"\n".join(texts) + b"\n"
        size = len(self.data)
        if len(Words._powers) < size:
            Words._powers, Words._inverse = powers(_ODD[-1], 2 * size), powers(pow(_ODD[-1], -1, 1 << 64), 2 * size)
        raw = np.frombuffer(self.data, dtype=np.uint8)
        edges = np.flatnonzero(np.diff(_PLAIN[raw], prepend=False))
        self.start, self.end = edges[::2], edges[1::2]
        sums = np.cumsum(_BYTE[raw] * Words._powers[:size])
        before = np.where(self.start > 0, sums[self.start - 1], 0) if len(self.start) else sums[:0]
        self.hash = (sums[self.end - 1] - before) * Words._inverse[self.start]
        self.text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), self.start, side="right")

    def seeds(self, size: int = SEED_WORDS) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all sequences of ``size`` words that lie within one text, and their first words."""
        n = len(self.hash) - size + 1
        if n <= 0:
            return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        mixed = sum(self.hash[i:i + n] * np.uint64(_ODD[i]) for i in range(size))
        whole = np.flatnonzero(self.text[:n] == self.text[size - 1:])
        return mixed[whole], whole

    def between(self, first: int, last: int) -> str:
        """The words from ``first`` to before ``last``, with what stands between them."""
        return self.data[self.start[first]:self.end[last - 1]].decode("utf-8", "replace")


class Index:
    """The word sequences of some benchmark items, for lookup by hash.

    Items of fewer than ``SEED_WORDS`` words have one sequence, all their words.
    """

    def __init__(self, texts: list[str]):
        words = Words([t.encode() for t in texts])
        self.size = np.bincount(words.text, minlength=len(texts))
        self.lengths = np.unique(np.minimum(self.size[self.size > 0], SEED_WORDS)).tolist()
        hashes, first, length = self.sequences(words)
        own = np.minimum(self.size, SEED_WORDS)[words.text[first]] == length
        hashes, first = hashes[own], first[own]
        order = np.argsort(hashes, kind="stable")
        self.hashes, first = hashes[order], first[order]
        self.item, begin = words.text[first], np.searchsorted(words.text, np.arange(len(texts)))
        self.offset = first - begin[self.item]
        self.filter = np.zeros(1 << 22, dtype=bool)
        self.filter[self.hashes & np.uint64((1 << 22) - 1)] = True

    def sequences(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes, first words and lengths of all sequences as long as those of the items."""
        found = [(*words.seeds(n), n) for n in self.lengths or [SEED_WORDS]]
        return (np.concatenate([h for h, _, _ in found]), np.concatenate([f for _, f, _ in found]),
                np.repeat([n for _, _, n in found], [len(h) for h, _, _ in found]))

    def passages(self, words: Words) -> Iterator[tuple[int, int, int, str]]:
        """(text, item, first word, passage) for every place where an item may stand."""
        hashes, first, _ = self.sequences(words)
        maybe = np.flatnonzero(self.filter[hashes & np.uint64((1 << 22) - 1)])
        low, high = (np.searchsorted(self.hashes, hashes[maybe], side) for side in ("left", "right"))
        times = high - low
        entry = np.repeat(low, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        at = np.repeat(first[maybe], times)
        item, begin, text = self.item[entry], at - self.offset[entry], words.text[at]
        order = np.lexsort((begin, item, text))
        new = np.ones(len(order), dtype=bool)
        t, i, b = text[order], item[order], begin[order]
        new[1:] = (t[1:] != t[:-1]) | (i[1:] != i[:-1]) | (b[1:] - b[:-1] > MARGIN)
        for group in np.split(order, np.flatnonzero(new)[1:]) if len(order) else []:
            g = group[0]
            begins, ends = np.searchsorted(words.text, [text[g], text[g] + 1])
            start = max(begins, begin[g] - MARGIN)
            stop = min(ends, begin[group[-1]] + self.size[item[g]] + MARGIN)
            yield int(text[g]), int(item[g]), int(start - begins), words.between(start, stop)


def alignment(passage: str, item: str) -> float:
    """Smith-Waterman score of the two word lists, as a share of a full match.

    A match counts 1, a replaced, added or missing word -1. Of a long item the
    best part counts; a short one, of which a common phrase may be the better
    part, is aligned from its first to its last word. Scores below what tells a
    copy from chance are given as 0.
    """
    of = lambda text: np.array([hash(w) for w in "".join(c if c.isalnum() or ord(c) > 127 else " " for c in text.lower()).split()])
    a, b = of(passage), of(item)
    if not len(a) or not len(b):
        return 0.0
    if np.isin(b, a).sum() < MIN_SCORE * len(b):
        return 0.0  # too few words in common, whatever their order
    short = MIN_SCORE * len(b) <= SEED_WORDS
    steps, row, best = np.arange(len(a) + 1), np.zeros(len(a) + 1, dtype=np.int64), 0
    for word in b:
        new = row - 1 if short else np.maximum(row - 1, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(a == word, 1, -1))
        row = np.maximum.accumulate(new + steps) - steps  # words of the passage left out
        best = row.max() if short else max(best, row.max())
    score = float(best / len(b))
    return score if score >= (MIN_SHORT_SCORE if short else MIN_SCORE) else 0.0


def candidates(docs: DataFrame, index: Index, text: str) -> DataFrame:
    """Passages that share a word sequence with an item, with ``key``, the hash of their text."""
    schema = "key long, item int, first_word int, passage string"
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts, keys, found = b.column("text").cast(pa.binary()), b.column("key").to_pylist(), []
            ends = np.cumsum([len(t.as_buffer() or b"") if t.is_valid else 0 for t in texts]) // BYTES_AT_ONCE
            cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(texts)]
            for low, high in zip(cuts, cuts[1:]):
                words = Words([t or b"" for t in texts.slice(low, high - low).to_pylist()])
                found += [(keys[low + t], *rest) for t, *rest in shared.value.passages(words)]
            if found:
                yield pa.RecordBatch.from_pandas(pd.DataFrame(found, columns=["key", "item", "first_word", "passage"]), schema=FOUND)

    return docs.select(F.xxhash64(docs[text]).alias("key"), docs[text].alias("text")).mapInArrow(search, schema)


def aligned(passages: DataFrame) -> DataFrame:
    """Add ``score`` to rows with a passage and ``item_text``."""
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield rows.assign(score=[alignment(p, i) for p, i in zip(rows["passage"], rows["item_text"])])

    return passages.mapInPandas(score, passages.withColumn("score", F.lit(0.0)).schema)


def leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Texts that hold a benchmark item, whole or edited: ``key`` (the text's hash), item_id, score, passage.

    There is one row per text and item, with the best-aligned passage. Items of
    up to eight words must stand there nearly whole, those of under four words
    exactly. Null texts hold nothing, and empty tables give no rows.
    """
    known = benchmark.where("text is not null").select("item_id", "text").distinct()
    count, size = known.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    parts = max(1, -(-count // ITEMS_AT_ONCE), -(-size // ITEM_BYTES_AT_ONCE))
    items = staged(known.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(parts))), "leaks")
    results = []
    for part in sorted(r[0] for r in items.select("part").distinct().collect()):
        rows = items.where(F.col("part") == part).orderBy("item_id", "text").collect()
        found = staged(candidates(docs, Index([r.text for r in rows]), text), "leaks")
        names = found.sparkSession.createDataFrame([(i, r.item_id, r.text) for i, r in enumerate(rows)], "item int, item_id long, item_text string")
        # Repeated passages are aligned once.
        pairs = found.select("item", "passage").distinct().join(F.broadcast(names), "item")
        alike = aligned(pairs).where("score > 0").select("item", "item_id", "score", F.xxhash64("passage").alias("of"))
        scored = found.withColumn("of", F.xxhash64("passage")).join(broadcast_if_small(staged(alike, "leaks")), ["item", "of"])
        results.append(scored.groupBy("key", "item_id").agg(F.max(F.struct("score", "first_word", "passage")).alias("best")).select("key", "item_id", "best.*"))
    empty = docs.sparkSession.createDataFrame([], "key long, item_id long, score double, first_word int, passage string")
    return staged(unioned(results) if results else empty, "leaks")


def unioned(parts: list[DataFrame]) -> DataFrame:
    return parts[0] if len(parts) == 1 else parts[0].unionByName(unioned(parts[1:]))


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item; all of them if there are no items."""
    found = broadcast_if_small(staged(leaks(docs, benchmark, text).select("key").distinct(), "leaks"))
    return docs.join(found, F.xxhash64(docs[text]) == found["key"], "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item, its score and the passage's first word."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = leaks(docs, table(spark, data_dir, "benchmark"))
    return docs.select("doc_id", F.xxhash64("text").alias("key")).join(broadcast_if_small(found.drop("passage")), "key").drop("key")
