"""Token counts of documents without encoding them.

Texts are cut into pre-tokens, which a byte-level tokenizer encodes one by one.
Each distinct pre-token is encoded once; its number of pieces is joined to how
often it stands in each document, and the products are summed. The pre-tokens that
are entries of the tokenizer's own vocabulary, a table of fixed size, are joined
where the texts are read, so that only the others are shuffled.
"""

from __future__ import annotations

import os
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.llm.common import staged, table
from wattgrid.llm.tokens import tokenizer

TOKEN_LIMIT = 1024

# Byte-level tokenizers of this family cut texts by this pattern before they merge bytes.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS_AT_ONCE = 60_000_000  # characters whose pre-tokens are counted together before they are shuffled


def vocabulary_pieces(tokenizer_path: str) -> dict[str, int]:
    """The number of pieces of every vocabulary entry that is a pre-token."""
    t, whole = tokenizer(tokenizer_path), regex.compile(PRE_TOKENS)
    words = [w for w in t.decode_batch([[i] for i in range(t.get_vocab_size(with_added_tokens=False))]) if whole.fullmatch(w) and "\ufffd" not in w]
    return {w: len(e) for w, e in zip(words, t.encode_batch_fast(words, add_special_tokens=False))}


def frequencies(texts: DataFrame, special: list[str], known: dict[str, int]) -> DataFrame:
    """For each pre-token its ``uses``: by turns, a text (column n) that it stands in and how often it does.

    Those in ``known`` are summed up at once: the rows of the empty pre-token have
    each text's number of such pieces.

    One row covers a pre-token in all texts that a task reads together, so even
    the commonest word has few rows. ``special`` strings are pre-tokens of their own.
    """
    cut, marks = regex.compile(PRE_TOKENS), regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None

    def pre_tokens(text: str) -> Counter:
        if not any(s in text for s in special):
            return Counter(cut.findall(text))
        parts = marks.split(text)  # every second part is a special string
        return Counter(parts[1::2]) + sum((Counter(cut.findall(p)) for p in parts[::2]), Counter())

    shared = texts.sparkSession.sparkContext.broadcast(known)

    def flush(words: dict[str, int], of: array, uses: array) -> pa.RecordBatch:
        of, uses = np.frombuffer(of, dtype=np.int32), np.frombuffer(uses, dtype=np.int64).reshape(-1, 2)
        ends = pa.array(np.append(0, np.cumsum(2 * np.bincount(of))), pa.int32())
        lists = pa.ListArray.from_arrays(ends, pa.array(uses[np.argsort(of, kind="stable")].reshape(-1)))
        return pa.RecordBatch.from_arrays([pa.array(list(words)), lists], ["pre_token", "uses"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A word's number for each use, and the uses, take a tenth of the memory of lists per word.
        start = lambda: ({}, array("i"), array("q"), 0)
        (words, of, uses, size), pieces_of = start(), shared.value.get

        for b in batches:
            for n, text in zip(b.column("n").to_pylist(), b.column("text")):
                text = text.as_py() or ""
                done = 0
                for word, times in pre_tokens(text).items():
                    if pieces := pieces_of(word):
                        done += pieces * times
                    else:
                        of.append(words.setdefault(word, len(words)))
                        uses.extend((n, times))
                if done:
                    of.append(words.setdefault("", len(words)))
                    uses.extend((n, done))
                size += len(text)
                if size > TEXTS_AT_ONCE and words:
                    yield flush(words, of, uses)
                    words, of, uses, size = start()
        if words:
            yield flush(words, of, uses)

    return texts.select("n", "text").mapInArrow(count, "pre_token string, uses array<long>")


def weighed(found: DataFrame, tokenizer_path: str) -> DataFrame:
    """(n, n_tokens): the pieces that each text gets from the pre-tokens of ``found``.

    All rows of a pre-token come to one task, next to each other, so it is encoded
    once and joined there to its frequencies. Sums per text are dealt out evenly.
    """
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, pieces = tokenizer(tokenizer_path).encode_batch_fast, {}
        for b in batches:
            words = b.column("pre_token").to_pylist()
            new = list({w: None for w in words if w not in pieces})
            pieces = {w: pieces[w] for w in words[:1] if w in pieces} | {w: len(e) for w, e in zip(new, encode(new, add_special_tokens=False))} | {"": 1}
            uses = b.column("uses")
            each = np.repeat([pieces[w] for w in words], uses.value_lengths().to_numpy() // 2)
            n, times = uses.flatten().to_numpy().reshape(-1, 2).T
            texts, place = np.unique(n, return_inverse=True)
            sums = np.bincount(place, weights=each * times, minlength=len(texts)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(texts), pa.array(sums)], ["n", "n_tokens"])

    spread = F.when(F.col("pre_token") == "", F.col("uses")[0]).otherwise(0)
    together = found.repartition("pre_token", spread).sortWithinPartitions("pre_token")
    return together.mapInArrow(weigh, "n long, n_tokens long")


def counted(docs: DataFrame, tokenizer_path: str, text: str = "text", stored: bool = False) -> DataFrame:
    """``row`` (the columns of ``docs`` but the text), n_bytes and n_tokens for every row.

    Null and empty texts have no tokens; repeated rows are counted one by one.
    Rows are numbered by their place and read twice, so ``docs`` is first written to
    shared storage. That is left out if it is ``stored`` already, which only holds
    for columns of a table as it was read, without joins, repartitioning or the like.
    """
    docs = docs if stored else staged(docs, "tokens")
    row = F.struct(*[docs[c] for c in docs.columns if c != text])
    texts = docs.select(row.alias("row"), F.monotonically_increasing_id().alias("n"), docs[text].alias("text"))
    special = [t.content for t in tokenizer(tokenizer_path).get_added_tokens_decoder().values()]
    found = frequencies(texts, special, vocabulary_pieces(tokenizer_path))
    sums = weighed(found, tokenizer_path).groupBy("n").agg(F.sum("n_tokens").alias("n_tokens"))
    sizes = texts.select("row", "n", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return sizes.join(sums, "n", "left").select("row", "n_bytes", F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and whether it is over the limit."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = counted(table(spark, data_dir, "documents").select("doc_id", "text"), path, stored=True)
    return found.select("row.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
