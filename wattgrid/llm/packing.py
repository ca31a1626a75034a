"""Packing token sequences into training sequences of fixed length.

Documents are cut only where they are longer than a sequence. Pieces are placed
by best fit, longest first; a local search then moves and exchanges documents
between underfull sequences so that full ones get fuller and others empty.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.llm.common import staged, table
from wattgrid.llm.tokens import word_ids

CAPACITY = 2048
END_ID = 0
GROUP_PIECES = 50_000  # pieces packed by one task; a group leaves about one sequence underfull
TEXTS_AT_ONCE = 500


def pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, text: str = "text") -> DataFrame:
    """Token pieces of every row: ``row`` (its columns but the text), piece, start, length, ids_crc32.

    An end id follows each text, so a null or empty text gives one piece of one id.
    """
    row = F.struct(*[docs[c] for c in docs.columns if c != text])
    rows = docs.select(row.alias("row"), docs[text].alias("text"))
    kind = rows.schema["row"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(tokenizer_path)
        for b in batches:
            for at in range(0, b.num_rows, TEXTS_AT_ONCE):
                part = b.slice(at, TEXTS_AT_ONCE)
                out = []
                for i, ids in enumerate(known.encode([t or "" for t in part.column("text").to_pylist()])):
                    ids += END_ID.to_bytes(4, "little")
                    for k, start in enumerate(range(0, len(ids), 4 * capacity)):
                        piece = ids[start:start + 4 * capacity]
                        out.append((i, k, start // 4, len(piece) // 4, zlib.crc32(piece)))
                places, *columns = (pa.array(c) for c in zip(*out))
                columns = [columns[0].cast(pa.int32()), *(c.cast(pa.int64()) for c in columns[1:])]
                yield pa.RecordBatch.from_arrays([part.column("row").take(places), *columns], ["row", "piece", "start", "length", "ids_crc32"])

    return rows.mapInArrow(cut, f"row {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of indices: each item, longest first, goes where it leaves the least room."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r is set if some bin has room r
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        fitting = rooms >> lengths[i]
        if fitting:
            room = lengths[i] + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, b = capacity, len(bins)
            bins.append([])
        bins[b].append(i)
        if room > lengths[i]:
            by_room[room - lengths[i]].append(b)
            rooms |= 1 << (room - lengths[i])
    return bins


def exchange(item: int, target: list[int], lengths: list[int], room: int) -> list[int] | None:
    """What ``target`` gives up for ``item`` so that it gets fuller and still fits: none, one or two items."""
    size = lengths[item]
    if size <= room:
        return []
    best, fit = None, size  # the smallest total that makes enough room
    for k, x in enumerate(target):
        if size - room <= lengths[x] < fit:
            best, fit = [x], lengths[x]
        for y in target[k + 1:]:
            if size - room <= lengths[x] + lengths[y] < fit:
                best, fit = [x, y], lengths[x] + lengths[y]
    return best


def improved(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Empty underfull bins by moves and exchanges that increase the sum of squared fills.

    The emptiest bin gives items to fuller ones, for nothing or for smaller ones.
    Every step makes a fuller bin fuller, so the search ends.
    """
    fill = [sum(lengths[i] for i in b) for b in bins]
    least = -(-sum(fill) // capacity)
    open_bins = sorted((b for b in range(len(bins)) if fill[b] < capacity), key=fill.__getitem__)
    used = len(bins)
    while used > least and len(open_bins) > 1:
        source = open_bins[0]
        step = next(((item, target, given) for item in sorted(bins[source], key=lengths.__getitem__, reverse=True)
                     for target in reversed(open_bins[1:])
                     if (given := exchange(item, bins[target], lengths, capacity - fill[target])) is not None), None)
        if step is None:
            open_bins.pop(0)  # nothing helps this one; the next may still empty
            continue
        item, target, given = step
        bins[source] = [i for i in bins[source] if i != item] + given
        bins[target] = [i for i in bins[target] if i not in given] + [item]
        gain = lengths[item] - sum(lengths[i] for i in given)
        fill[source], fill[target] = fill[source] - gain, fill[target] + gain
        used -= not bins[source]
        open_bins = sorted((b for b in open_bins if 0 < fill[b] < capacity), key=fill.__getitem__)
    return [b for b in bins if b]


def packed(cut: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to staged rows with ``length``.

    Full pieces are sequences of their own. The others are dealt into groups of
    equal size, whatever their number, and each group is packed by one task.
    """
    full = cut.where(F.col("length") == capacity).withColumn("sequence_id", -1 - F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))
    rest = cut.where(F.col("length") < capacity)
    groups = max(1, round(rest.count() / GROUP_PIECES))
    schema = full.schema

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].tolist()
        sequence, offset = [0] * len(lengths), [0] * len(lengths)
        for k, b in enumerate(improved(best_fit(lengths, capacity), lengths, capacity)):
            at = 0
            for i in b:
                sequence[i], offset[i], at = (key[0] << 32) + k, at, at + lengths[i]
        return rows.drop(columns="group_no").assign(sequence_id=sequence, offset=offset)

    dealt = rest.withColumn("group_no", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    return full.unionByName(dealt.groupBy("group_no").applyInPandas(pack, schema))


def packed_sequences(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Every piece of every document of ``docs`` with its place in a training sequence."""
    cut = staged(pieces(docs.select("doc_id", "text"), tokenizer_path).select("row.doc_id", "piece", "start", "length", "ids_crc32"), "packing")
    return packed(cut)


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packed_sequences(table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
