"""Near-duplicate groups by SimHash fingerprints.

Two 64-bit fingerprints that differ in at most three bits have at least five of
their eight bytes in common. An inverted index by byte positions finds the pairs
that share enough bytes; counting the shared bytes and then the differing bits
leaves the true links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wattgrid.llm.common import staged, table
from wattgrid.llm.components import components

SHINGLE_WORDS = 3
MAX_BITS = 3
MIN_BYTES = 8 - MAX_BITS
SEED = 42
HASHES_AT_ONCE = 100_000

# Postings of single bytes would hold a 256th of all fingerprints each, so postings
# are kept for four positions together. These 14 sets of positions (whose numbers
# cancel out under exclusive or) hold any three positions in exactly one set. So
# for any three differing bytes, one set has none of them.
POSITION_SETS = [s for s in combinations(range(8), 4) if s[0] ^ s[1] ^ s[2] ^ s[3] == 0]


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """SimHash over word shingles, as a signed long; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # of bytes: A-Z and ASCII white space only
    if not words:
        return 0
    shingles = [b" ".join(words)] if len(words) < size else list(map(b" ".join, zip(*(words[i:] for i in range(size)))))
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(shingles), HASHES_AT_ONCE):
        part = shingles[at:at + HASHES_AT_ONCE]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, part, repeat(SEED)), dtype="<u8", count=len(part))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(shingles), bitorder="little").view("<i8")[0])


def fingerprinted(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``row`` (the columns ``keep``, all by default), its number ``n``, and ``fingerprint``."""
    rows = docs.select(F.struct(*[docs[c] for c in keep or docs.columns]).alias("row"), F.monotonically_increasing_id().alias("n"), docs[text].alias("text"))
    schema = StructType([rows.schema["row"], StructField("n", LongType()), StructField("fingerprint", LongType())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = pa.array([fingerprint(t.as_py()) for t in b.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([b.column("row"), b.column("n"), found], ["row", "n", "fingerprint"])

    return rows.mapInArrow(add, schema)


def one_byte(value: Column, position: int) -> Column:
    return F.shiftrightunsigned(value, 8 * position).bitwiseAND(F.lit(255))


def links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) of distinct ``fingerprint`` values that differ in at most ``max_bits`` bits."""
    value = F.col("fingerprint")
    masks = [sum(255 << (8 * p) for p in s) for s in POSITION_SETS]
    signed = lambda m: F.lit(m - (1 << 64) if m >> 63 else m)
    posts = F.array(*[F.struct(F.lit(i).alias("set"), value.bitwiseAND(signed(m)).alias("bytes")) for i, m in enumerate(masks)])
    index = fingerprints.select(value, F.explode(posts).alias("key")).select("fingerprint", "key.set", "key.bytes")
    a, b = index.withColumnRenamed("fingerprint", "a"), index.withColumnRenamed("fingerprint", "b")
    shared = sum((one_byte(F.col("a"), p) == one_byte(F.col("b"), p)).cast("int") for p in range(8))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return a.join(b, ["set", "bytes"]).where((F.col("a") < F.col("b")) & (shared >= 8 - max_bits) & near).select("a", "b").distinct()


def grouped(docs: DataFrame, id_column: str = "doc_id", text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per row of ``docs``: ``row``, ``fingerprint``, ``component_id``, ``first``.

    Rows are in one component if links between fingerprints lead from one to the
    other; ``component_id`` is its smallest id, and ``first`` is true for the one
    row that stands for it. Texts without words share fingerprint 0. Null ids come
    last; repeated rows are one more copy.
    """
    marked = staged(fingerprinted(docs, text, keep), "simhash")
    identity = F.struct(F.col("row")[id_column].isNull().alias("none"), F.col("row")[id_column].alias("id"), F.col("n"))
    classes = staged(marked.groupBy("fingerprint").agg(F.min(identity).alias("least")), "simhash")
    roots = components(links(classes)).withColumnRenamed("node", "fingerprint")
    rooted = classes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    # Most fingerprints are alone; only linked ones need their component's least row.
    linked = roots.join(classes, "fingerprint").groupBy("root").agg(F.min("least").alias("best"))
    best = rooted.join(linked, "root", "left").select("fingerprint", F.coalesce("best", "least").alias("best"))
    return marked.join(best, "fingerprint").select("row", "fingerprint", F.col("best.id").alias("component_id"), (F.col("n") == F.col("best.n")).alias("first"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return grouped(docs, keep=["doc_id"]).select("row.doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
