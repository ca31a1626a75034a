"""Short fingerprints that tell how alike two texts are, by one-permutation MinHash.

Every five-word shingle is hashed once. The upper bits of the hash choose one of 128
bins, and each bin keeps its smallest hash. A bin without shingles takes the hash of
another one, drawn anew for each empty bin but in the same way for all texts, so that
texts of any length can be compared (optimal densification). Of each bin only the
lowest eight bits are stored. Different hashes then agree by chance in one of 256
bins, which the comparison corrects.
"""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattgrid.llm.common import blank_words, let

SHINGLE_WORDS = 5
BIN_BITS = 7
BINS = 1 << BIN_BITS
KEPT_BITS = 8
PER_LONG = 64 // KEPT_BITS
TRIES = 6
PICKS = [[crc32(b"%d %d" % (t, b)) % BINS for b in range(BINS)] for t in range(TRIES)]
REST = (1 << (64 - BIN_BITS)) - 1  # the part of a hash that does not choose the bin


def shingle_hashes(words: Column, size: int = SHINGLE_WORDS) -> Column:
    """A hash for every run of ``size`` words; fewer words are one run, no words none."""
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - size), lambda i: F.xxhash64(*[F.get(words, i + d) for d in range(size)]))
    return F.when(F.size(words) >= size, runs).when(F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<long>"))


def least_per_bin(hashes: Column) -> Column:
    """The smallest hash of each bin, in the order of bins; an empty bin has the largest value it could hold.

    Those largest values are put in with the hashes. After sorting, the first value of each bin is its smallest.
    """
    bin_of = lambda h: F.shiftright(h, 64 - BIN_BITS)
    ends = F.array(*[F.lit((b << (64 - BIN_BITS)) | REST) for b in range(-BINS // 2, BINS // 2)])
    first = lambda ordered: F.filter(ordered, lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get(ordered, i - 1))))
    return let(F.sort_array(F.concat(hashes, ends)), first)


def is_empty(value: Column) -> Column:
    return value.bitwiseAND(F.lit(REST)) == REST


def densified(bins: Column) -> Column:
    """``bins`` with every empty one filled from another, which a hash of the empty bin's number picks.

    While the pick is itself empty, the next hash picks again. After ``TRIES`` picks, which
    only texts with few shingles need, the bin takes the first one with a value in a random
    order of its own.
    """
    def fill(known: Column) -> Column:
        def first_in_order(b: Column, numbers: Column) -> Column:  # the random part is in the upper bits, the bin's number in the lower
            rank = lambda c: F.xxhash64(b, c).bitwiseAND(F.lit(-BINS)).bitwiseOR(c)
            return F.get(known, F.array_min(F.transform(numbers, rank)).bitwiseAND(F.lit(BINS - 1)).cast("int"))

        picks = lambda b: [F.get(known, F.get(F.lit(pick), b)) for pick in PICKS]
        numbers = F.filter(F.transform(known, lambda v, b: F.when(v.isNotNull(), b.cast("long"))), lambda b: b.isNotNull())
        return let(numbers, lambda some: F.transform(known, lambda v, b: F.coalesce(v, *picks(b), first_in_order(b, some))))

    return F.when(F.exists(bins, is_empty), let(F.transform(bins, lambda v: F.when(~is_empty(v), v)), fill)).otherwise(bins)


def packed(bins: Column) -> Column:
    """The lowest bits of all bins, eight bins to a long; zeros for a text without words."""
    low = lambda v: F.coalesce(v.bitwiseAND(F.lit((1 << KEPT_BITS) - 1)), F.lit(0))
    join = lambda part: F.aggregate(part, F.lit(0).cast("long"), lambda s, v: F.shiftleft(s, KEPT_BITS).bitwiseOR(low(v)))
    return F.transform(F.sequence(F.lit(1), F.lit(BINS), F.lit(PER_LONG)), lambda i: join(F.slice(bins, i, PER_LONG)))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as an array of 16 longs (128 bytes).

    Words are what white space separates, and case counts. A null text is like an
    empty one. Equal texts have equal fingerprints.
    """
    bins = lambda words: let(least_per_bin(shingle_hashes(words)), densified)
    return let(let(blank_words(text), bins), packed)


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of shingles that two texts have in common (0 to 1), from their fingerprints.

    The standard error is 0.045 at most.
    """
    ones = F.lit(0x0101010101010101)

    def same(a: Column, b: Column) -> Column:
        bits = a.bitwiseXOR(b)
        for shift in (4, 2, 1):  # gather in each byte's lowest bit whether any of its bits differs
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift))
        return PER_LONG - F.bit_count(bits.bitwiseAND(ones))

    share = F.aggregate(F.zip_with(one, other, same), F.lit(0), lambda s, n: s + n) / BINS
    chance = 1 / (1 << KEPT_BITS)
    return F.greatest(F.lit(0.0), (share - chance) / (1 - chance))


def printed(marks: Column) -> Column:
    """A fingerprint in hexadecimal digits."""
    return F.array_join(F.transform(marks, lambda m: F.lpad(F.hex(m), 16, "0")), "")
