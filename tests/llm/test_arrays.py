"""Array steps whose work must not grow with the square of a row's size."""

from __future__ import annotations

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from wattgrid.llm.common import TOTALS_BLOCK, running_totals
from wattgrid.llm.secret_spans import apart


@pytest.mark.parametrize("size", [0, 1, TOTALS_BLOCK - 1, TOTALS_BLOCK, TOTALS_BLOCK + 1, 3 * TOTALS_BLOCK + 7])
def test_running_totals_equal_plain_sums(spark, size):
    numbers = [random.Random(size).randrange(50) for _ in range(size)]
    df = spark.createDataFrame([(numbers,)], "n array<int>")
    assert df.select(running_totals(F.col("n"))).first()[0] == list(accumulate(numbers))


def test_spans_apart_from_known_ones_equal_brute_force(spark):
    draw = random.Random(5)
    rows = []
    for _ in range(200):
        cuts = sorted(draw.sample(range(60), 2 * draw.randrange(6)))
        known = [(a, a + draw.randrange(1, 12)) for a in draw.choices(range(60), k=draw.randrange(5))]
        rows.append((list(zip(cuts[::2], cuts[1::2])), known))
    schema = "spans array<struct<start:int,end:int>>, known array<struct<start:int,end:int>>"
    got = spark.createDataFrame(rows, schema).select("spans", "known", apart(F.col("spans"), F.col("known")).alias("kept")).collect()
    for r in got:
        assert r.kept == [s for s in r.spans if not any(k.start < s.end and s.start < k.end for k in r.known)]
