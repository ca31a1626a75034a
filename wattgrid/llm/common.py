"""Helpers shared by the text-corpus jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.session import run_folder

# White space that separates words: space, tab, line feed, vertical tab, form feed, return.
BLANKS = " \t\n\x0b\f\r"

TOTALS_BLOCK = 128  # numbers that running_totals adds up by appending


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The input table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder on shared storage and read it back.

    The rows survive lost executors, and whatever reads them more than once
    does not compute them again.
    """
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def running_totals(numbers: Column) -> Column:
    """For each of an array's integers, the sum of it and all before it.

    Appending to an array copies it, so totals are built for short blocks first and
    then raised by what came before each block.
    """
    last = lambda xs: F.coalesce(F.get(xs, F.size(xs) - 1), F.lit(0))

    def appended(xs: Column) -> Column:
        return F.aggregate(xs, F.array().cast("array<int>"), lambda done, x: F.array_append(done, last(done) + x))

    def by_block(xs: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(xs), F.lit(1)), F.lit(TOTALS_BLOCK))
        return F.transform(starts, lambda at: appended(F.slice(xs, at, F.lit(TOTALS_BLOCK))))

    def raised(blocks: Column) -> Column:
        return let(appended(F.transform(blocks, last)), lambda ends: F.flatten(F.transform(
            blocks, lambda b, k: F.transform(b, lambda x: x + F.coalesce(F.get(ends, k - 1), F.lit(0))))))

    return let(let(numbers, by_block), raised)


def blank_words(text: Column) -> Column:
    """The words of ``text`` between white space; none for a null text.

    Every blank becomes a space first: splitting at one plain character is much
    cheaper than splitting by a pattern.
    """
    for blank in BLANKS[1:]:
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), " "), "")
