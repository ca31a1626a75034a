"""Delimited text output with exact control over separators, nulls and line ends.

Spark's CSV writer accepts only one-character line separators, so files that
must end lines with CRLF are written through the text writer: each row is
rendered to one line with Spark string functions (JVM side), values holding
the separator or a quote are quoted, and nulls are written as a marker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _render(col: str, sep: str, null: str):
    text = F.col(col).cast("string")
    needs_quote = text.contains(sep) | text.contains('"') | text.contains("\n") | text.contains("\r")
    quoted = F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))
    return F.coalesce(F.when(needs_quote, quoted).otherwise(text), F.lit(null))


def write_delimited(df: DataFrame, path: str, sep: str = ";", null: str = "NA",
                    line_sep: str = "\r\n", order_by: list[str] | None = None) -> None:
    """Write ``df`` with a header line as one text file.

    Meant for small reference tables and submission files, which are bounded
    by their dimension (departments, horizon slots); the single output file
    is the format's requirement.
    """
    header = sep.join(df.columns)
    order = order_by or []
    rendered = F.concat_ws(sep, *[_render(c, sep, null) for c in df.columns])
    body = df.select(F.lit(1).alias("_part"), *[F.col(c) for c in order], rendered.alias("value"))
    head = df.sparkSession.createDataFrame([(header,)], "value string").select(
        F.lit(0).alias("_part"), *[F.lit(None).cast(df.schema[c].dataType).alias(c) for c in order],
        "value",
    )
    # One partition, sorted: the header first, then rows in the requested order.
    out = head.unionByName(body).repartition(1).sortWithinPartitions("_part", *order)
    out.select("value").write.option("lineSep", line_sep).text(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ";",
                   null: str = "NA") -> DataFrame:
    """Read a headed delimited file with a declared schema (no inference)."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", sep)
        .option("nullValue", null)
        .option("escape", '"')  # quotes inside a value are doubled
        .option("enforceSchema", False)
        .csv(path)
    )
