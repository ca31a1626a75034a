"""One table per entity, stored as folders partitioned by entity.

Partition folders carry the entity name (Spark escapes the characters a path
cannot hold and decodes them on read), so a reader can prune to one entity
and the name survives byte for byte, accents, spaces and apostrophes included.

Every rebuild writes a copy of its own, and readers take the newest complete one.
Entities that have left the input are gone from it, and a reader never meets a
half-written table. Older copies stay until someone removes them.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COPIES = "copy string, written timestamp"


def write_entity_tables(df: DataFrame, path: str, entity_col: str = "entity",
                        fmt: str = "parquet", dealt: bool = False) -> None:
    """Write ``df`` as one folder per entity, replacing the whole table below ``path``.

    ``fmt`` is ``parquet`` or ``csv`` (with a header line, no index column). With
    ``dealt``, each entity's rows already lie together and are not shuffled again.
    """
    copy = f"copy-{uuid.uuid4().hex[:12]}"
    writer = (df if dealt else df.repartition(entity_col)).write.partitionBy(entity_col)
    if fmt == "csv":
        writer.option("header", True).csv(f"{path}/{copy}")
    else:
        writer.parquet(f"{path}/{copy}")
    written = datetime.datetime.now(datetime.timezone.utc)
    df.sparkSession.createDataFrame([(copy, written)], COPIES).write.mode("append").parquet(f"{path}/_copies")


def read_entity_tables(spark: SparkSession, path: str, schema: T.StructType,
                       entity_col: str = "entity", fmt: str = "parquet") -> DataFrame:
    """Read every entity folder of the newest copy with the declared schema.

    The entity column comes from the folder names and is typed as text, so
    names that look like numbers are not converted. Hidden and checkpoint
    folders (names starting with ``.`` or ``_``) are skipped by the reader.
    """
    newest = spark.read.schema(COPIES).parquet(f"{path}/_copies").select(F.max_by("copy", "written")).first()[0]
    reader = spark.read.schema(schema)
    if fmt == "csv":
        df = reader.option("header", True).option("enforceSchema", False).csv(f"{path}/{newest}")
    else:
        df = reader.parquet(f"{path}/{newest}")
    return df.select(*[f.name for f in schema.fields])
