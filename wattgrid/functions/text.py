"""String functions that stay inside the JVM."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattgrid import config


def nfc(col) -> Column:
    """Unicode NFC form of a string column (null stays null).

    Region names arrive in both composed and decomposed form. Spark has no
    built-in normaliser, so this calls the ICU library that ships with Spark
    for collations; the call runs in the executor JVM, not in Python.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(
        c.isNotNull(),
        F.reflect(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), c, F.lit(False)),
    )


def is_metro(col) -> Column:
    """True when an area name marks a metropolitan area rather than a region.

    The marker is looked up in its composed and its decomposed form, so names need
    not be normalised row by row.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.contains(unicodedata.normalize("NFC", config.METRO_MARKER)) | c.contains(unicodedata.normalize("NFD", config.METRO_MARKER))


def area_kind(col) -> Column:
    """'metro' or 'region' for an area name."""
    return F.when(is_metro(col), F.lit("metro")).otherwise(F.lit("region"))
