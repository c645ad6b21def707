"""Text expressions shared by the corpus operators.

"White space" and "lower case" mean the ASCII ones here, so a result does not
depend on the Unicode tables of the engine that computes it.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

ASCII_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def whole_text(column: str | Column = "text") -> Column:
    """The text, empty where it is NULL."""
    return F.coalesce(column, F.lit(""))


def strip_ascii(text: Column) -> Column:
    return F.btrim(text, F.lit(ASCII_SPACE))


def lower_ascii(text: Column) -> Column:
    """A-Z to a-z and nothing else; the quick `lower` does it where all characters are ASCII."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def digest(text: Column) -> Column:
    """16 bytes that stand for a text: equal texts share them, different ones do not in practice."""
    return F.unhex(F.md5(text))


#: Rows handed to a Python worker at a time; a batch of long texts still fits into its memory.
TEXT_ROWS = 1000


def small_text_batches(spark: SparkSession) -> None:
    """Set the session to hand texts to Python in small batches (10,000 rows by default)."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXT_ROWS))
