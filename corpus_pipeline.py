"""Prepare a text corpus for training: junk out, repeats out, mixed to target shares, turned into token ids.

Each stage takes every document the one before it kept and is written as
Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resalytics.llm.byte_bpe import add_token_ids
from resalytics.llm.line_dedup import drop_repeated_lines
from resalytics.llm.mixing import mix, top_up
from resalytics.llm.quality import score_quality
from resalytics.llm.simhash import drop_near_duplicates
from resalytics.session import materialize


#: Tokens that the mixture draws; without a number it holds every document, rarer kinds repeatedly.
TOKEN_BUDGET: int | None = None


def reject_junk(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality scorer keeps."""
    return score_quality(documents).where("kept").select(*documents.columns)


def drop_lines(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share; `n_chars` follows the text."""
    kept = drop_repeated_lines(documents).withColumn("n_chars", F.length("text").cast("long"))
    return kept.select(*documents.columns)


def drop_copies(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return drop_near_duplicates(documents).select(*documents.columns)


def mix_sources(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The documents in the target mixture of sources, languages and topics.

    With a `TOKEN_BUDGET` they are drawn up to it. Without one all stay, and
    those of rarer kinds come several times.
    """
    if TOKEN_BUDGET is None:
        return top_up(documents)
    return mix(documents, budget=TOKEN_BUDGET).where("sampled").select(*documents.columns)


def encode_tokens(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their packed token ids and token count."""
    return add_token_ids(documents)


STAGES = [
    ("quality", reject_junk),
    ("line_dedup", drop_lines),
    ("near_duplicates", drop_copies),
    ("mixing", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the `documents` table of `data_dir`."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        documents = materialize(stage(spark, documents, data_dir))
    return documents
