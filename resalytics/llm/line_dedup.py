"""Drop lines that many documents repeat: navigation, licence notes, slogans.

Every line is reduced to a key (ASCII white space stripped at both ends, A-Z
lower-cased) and the key to 16 bytes. The documents holding each key are
counted over the whole corpus, and every line whose key reaches the threshold
goes from every document. What stays is put back in its order.

Only keys and positions travel between machines, never a line's text: a key
counts once per document before the shuffle (so a line found everywhere costs
one partial count per task), and the repeated positions come back to their
document as one small array. The document rows themselves are dealt once, by
document.

Defined results: a NULL or empty text is one empty line; empty lines never
count as repeated; each row is a document of its own, so rows that repeat a
`doc_id` count each; a document that loses all its lines stays, with an empty
text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resalytics.llm.text import digest, lower_ascii, strip_ascii, whole_text
from resalytics.session import materialize

MIN_DOCUMENTS = 10


def _line_key(line: Column) -> Column:
    """The line's key; NULL for a line of white space only."""
    normal = lower_ascii(strip_ascii(line))
    return F.when(normal != "", digest(normal))


def drop_repeated_lines(documents: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """`documents` (`doc_id`, `text`, any more columns) without the lines found in `min_documents` or more.

    `text` holds the lines kept, joined by a newline. Added: `n_lines` (before
    dropping) and `n_dropped`, both long; they replace columns of that name.
    """
    lines = F.split(whole_text(), "\n")
    # The text is part of the row's identity, so a repeated doc_id with another text is not mixed up.
    doc = F.struct(F.col("doc_id").alias("id"), digest(whole_text()).alias("text"))
    keyed = materialize(documents.select(doc.alias("__doc"), F.transform(lines, _line_key).alias("__keys")))

    # Spark looks for repeats among strings by hashing, among binaries by comparing all with all.
    different = F.transform(F.array_distinct(F.transform("__keys", F.hex)), F.unhex)
    repeated = (
        keyed.select(F.explode(different).alias("__key"))
        .where(F.col("__key").isNotNull())
        .groupBy("__key")
        .agg(F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") >= min_documents)
        .select("__key")
    )
    drops = (
        keyed.select("__doc", F.posexplode("__keys").alias("__pos", "__key"))
        .where(F.col("__key").isNotNull())
        .join(repeated, "__key", "left_semi")
        .groupBy(F.col("__doc").alias("__of"))
        .agg(F.collect_set("__pos").alias("__drops"))
    )
    # Split once into a column of its own: an expression inside `transform` runs again for every line.
    held = (
        documents.withColumn("__doc", doc)
        .join(drops.hint("shuffle_hash"), F.col("__doc").eqNullSafe(F.col("__of")), "left")
        .withColumn("__lines", lines)
    )
    kept = F.array_except(F.sequence(F.lit(0), F.size("__lines") - 1), F.col("__drops"))
    left = F.array_join(F.transform(kept, lambda i: F.get("__lines", i)), "\n")
    return held.withColumns(
        {
            "n_lines": F.size("__lines").cast("long"),
            "n_dropped": F.coalesce(F.size("__drops"), F.lit(0)).cast("long"),
            "text": F.when(F.col("__drops").isNull(), whole_text()).otherwise(left),
        }
    ).drop("__doc", "__of", "__drops", "__lines")
