"""Find leaked credentials in every version of every document, scanning each text once per rule.

Texts are addressed by their content (SHA-256), so a text kept under many
paths or versions is one blob. A ledger table records which blob has been
scanned by which rule version and the places found. A run scans only the pairs
missing there, adds them, and then joins the ledger's findings back to all
paths. Running again over a grown archive scans the new texts only; changing a
rule's version rescans with that rule alone.

One copy of each unseen text is dealt out by its path, so copies never gather
on one machine; everything else that travels is a hash or a position.

Defined results: a NULL text is an empty one; every row given comes back, with
an empty array where nothing is found; repeated rows come back repeated.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resalytics.llm.text import whole_text
from resalytics.session import materialize

SPANS = "array<struct<start:int,end:int>>"


class Rule(NamedTuple):
    """A pattern, and the least length of one of its groups for a match to count."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    min_length: int = 0

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule(
        "assign",
        1,
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    Rule("access", 1, r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", 1, r"[0-9a-f]{32,}"),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)


def find_spans(text: Column, rule: Rule) -> Column:
    """Places (code points, end exclusive) of the rule's leftmost non-overlapping matches.

    The text between the matches and the matches themselves, taken in turns,
    give every match its offset.
    """
    pattern = F.lit(rule.pattern)
    pieces = F.zip_with(
        F.split(text, rule.pattern),
        F.regexp_extract_all(text, pattern, F.lit(0)),
        lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")),
    )

    def step(seen: Column, piece: Column) -> Column:
        start = seen["at"] + piece["gap"]
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        counted = F.length(F.regexp_extract(piece["match"], rule.pattern, rule.group)) >= max(rule.min_length, 1)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(
            end.alias("at"), F.when(counted, F.concat(seen["spans"], span)).otherwise(seen["spans"]).alias("spans")
        )

    none = F.array().cast(SPANS)
    found = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda seen: seen["spans"])
    return F.when(text.rlike(rule.pattern), found).otherwise(none)


def _ledger(spark, folder: str) -> DataFrame:
    """The pairs recorded so far; a pair written by two runs counts once."""
    rows = spark.read.schema(f"blob binary, rule string, spans {SPANS}").parquet(folder)
    return rows.dropDuplicates(["blob", "rule"])


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings of every row of `versions` (`path`, `version`, `text`).

    `ledger` is the folder of the ledger table, created on the first run.
    Returns `path`, `version`, `blob` and `findings`, an array of (rule's
    `kind`, `start`, `end`) in no set order.
    """
    spark = versions.sparkSession
    rows = versions.select("path", "version", whole_text().alias("text")).withColumn(
        "blob", F.unhex(F.sha2("text", 256))
    )
    addressed = materialize(rows.drop("text"))
    # An empty append creates the folder, so the first run reads an empty ledger.
    spark.createDataFrame([], f"blob binary, rule string, spans {SPANS}").write.mode("append").parquet(ledger)

    unseen = (
        addressed.groupBy("blob")
        .agg(F.min(F.struct("path", "version")).alias("at"))
        .withColumn("rule", F.explode(F.array(*[F.lit(rule.key) for rule in rules])))
        .join(_ledger(spark, ledger), ["blob", "rule"], "left_anti")
        .groupBy("blob", "at")
        .agg(F.collect_set("rule").alias("due"))
        .select(F.col("blob").alias("due_blob"), "at", "due")
    )
    here = F.struct("path", "version")
    due = rows.join(
        unseen.hint("shuffle_hash"), here.eqNullSafe(F.col("at")) & (F.col("blob") == F.col("due_blob"))
    )
    scanned = due.select(
        "blob",
        F.explode(
            F.array(
                *[
                    F.when(
                        F.array_contains("due", rule.key),
                        F.struct(F.lit(rule.key).alias("rule"), find_spans(F.col("text"), rule).alias("spans")),
                    )
                    for rule in rules
                ]
            )
        ).alias("done"),
    )
    scanned.where("done is not null").select("blob", "done.rule", "done.spans").write.mode("append").parquet(ledger)

    kinds = F.create_map(*[F.lit(part) for rule in rules for part in (rule.key, rule.kind)])
    findings = (
        _ledger(spark, ledger)
        .where(F.col("rule").isin([rule.key for rule in rules]))
        .select("blob", kinds[F.col("rule")].alias("kind"), F.explode("spans").alias("span"))
        .groupBy("blob")
        .agg(F.collect_list(F.struct("kind", "span.start", "span.end")).alias("findings"))
    )
    return addressed.join(findings, "blob", "left").select(
        "path",
        "version",
        "blob",
        F.coalesce("findings", F.array().cast("array<struct<kind:string,start:int,end:int>>")).alias("findings"),
    )
