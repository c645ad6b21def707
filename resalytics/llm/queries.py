"""One job per corpus operator over the tables of a data folder.

Each job runs its operator over the whole table and returns a digest per row
(counts, checksums, classes), small enough to compare between runs; the
operators themselves return the texts, ids and spans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resalytics.llm.ann import build_index, search_index
from resalytics.llm.byte_bpe import ByteBPE, token_count
from resalytics.llm.dialogue_repair import cheapest_edits, diagnose, hash_turns, repair
from resalytics.llm.embedding_dedup import near_duplicate_vectors
from resalytics.llm.html_text import extract_text
from resalytics.llm.line_dedup import drop_repeated_lines
from resalytics.llm.mixing import draw, measure
from resalytics.llm.periodic_runs import find_runs
from resalytics.llm.quality import score_quality
from resalytics.llm.secret_scan import RULES, scan_versions
from resalytics.llm.sharding import assign_shards
from resalytics.llm.simhash import near_duplicate_classes
from resalytics.llm.suffix_dedup import drop_repeated_passages
from resalytics.session import materialize, scratch_folder

EMPTY_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
#: Part of the corpus's tokens that the mixture draws.
MIXTURE_SHARE = 0.6
BASE_SECRETS = ("assign", "access", "hex")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped from each document because ten or more documents hold them."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count, ids and decoded text of each document, the latter two as checksums."""
    bpe = ByteBPE(spark)
    encoded = _table(spark, data_dir, "documents").select("doc_id", bpe.encode("text").alias("ids"))
    return encoded.withColumn("decoded", bpe.decode("ids")).select(
        "doc_id",
        token_count("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of credentials in each document, scanned with a ledger of this run's own."""
    documents = _table(spark, data_dir, "documents")
    versions = documents.select(F.col("doc_id").alias("path"), F.lit(1).alias("version"), "text")
    scanned = scan_versions(versions, f"{scratch_folder(spark)}/ledger")
    listed = F.array(*[F.lit(rule.kind) for rule in RULES])

    def of_kinds(*kinds):
        return F.filter("findings", lambda found: found["kind"].isin(*kinds))

    def joined(findings):
        in_order = F.transform(
            findings,
            lambda f: F.struct(f["start"].alias("start"), F.array_position(listed, f["kind"]), f["kind"], f["end"]),
        )
        in_order = F.array_sort(in_order.cast("array<struct<start:int,listed:bigint,kind:string,end:int>>"))
        return F.array_join(F.transform(in_order, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    return scanned.select(
        F.col("path").alias("doc_id"),
        *[F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_SECRETS],
        F.sha2(joined(of_kinds(*BASE_SECRETS)), 256).alias("base_sha256"),
        joined(F.col("findings")).alias("spans"),
    )


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes, equal texts together."""
    placed = assign_shards(_table(spark, data_dir, "documents"), shards=16)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability in the flattened mixture, and whether it is drawn."""
    # The texts are read once; what is drawn from are their counts.
    counted = materialize(measure(_table(spark, data_dir, "documents")).drop("text"))
    return draw(counted, share=MIXTURE_SHARE).select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "sampled"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the class of near duplicates it belongs to."""
    classes = near_duplicate_classes(_table(spark, data_dir, "documents"))
    return classes.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of each vector at a cosine of 0.9 or more."""
    return near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty vectors of largest inner product with every twentieth vector."""
    vectors = _table(spark, data_dir, "embeddings")
    return search_index(build_index(vectors, k=20), vectors.where(F.col("vec_id") % 20 == 0), k=20)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document and whether it is kept."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    return score_quality(documents).select("doc_id", "quality", "kept")


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each page and its length."""
    pages = extract_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Number of periodic runs in each text, the longest one, and checksums of all runs and of the text without repeats."""
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    by_length = F.transform(
        "runs", lambda run: F.struct(-run["length"], run["start"], run["period"], run["length"]).cast(
            "struct<order: long, start: long, period: long, length: long>"
        )
    )
    longest = F.array_min(by_length)
    return find_runs(documents.select("doc_id", "text")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[longest[name].alias(name) for name in ("start", "length", "period")],
        F.floor(1000 * longest["length"] / longest["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def conversation_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults of each conversation, its cheapest edits and a checksum of the repaired turns.

    `conversations` (`conv_id`) names those that must be listed even if no turn of theirs is left.
    """
    turns = turns.select("conv_id", "turn", "role", "text")
    edited = materialize(cheapest_edits(materialize(diagnose(turns))))
    found = edited.join(
        hash_turns(repair(turns, edited)).withColumnRenamed("conv_id", "of"), F.col("conv_id").eqNullSafe(F.col("of")), "left"
    )
    if conversations is not None:
        ids = conversations.select("conv_id").distinct()
        found = ids.join(found.withColumnRenamed("conv_id", "id"), F.col("conv_id").eqNullSafe(F.col("id")), "left")
    return found.select(
        "conv_id",
        *[
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
        ],
        F.coalesce("edits", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.lit(EMPTY_SHA256)).alias("repaired_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes removed from each document because a passage of 200 bytes around them comes again somewhere."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_passages(documents).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
