"""Exact deduplication by sorting the corpus on its content.

Texts are compared after every run of white space has become one space.  The
rows are range-partitioned by sampled splitters on the opening bytes and a
hash of the text, sorted externally inside each partition, and neighbours are
compared in full, so a run of equal texts is found without a table of all
texts in memory.  Splitters hold a short key, never a whole text, so sampling
stays small on the driver.

A text with a great many copies would make one endless run.  The most copied
texts are therefore counted first, by hash, and their rows are dealt into
``CUTS`` runs each; one summary row per run then settles the smallest
identifier and the size of the whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.row_choice import keep_chosen
from ordermart.llm.text import read_documents, single_spaced, text_or_empty
from ordermart.session import ensure_checkpoint_dir

#: A text with more copies than this can be split into several runs.
LONG_RUN = 256
#: At most so many texts are split, which bounds the table that is broadcast.
#: Any other text has fewer copies than one part in ``SPLIT_TEXTS`` of the rows.
SPLIT_TEXTS = 10_000
#: Runs that the copies of one split text are dealt into.
CUTS = 4096
#: Characters of the text in the sampled key.
KEY_CHARS = 24


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row, saying which copy of its text stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.  Of equal
    texts the row with the smallest identifier stays; of repeated rows with
    that identifier exactly one does.  NULL text equals the empty text, a NULL
    identifier sorts after all others, an empty table gives no rows, and other
    columns of the input are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(
        F.col(f"`{id_col}`").alias("doc_id"), single_spaced(text_or_empty(text_col)).alias("body")
    ).withColumn("hash", F.xxhash64("body"))

    copied = (
        texts.groupBy("hash")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > LONG_RUN)
        .orderBy(F.desc("copies"), "hash")
        .limit(SPLIT_TEXTS)
        .select("hash", F.lit(True).alias("split"))
    )
    sorted_by_content = (
        texts.join(F.broadcast(copied), "hash", "left")
        .withColumn("cut", F.when(F.col("split"), F.pmod(F.xxhash64("doc_id"), F.lit(CUTS))).otherwise(-1))
        .withColumn("opening", F.substring("body", 1, KEY_CHARS))
        .drop("split")
        .repartitionByRange("opening", "hash", "cut")
    )
    run = Window.partitionBy("opening", "hash", "cut", "body")
    runs = sorted_by_content.select(
        "doc_id",
        "cut",
        F.sha2("body", 256).alias("text_sha256"),
        F.min("doc_id").over(run).alias("first_id"),
        F.count(F.lit(1)).over(run).alias("run_size"),
        F.row_number().over(run.orderBy(F.col("doc_id").asc_nulls_last())).alias("position"),
    ).checkpoint()

    pieces = runs.where((F.col("cut") >= 0) & (F.col("position") == 1))
    whole = pieces.groupBy("text_sha256").agg(
        F.min("first_id").alias("group_first"),
        F.sum("run_size").alias("group_rows"),
        F.min_by("cut", F.struct(F.col("first_id").isNull(), "first_id", "cut")).alias("keeping_cut"),
    )
    totals = pieces.select("text_sha256", "cut").join(whole, "text_sha256")
    return runs.join(totals, ["text_sha256", "cut"], "left").select(
        "doc_id",
        F.coalesce("group_first", "first_id").alias("keep_id"),
        F.coalesce("group_rows", "run_size").cast("bigint").alias("group_size"),
        ((F.col("position") == 1) & (F.coalesce("keeping_cut", "cut") == F.col("cut"))).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    choice = exact_duplicates(docs, id_col, text_col).select("doc_id", F.col("text_sha256").alias("key"), "kept")
    return keep_chosen(docs, choice, id_col, F.sha2(single_spaced(text_or_empty(text_col)), 256))


def run_exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which copy of every document's text stays."""
    return exact_duplicates(read_documents(spark, source_dir))
