"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

``STAGES`` lists the steps in order.  Each takes the session, the documents
that the step before it kept, and the folder of the source tables, and returns
the documents that go on; the last one returns their token ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.bpe import with_checked_tokens
from ordermart.llm.decontamination import drop_contaminated
from ordermart.llm.exact_dedup import drop_exact_duplicates
from ordermart.llm.quality import drop_low_quality
from ordermart.llm.simhash import drop_near_duplicates
from ordermart.llm.text import read_documents
from ordermart.session import ensure_checkpoint_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    return drop_low_quality(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))


def keep_first_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_duplicates(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return drop_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its very text."""
    carried = [c for c in ("doc_id", "lang", "source") if c in docs.columns]
    return with_checked_tokens(docs.select(*carried, "text")).select(
        *carried,
        "encoded.token_ids",
        F.size("encoded.token_ids").cast("bigint").alias("n_tokens"),
        F.col("encoded.exact").alias("decodes_exactly"),
    )


STAGES = [
    ("quality classifier", keep_good_text),
    ("exact dedup", keep_first_copies),
    ("SimHash near-dedup", keep_one_of_similar),
    ("benchmark decontamination", keep_uncontaminated),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written to the shared checkpoint folder and read again."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_documents(spark, source_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
