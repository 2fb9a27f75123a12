"""Prepare a text corpus for training, stage by stage.

Each stage takes the documents that the one before it left (doc_id, text, lang,
source, n_chars) and is written before the next begins, so that lost executors
cost no more than the current stage. The last stage gives token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from velostat.llm.byte_bpe import encode_documents
from velostat.llm.decontamination import find_leaks
from velostat.llm.line_dedup import drop_shared_lines
from velostat.llm.near_duplicates import near_duplicate_classes
from velostat.llm.quality import clean_documents
from velostat.llm.queries import tokenizer_file
from velostat.session import work_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _documents(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines of page furniture, and documents made of little else."""
    return _documents(clean_documents(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines that many documents share from all but one of them."""
    left = drop_shared_lines(docs, carried=("lang", "source"))
    return _documents(left.select("doc_id", "text", "others.lang", "others.source"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    kept = near_duplicate_classes(docs).filter("doc_id = class_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(COLUMNS)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that contain most of a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    leaks = find_leaks(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(COLUMNS)


def byte_bpe(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts: doc_id, ids."""
    return encode_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [("quality rules", quality_rules), ("line dedup", line_dedup), ("near dedup", near_dedup),
          ("decontamination", decontamination), ("byte-level BPE", byte_bpe)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
