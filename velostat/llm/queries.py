"""Named queries over a data folder holding ``documents``, ``pages`` and
``benchmark`` as Parquet tables. Each returns one row per document or page,
with digests of the texts and ids that its operator makes.

Tokenizer files are read from the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from velostat.llm import byte_bpe, decontamination, line_dedup, quality, token_counts, token_files
from velostat.llm.collocations import find_collocations
from velostat.llm.exact_duplicates import exact_duplicates
from velostat.llm.main_text import extract_main_text
from velostat.llm.near_duplicates import near_duplicate_classes
from velostat.llm.repeated_passages import remove_repeated_passages
from velostat.session import work_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document to byte-level BPE ids and decode them again:
    token count, digest of the ids and digest of the decoded bytes."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode_documents(_table(spark, data_dir, "documents"), ranks)
    decoded = byte_bpe.decode_documents(encoded, ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context
    of 512 tokens."""
    counts = token_counts.count_tokens(_table(spark, data_dir, "documents"),
                                       tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids as Parquet, read the files back, and
    return where each document's ids lie and their checksum."""
    path = work_dir(spark, "token-ids")
    token_files.write_token_ids(_table(spark, data_dir, "documents"),
                                tokenizer_file("word_bpe_49k.json"), path, end_id=1)
    return token_files.with_checksums(token_files.read_token_ids(spark, path))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the
    line-first quality rules keep it."""
    return quality.judge_documents(_table(spark, data_dir, "documents")).drop("cleaned")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain most of a benchmark item, in any order."""
    return decontamination.find_leaks(_table(spark, data_dir, "documents"),
                                      _table(spark, data_dir, "benchmark"))


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the long lines that five or more of them share:
    lines before, lines dropped, and a digest of the text left."""
    return line_dedup.drop_shared_lines(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the class of its near duplicates."""
    return near_duplicate_classes(_table(spark, data_dir, "documents"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    return extract_main_text(_table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages of 35 or more words that occur more than
    once: words before, words removed, and a digest of the text left."""
    return remove_repeated_passages(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words most belong together."""
    return find_collocations(_table(spark, data_dir, "documents"))


def equal_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of those with the same text."""
    return exact_duplicates(_table(spark, data_dir, "documents"))
