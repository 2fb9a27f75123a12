"""Exact duplicates of long texts by content-defined chunks.

Two texts are equal if they are identical after lower-casing A-Z. Each text is
cut into chunks where its own letters say so, which makes copies fall into the
same chunks. Every distinct chunk gets an identifier: its 64-bit hash, and a
number that tells chunks of the same hash apart, found by comparing the chunks
themselves. A text's recipe, the ordered list of its chunks' identifiers, then
stands for it: texts are equal exactly if their recipes are, and only recipes
are grouped and joined. The texts themselves cross the network once, without
the chunks that a task has already seen.

Null and empty texts are equal (an empty recipe). A repeated row counts each
time. Columns other than the id and the text are ignored, and an empty table
gives no rows. All steps are Spark's own functions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, functions as F

from velostat.llm.batches import id_and_text
from velostat.session import materialize

# A chunk ends at the first place after 1000 characters that follows one of
# these letters and a space or line end; without one, after 4000 characters.
CHUNK = r"(?s).{1000,4000}?(?<=[enst][ \n])|.{1,4000}"

# A group holding more than this share of all documents is joined apart, by
# broadcast: there can be at most this many such groups.
LARGE_GROUPS = 1000


def chunk_hash(chunk: Column) -> Column:
    return F.xxhash64(chunk)


def chunked_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_sha256`` and ``chunks`` of every text. The steps sit
    in generators, so that none is computed twice."""
    lower = F.translate(F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase)
    return (docs.select("doc_id", F.inline(F.array(F.struct(lower.alias("text")))))
            .select("doc_id", F.inline(F.array(F.struct(
                F.sha2("text", 256).alias("text_sha256"),
                F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0)).alias("chunks"))))))


def ambiguous_chunks(texts: DataFrame, hash_of=chunk_hash) -> DataFrame:
    """Distinct chunks that share their hash with another: ``hash``, ``chunk``
    and ``number``, from 0 within a hash. With 64-bit hashes usually none."""
    distinct = (texts.select(F.explode("chunks").alias("chunk"))
                .select(hash_of(F.col("chunk")).alias("hash"), "chunk").distinct())
    shared = materialize(distinct.groupBy("hash").agg(F.count(F.lit(1)).alias("texts"))
                         .where("texts > 1").select("hash"))
    if shared.isEmpty():
        return shared.select("hash", F.lit("").alias("chunk"), F.lit(0).alias("number"))
    numbered = distinct.join(shared, "hash").groupBy("hash").agg(
        F.sort_array(F.collect_list("chunk")).alias("chunks"))
    return materialize(numbered.select("hash", F.posexplode("chunks").alias("number", "chunk")))


def text_recipes(docs: DataFrame, hash_of=chunk_hash) -> DataFrame:
    """``doc_id``, ``text_sha256`` and ``recipe`` of every document."""
    texts = chunked_texts(docs)
    ambiguous = ambiguous_chunks(texts, hash_of)
    if ambiguous.isEmpty():
        return texts.select("doc_id", "text_sha256", F.transform("chunks", lambda chunk: F.struct(
            hash_of(chunk).alias("hash"), F.lit(0).alias("number"))).alias("recipe"))
    # A row of its own for each text: ids may be null or repeated.
    rows = materialize(texts.withColumn("row", F.monotonically_increasing_id()))
    parts = (rows.select("row", F.posexplode("chunks").alias("place", "chunk"))
             .withColumn("hash", hash_of(F.col("chunk")))
             .join(ambiguous, ["hash", "chunk"], "left"))
    recipes = (parts.groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
        "place", "hash", F.coalesce("number", F.lit(0)).alias("number")))).alias("parts"))
        .select("row", F.transform("parts", lambda part: F.struct(
            part["hash"].alias("hash"), part["number"].alias("number"))).alias("recipe")))
    empty = F.array().cast(recipes.schema["recipe"].dataType)
    return (rows.drop("chunks").join(recipes, "row", "left")
            .select("doc_id", "text_sha256", F.coalesce("recipe", empty).alias("recipe")))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     hash_of=chunk_hash) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id`` (the largest id among
    equal texts, whose row stays), ``group_size``, ``kept`` and
    ``text_sha256`` of the lower-cased text. If the row that stays is itself
    repeated, all its repeats say ``kept``."""
    recipes = materialize(text_recipes(id_and_text(docs, id_col, text_col), hash_of))
    groups = recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"),
                                           F.count(F.lit(1)).alias("group_size"))
    groups = materialize(groups.where("group_size > 1"))
    large = F.col("group_size") * LARGE_GROUPS > recipes.count()
    found = recipes.join(
        F.broadcast(groups.where(large).select("recipe", F.struct("keep_id", "group_size").alias("large"))),
        "recipe", "left")
    rest = (found.where("large IS NULL").drop("large")
            .join(groups.where(~large), "recipe", "left")
            .select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).alias("group_size"), "text_sha256"))
    return (found.where("large IS NOT NULL")
            .select("doc_id", "large.keep_id", "large.group_size", "text_sha256").unionByName(rest)
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
