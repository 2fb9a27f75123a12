"""Reversible removal of lines that many documents share.

The exact record is a log of references: one row for each document and distinct
long line in it, counted +1 when the document is added and -1 when it is taken
out again. Summing the log gives the reference counts, and so the lines held by
enough documents to be removed. Cuckoo filters, sharded by key, hold just those
lines; they change with the counts, in both directions, and keep references to
all other lines out of the exact join.

A line's key is its text without white space at both ends, A-Z in lower case;
it is recorded by a 128-bit hash. Of the documents holding a line, the one with
the largest id keeps it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

from velostat.llm.batches import id_and_text, text_slices, texts_of
from velostat.llm.cuckoo import CuckooFilter
from velostat.session import materialize

MIN_CHARS = 40
MIN_DOCUMENTS = 5
KEYS_PER_SHARD = 1 << 16
# Filters are broadcast up to this size (2.5 to 5 bytes a key); beyond it,
# references go to the exact join unfiltered.
MAX_FILTER_BYTES = 64 << 20
_WHITE_SPACE = " \t\n\v\f\r"


def line_key(line: str, min_chars: int) -> bytes | None:
    """The hash of a line's key; None if the key is shorter than ``min_chars``."""
    key = line.strip(_WHITE_SPACE)
    return xxhash.xxh3_128_digest(key.encode().lower()) if len(key) >= min_chars else None


def line_references(docs: DataFrame, change: int = 1, min_chars: int = MIN_CHARS) -> DataFrame:
    """Log rows (key, doc_id, change) for ``docs``: ``change`` 1 adds the
    documents, -1 takes out documents that were added with the same text."""

    def refer(batches):
        for batch in text_slices(batches):
            texts = texts_of(batch)
            keys = [{line_key(line, min_chars) for line in text.split("\n")} - {None}
                    for text in texts]
            owners = np.repeat(np.arange(len(keys)), [len(found) for found in keys])
            yield pa.RecordBatch.from_arrays(
                [pa.array([key for found in keys for key in found], pa.binary()),
                 batch.column("doc_id").take(pa.array(owners)),
                 pa.array(np.full(len(owners), change, np.int32))], ["key", "doc_id", "change"])

    return docs.mapInArrow(refer, "key binary, doc_id "
                                  f"{docs.schema['doc_id'].dataType.simpleString()}, change int")


def shared_lines(log: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(key, documents, last_doc) of the lines that at least ``min_documents``
    documents hold by the log."""
    held = log.groupBy("key", "doc_id").agg(F.sum("change").alias("n")).filter("n > 0")
    return (held.groupBy("key").agg(F.count(F.lit(1)).alias("documents"),
                                    F.max("doc_id").alias("last_doc"))
            .filter(F.col("documents") >= min_documents))


def _hashes(keys: pa.Array) -> np.ndarray:
    """The first eight bytes of each key."""
    return np.frombuffer(b"".join(keys.to_pylist()), np.uint64)[::2]


def _shard(shards: int):
    return F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int")


def build_filters(keys: DataFrame, shards: int) -> DataFrame:
    """(shard, filter) with a cuckoo filter over each shard of ``keys``."""
    return change_filters(None, keys.select("key", F.lit(1).alias("change")), shards)


def change_filters(filters: DataFrame | None, changes: DataFrame, shards: int) -> DataFrame:
    """``filters`` after ``changes`` (key, change): keys with change 1 are
    inserted, those with -1, which must be in the filters, deleted."""

    def apply(changed: pa.Table, old: pa.Table | None = None) -> pa.Table:
        shard = (changed if changed.num_rows else old).column("shard")[0].as_py()
        change = changed.column("change").to_numpy()
        hashes = _hashes(changed.column("key")) if changed.num_rows else np.zeros(0, np.uint64)
        if old is not None and old.num_rows:
            current = CuckooFilter.from_bytes(old.column("filter")[0].as_py())
        else:
            current = CuckooFilter(max(len(hashes), KEYS_PER_SHARD // 16))
        current.delete(hashes[change < 0])
        current.insert(hashes[change > 0])
        return pa.table({"shard": pa.array([shard], pa.int32()),
                         "filter": pa.array([current.to_bytes()], pa.binary())})

    sharded = changes.select(_shard(shards).alias("shard"), "key", "change").groupBy("shard")
    schema = "shard int, filter binary"
    if filters is None:
        return sharded.applyInArrow(lambda changed: apply(changed), schema)
    return sharded.cogroup(filters.groupBy("shard")).applyInArrow(
        lambda changed, old: apply(changed, old), schema)


def probe(references: DataFrame, filters: DataFrame, shards: int) -> DataFrame:
    """The ``references`` whose key may be in ``filters``, which are broadcast."""
    shared = references.sparkSession.sparkContext.broadcast(
        {row["shard"]: bytes(row["filter"]) for row in filters.toLocalIterator()})

    def look_up(batches):
        filters = {shard: CuckooFilter.from_bytes(data) for shard, data in shared.value.items()}
        for batch in batches:
            hashes, shard = _hashes(batch.column("key")), batch.column("shard").to_numpy()
            hit = np.zeros(len(hashes), bool)
            for number in np.unique(shard).tolist():
                if number in filters:
                    rows = np.flatnonzero(shard == number)
                    hit[rows] = filters[number].contains(hashes[rows])
            yield batch.filter(pa.array(hit)).select(["key", "doc_id"])

    kind = references.schema["doc_id"].dataType.simpleString()
    return (references.select("key", "doc_id", _shard(shards).alias("shard"))
            .mapInArrow(look_up, f"key binary, doc_id {kind}"))


def drop_shared_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS,
                      min_chars: int = MIN_CHARS, id_col: str = "doc_id",
                      text_col: str = "text", carried: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, n_lines, n_dropped, text, others) with each text without the
    lines that ``min_documents`` documents share, but for the last holder's.
    ``others`` is a struct of the ``carried`` columns.

    Lines end at a line feed. A null or empty text is one empty line. Rows that
    repeat an id count as one document. An empty table gives an empty result;
    other columns are ignored.
    """
    source = id_and_text(docs, id_col, text_col)
    log = materialize(line_references(source, min_chars=min_chars))
    shared = materialize(shared_lines(log, min_documents))
    n_shared = shared.count()
    references = log.select("key", "doc_id")
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"),
                       F.struct(F.lit(True).alias("_"), *(F.col(f"`{name}`") for name in carried))
                       .alias("others"))
    if 5 * n_shared <= MAX_FILTER_BYTES:
        shards = n_shared // KEYS_PER_SHARD + 1
        references = probe(references, build_filters(shared, shards), shards)
    drops = (references.join(shared, "key").filter(~F.col("doc_id").eqNullSafe(F.col("last_doc")))
             .groupBy(F.col("doc_id").alias("holder")).agg(F.collect_set("key").alias("drops")))

    def rewrite(batches):
        for batch in text_slices(batches):
            results = []
            for text, drops in zip(texts_of(batch), batch.column("drops").to_pylist()):
                lines = text.split("\n")
                gone = set(drops or ())
                kept = [line for line in lines
                        if not gone or line_key(line, min_chars) not in gone]
                results.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, zip(*results)), batch.column("others")],
                ["doc_id", "n_lines", "n_dropped", "text", "others"])

    schema = (StructType().add(rows.schema["doc_id"]).add("n_lines", "long").add("n_dropped", "long")
              .add("text", "string").add(rows.schema["others"]))
    return (rows.join(drops, F.col("doc_id").eqNullSafe(F.col("holder")), "left")
            .select("doc_id", "text", "drops", "others").mapInArrow(rewrite, schema))
