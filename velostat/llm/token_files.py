"""Token ids in Parquet files made for selective reads.

Files hold one row per document in ascending id order: ``doc_id``,
``n_tokens``, the row's token offset within its part, and the ``ids`` list.
Ids are dictionary-encoded (a vocabulary fits one dictionary page, so an id
takes 16 bits or less), pages are small and carry column indexes, and row
groups are bounded; a reader that wants a range of documents, or only the
lengths, fetches no other pages.
"""

from __future__ import annotations

import re
import zlib
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from velostat.llm.batches import id_and_text, text_slices
from velostat.llm.token_counts import byte_symbols

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
DICTIONARY_BYTES = 1 << 20
# Words whose ids are kept in memory; beyond it they are encoded anew.
CACHE_WORDS = 1 << 20

_LETTERS = re.compile("[A-Za-zªµºÀ-ÖØ-öø-ÿ]+")


class WordEncoder:
    """Encodes texts word by word, each new word once.

    For tokenizers that lower-case, drop white space and never merge across
    it: the ids of a text are then those of its words in a row.
    """

    def __init__(self, tokenizer_path: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._model = self._tokenizer.model
        self._symbols = dict(enumerate(byte_symbols()))
        self._numbers = WordNumbers(self._add)
        self._forget()

    def _forget(self) -> None:
        self._numbers.clear()
        self._ids, self._starts = array("i"), array("q", [0])

    def _add(self, word: str) -> int:
        core, mark = (word[:-1], word[-1]) if word[-1:] in (".", ",") else (word, "")
        if not _LETTERS.fullmatch(core):
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        elif core.lower() == word:
            # Small letters only: there is nothing to normalize and one piece,
            # so the model can be asked directly.
            piece = word.encode().decode("latin-1").translate(self._symbols)
            ids = [token.id for token in self._model.tokenize(piece)]
        else:
            ids = array("i")
            for number in [self._numbers[part] for part in (core.lower(), mark) if part]:
                ids += self._ids[self._starts[number]:self._starts[number + 1]]
        self._ids.extend(ids)
        self._starts.append(len(self._ids))
        return len(self._starts) - 2

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in a row, ``end_id`` after each text, and the
        number of ids of each text."""
        if len(self._numbers) > CACHE_WORDS:
            self._forget()
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        distinct = words.flatten().dictionary_encode()
        numbers = np.fromiter(map(self._numbers.__getitem__, distinct.dictionary.to_pylist()),
                              np.int64, len(distinct.dictionary))
        # The end id is one more word, put after each text's last.
        end = len(numbers)
        borders = words.offsets.to_numpy()[1:] - words.offsets[0].as_py()
        order = np.insert(distinct.indices.to_numpy(), borders, end)
        starts, known = np.array(self._starts, np.int64), np.array(self._ids, np.int32)
        first = np.append(starts[numbers], len(known))[order]
        counts = np.append(np.diff(starts)[numbers], 1)[order]
        ends = np.cumsum(counts)
        ids = np.append(known, np.int32(end_id))[np.repeat(first - ends + counts, counts)
                                                 + np.arange(ends[-1] if len(ends) else 0)]
        text_ends = ends[borders + np.arange(len(borders))]
        return ids, np.diff(text_ends, prepend=0)


class WordNumbers(dict):
    """Numbers of known words; a new word is added on its first look-up."""

    def __init__(self, add):
        super().__init__()
        self._add = add

    def __missing__(self, word: str) -> int:
        self[word] = number = self._add(word)
        return number


@lru_cache(maxsize=2)
def load_encoder(tokenizer_path: str) -> WordEncoder:
    """One encoder per file and Python worker."""
    return WordEncoder(tokenizer_path)


def write_token_ids(docs: DataFrame, tokenizer_path: str, out_path: str, end_id: int,
                    id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of every whole text, each followed by ``end_id``, to the
    new folder ``out_path`` in ascending id order.

    A null or empty text has only the end id. Rows that share an id stay side
    by side in text order. An empty table gives a folder without rows. Other
    columns are ignored.
    """

    def encode(batches):
        encoder, written = load_encoder(tokenizer_path), 0
        part = TaskContext.get().partitionId()
        for batch in text_slices(batches):
            ids, counts = encoder.encode(batch.column("text"), end_id)
            ends = np.cumsum(counts)
            offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([part] * batch.num_rows, pa.int32()),
                 pa.array(ends - counts + written), pa.array(counts),
                 pa.ListArray.from_arrays(offsets, pa.array(ids))],
                ["doc_id", "part", "part_start", "n_tokens", "ids"])
            written += int(ends[-1])

    source = id_and_text(docs, id_col, text_col)
    kind = source.schema["doc_id"].dataType.simpleString()
    (source.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, f"doc_id {kind}, part int, part_start long, n_tokens long, ids array<int>")
     .write.option("parquet.block.size", ROW_GROUP_BYTES)
     .option("parquet.page.size", PAGE_BYTES)
     .option("parquet.enable.dictionary", "true")
     .option("parquet.dictionary.page.size", DICTIONARY_BYTES)
     .parquet(out_path))


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of a folder of token ids; ``start``
    counts the ids of all documents before it."""
    rows = spark.read.parquet(path)
    # One row per written part, however many documents there are.
    parts = rows.groupBy("part").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("n"))
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return (rows.join(F.broadcast(bases), "part")
            .select("doc_id", (F.col("base") + F.col("part_start")).alias("start"),
                    "n_tokens", "ids"))


def with_checksums(token_ids: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the unsigned CRC-32 of the ids as
    little-endian 32-bit integers."""

    def checksum(batches):
        for batch in batches:
            sums = [zlib.crc32(ids.values.to_numpy().astype("<u4").tobytes())
                    for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])

    kind = token_ids.schema["doc_id"].dataType.simpleString()
    return token_ids.select("doc_id", "start", "n_tokens", "ids").mapInArrow(
        checksum, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")
