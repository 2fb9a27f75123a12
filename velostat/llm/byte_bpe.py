"""Byte-level BPE encoding and decoding as a tree reduction.

A text is halved until the parts are short. Each part is summarised by the
token ids between its first and last *safe cut* and by the loose text outside
of them. A safe cut lies between a character and the white space after it: no
match of the split pattern ever spans one, so tokens on either side can't
change, whatever text follows or precedes. Neighbours are joined by encoding
only the window between their nearest safe cuts; where a part has none, the
window grows over it. The join is associative, so any tree gives the ids that
encoding the whole text at once gives. Decoding concatenates bytes up the
same kind of tree.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from velostat.llm.batches import id_and_text, list_column, text_slices, texts_of

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
LEAF_CHARS = 1024
LEAF_IDS = 4096
# Longer windows are split by the regex module, which needs no stack for
# white space of any length.
LONG_WINDOW = 1 << 16

_FIRST_CUT = re.compile(r"\S(?=[ \n])")
_LAST_CUT = re.compile(r".*\S(?=[ \n])", re.DOTALL)


class Span(NamedTuple):
    """``head`` text, ``ids`` of the text between the outer safe cuts, and
    ``tail`` text; ``ids`` is None when the span has no safe cut (all its
    text is then in ``head``)."""

    head: str
    ids: list[int] | None
    tail: str


class ByteBPE:
    """Encoder and decoder for one file of BPE ranks."""

    def __init__(self, ranks_path: str):
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._split = regex.compile(SPLIT_PATTERN)
        self._texts = tiktoken.Encoding("texts", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                        special_tokens={})
        self._pieces = tiktoken.Encoding("pieces", pat_str=r"(?s).+", mergeable_ranks=ranks,
                                         special_tokens={})
        self._bytes = {rank: token for token, rank in ranks.items()}

    def encode(self, text: str) -> list[int]:
        span = self._reduce(text, 0, len(text))
        if span.ids is None:
            return self._window(span.head)
        return self._window(span.head) + span.ids + self._window(span.tail)

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= LEAF_IDS:
            return b"".join(map(self._bytes.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def _reduce(self, text: str, start: int, end: int) -> Span:
        if end - start <= LEAF_CHARS:
            return self._leaf(text[start:end])
        middle = (start + end) // 2
        return self.join(self._reduce(text, start, middle), self._reduce(text, middle, end))

    def _leaf(self, text: str) -> Span:
        first = _FIRST_CUT.search(text)
        if first is None:
            return Span(text, None, "")
        start, end = first.end(), _LAST_CUT.match(text).end()
        return Span(text[:start], self._window(text[start:end]), text[end:])

    def join(self, left: Span, right: Span) -> Span:
        if left.ids is None and right.ids is None:
            # The border itself may be a safe cut, but finding it is left to
            # the window: the loose text only has to be complete.
            return Span(left.head + right.head, None, "")
        if left.ids is None:
            return Span(left.head + right.head, right.ids, right.tail)
        if right.ids is None:
            return Span(left.head, left.ids, left.tail + right.head)
        return Span(left.head, left.ids + self._window(left.tail + right.head) + right.ids,
                    right.tail)

    def _window(self, text: str) -> list[int]:
        if len(text) <= LONG_WINDOW:
            return self._texts.encode_ordinary(text)
        return [token for piece in self._split.findall(text)
                for token in self._pieces.encode_ordinary(piece)]


@lru_cache(maxsize=2)
def load_bpe(ranks_path: str) -> ByteBPE:
    """One coder per file and Python worker."""
    return ByteBPE(ranks_path)


def encode_documents(docs: DataFrame, ranks_path: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """(doc_id, ids) with the token ids of every whole text.

    A null or empty text has no ids. Repeated rows stay repeated, an empty
    table gives an empty result, other columns are ignored. ``ranks_path``
    must be readable on every node.
    """

    def encode(batches):
        bpe = load_bpe(ranks_path)
        for batch in text_slices(batches):
            ids = [np.array(bpe.encode(text), np.int32) for text in texts_of(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), list_column(ids, np.int32)],
                                             ["doc_id", "ids"])

    source = id_and_text(docs, id_col, text_col)
    return source.mapInArrow(encode, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, "
                                     "ids array<int>")


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the bytes its ids stand for in
    ``decoded``. Null ids decode to no bytes; an unknown id is an error."""

    def decode(batches):
        bpe = load_bpe(ranks_path)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                texts = [bpe.decode(ids.values.to_numpy().tolist() if ids.is_valid else [])
                         for ids in part.column("ids")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("ids"), pa.array(texts, pa.binary())],
                    ["doc_id", "ids", "decoded"])

    source = encoded.select("doc_id", "ids")
    return source.mapInArrow(decode, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, "
                                     "ids array<int>, decoded binary")
