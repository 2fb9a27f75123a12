"""Token counts by a finite-state transducer compiled from a tokenizer.

A byte-level BPE vocabulary is compiled, on demand, into a deterministic
transducer over the bytes of one piece of the split pattern. Reading a byte
moves to the next state and emits by how much the number of tokens changes,
so that a piece's count is the sum over its transitions; no merge loop runs.

A state remembers, for each suffix of what was read that a longer token could
still start with, the token before that suffix and how many tokens lie between
them. That is enough: a token may follow another exactly if merging the pair
alone leaves both whole, and a sequence is the encoding of its text exactly if
all its neighbours may follow each other.

Texts are cut into chunks where white space follows another character. The
machine is in its start state there whatever came before, so a chunk's map from
entry state to (exit state, count) is a constant, and composing the maps of all
chunks of a batch is a running sum.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from velostat.llm.batches import id_and_text, text_slices, texts_of
from velostat.llm.byte_bpe import SPLIT_PATTERN

# Unicode white space, as the split pattern's \s.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNKS = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
_UNUSUAL = re.compile("[\0\t\v-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
# Chunk counts and transitions kept in memory; beyond it they are made anew.
CACHE_ENTRIES = 1 << 20


def byte_symbols() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary:
    printable Latin-1 bytes stand for themselves, the others follow U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


class PieceTransducer:
    """Token counts of single pieces, from a vocabulary's merges."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]]):
        self._tokens = vocab.keys()
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._made = {"".join(pair): (rank, pair)
                      for rank, pair in reversed(list(enumerate(merges)))}
        self._prefixes = {token[:n] for token in vocab for n in range(1, len(token))}
        self._symbols = byte_symbols()
        self._reset()

    def _reset(self) -> None:
        # (suffix, token before it, tokens before it minus tokens so far)
        self._states = [(("", None, 0),)]
        self._numbers = {self._states[0]: 0}
        self._moves: dict[int, tuple[int, int]] = {}
        self._follows: dict[tuple[str | None, str], bool] = {}

    def count(self, piece: bytes) -> int:
        if len(self._moves) > CACHE_ENTRIES:
            self._reset()
        state = total = 0
        moves = self._moves
        for byte in piece:
            key = state << 8 | byte
            move = moves.get(key)
            if move is None:
                move = moves[key] = self._compile(state, self._symbols[byte])
            state, emitted = move
            total += emitted
        return total

    def _compile(self, state: int, symbol: str) -> tuple[int, int]:
        suffixes = self._states[state]
        last, emitted = next((suffix + symbol, tokens + 1) for suffix, before, tokens in suffixes
                             if suffix + symbol in self._tokens
                             and self._may_follow(before, suffix + symbol))
        target = (*((suffix + symbol, before, tokens - emitted)
                    for suffix, before, tokens in suffixes if suffix + symbol in self._prefixes),
                  ("", last, 0))
        number = self._numbers.setdefault(target, len(self._states))
        if number == len(self._states):
            self._states.append(target)
        return number, emitted

    def _may_follow(self, before: str | None, token: str) -> bool:
        key = before, token
        if key not in self._follows:
            self._follows[key] = (self._merge(token) == [token] if before is None
                                  else self._stay_apart(before, token))
        return self._follows[key]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the text of both leaves them whole. Their merges
        are undone, latest first; whenever the two parts at the border could
        then merge sooner than the merge just undone, they would have. Of equal
        merges the leftmost comes first."""
        never = limit = len(self._ranks)
        while self._ranks.get((left, right), never) >= limit:
            left_rank, left_pair = self._made.get(left, (never, None))
            right_rank, right_pair = self._made.get(right, (never, None))
            if left_pair is None and right_pair is None:
                return True
            if right_pair is None or left_pair is not None and left_rank > right_rank:
                limit, left = left_rank, left_pair[1]
            else:
                limit, right = right_rank + 1, right_pair[0]
        return False

    def _merge(self, text: str) -> list[str]:
        parts = list(text)
        while len(parts) > 1:
            rank, at = min((self._ranks.get(pair, len(self._ranks)), at)
                           for at, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self._ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts


class TokenCounter:
    """Token counts of texts under a byte-level BPE ``tokenizer.json``.

    Added tokens found in a text count as one token, as the tokenizers
    library has it by default.
    """

    def __init__(self, tokenizer_path: str):
        with open(tokenizer_path, encoding="utf-8") as file:
            spec = json.load(file)
        splitter = spec["pre_tokenizer"] or {}
        added = [token["content"] for token in spec["added_tokens"]]
        if (spec["model"]["type"] != "BPE" or spec["normalizer"] or splitter.get("type") != "ByteLevel"
                or splitter["add_prefix_space"] or not splitter["use_regex"]
                or any(re.search(r"\s", token) for token in added)):
            raise ValueError(f"not a plain byte-level BPE tokenizer: {tokenizer_path}")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m)
                  for m in spec["model"]["merges"]]
        self._pieces = PieceTransducer(spec["model"]["vocab"], merges)
        self._split = regex.compile(SPLIT_PATTERN)
        self._added = re.compile("(" + "|".join(map(re.escape, added)) + ")") if added else None
        self._counts = ChunkCounts(self._count_chunk)

    def count_texts(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text: the running sum over all chunks' counts, read
        at the texts' borders."""
        if len(self._counts) > CACHE_ENTRIES:
            self._counts.clear()
        emitted, borders = [0], [0]
        for text in texts:
            emitted.extend(map(self._counts.__getitem__, chunks_of(text)))
            borders.append(len(emitted) - 1)
        return np.diff(np.cumsum(np.array(emitted, np.int64))[borders])

    def _count_chunk(self, chunk: str) -> int:
        parts = self._added.split(chunk) if self._added else [chunk]
        return len(parts) // 2 + sum(self._pieces.count(piece.encode())
                                     for part in parts[::2] for piece in self._split.findall(part))


class ChunkCounts(dict):
    """Token counts by chunk; the transducer runs once for each new one."""

    def __init__(self, count):
        super().__init__()
        self._count = count

    def __missing__(self, chunk: str) -> int:
        self[chunk] = tokens = self._count(chunk)
        return tokens


def chunks_of(text: str) -> list[str]:
    """``text`` cut wherever white space follows another character."""
    if _UNUSUAL.search(text) or any(run in text for run in ("  ", "\n\n", " \n", "\n ")):
        return _CHUNKS.findall(text)
    # Single blanks and line breaks only: each starts a chunk.
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")


@lru_cache(maxsize=2)
def load_counter(tokenizer_path: str) -> TokenCounter:
    """One counter per file and Python worker."""
    return TokenCounter(tokenizer_path)


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every whole text, without truncation.

    A null or empty text has no bytes and no tokens. Repeated rows stay
    repeated, an empty table gives an empty result, other columns are ignored.
    ``tokenizer_path`` must be readable on every node.
    """

    def count(batches):
        counter = load_counter(tokenizer_path)
        for batch in text_slices(batches):
            texts = texts_of(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(text.encode()) for text in texts], pa.int64()),
                 pa.array(counter.count_texts(texts))], ["doc_id", "n_bytes", "n_tokens"])

    source = id_and_text(docs, id_col, text_col)
    return source.mapInArrow(count, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, "
                                    "n_bytes long, n_tokens long")
