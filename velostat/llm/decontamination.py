"""Benchmark decontamination by greedy string tiling.

A document leaks a test item when tiles of it cover most of the item: common
runs of tokens, none overlapping another, longest marked first. Because tiles
may lie anywhere, a passage whose parts were reordered or interrupted is found
as well. Runs are searched by running Karp-Rabin: windows of a length are
compared by rolling hash, and the length falls until the shortest tile.

Only items that share a seed, a run of the shortest length, with a document are
tiled against it. The test set is read in blocks of bounded size; each block is
broadcast and meets every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from velostat.llm.batches import id_and_text, text_slices, texts_of

MIN_TILE = 5
MIN_COVERAGE = 0.5
BLOCK_CHARS = 16 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)

# ASCII controls, white space and punctuation separate tokens.
_SEPARATORS = bytes(byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256))


def tokens_of(text: str) -> list[bytes]:
    """Lower-case runs of letters, digits and non-ASCII characters."""
    return text.lower().encode().translate(_SEPARATORS).split()


def window_hashes(numbers: np.ndarray, length: int) -> np.ndarray:
    """Rolling (Karp-Rabin) hash of every window of ``length`` numbers."""
    count = max(len(numbers) - length + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for at in range(length):
        hashes = hashes * _BASE + numbers[at:at + count].astype(np.uint64)
    return hashes


class TestItems:
    """A block of test items, numbered tokens and seeds."""

    def __init__(self, rows: list[tuple[object, str]], min_tile: int):
        self.min_tile = min_tile
        self.vocabulary: dict[bytes, int] = {}
        self.ids, self.items = [], []
        for item_id, text in rows:
            tokens = tokens_of(text)
            if tokens:
                self.ids.append(item_id)
                self.items.append(np.array([self.vocabulary.setdefault(token, len(self.vocabulary) + 1)
                                            for token in tokens], np.int64))

    @cached_property
    def seeds(self) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """(length, sorted hashes, item of each). Items shorter than a tile
        are their own seed."""
        by_length: dict[int, list[tuple[int, int]]] = {}
        for at, item in enumerate(self.items):
            length = min(self.min_tile, len(item))
            by_length.setdefault(length, []).extend(
                (int(seed), at) for seed in set(window_hashes(item, length).tolist()))
        return [(length, np.array([seed for seed, _ in sorted(pairs)], np.uint64),
                 np.array([at for _, at in sorted(pairs)], np.int64))
                for length, pairs in by_length.items()]

    def number(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token numbers of all texts in a row and where each text ends. A
        token that no item has is 0, and so is the one put after each text."""
        tokens, ends = [], []
        for text in texts:
            tokens += tokens_of(text)
            ends.append(len(tokens))
            tokens.append(b"")
        return (np.fromiter(map(self.vocabulary.get, tokens, repeat(0)), np.int64, len(tokens)),
                np.array(ends, np.int64))

    def candidates(self, numbers: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
        """(text, item) for each pair that shares a seed."""
        found = set()
        known = np.concatenate([[0], np.cumsum(numbers > 0)])
        for length, hashes, items in self.seeds:
            places = np.flatnonzero(known[length:] - known[:-length] == length)
            windows = window_hashes(numbers, length)[places]
            first = np.searchsorted(hashes, windows, "left")
            last = np.searchsorted(hashes, windows, "right")
            hits = last > first
            texts = np.searchsorted(ends, places[hits])
            for text, start, end in set(zip(texts.tolist(), first[hits].tolist(), last[hits].tolist())):
                found.update((text, item) for item in items[start:end].tolist())
        return sorted(found)


def tiled_tokens(item: np.ndarray, document: np.ndarray, min_tile: int) -> int:
    """Tokens of ``item`` covered by greedy tiles of ``document``."""
    item, document = item.copy(), document.copy()
    shortest = min(min_tile, len(item))
    length, covered = min(len(item), len(document)), 0
    while length >= shortest:
        tile = _longest_match(item, document, length)
        if tile is None:
            if length == shortest:
                break
            length = max(shortest, length // 2)
            continue
        size, at, to = tile
        # Marked tokens match nothing: not each other, nor a new token.
        item[at:at + size], document[to:to + size] = -1, -2
        covered += size
    return covered


def _longest_match(item: np.ndarray, document: np.ndarray,
                   length: int) -> tuple[int, int, int] | None:
    """(size, place in item, place in document) of the longest common run of
    ``length`` or more tokens, the first one of several."""
    hashes = window_hashes(document, length)
    places = np.flatnonzero(np.isin(hashes, window_hashes(item, length)))
    best = None
    for at in range(len(item) - length + 1):
        starts = places[hashes[places] == window_hashes(item[at:at + length], length)]
        if at:  # a run that could begin earlier was met there
            starts = starts[(starts == 0) | (document[starts - 1] != item[at - 1])]
        for to in starts.tolist():
            size = min(len(item) - at, len(document) - to)
            differ = np.flatnonzero(item[at:at + size] != document[to:to + size])
            size = int(differ[0]) if len(differ) else size
            if size >= length and (best is None or size > best[0]):
                best = size, at, to
    return best


def _blocks(items: DataFrame) -> Iterator[list[tuple[object, str]]]:
    block, chars = [], 0
    for item_id, text in items.toLocalIterator():
        block.append((item_id, text or ""))
        chars += len(text or "")
        if chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_tile: int = MIN_TILE,
               min_coverage: float = MIN_COVERAGE, id_col: str = "doc_id",
               text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """(doc_id, item_id, item_tokens, covered_tokens) for every document and
    test item of which tiles cover at least ``min_coverage``.

    Texts that are null or have no token match nothing. Repeated documents and
    items each get their rows. If either table is empty, so is the result.
    Other columns are ignored.
    """
    source = id_and_text(docs, id_col, text_col)
    items = id_and_text(benchmark, item_col, "text")
    kinds = [df.schema["doc_id"].dataType.simpleString() for df in (source, items)]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, item_tokens long, covered_tokens long"
    id_types = [pa.string() if kind == "string" else pa.int32() if kind == "int" else pa.int64()
                for kind in kinds]
    found = None
    for block in _blocks(items):
        shared = docs.sparkSession.sparkContext.broadcast(TestItems(block, min_tile))

        def tile(batches, shared=shared):
            tests = shared.value
            for batch in text_slices(batches):
                numbers, ends = tests.number(texts_of(batch))
                rows = []
                for text, at in tests.candidates(numbers, ends):
                    start, item = ends[text - 1] + 1 if text else 0, tests.items[at]
                    covered = tiled_tokens(item, numbers[start:ends[text]], tests.min_tile)
                    if covered >= min_coverage * len(item):
                        rows.append((batch.column("doc_id")[text].as_py(), tests.ids[at],
                                     len(item), covered))
                columns = list(zip(*rows)) or [()] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in
                     zip(columns, [*id_types, pa.int64(), pa.int64()])],
                    ["doc_id", "item_id", "item_tokens", "covered_tokens"])

        leaks = source.mapInArrow(tile, schema)
        found = leaks if found is None else found.unionAll(leaks)
    return found
