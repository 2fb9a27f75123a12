"""Phrases whose words belong together, per language.

Texts are lower-cased (A-Z), split at ``[.,;:!?`` and line ends ``]`` into
pieces and those at spaces and tabs into words. A phrase of two or more words
is a candidate if it occurs at least ``min_count`` times. It scores by how
often it occurs against its two parts, at the cut where it holds together
worst.

**Counting.** Phrases are counted by length, shortest first. A phrase can only
be frequent if both phrases one word shorter inside it are, so each pass over
the texts leaves out those that hold a rare one. What is left is first counted
by hash, which moves a few bytes a phrase; the next pass counts the phrases
themselves whose hash was frequent. The tasks know frequent hashes by a bit
table of fixed size: it may let rare phrases through, which the exact counts
then remove, but never hides a frequent one.

**Comparing.** The counts are kept in two orders. In prefix order (by first
word, then second ...) a phrase stands among those that begin like it, so one
pass gives every phrase the counts of its beginnings and of its most frequent
extension to the right. In suffix order (by last word, then the one before
...) another gives the counts of its endings and its extension to the left.
A merge join of the two sorted streams brings both together.

Texts of null are empty, a null language reads as ``und``, repeated documents
count each time, and other columns are ignored. Without candidates there are
no rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame, Window, functions as F

from velostat.llm.batches import text_slices
from velostat.session import materialize

UNKNOWN_LANGUAGE = "und"
SLICE_BYTES = 2 << 20  # counting takes some thirty times this in memory
HASH_BITS = 48  # six bytes a phrase to move; a shared hash only costs an exact count
SCORE_SCALE = 2_000_000
# A phrase with its language, or a hash, or a language alone for all its words.
COUNT_SCHEMA = "lang string, phrase string, hash long, n long"

# Bytes between words; the second kind also ends a piece.
SPACES, BREAKS = b" \t", b".,;:!?\n\x0b\x0c\r"
# Each byte as 0 (in a word), 1 (space) or 2 (break).
BYTE_KINDS = bytes(1 if byte in SPACES else 2 if byte in BREAKS else 0 for byte in range(256))
LOWER_CASE = bytes(range(256)).lower()  # bytes.lower changes A-Z only


@dataclass(frozen=True)
class PhraseRules:
    """Limits of the search.

    ``table_bits`` is the size of the table of frequent phrases as a power of
    two of bits (26: 8 MB). A larger one skips more rare phrases in a larger
    corpus; results never depend on it.
    """

    min_count: int = 30
    max_words: int = 4
    top: int = 2000
    contained_share: int = 80  # percent of a phrase's uses inside one longer phrase
    table_bits: int = 26


@dataclass
class Words:
    """The words of some texts, in order. ``kind`` numbers the distinct pairs
    of language and word; ``joined`` tells whether the next word follows in
    the same piece."""

    kind: np.ndarray
    joined: np.ndarray
    names: pa.Array      # by kind
    languages: pa.Array  # by kind
    hashes: np.ndarray   # by kind


def split_words(texts: pa.Array, languages: pa.Array) -> Words:
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    # A line end between texts keeps the last word of one off the next.
    data = b"\n".join(texts.to_pylist()) + b"\n"
    kinds = np.frombuffer(b"\n" + data.translate(BYTE_KINDS), np.uint8)
    inside = kinds == 0
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    breaks_before = np.searchsorted(np.flatnonzero(kinds[1:] == 2), starts)
    joined = np.zeros(len(starts), bool)
    joined[:-1] = breaks_before[1:] == breaks_before[:-1]
    # Words as an Arrow column: their bytes without those between, and offsets.
    offsets = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(ends - starts, out=offsets[1:])
    column = pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(data.translate(LOWER_CASE, SPACES + BREAKS)))
    coded = column.dictionary_encode()
    text_ends = np.cumsum(lengths + 1)
    language = pc.fill_null(languages.cast(pa.string()), UNKNOWN_LANGUAGE).dictionary_encode()
    of_word = language.indices.to_numpy()[np.searchsorted(text_ends, starts, side="right")]
    pairs, kind = numbered(of_word.astype(np.int64) * max(len(coded.dictionary), 1)
                           + coded.indices.to_numpy())
    spoken, word = np.divmod(pairs, max(len(coded.dictionary), 1))
    hashes = longer_hash(text_hashes(language.dictionary)[spoken], text_hashes(coded.dictionary)[word])
    return Words(kind, joined, coded.dictionary.take(pa.array(word)),
                 language.dictionary.take(pa.array(spoken)), hashes)


def text_hashes(texts: pa.Array) -> np.ndarray:
    return hash_array(texts.to_numpy(zero_copy_only=False), categorize=False)


def numbered(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes, and for each code its place among them."""
    coded = pa.array(codes).dictionary_encode()
    return coded.dictionary.to_numpy(), coded.indices.to_numpy().astype(np.int64)


def longer_hash(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hash of each phrase with one more word behind it."""
    mixed = (phrase ^ (phrase >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + word
    return mixed ^ (mixed >> np.uint64(32))


def lengthen(words: Words, at: np.ndarray, value: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """From the places ``at`` and hashes ``value`` of phrases of ``size`` words
    to those of one word more. Hashes lie at the place of the first word."""
    at = at[words.joined[at + size - 1]]
    longer = np.zeros_like(value)
    longer[at] = longer_hash(value[at], words.hashes[words.kind[at + size]])
    return at, longer


def short(hashes: np.ndarray) -> np.ndarray:
    """The first ``HASH_BITS`` bits."""
    return hashes >> np.uint64(64 - HASH_BITS)


def count_rows(lang=None, phrase=None, value=None, n=()) -> pa.RecordBatch:
    """Counts as rows; columns not given are null."""
    n = pa.array(np.asarray(n, np.int64))
    columns = [(lang, pa.string()), (phrase, pa.string()),
               (None if value is None else pa.array(value.view(np.int64)), pa.int64())]
    return pa.RecordBatch.from_arrays(
        [pa.nulls(len(n), kind) if column is None else column.cast(kind) for column, kind in columns] + [n],
        names=["lang", "phrase", "hash", "n"])


def exact_counts(words: Words, at: np.ndarray, size: int) -> pa.RecordBatch:
    """How often each phrase of ``size`` words that starts at ``at`` occurs."""
    code = words.kind[at]
    for behind in range(1, size):
        _, code = numbered(code * len(words.names) + words.kind[at + behind])
    n = np.bincount(code)
    first = np.zeros(len(n), np.int64)
    first[code] = at  # any place where the phrase occurs
    first, n = first[n > 0], n[n > 0]
    parts = [words.names.take(pa.array(words.kind[first + behind])) for behind in range(size)]
    phrase = parts[0] if size == 1 else pc.binary_join_element_wise(
        *parts, pa.scalar(" ", pa.large_string()))
    return count_rows(words.languages.take(pa.array(words.kind[first])), phrase, n=n)


def count_slice(words: Words, size: int, longest: int, table: np.ndarray | None,
                table_bits: int) -> Iterator[pa.RecordBatch]:
    """One pass over some texts. ``table`` holds the frequent hashes of phrases
    of ``size`` words: those phrases are counted exactly, and those of one more
    word by hash. The first pass, of size 0, counts words by hash and all words
    of each language."""
    if not size:
        n = np.bincount(words.kind, minlength=len(words.names))
        yield count_rows(words.languages, n=n)
        yield count_rows(value=short(words.hashes), n=n)
        return
    at, value = np.arange(len(words.kind)), words.hashes[words.kind]
    for shorter in range(1, size):
        at, value = lengthen(words, at, value, shorter)
    bit = value[at] >> np.uint64(64 - table_bits)
    frequent = np.zeros(len(words.kind) + 1, bool)
    frequent[at] = table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1
    at = at[frequent[at]]
    yield exact_counts(words, at, size)
    if size < longest:
        at, value = lengthen(words, at[frequent[at + 1]], value, size)
        hashes, code = numbered(short(value[at]))
        yield count_rows(value=hashes, n=np.bincount(code))


def count_phrases(docs: DataFrame, size: int, table, rules: PhraseRules) -> DataFrame:
    """The counts of one pass (see :func:`count_slice`), frequent ones only.
    ``table`` is the broadcast bit table, or None for the first pass."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = None if table is None else np.frombuffer(table.value, np.uint8)
        for batch in text_slices(batches, limit=SLICE_BYTES):
            yield from count_slice(split_words(batch.column("text"), batch.column("lang")),
                                   size, rules.max_words, bits, rules.table_bits)

    total = F.col("phrase").isNull() & F.col("hash").isNull()
    return (docs.mapInArrow(count, COUNT_SCHEMA).groupBy("lang", "phrase", "hash")
            .agg(F.sum("n").alias("n")).where(total | (F.col("n") >= rules.min_count)))


def bit_table(hashes: DataFrame, table_bits: int) -> bytes:
    """The first bits of ``hashes`` as places in one table of
    ``2 ** table_bits`` bits, its size whatever the number of hashes."""
    table = np.zeros(1 << table_bits >> 3, np.uint8)
    place = F.shiftrightunsigned("hash", HASH_BITS - table_bits) + 1  # the bitmap functions count from one
    pages = (hashes.groupBy(F.bitmap_bucket_number(place).alias("page"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")))
    for page, bits in pages.toLocalIterator():
        start = (page - 1) * len(bits)
        table[start:start + len(bits)] = np.frombuffer(bits, np.uint8)[:len(table) - start]
    return table.tobytes()


def frequent_phrases(docs: DataFrame, rules: PhraseRules) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``max_words`` words that occur ``min_count`` times
    or more, and the number of words of each language."""
    docs = docs.select("text", "lang")
    counts = materialize(count_phrases(docs, 0, None, rules))
    totals = counts.where("hash IS NULL").select("lang", F.col("n").alias("total"))
    by_size = []
    for size in range(1, rules.max_words + 1):
        table = docs.sparkSession.sparkContext.broadcast(
            bit_table(counts.where("hash IS NOT NULL"), rules.table_bits))
        counts = materialize(count_phrases(docs, size, table, rules))
        table.unpersist()
        by_size.append(counts.where("phrase IS NOT NULL")
                       .select("lang", "phrase", F.lit(size).alias("words"), "n"))
    return reduce(DataFrame.unionByName, by_size), totals


def neighbour_counts(phrases: DataFrame, max_words: int, from_end: bool) -> DataFrame:
    """One pass over the phrases in prefix order (``from_end``: suffix order).
    Each phrase gets ``parts``, the counts of its beginnings (endings) by
    length, and ``extended``, the count of its most frequent extension by one
    word at the other end, 0 if none is frequent."""
    words = F.split("phrase", " ")
    ordered = F.reverse(words) if from_end else words
    keyed = phrases.select("*", *(F.get(ordered, at).alias(f"w{at}") for at in range(max_words)))
    # Every group below lies inside one of the first word's, so that one
    # shuffle and one sort serve all of them.
    keyed = keyed.repartition("lang", "w0")
    shared, extended = {}, {}
    for size in range(1, max_words):
        group = Window.partitionBy("lang", *(f"w{at}" for at in range(size)))
        shared[size] = F.max(F.when(F.col("words") == size, F.col("n"))).over(group)
        extended[size] = F.max(F.when(F.col("words") == size + 1, F.col("n"))).over(group)
    longest = F.coalesce(*(F.when(F.col("words") == size, count) for size, count in extended.items()),
                         F.lit(0))
    return keyed.select("lang", "phrase", "words", "n",
                        F.array(*shared.values()).alias("parts"), longest.alias("extended"))


def exact(count: Column) -> Column:
    """A count as a decimal: products of two pass 64 bits."""
    return count.cast("decimal(19,0)")


def score_phrases(phrases: DataFrame, rules: PhraseRules) -> DataFrame:
    """Candidates that no longer phrase mostly contains, each with the cut of
    the lowest score: ``a`` its count, ``l`` and ``r`` those of its parts."""
    in_prefix_order = neighbour_counts(phrases, rules.max_words, False).where("words > 1")
    in_suffix_order = neighbour_counts(phrases, rules.max_words, True).where("words > 1").select(
        "lang", "phrase", F.col("parts").alias("endings"), F.col("extended").alias("extended_left"))
    both = in_prefix_order.join(in_suffix_order.hint("merge"), ["lang", "phrase"])
    # A phrase contained two words deep is contained one word deep as often.
    longer = F.greatest("extended", "extended_left")
    alone = exact(longer) * 100 < exact(F.col("n")) * rules.contained_share

    def cut(k: Column) -> Column:
        left, right = F.get("parts", k - 1), F.get("endings", F.col("words") - k - 1)
        score = F.call_function("div", exact(F.col("n")) * SCORE_SCALE, exact(left) + exact(right))
        return F.struct(score.alias("score"), k.alias("k"), left.alias("l"), right.alias("r"))

    weakest = F.array_min(F.transform(F.sequence(F.lit(1), F.col("words") - 1), cut))
    return (both.where(alone).select("lang", "phrase", F.col("n").alias("a"), weakest.alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))


def find_collocations(docs: DataFrame, rules: PhraseRules = PhraseRules()) -> DataFrame:
    """The best ``top`` phrases of each language of ``docs`` (columns ``text``
    and ``lang``): lang, rank, phrase, a, l, r, n (words of the language) and
    score. Equal scores rank by count, then by phrase."""
    phrases, totals = frequent_phrases(docs, rules)
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = (score_phrases(phrases, rules).withColumn("rank", F.row_number().over(best).cast("long"))
              .where(F.col("rank") <= rules.top))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r",
                                              F.col("total").alias("n"), "score")
