"""Removal of passages that occur more than once anywhere in a corpus.

A window is a run of consecutive words of one text. Every word covered by a
window whose words also start elsewhere, in the same text or another, is
removed, in all places.

Comparing all windows would move the whole corpus several times over. Instead:

1. Texts that are equal word for word are grouped; one of each group goes on,
   counted as often as it occurs.
2. Each window names one of its short phrases, the one with the smallest hash.
   Equal windows name equal phrases, so a phrase named once in the corpus rules
   out its windows. Few windows name different phrases, so these are few.
3. The recurring phrases of a batch of texts are compiled into an Aho-Corasick
   automaton, a shard of the corpus' phrases, and the batch is streamed through
   it. Only windows around a phrase it locates can be repeated.
4. These windows are counted exactly, by 64-bit hash, and the repeated ones
   removed from their texts.

Only texts that may hold a recurring phrase, or lose a word, are sent to be
joined with their phrases or windows.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from velostat.llm.batches import id_and_text, list_column, text_slices, texts_of
from velostat.llm.decontamination import window_hashes
from velostat.session import materialize

WINDOW_WORDS = 35
PHRASE_WORDS = 8
# Bits of the table that tells which texts have to be sent: 8 MB.
ID_TABLE_BITS = 1 << 26
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _hashes(words: list[bytes], length: int) -> np.ndarray:
    """A well-mixed hash for each run of ``length`` words."""
    numbers = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    hashes = window_hashes(numbers, length) * _MIX
    return (hashes ^ (hashes >> np.uint64(32))).view(np.int64)


def named_phrases(words: list[bytes], window: int = WINDOW_WORDS,
                  phrase: int = PHRASE_WORDS) -> np.ndarray:
    """The hash of each place in a text whose phrase some window names."""
    if len(words) < window:
        return np.zeros(0, np.int64)
    hashes = _hashes(words, phrase)
    inside = np.lib.stride_tricks.sliding_window_view(hashes, window - phrase + 1)
    return hashes[np.unique(inside.argmin(axis=1) + np.arange(len(inside)))]


def phrase_automaton(texts: list[list[bytes]], recurring: list[np.ndarray],
                     phrase: int) -> ahocorasick.Automaton:
    """An automaton over the phrases of ``texts`` with a ``recurring`` hash."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for words, hashes in zip(texts, recurring):
        for at in np.flatnonzero(np.isin(_hashes(words, phrase), hashes)).tolist():
            automaton.add_word(f" {b' '.join(words[at:at + phrase]).decode()} ")
    automaton.make_automaton()
    return automaton


def candidate_windows(words: list[bytes], automaton: ahocorasick.Automaton, window: int,
                      phrase: int) -> np.ndarray:
    """Hashes of the windows around each phrase that the automaton locates."""
    text = f" {b' '.join(words).decode()} "
    ends = np.fromiter((end for end, _ in automaton.iter(text)), np.int64)
    # The blank after each word, as the automaton reports a phrase's end.
    blanks = np.cumsum([len(word.decode()) + 1 for word in words])
    starts = np.searchsorted(blanks, ends) - phrase + 1
    near = np.zeros(len(words) + 1, np.int64)
    np.add.at(near, np.maximum(starts - (window - phrase), 0), 1)
    np.add.at(near, starts + 1, -1)
    hashes = _hashes(words, window)
    return hashes[np.cumsum(near)[:len(hashes)] > 0]


def without_windows(words: list[bytes], repeated: np.ndarray, window: int) -> list[bytes]:
    """``words`` without those that a ``repeated`` window covers."""
    starts = np.flatnonzero(np.isin(_hashes(words, window), repeated))
    cover = np.zeros(len(words) + 1, np.int64)
    cover[starts] += 1
    cover[starts + window] -= 1
    return [words[at] for at in np.flatnonzero(np.cumsum(cover)[:-1] == 0).tolist()]


def with_listed(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` with the flag ``listed``, true for each doc_id in ``ids`` and for
    few others.

    The ids are kept as bits of a table of fixed size, which is broadcast. If it
    fills up, more other texts are listed, too.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(ID_TABLE_BITS))
    bit = F.bitmap_bit_position(place)
    table = (ids.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
             .agg(F.bitmap_construct_agg(bit).alias("bits")))
    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    listed = byte.bitwiseAND(F.pow(F.lit(2), bit % 8).cast("int")) != 0
    return (docs.withColumn("bucket", F.bitmap_bucket_number(place)).join(F.broadcast(table), "bucket", "left")
            .select(*docs.columns, F.coalesce(listed, F.lit(False)).alias("listed")))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, phrase: int = PHRASE_WORDS,
                             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, n_removed, text) with the words left, joined by one
    space.

    Words are runs of characters other than blank and the ASCII controls 9 to
    13; case and punctuation count. Null and empty texts have no words; texts
    shorter than a window lose none. Rows must have distinct ids. An empty table
    gives an empty result; other columns are ignored.
    """
    source = id_and_text(docs, id_col, text_col)
    kind = source.schema["doc_id"].dataType.simpleString()

    def name(batches):
        for batch in text_slices(batches):
            texts = [text.encode().split() for text in texts_of(batch)]
            rows = [at for at, words in enumerate(texts) if len(words) >= window]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())),
                 pa.array([xxhash.xxh3_128_digest(b" ".join(texts[at])) for at in rows], pa.binary()),
                 list_column([named_phrases(texts[at], window, phrase) for at in rows], np.int64)],
                ["doc_id", "digest", "phrases"])

    named = materialize(source.mapInArrow(name, f"doc_id {kind}, digest binary, phrases array<long>"))
    groups = materialize(named.groupBy("digest").agg(
        F.min("doc_id").alias("text_id"), F.count(F.lit(1)).alias("copies"),
        F.first("phrases").alias("phrases")))
    places = groups.select("text_id", "copies", F.explode("phrases").alias("phrase"))
    recurring = places.groupBy("phrase").agg(F.sum("copies").alias("n")).filter("n > 1").select("phrase")
    by_text = materialize(places.join(recurring, "phrase").groupBy("text_id", "copies")
                          .agg(F.collect_set("phrase").alias("phrases")))

    def locate(batches):
        for batch in text_slices(batches):
            texts = [text.encode().split() for text in texts_of(batch)]
            recurring = [found.values.to_numpy() for found in batch.column("phrases")]
            automaton = phrase_automaton(texts, recurring, phrase)
            windows = [candidate_windows(words, automaton, window, phrase) for words in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_id"), batch.column("copies"), list_column(windows, np.int64)],
                ["text_id", "copies", "windows"])

    located = materialize(
        with_listed(source, by_text.select(F.col("text_id").alias("doc_id"))).filter("listed")
        .join(by_text, F.col("doc_id") == F.col("text_id"))
        .select("text_id", "copies", "phrases", "text")
        .mapInArrow(locate, f"text_id {kind}, copies long, windows array<long>"))
    windows = located.select("text_id", "copies", F.explode("windows").alias("window"))
    repeated = windows.groupBy("window").agg(F.sum("copies").alias("n")).filter("n > 1").select("window")
    # A text with copies is repeated as a whole, so its windows need no look-up.
    single = (windows.filter("copies = 1").join(repeated, "window").groupBy("text_id")
              .agg(F.collect_set("window").alias("windows")))
    copied = named.join(groups.filter("copies > 1").select("digest"), "digest", "left_semi")
    marks = (copied.select(F.col("doc_id").alias("marked"), F.lit(None).cast("array<long>").alias("windows"))
             .union(single))

    def remove(batches):
        for batch in text_slices(batches):
            results = []
            for text, marked, found in zip(texts_of(batch), batch.column("marked"), batch.column("windows")):
                words = kept = text.encode().split()
                if marked.is_valid:
                    kept = without_windows(words, found.values.to_numpy(), window) if found.is_valid else []
                results.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, zip(*results))],
                                             ["doc_id", "n_words", "n_removed", "text"])

    losing = located.select(F.col("text_id").alias("doc_id")).union(copied.select("doc_id"))
    listed = with_listed(source, losing)
    sent = listed.filter("listed").join(marks, F.col("doc_id") == F.col("marked"), "left")
    whole = listed.filter("NOT listed").withColumn("marked", F.lit(None)).withColumn("windows", F.lit(None))
    columns = ["doc_id", "text", "marked", "windows"]
    return (sent.select(*columns).union(whole.select(*columns))
            .mapInArrow(remove, f"doc_id {kind}, n_words long, n_removed long, text string"))
