"""Near-duplicate texts by order-sensitive MinHash and alignment.

Texts are compared as sequences of words (lower case, no punctuation). Their
four-word shingles are labelled by occurrence, so that repetition counts. Each
of several hash functions picks the two smallest labelled shingles, and the
pair *in text order* is a key: texts share it only if they have both and in
the same order, which follows edit similarity more closely than set overlap.

Texts that share a key are candidates. Each text is first compared with the one
it shares most keys with, of those with the smallest or the largest id of a key,
which brings most near duplicates together. Then all others that share a key are
compared with each other, at the smallest key they share, unless they are in one
class by now or their word counts alone rule them out. An alignment decides: at
most 20 % of the longer text's words may be inserted, deleted or replaced.
Classes are the connected components of the links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from velostat.llm.batches import id_and_text, list_column, text_slices, texts_of
from velostat.llm.decontamination import tokens_of, window_hashes
from velostat.operators.components import connected_components
from velostat.session import materialize

SHINGLE_WORDS = 4
MIN_SIMILARITY = 0.8
# A fifth of the words replaced here and there leaves a shingle overlap of about
# 0.26. A key then agrees in one of 15 cases, and one of 128 in 99.9 %.
N_KEYS = 128
# Ranks computed at a time, so that they stay in the processor's cache.
_BLOCK_RANKS = 1 << 16
# Word counts are kept for so many groups of words.
PROFILE_SIZE = 256
# The same where the texts are at hand.
FINE_PROFILE_SIZE = 2048
# Texts of one key that are compared with each other at a time, about.
BLOCK_TEXTS = 4096
# Texts that are compared with those of another part at a time.
PART_BYTES = 1 << 20
_FACTORS = np.random.default_rng(20).integers(1, 1 << 63, N_KEYS, np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def labelled_shingles(tokens: list[bytes]) -> np.ndarray:
    """One hash for each shingle and the number of equal ones before it. A
    shorter text is one shingle."""
    words = word_hashes(tokens)
    hashes = _mixed(window_hashes(words, min(SHINGLE_WORDS, len(words))))
    order = np.argsort(hashes, kind="stable")
    new = np.diff(hashes[order], prepend=~hashes[order[:1]]) != 0
    if new.all():
        return hashes
    places = np.arange(len(order))
    occurrence = np.empty(len(order), np.uint64)
    occurrence[order] = places - np.maximum.accumulate(np.where(new, places, 0))
    return hashes + occurrence * _MIX


def order_keys(tokens: list[bytes]) -> np.ndarray:
    """The keys of a text with at least one token."""
    shingles = labelled_shingles(tokens)
    smallest, second = np.empty((2, N_KEYS), np.int64)
    step = max(1, _BLOCK_RANKS // len(shingles))
    for start in range(0, N_KEYS, step):
        ranks = _FACTORS[start:start + step, None] * shingles[None, :]
        found = smallest[start:start + step] = ranks.argmin(axis=1)
        ranks[np.arange(len(ranks)), found] = ~np.uint64(0)
        second[start:start + step] = ranks.argmin(axis=1)
    first, last = np.minimum(smallest, second), np.maximum(smallest, second)
    return _mixed(_mixed(shingles[first] + _FACTORS) + shingles[last]).view(np.int64)


def within_distance(a: np.ndarray, b: np.ndarray, limit: int) -> bool:
    """Whether at most ``limit`` edits turn ``a`` into ``b``.

    Myers' bit-parallel alignment: one column of the table of distances is held
    as the bits where it rises and falls, so that each word of ``b`` takes a few
    operations on integers of ``len(a)`` bits.
    """
    # An edit leaves one word without a partner, and two pairs of neighbours.
    if (abs(len(b) - len(a)) > limit or _unmatched(a, b) > limit
            or _unmatched(_neighbours(a), _neighbours(b)) > 2 * limit):
        return False
    if not len(a) or not len(b):
        return True
    places: dict[int, int] = {}
    for at, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << at
    every, last = (1 << len(a)) - 1, len(a) - 1
    rises, falls, distance, left = every, 0, len(a), len(b)
    for word in b.tolist():
        equal = places.get(word, 0)
        level = ((((equal & rises) + rises) ^ rises) | equal | falls) & every
        up, down = falls | (every ^ (level | rises)), level & rises
        distance += (up >> last) - (down >> last)
        left -= 1
        if distance - left > limit:
            return False
        up = (up << 1 | 1) & every
        rises, falls = (down << 1 & every) | (every ^ (level | up)), up & level
    return True


def _neighbours(words: np.ndarray) -> np.ndarray:
    """One number for each two words in a row."""
    return words[:-1] * np.int64(0x5851F42D4C957F2D) + words[1:]


def _unmatched(a: np.ndarray, b: np.ndarray) -> int:
    """Members of the longer sequence without a partner, in whatever order."""
    words, counts = np.unique(np.concatenate([a, b]), return_inverse=True)
    common = np.minimum(np.bincount(counts[:len(a)], minlength=len(words)),
                        np.bincount(counts[len(a):], minlength=len(words))).sum()
    return max(len(a), len(b)) - int(common)


def word_hashes(tokens: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def word_profile(words: np.ndarray, size: int = PROFILE_SIZE) -> np.ndarray:
    """How many words fall into each of ``size`` groups of words, 255 at most."""
    groups = (words % np.uint64(size)).astype(np.int64)
    return np.minimum(np.bincount(groups, minlength=size), 255).astype(np.uint8)


def _edit_limit(n_words, min_similarity: float):
    """The edits allowed if the longer text has ``n_words``."""
    return np.floor((1 - min_similarity) * n_words + 1e-9).astype(np.int64)


def possible_partners(profiles: np.ndarray, n_words: np.ndarray, classes: np.ndarray, blocks: np.ndarray,
                      met: np.ndarray, min_similarity: float) -> Iterator[tuple[int, np.ndarray]]:
    """The place of each text with those of later ones, in other classes, that
    may be similar enough.

    Every edit changes the counts of two words at most, so that pairs whose
    counts differ by more are ruled out for certain. If the texts are from two
    blocks, only pairs with one from each are looked at. Rows of ``met`` name
    the groups where a text was before, or -1; pairs with one in common have
    been looked at there.
    """
    across = blocks.min() != blocks.max()
    # The last place stands for -1.
    ours = np.zeros(met.max(initial=-1) + 2, bool)
    for at in range(len(profiles) - 1):
        longer = np.maximum(n_words[at + 1:], n_words[at])
        apart = np.abs(n_words[at + 1:] - n_words[at])
        limit = _edit_limit(longer, min_similarity)
        possible = (classes[at + 1:] != classes[at]) & (apart <= limit)
        if across:
            possible &= blocks[at + 1:] != blocks[at]
        others = np.flatnonzero(possible)
        if len(others):
            theirs = profiles[others + at + 1]
            differ = (np.maximum(theirs, profiles[at]) - np.minimum(theirs, profiles[at])).sum(axis=1, dtype=np.int64)
            others = others[differ + apart[others] <= 2 * limit[others]] + at + 1
        if len(others):
            ours[met[at]] = True
            ours[-1] = False
            others = others[~ours[met[others]].any(axis=1)]
            ours[met[at]] = False
        if len(others):
            yield at, others


def _sketches(source: DataFrame) -> DataFrame:
    """(doc_id, digest, keys, n_words, profile); texts without a token are left out."""

    def sketch(batches):
        for batch in text_slices(batches):
            tokens = [tokens_of(text) for text in texts_of(batch)]
            rows = [at for at, found in enumerate(tokens) if found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())),
                 pa.array([xxhash.xxh3_128_digest(b" ".join(tokens[at])) for at in rows], pa.binary()),
                 list_column([order_keys(tokens[at]) for at in rows], np.int64),
                 pa.array([len(tokens[at]) for at in rows], pa.int64()),
                 pa.array([word_profile(word_hashes(tokens[at])).tobytes() for at in rows], pa.binary())],
                ["doc_id", "digest", "keys", "n_words", "profile"])

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(sketch, f"doc_id {kind}, digest binary, keys array<long>, n_words long, profile binary")


def _groups(batches, columns: list[str]):
    """Tables of whole groups, from batches sorted by ``columns``, with the
    places where groups begin and the end."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if held is not None:
            table = pa.concat_tables([held, table])
        if table.num_rows:
            starts = _starts(table, columns)
            if len(starts) > 2:
                yield table.slice(0, starts[-2]).combine_chunks(), starts[:-1]
            held = table.slice(starts[-2])
    if held is not None:
        yield held.combine_chunks(), np.array([0, held.num_rows])


def _starts(table: pa.Table, columns: list[str]) -> np.ndarray:
    new = np.zeros(table.num_rows - 1, bool)
    for column in columns:
        new |= np.diff(table.column(column).to_numpy()) != 0
    return np.concatenate([[0], np.flatnonzero(new) + 1, [table.num_rows]])


def _shared(keyed: DataFrame) -> DataFrame:
    """The rows of ``keyed`` (key, text_id) whose key other texts have too."""

    def shared(batches):
        for table, starts in _groups(batches, ["key"]):
            sizes = np.diff(starts)
            yield from table.filter(pa.array(np.repeat(sizes > 1, sizes))).to_batches()

    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(shared, keyed.schema)


def _meetings(shared: DataFrame, classes: DataFrame, sketches: DataFrame) -> DataFrame:
    """A row for each text, key and two blocks of the key's texts that meet, for
    keys with texts of several classes. ``earlier`` has the text's smaller keys
    of this kind."""
    members = (shared.join(classes, F.col("text_id") == F.col("node"), "left")
               .select("key", "text_id", F.coalesce("component", "text_id").alias("class_id")))
    mixed = (members.groupBy("key").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high"),
                                        F.count(F.lit(1)).alias("n"))
             .filter("low < high")
             .select("key", F.ceil(F.col("n") / BLOCK_TEXTS).alias("n_blocks")))
    return (members.join(mixed, "key")
            .groupBy("text_id").agg(F.min(F.xxhash64("class_id")).alias("class_hash"),
                                    F.sort_array(F.collect_set(F.struct("key", "n_blocks"))).alias("keys"))
            .join(sketches.select(F.col("doc_id").alias("text_id"), "n_words", "profile"), "text_id")
            .select("*", F.posexplode("keys").alias("place", "here"))
            .select("text_id", "class_hash", "n_words", "profile", "here.key", "here.n_blocks",
                    F.slice("keys.key", F.lit(1), F.col("place")).alias("earlier"))
            .withColumn("block", F.pmod(F.xxhash64("text_id"), "n_blocks"))
            # Each two blocks of a key's texts meet once.
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)))
            .select("key", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
                    "block", "text_id", "class_hash", "earlier", "n_words", "profile"))


def _numbered(lists: pa.ListArray) -> np.ndarray:
    """The lists as rows of small numbers, filled up with -1."""
    lengths = lists.value_lengths().to_numpy()
    rows = np.full((len(lists), lengths.max(initial=0)), -1)
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = np.unique(lists.flatten().to_numpy(), return_inverse=True)[1]
    return rows


def _links_within_keys(shared: DataFrame, classes: DataFrame, sketches: DataFrame, texts: DataFrame,
                       min_similarity: float) -> DataFrame:
    """Links (a, b) that join all classes with similar texts that share a key.

    Pairs are never listed: a first pass keeps the texts that have a possible
    partner where they meet, a second one aligns these and gives no more links
    than it takes to join them.
    """
    meeting = ["key", "first", "second"]

    def parts(batches):
        for table, starts in _groups(batches, meeting):
            for start, end in zip(starts[:-1], starts[1:]):
                part = table.slice(start, end - start).combine_chunks()
                first, second, block = (part.column(name).to_numpy() for name in ("first", "second", "block"))
                if len(part) > 1 and (first[0] == second[0] or block.min() != block.max()):
                    yield part, part.column("class_hash").to_numpy(), block, _numbered(
                        part.column("earlier").combine_chunks())

    def with_partner(batches):
        for part, classes, blocks, met in parts(batches):
            profiles = np.frombuffer(b"".join(part.column("profile").to_pylist()), np.uint8).reshape(-1, PROFILE_SIZE)
            kept = np.zeros(len(part), bool)
            for at, others in possible_partners(profiles, part.column("n_words").to_numpy(), classes, blocks, met,
                                                min_similarity):
                kept[at] = kept[others] = True
            if kept.any():
                yield from part.drop_columns(["n_words", "profile"]).filter(pa.array(kept)).to_batches()

    def link(batches):
        for part, classes, blocks, met in parts(batches):
            words = [word_hashes(tokens_of(text)) for text in part.column("text").to_pylist()]
            n_words = np.array([len(found) for found in words])
            profiles = np.stack([word_profile(found, FINE_PROFILE_SIZE) for found in words])
            joined, links = classes.copy(), []
            for at, others in possible_partners(profiles, n_words, classes, blocks, met, min_similarity):
                for other in others.tolist():
                    if joined[at] != joined[other] and within_distance(
                            words[at].view(np.int64), words[other].view(np.int64),
                            int(_edit_limit(max(n_words[at], n_words[other]), min_similarity))):
                        joined[joined == joined[other]] = joined[at]
                        links.append((at, other))
            if links:
                ids = part.column("text_id").combine_chunks()
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(ends)) for ends in zip(*links)], ["a", "b"])

    met = _meetings(shared, classes, sketches).repartition(*meeting).sortWithinPartitions(*meeting)
    left = materialize(met.mapInArrow(with_partner, met.drop("n_words", "profile").schema))
    kind = shared.schema["text_id"].dataType.simpleString()
    return (left.join(texts.select(F.col("doc_id").alias("text_id"), "text"), "text_id")
            .repartition(*meeting).sortWithinPartitions(*meeting)
            .mapInArrow(link, f"a {kind}, b {kind}"))


def _tested(pairs: DataFrame, held: DataFrame, read: Callable, test: Callable) -> DataFrame:
    """The ``pairs`` (a, b) of texts that pass ``test``, given what ``read``
    makes of the data that ``held`` (doc_id, size, data) has on each.

    Texts are dealt into parts of about ``PART_BYTES``, and all pairs between
    two parts are tested together. So a text is sent and read once for each part
    that holds partners of it, however many these are.
    """
    pairs = materialize(pairs)
    ends = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    size = held.select("doc_id", "size").join(ends, "doc_id", "left_semi").agg(F.sum("size")).first()[0]
    part_a, part_b = (F.pmod(F.xxhash64(end), F.lit((size or 0) // PART_BYTES + 1)) for end in ("a", "b"))
    meeting = ["first", "second"]
    met = pairs.select(F.least(part_a, part_b).alias("first"), F.greatest(part_a, part_b).alias("second"), "a", "b")
    needed = (met.select(*meeting, F.explode(F.array("a", "b")).alias("doc_id")).distinct()
              .join(held, "doc_id")
              .select(*meeting, F.col("doc_id").alias("a"), F.lit(None).alias("b"), "data"))

    def compare(batches):
        # The texts of a meeting come before its pairs.
        now, texts = None, {}
        for batch in batches:
            found = []
            for at, (first, second, a, b, data) in enumerate(zip(*(column.to_pylist() for column in batch.columns))):
                if (first, second) != now:
                    now, texts = (first, second), {}
                if b is None:
                    texts[a] = read(data)
                elif test(texts[a], texts[b]):
                    found.append(at)
            yield batch.select(["a", "b"]).take(pa.array(found, pa.int64()))

    kind = pairs.schema["a"].dataType.simpleString()
    return (needed.unionByName(met.withColumn("data", F.lit(None))).repartition(*meeting)
            .sortWithinPartitions(*meeting, F.col("b").asc_nulls_first())
            .mapInArrow(compare, f"a {kind}, b {kind}"))


def _possible(pairs: DataFrame, sketches: DataFrame, min_similarity: float) -> DataFrame:
    """The ``pairs`` (a, b) that their word counts do not rule out."""

    def possible(a: dict, b: dict) -> bool:
        apart = abs(a["n_words"] - b["n_words"])
        limit = int(_edit_limit(max(a["n_words"], b["n_words"]), min_similarity))
        theirs, ours = (np.frombuffer(text["profile"], np.uint8).astype(np.int64) for text in (a, b))
        return bool(np.abs(theirs - ours).sum() + apart <= 2 * limit)

    return _tested(pairs, sketches.select("doc_id", F.lit(PROFILE_SIZE).alias("size"),
                                          F.struct("n_words", "profile").alias("data")), dict, possible)


def _aligned(pairs: DataFrame, texts: DataFrame, min_similarity: float) -> DataFrame:
    """The ``pairs`` (a, b) whose texts are similar enough."""

    def words(text: str) -> np.ndarray:
        return np.fromiter(map(hash, tokens_of(text)), np.int64)

    def similar(a: np.ndarray, b: np.ndarray) -> bool:
        return within_distance(a, b, int(_edit_limit(max(len(a), len(b)), min_similarity)))

    return _tested(pairs, texts.select("doc_id", F.octet_length("text").alias("size"), F.col("text").alias("data")),
                   words, similar)


def near_duplicate_classes(docs: DataFrame, min_similarity: float = MIN_SIMILARITY,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, class_id) for every document; ``class_id`` is the smallest id
    among its near duplicates, its own if it has none.

    Texts that are null or have no word are alone in their class. Rows must
    have distinct ids; rows that repeat an id get the same class. An empty
    table gives an empty result; other columns are ignored.
    """
    source = id_and_text(docs, id_col, text_col)
    sketches = materialize(_sketches(source))
    # Equal texts first: one of them stands for all.
    texts = materialize(sketches.groupBy("digest").agg(F.min("doc_id").alias("text_id")))
    standing = sketches.join(texts.select(F.col("text_id").alias("doc_id")), "doc_id", "left_semi")
    keyed = materialize(_shared(standing.select(F.explode("keys").alias("key"),
                                                F.col("doc_id").alias("text_id"))))
    hubs = (keyed.groupBy("key").agg(F.min("text_id").alias("low"), F.max("text_id").alias("high"))
            .filter("low < high"))
    pairs = (keyed.join(hubs, "key")
             .select("text_id", F.explode(F.array("low", "high")).alias("hub"))
             .filter("text_id <> hub")
             .groupBy(F.least("text_id", "hub").alias("a"), F.greatest("text_id", "hub").alias("b"))
             .agg(F.count(F.lit(1)).alias("shared")))
    # The likeliest partner of each text first, then what is still open.
    best = pairs.groupBy("b").agg(F.max_by("a", F.struct("shared", -F.col("a"))).alias("a"))
    links = materialize(_aligned(_possible(best.select("a", "b"), sketches, min_similarity), source, min_similarity))
    classes = materialize(connected_components(links))
    more = materialize(_links_within_keys(keyed, classes, sketches, source, min_similarity))
    if not more.isEmpty():
        found = classes.select(F.col("component").alias("a"), F.col("node").alias("b"))
        classes = connected_components(found.union(more))
    members = (sketches.select("doc_id", "digest").join(texts.select("digest", "text_id"), "digest")
               .join(classes, F.col("text_id") == F.col("node"), "left")
               .select("doc_id", F.coalesce("component", "text_id").alias("class_id")))
    wordless = source.select("doc_id").join(members.select("doc_id"), "doc_id", "left_anti")
    return members.union(wordless.select("doc_id", F.col("doc_id").alias("class_id")))
