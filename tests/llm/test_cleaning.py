"""Cleaning and deduplication against brute force, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from velostat.llm import decontamination, line_dedup, near_duplicates, quality, repeated_passages
from velostat.llm.cuckoo import CuckooFilter

SCHEMA = "doc_id long, text string, drops string"


def frame(spark, texts):
    return spark.createDataFrame([(n, text, "clash") for n, text in enumerate(texts)], SCHEMA)


def sentence(draw, n):
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(n))


def test_quality_counts():
    draw = random.Random(5)
    for _ in range(2000):
        text = "".join(draw.choice(["a", "b", " ", " ", "\n", "c#", "\t", "d\xa0e", "| "])
                       for _ in range(draw.randint(0, 60)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {place for at in range(len(words) - 2) if windows[tuple(words[at:at + 3])] > 1
                   for place in (at, at + 1, at + 2)}
        found = quality.judge(text, quality.QualityRules())
        assert (found.n_words, found.word_chars, found.n_symbols, found.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(covered))


def test_quality_keeps_prose_and_rejects_furniture(spark):
    draw = random.Random(1)
    prose = "\n".join(sentence(draw, 12) + "." for _ in range(8))
    menu = "\n".join(" | ".join(sentence(draw, 1) for _ in range(12)) for _ in range(8))
    shouting = "\n".join(sentence(draw, 12).upper() + "!!" for _ in range(8))
    docs = frame(spark, [prose, menu, shouting, None, "", prose + "\n" + menu[:60]])
    rows = {row.doc_id: row for row in quality.judge_documents(docs).collect()}
    assert [rows[n].kept for n in range(6)] == [True, False, False, False, False, True]
    cleaned = {row.doc_id: row.text for row in quality.clean_documents(docs).collect()}
    assert cleaned == {0: prose, 5: prose}


def test_cuckoo_filter_inserts_and_deletes():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 3000, np.uint64)
    held = CuckooFilter(500)  # far too small: the rest overflows
    held.insert(keys)
    assert held.contains(keys).all()
    held = CuckooFilter.from_bytes(held.to_bytes())
    held.delete(keys[:1500])
    assert held.contains(keys[1500:]).all() and held.contains(keys[:1500]).mean() < 0.2


def test_shared_lines_go_and_come_back(spark):
    line = "This very line stands in many of the documents here."
    docs = frame(spark, [f"{line}\nown {n}\n  {line.upper()} " for n in range(6)] + ["short\nshort", None])
    rows = {row.doc_id: row for row in line_dedup.drop_shared_lines(docs).collect()}
    assert [rows[n].n_dropped for n in range(8)] == [2, 2, 2, 2, 2, 0, 0, 0]
    assert rows[0].text == "own 0" and (rows[7].n_lines, rows[7].text) == (1, "")
    source = docs.select("doc_id", "text")
    log = line_dedup.line_references(source)
    assert line_dedup.shared_lines(log).count() == 1
    taken_out = log.union(line_dedup.line_references(source.where("doc_id < 2"), change=-1))
    assert line_dedup.shared_lines(taken_out).count() == 0
    put_back = taken_out.union(line_dedup.line_references(source.where("doc_id < 2")))
    assert line_dedup.shared_lines(put_back).count() == 1


def test_filters_follow_the_counts(spark):
    keys = spark.createDataFrame([(bytes([n]) * 16,) for n in range(40)], "key binary")
    filters = line_dedup.build_filters(keys, 3)
    gone = keys.limit(0).selectExpr("key", "-1 AS change").union(
        spark.createDataFrame([(bytes([n]) * 16, -1) for n in range(20)], "key binary, change int"))
    left = line_dedup.change_filters(filters, gone, 3)
    references = keys.selectExpr("key", "1L AS doc_id")
    assert line_dedup.probe(references, filters, 3).count() == 40
    assert 20 <= line_dedup.probe(references, left, 3).count() < 30


def distance(a, b):
    row = list(range(len(b) + 1))
    for at, word in enumerate(a, 1):
        new = [at]
        for to, other in enumerate(b, 1):
            new.append(min(row[to] + 1, new[-1] + 1, row[to - 1] + (word != other)))
        row = new
    return row[-1]


def test_banded_alignment():
    draw = random.Random(1)
    for _ in range(2000):
        a, b = ([draw.randint(0, 3) for _ in range(draw.randint(0, 12))] for _ in range(2))
        limit = draw.randint(0, 12)
        assert near_duplicates.within_distance(np.array(a, int), np.array(b, int), limit) == (
            distance(a, b) <= limit)


def test_near_duplicates(spark):
    draw = random.Random(2)
    base = [sentence(draw, 120).split() for _ in range(4)]
    edited = [[word if draw.random() > 0.03 else "new" for word in base[0]] for _ in range(5)]
    halves = base[1][:60] + base[2][:60]
    texts = [*map(" ".join, base), *map(" ".join, edited), " ".join(base[1]).upper() + "!",
             " ".join(halves), None, "", "one", "One."]
    rows = near_duplicates.near_duplicate_classes(frame(spark, texts)).collect()
    assert dict(rows) == {0: 0, 1: 1, 2: 2, 3: 3, **{n: 0 for n in range(4, 9)}, 9: 1, 10: 10, 11: 11,
                          12: 12, 13: 13, 14: 13}
    assert near_duplicates.near_duplicate_classes(frame(spark, texts).limit(0)).count() == 0


def test_near_duplicates_up_to_the_limit(spark):
    draw = random.Random(8)
    texts = []
    for n in range(120):
        words = sentence(draw, 200).split()
        edited = list(words)
        for at in draw.sample(range(200), (20, 30, 40)[n % 3]):
            edited[at] = f"new{at}"
        texts += [" ".join(words), " ".join(edited)]
    rows = near_duplicates.near_duplicate_classes(frame(spark, texts)).collect()
    assert dict(rows) == {n: n - n % 2 for n in range(240)}


@pytest.mark.parametrize("block", [4096, 16])
def test_near_duplicates_among_texts_of_one_template(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block)
    draw = random.Random(9)
    template = sentence(draw, 158)
    texts = []
    for n in range(60):
        own = [f"own{n}x{at}" for at in range(42)]
        # Three words more in common than the template, but no phrase.
        other = [word if at in (10, 20, 30) else f"other{n}x{at}" for at, word in enumerate(own)]
        texts += [" ".join([template, *words]) for words in (own, other)]
    order = draw.sample(range(120), 120)
    rows = near_duplicates.near_duplicate_classes(frame(spark, [texts[at] for at in order])).collect()
    place = {at: n for n, at in enumerate(order)}
    assert dict(rows) == {n: min(n, place[at ^ 1]) for n, at in enumerate(order)}


def test_links_of_similar_texts_do_not_grow_with_their_pairs(spark):
    draw = random.Random(10)
    base = sentence(draw, 100).split()
    # Any two texts are similar, and they have three keys in common.
    docs = frame(spark, [" ".join([*base[:90], *(f"own{n}x{at}" for at in range(10))]) for n in range(40)])
    shared = docs.selectExpr("explode(array(5L, 7L, -2L)) AS key", "doc_id AS text_id")
    alone = spark.createDataFrame([], "node long, component long")
    links = near_duplicates._links_within_keys(shared, alone, near_duplicates._sketches(docs), docs, 0.8).collect()
    assert len(links) == 39
    reached = {0}
    for _ in links:
        reached |= {end for link in links if reached & set(link) for end in link}
    assert reached == set(range(40))


def test_leaks_are_found_in_any_order(spark):
    draw = random.Random(3)
    item, other = sentence(draw, 30).split(), sentence(draw, 30).split()
    around = sentence(draw, 50)
    docs = frame(spark, [" ".join([around, *item, around]), " ".join([*item[15:], around, *item[:15]]).upper(),
                         " ".join([around, *item[:8]]), around, None])
    tests = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(other)), (9, None)],
                                  "item_id long, text string")
    leaks = decontamination.find_leaks(docs, tests)
    assert sorted(map(tuple, leaks.collect())) == [(0, 7, 30, 30), (1, 7, 30, 30)]
    assert decontamination.find_leaks(docs, tests.limit(0)).count() == 0


@pytest.mark.parametrize("window,phrase", [(6, 3), (5, 1)])
def test_repeated_passages(spark, window, phrase):
    draw = random.Random(6)
    texts = [None, ""] + [" ".join(draw.choice("ab") if n % 2 else sentence(draw, 1)
                                   for _ in range(draw.randint(0, 30))) for n in range(80)]
    texts += texts[10:20] + ["é\xa0b c\n d  e é\xa0b c d e"]
    words = {n: (text or "").encode().split() for n, text in enumerate(texts)}
    places = defaultdict(int)
    for found in words.values():
        for at in range(len(found) - window + 1):
            places[tuple(found[at:at + window])] += 1
    rows = repeated_passages.remove_repeated_passages(frame(spark, texts), window, phrase).collect()
    for row in rows:
        found = words[row.doc_id]
        gone = {place for at in range(len(found) - window + 1)
                if places[tuple(found[at:at + window])] > 1 for place in range(at, at + window)}
        left = b" ".join(word for at, word in enumerate(found) if at not in gone).decode()
        assert (row.n_words, row.n_removed, row.text) == (len(found), len(gone), left)
    assert len(rows) == len(texts)


def test_only_texts_that_may_lose_words_are_listed(spark, monkeypatch):
    docs = spark.range(-2000, 2000).selectExpr("id AS doc_id", "'some text' AS text")
    ids = docs.filter("doc_id % 10 = 0").select("doc_id")
    listed = {row.doc_id for row in repeated_passages.with_listed(docs, ids).filter("listed").collect()}
    assert {row.doc_id for row in ids.collect()} <= listed
    assert len(listed) < 410
    assert repeated_passages.with_listed(docs, ids.limit(0)).filter("NOT listed").count() == 4000
    # A table that is full lists every text and rules out none that matters.
    monkeypatch.setattr(repeated_passages, "ID_TABLE_BITS", 8)
    assert repeated_passages.with_listed(docs, ids).filter("listed").count() == 4000
