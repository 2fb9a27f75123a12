"""Collocations against a plain count of all phrases, on made-up texts."""

import random
import re
from collections import Counter

from velostat.llm.collocations import PhraseRules, find_collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, n long"


def brute_force(rows, rules):
    counts, totals = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, rules.max_words + 1):
                for at in range(len(words) - size + 1):
                    counts[lang, tuple(words[at:at + size])] += 1
    frequent = {key: n for key, n in counts.items() if n >= rules.min_count and len(key[1]) > 1}
    covered = {}
    for (lang, words), n in frequent.items():
        for size in range(2, len(words)):
            for at in range(len(words) - size + 1):
                inner = lang, words[at:at + size]
                covered[inner] = max(covered.get(inner, 0), n)
    result = []
    for (lang, words), a in frequent.items():
        if 100 * covered.get((lang, words), 0) >= rules.contained_share * a:
            continue
        cuts = []
        for k in range(1, len(words)):
            l, r = counts[lang, words[:k]], counts[lang, words[k:]]
            cuts.append((2_000_000 * a // (l + r), k, l, r))
        score, _, l, r = min(cuts)
        result.append((lang, " ".join(words), a, l, r, totals[lang], score))
    ranked = []
    for lang in sorted({row[0] for row in result}):
        mine = sorted((row for row in result if row[0] == lang),
                      key=lambda row: (-row[6], -row[2], row[1].encode()))
        ranked += [(row[0], rank, *row[1:]) for rank, row in enumerate(mine[:rules.top], 1)]
    return ranked


def made_up_rows():
    draw = random.Random(3)
    names = ["new", "York", "é", "city\xa0hall", "of", "the", "ß", "AB", "ÀB", "x"]
    rows = []
    for n in range(400):
        text = "".join(draw.choices(names, range(len(names), 0, -1))[0]
                       + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".\r\n", "\x0b", "! "])
                       for _ in range(draw.randint(0, 60)))
        rows.append((n, text, draw.choice(["en", "en", "de", None, "und", ""]), "clash", n))
    return rows + [(400, None, "en", None, None), (401, "", None, None, None), rows[0], rows[0]]


def test_equals_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    # Sixteen bits: nearly every phrase passes the table, and results stay.
    for rules in (PhraseRules(min_count=5, top=40), PhraseRules(min_count=12, top=3, table_bits=16),
                  PhraseRules(min_count=3, max_words=2)):
        found = [tuple(row) for row in find_collocations(docs, rules).orderBy("lang", "rank").collect()]
        assert found == brute_force(rows, rules)
        assert found


def test_no_candidates(spark):
    for rows in ([], [(1, None, None, None, None)], [(1, "one two", "en", None, None)]):
        assert find_collocations(spark.createDataFrame(rows, SCHEMA)).collect() == []
