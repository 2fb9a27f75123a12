"""Exact duplicates against grouping by the text itself, on made-up texts."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from velostat.llm.exact_duplicates import exact_duplicates

SCHEMA = "doc_id long, text string, recipe string, chunks int"


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub("[A-Z]", lambda m: m[0].lower(), text or "")].append(doc_id)
    result = []
    for text, ids in groups.items():
        digest = hashlib.sha256(text.encode()).hexdigest()
        result += [(doc_id, max(ids), len(ids), doc_id == max(ids), digest) for doc_id in ids]
    return sorted(result)


def made_up_texts():
    draw = random.Random(8)
    word = lambda: "".join(draw.choices("aenstÉü\U0001F6B2XY", k=draw.randint(1, 8)))
    long = [" ".join(word() for _ in range(draw.choice([3, 300, 3000]))) for _ in range(30)]
    texts = [None, "", "a", "A", "É", "é", "x" * 9001, "x" * 9000 + "y", "X" * 9001, " ", "\n"]
    for text in long:
        texts += [text, text.upper() if text.isascii() else text, text + " ", text[:-1] + "z",
                  text[len(text) // 2:] + text[:len(text) // 2]]
    return texts + long[:5] * 4


@pytest.mark.parametrize("hash_of", [F.xxhash64, lambda chunk: F.xxhash64(chunk) % 3])
def test_equals_grouping_by_text(spark, hash_of):
    """The second hash is the same for many chunks, which must not merge."""
    rows = [(n, text, "clash", n) for n, text in enumerate(made_up_texts())]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = exact_duplicates(docs, hash_of=hash_of)
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_empty_table_and_null_ids(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = spark.createDataFrame([(None, "a", None, None), (None, "b", None, None)], SCHEMA)
    assert [row.group_size for row in exact_duplicates(rows).collect()] == [1, 1]


def test_no_python_in_the_plan(spark):
    docs = spark.createDataFrame([(1, "a", None, None)], SCHEMA)
    plan = exact_duplicates(docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "InArrow" not in plan
