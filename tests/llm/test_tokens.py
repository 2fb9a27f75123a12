"""Tokenizing operators against the tokenizer libraries themselves."""

import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from velostat.llm import byte_bpe, token_counts, token_files

# Made-up texts: pieces that stress splitting, merging and special strings.
PIECES = [" ", "  ", "\n", "\t", "a", "Re", "'", "'s", "'RE", "é", "1", "!", "\x1c", "\xa0", "x y", "\r\n",
          "漢", "İ", "Σ", "the", "tion", "<|endoftext|>", ".", ",", "b.", " " * 9]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(7)
    return ["".join(draw.choice(PIECES) for _ in range(draw.randint(0, 60))) for _ in range(1500)]


@pytest.fixture
def docs(spark, texts):
    rows = [(n, text, n) for n, text in enumerate([None, "", *texts[:200], "ab " * 30_000])]
    return spark.createDataFrame(rows, "doc_id long, text string, ids long").repartition(3)


def test_tree_reduction_gives_the_ids_of_whole_texts(texts, monkeypatch):
    monkeypatch.setattr(byte_bpe, "LEAF_CHARS", 7)
    bpe = byte_bpe.load_bpe(tokenizer_path("byte_bpe_50k.tiktoken"))
    whole = tiktoken.Encoding("whole", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                              mergeable_ranks={token: rank for rank, token in bpe._bytes.items()})
    for text in texts:
        ids = bpe.encode(text)
        assert ids == whole.encode_ordinary(text)
        assert bpe.decode(ids) == text.encode()


def test_very_long_white_space_round_trips():
    bpe = byte_bpe.load_bpe(tokenizer_path("byte_bpe_50k.tiktoken"))
    text = " " * 1_500_000 + "x"
    assert bpe.decode(bpe.encode(text)) == text.encode()


def test_documents_round_trip(spark, docs):
    path = tokenizer_path("byte_bpe_50k.tiktoken")
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, path), path)
    assert ({row.doc_id: bytes(row.decoded) for row in decoded.collect()}
            == {row.doc_id: (row.text or "").encode() for row in docs.collect()})
    assert byte_bpe.encode_documents(docs.limit(0), path).count() == 0


def test_transducer_counts_as_the_library(texts):
    path = tokenizer_path("byte_bpe_50k.json")
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    counts = token_counts.load_counter(path).count_texts(texts)
    assert counts.tolist() == [len(found.ids) for found in expected]


def test_count_documents(docs):
    counted = token_counts.count_tokens(docs, tokenizer_path("byte_bpe_50k.json"))
    rows = {row.doc_id: row for row in counted.collect()}
    assert len(rows) == docs.count()
    assert (rows[0].n_bytes, rows[0].n_tokens, rows[1].n_tokens) == (0, 0, 0)


def test_token_files_read_back_what_the_library_gives(spark, docs, scratch):
    path = tokenizer_path("word_bpe_49k.json")
    token_files.write_token_ids(docs, path, scratch + "/ids", end_id=1)
    rows = token_files.with_checksums(token_files.read_token_ids(spark, scratch + "/ids")).collect()
    tokenizer, start = Tokenizer.from_file(path), 0
    found = {row.doc_id: (row.start, row.n_tokens, row.ids_crc32) for row in rows}
    for row in sorted(docs.collect()):
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1]
        assert found[row.doc_id] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_token_files_of_an_empty_table(spark, docs, scratch):
    token_files.write_token_ids(docs.limit(0), tokenizer_path("word_bpe_49k.json"), scratch + "/ids", 1)
    assert token_files.read_token_ids(spark, scratch + "/ids").count() == 0
