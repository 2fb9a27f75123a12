"""Line-first quality rules.

Every line of a text is judged by itself: is it made of punctuation, of
navigation, or of boilerplate? Failing lines are removed, and a text that
loses too many of its words this way is rejected as a whole. Texts that are
too short or mostly repeat themselves are rejected beforehand.

Words are runs of characters other than blank and the ASCII controls 9 to 13.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, fields
from itertools import islice
from operator import attrgetter, eq

import pyarrow as pa
from pyspark.sql import DataFrame

from velostat.llm.batches import id_and_text, text_slices, texts_of

SYMBOLS = "#*$%&|<>"
OTHER_MARKS = ("!!", "??", "!?", "?!", "»", "·", "•", "/")
WHITE_SPACE = " \t\n\v\f\r"


@dataclass(frozen=True)
class QualityRules:
    """Limits; shares are of a line's or text's words."""

    min_words: int = 50
    max_repeat_percent: int = 50
    # Punctuation: words with runs of symbols, or all in capitals.
    max_marked: float = 0.3
    max_capitals: float = 0.7
    min_capital_words: int = 5
    # Navigation: entries between separators.
    max_separators: float = 0.2
    # Boilerplate: the same word again and again, or a stock phrase.
    max_stuttered: float = 0.3
    max_stock_words: int = 30
    max_lost: float = 0.3


# Words that carry a run of marks, separators that stand alone, and stock
# phrases of page furniture.
_MARKED = re.compile(r"[#*$%&<>]{2,}|[!?]{2,}")
_SEPARATORS = re.compile(r"(?<!\S)[|>»·•/](?!\S)")
_STOCK = re.compile(r"all rights reserved|cookie policy|accept (all )?cookies|terms of (use|service)"
                    r"|privacy policy|click here|subscribe (now|to our)|sign up for our"
                    r"|enable javascript|lorem ipsum", re.IGNORECASE)


@dataclass
class TextQuality:
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    base_failed: bool
    kept: bool
    n_lost_words: int
    cleaned: str


def repeated_words(words: list) -> int:
    """Words in three-word windows that occur twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = end = 0
    for at, window in enumerate(windows):
        if counts[window] > 1:
            covered += at + 3 - max(at, end)
            end = at + 3
    return covered


def line_fails(line: str, words: list[bytes], has_marks: bool, rules: QualityRules) -> bool:
    """Whether a line with words is punctuation, navigation or boilerplate.
    ``has_marks``: whether its text has any character that marks are made of."""
    n = len(words)
    if has_marks and (len(_MARKED.findall(line)) > rules.max_marked * n
                      or len(_SEPARATORS.findall(line)) > rules.max_separators * n):
        return True
    if n >= rules.min_capital_words and (
            sum(map(bytes.isupper, words)) > rules.max_capitals * n
            or sum(map(eq, words, islice(words, 1, None))) > rules.max_stuttered * n):
        return True
    return n < rules.max_stock_words and bool(_STOCK.search(line))


def judge(text: str, rules: QualityRules) -> TextQuality:
    """Counts, verdict and the text without its failing lines."""
    words, seen, kept_lines, duplicates, lost = [], set(), [], 0, 0
    n_symbols = sum(map(text.count, SYMBOLS))
    has_marks = n_symbols > 0 or any(map(text.__contains__, OTHER_MARKS))
    for line in text.split("\n"):
        line_words = line.encode().split()
        if line_words:
            words += line_words
            duplicates += line in seen
            seen.add(line)
            if line_fails(line, line_words, has_marks, rules):
                lost += len(line_words)
                continue
        kept_lines.append(line)
    repeats = repeated_words(words)
    failed = (len(words) < rules.min_words
              or 100 * repeats > rules.max_repeat_percent * len(words))
    return TextQuality(
        n_words=len(words), word_chars=len(text) - sum(map(text.count, WHITE_SPACE)),
        n_symbols=n_symbols, n_dup_lines=duplicates, n_repeat_words=repeats,
        base_failed=failed, kept=not failed and lost <= rules.max_lost * len(words),
        n_lost_words=lost, cleaned="\n".join(kept_lines))


def judge_documents(docs: DataFrame, rules: QualityRules = QualityRules(), id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and the fields of `TextQuality`.

    A null or empty text has no words, so it is rejected. Repeated rows stay
    repeated, an empty table gives an empty result, other columns are ignored.
    """

    names = [field.name for field in fields(TextQuality)]
    values = attrgetter(*names)

    def run(batches):
        for batch in text_slices(batches):
            columns = zip(*(values(judge(text, rules)) for text in texts_of(batch)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)],
                                             ["doc_id", *names])

    source = id_and_text(docs, id_col, text_col)
    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, "
                             "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                             "n_repeat_words long, base_failed boolean, kept boolean, "
                             "n_lost_words long, cleaned string")


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The rows of ``docs`` (doc_id, text and any others) that the rules keep,
    with their texts cleaned of failing lines."""

    def clean(batches):
        for batch in text_slices(batches):
            judged = [judge(text, rules) for text in texts_of(batch)]
            cleaned = batch.set_column(batch.schema.get_field_index("text"), "text",
                                       pa.array([found.cleaned for found in judged], pa.string()))
            yield cleaned.filter(pa.array([found.kept for found in judged], pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)
