"""Conversations rebuilt from messages that quote each other.

Replies carry the text they answer behind ``>`` marks, one more mark for each
earlier answer. A message's quoted passages are taken apart by level; the first
level is what its parent wrote, the second what the parent quoted. Hashes of
both, normalised, find the parent among all messages; of equal messages, the
latest one sent before the reply. Following parents gives each conversation its
first message, and every message its place in the chain of replies.

Only DataFrame expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from velostat.session import materialize

# Messages that equal keys are looked up among at a time.
BLOCK_MESSAGES = 4096
_MARKS = r"^(?:[ \t]*>)+ ?"
_ATTRIBUTION = r"(?i)^.{0,200}\b(wrote|writes):\s*$"


def _passage(lines: Column, depth: int) -> Column:
    """The text at one quoting level, without marks."""
    return F.trim(F.array_join(F.transform(F.filter(lines, lambda line: line["depth"] == depth),
                                           lambda line: line["body"]), "\n"))


def _digest(text: Column) -> Column:
    """Equal for texts that differ in white space and case alone; an empty
    passage has its own."""
    return F.md5(F.trim(F.lower(F.regexp_replace(text, r"\s+", " "))))


def split_quotations(messages: DataFrame) -> DataFrame:
    """(message_id, author, text, own, quoted, quoted_deeper, is_reply):
    ``text`` is what the author wrote, the next three are digests of it and of
    what stands at the first and second quoting level."""
    lines = F.split(F.coalesce("text", F.lit("")), "\r?\n")
    parsed = F.transform(lines, lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), "[^>]", "")).alias("depth"),
        F.regexp_replace(line, _MARKS, "").alias("body")))
    levels = (messages.select("message_id", "author", parsed.alias("lines"))
              .withColumn("lines", F.filter("lines", lambda line: ~line["body"].rlike(_ATTRIBUTION)))
              .select("message_id", "author", *(_passage(F.col("lines"), depth).alias(name)
                                                for depth, name in enumerate(["text", "first", "second"]))))
    return levels.select("message_id", "author", "text", _digest(F.col("text")).alias("own"),
                         _digest(F.col("first")).alias("quoted"),
                         _digest(F.col("second")).alias("quoted_deeper"),
                         (F.col("first") != "").alias("is_reply"))


def find_parents(parts: DataFrame) -> DataFrame:
    """(message_id, parent_id) for the replies whose parent is among ``parts``.

    Messages and look-ups of one key are dealt out in blocks of ids; what
    earlier blocks end with is carried over, so that a phrase that very many
    messages consist of is no burden for a single task.
    """
    block = F.floor(F.col("message_id") / BLOCK_MESSAGES)
    events = (parts.select("message_id", F.col("own").alias("key"), F.col("quoted").alias("context"),
                           F.col("message_id").alias("candidate"))
              .union(parts.filter("is_reply").select("message_id", "quoted", "quoted_deeper",
                                                     F.lit(None).alias("candidate")))
              .withColumn("block", block))
    key = ["key", "context"]
    earlier = Window.partitionBy(*key, "block").orderBy("message_id").rangeBetween(
        Window.unboundedPreceding, -1)
    before = Window.partitionBy(*key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (events.groupBy(*key, "block").agg(F.max("candidate").alias("latest"))
               .select(*key, "block", F.max("latest").over(before).alias("carried")))
    return (events.withColumn("latest", F.max("candidate").over(earlier)).filter("candidate IS NULL")
            .join(carried, [*key, "block"])
            .select("message_id", F.coalesce("latest", "carried").alias("parent_id"))
            .filter("parent_id IS NOT NULL"))


def link_quotations(messages: DataFrame) -> DataFrame:
    """(conversation_id, turn, message_id, parent_id, author, text) for every
    message of ``messages`` (message_id, author, text).

    ``message_id`` is a whole number that grows with the time of sending.
    ``conversation_id`` is the first message's id, ``turn`` the number of
    messages before this one in its chain of replies, ``text`` the message
    without quotations and attribution lines. A message that quotes nothing, or
    nothing known, starts a conversation. Null texts are empty. Rows without or
    with a repeated id are kept once each id. An empty table gives an empty
    result; other columns are ignored.
    """
    distinct = (messages.filter("message_id IS NOT NULL").groupBy("message_id")
                .agg(F.min(F.struct("author", "text")).alias("row"))
                .select("message_id", "row.author", "row.text"))
    parts = materialize(split_quotations(distinct))
    parents = materialize(find_parents(parts))
    # Each round doubles the distance to the ancestor a message points at.
    chains = parts.select("message_id").join(parents, "message_id", "left").select(
        "message_id", F.coalesce("parent_id", "message_id").alias("ancestor"),
        F.col("parent_id").isNotNull().cast("long").alias("turn"))
    total = None
    while True:
        chains = materialize(chains)
        reached = chains.agg(F.sum("turn")).first()[0]
        if reached == total:
            break
        total = reached
        above = chains.select(F.col("message_id").alias("ancestor"), F.col("ancestor").alias("next"),
                              F.col("turn").alias("further"))
        chains = chains.join(above, "ancestor").select(
            "message_id", F.col("next").alias("ancestor"),
            (F.col("turn") + F.col("further")).alias("turn"))
    return (parts.join(chains, "message_id").join(parents, "message_id", "left")
            .select(F.col("ancestor").alias("conversation_id"), "turn", "message_id", "parent_id",
                    "author", "text"))
