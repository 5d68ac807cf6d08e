"""Conversations rebuilt from messages that quote each other.

A line's quote level is its number of leading ">".  Taking one level off the quoted
lines of a reply gives back the message it answers, so a hash of that passage finds
the original.  A reply may leave out the deeper levels, so messages are also found by
their passages cut at each level.  All of it runs as Spark expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aridity.llm.tables import stored

MARKS = r"^(?:\s?>)+"
INTRODUCTION = r"^On .{1,200} wrote:$"
WHOLE = 1 << 30  # depth of a message quoted whole, above any level


def parsed_lines(text: Column) -> Column:
    """The lines of a message as (level, body): blank lines and "On ... wrote:" are left out."""

    def parse(line: Column) -> Column:
        marks = F.regexp_extract(line, MARKS, 0)
        body = F.trim(F.regexp_replace(F.regexp_replace(line, MARKS, ""), r"\s+", " "))
        return F.struct(F.length(F.regexp_replace(marks, r"\s", "")).alias("level"), body.alias("body"))

    lines = F.transform(F.split(F.coalesce(text, F.lit("")), r"\r?\n"), parse)
    return F.filter(lines, lambda x: (x["body"] != "") & ~F.rlike(x["body"], F.lit(INTRODUCTION)))


def passage(lines: Column, taken_off: int = 0) -> Column:
    """A hash of lines' levels and words, in lower case; NULL if there are none."""
    marked = F.transform(lines, lambda x: F.concat(F.repeat(F.lit(">"), x["level"] - taken_off), F.lower(x["body"])))
    return F.when(F.size(lines) > 0, F.xxhash64(F.array_join(marked, "\n")))


def latest_before(entries: DataFrame) -> DataFrame:
    """``entries`` (key, span, message_id, original, ...) with ``parent_id``, the latest
    original of the same key whose id is below the row's.

    ``span`` numbers ranges of ids in ascending order.  Originals of a key are looked up within
    the row's own range and then in the ranges before it, so that no task holds all
    messages of a frequent passage.
    """
    inside = Window.partitionBy("key", "span").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("key").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = entries.groupBy("key", "span").agg(F.max("original").alias("last"))
    spans = spans.select("key", "span", F.max("last").over(before).alias("before"))
    found = entries.withColumn("inside", F.max("original").over(inside)).join(spans, ["key", "span"])
    return found.withColumn("parent_id", F.coalesce("inside", "before"))


def link_replies(messages: DataFrame) -> DataFrame:
    """(message_id, parent_id, reply) for messages (message_id, text).

    ``reply`` is the message without quotes.  The parent is the latest message, by id,
    that has the quoted passage and an id below the reply's.  A message that is quoted
    whole comes first; else quotes may end at any level, and the match that reaches
    deepest counts.  NULL and empty texts and those that quote nothing known have no parent.
    """
    lines = F.col("lines")
    own = F.filter(lines, lambda x: x["level"] == 0)
    quoted = F.filter(lines, lambda x: x["level"] > 0)
    levels = F.array_distinct(F.transform(lines, lambda x: x["level"]))

    def cut(part: Column, level: Column) -> Column:
        return F.filter(part, lambda x: x["level"] <= level)

    def entry(depth: Column, key: Column) -> Column:
        return F.struct(depth.cast("int").alias("depth"), key.alias("key"))

    def whole(key: str) -> Column:
        return F.array(entry(F.lit(WHOLE), F.xxhash64(F.col(key), F.lit("whole"))))

    parsed = messages.select("message_id", parsed_lines(F.col("text")).alias("lines")).select(
        "message_id",
        F.array_join(F.transform(own, lambda x: x["body"]), "\n").alias("reply"),
        passage(lines).alias("said"),
        passage(quoted, 1).alias("quote"),
        F.transform(levels, lambda n: entry(n, passage(cut(lines, n)))).alias("said_cut"),
        F.transform(F.filter(levels, lambda n: n > 0), lambda n: entry(n, passage(cut(quoted, n), 1))).alias("quote_cut"),
    )
    parsed = stored(parsed.repartitionByRange("message_id").withColumn("span", F.spark_partition_id()), "parsed-messages")
    known = parsed.where("message_id is not null")

    def entries(text: str, original: Column) -> DataFrame:
        keys = F.explode(F.concat(whole(text), F.col(f"{text}_cut"))).alias("e")
        rows = known.where(F.col(text).isNotNull()).select("span", "message_id", "quote", keys)
        return rows.select("e.key", "span", "message_id", original.alias("original"), "quote", "e.depth")

    originals, replies = entries("said", F.col("message_id")), entries("quote", F.lit(None).cast("long"))
    both = stored(originals.unionByName(replies), "passages")
    parents = (
        latest_before(both)
        .where("original is null and parent_id is not null")
        .groupBy("message_id", "quote")
        .agg(F.max_by("parent_id", F.struct("depth", "parent_id")).alias("parent_id"))
    )
    return parsed.join(parents, ["message_id", "quote"], "left").select("message_id", "parent_id", "reply")


def rebuild_conversations(messages: DataFrame) -> DataFrame:
    """(conversation_id, depth, message_id, parent_id, reply): each conversation in the
    order of its replies when sorted by depth and message_id.

    The conversation is the message that began it.  Every round doubles the distance
    known from each message towards the beginning.
    """
    linked = stored(link_replies(messages), "linked-messages")
    known = linked.where("message_id is not null").groupBy("message_id").agg(F.min("parent_id").alias("parent_id"))
    paths = known.select(
        "message_id",
        F.coalesce("parent_id", "message_id").alias("root"),
        F.when(F.col("parent_id").isNull(), 0).otherwise(1).alias("depth"),
    )
    while True:
        paths = stored(paths, "reply-paths")
        further = paths.where("depth > 0").select(
            F.col("message_id").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more")
        )
        if paths.where("depth > 0").join(further, "root", "left_semi").isEmpty():
            break
        paths = paths.join(further, "root", "left").select(
            "message_id",
            F.coalesce("next", "root").alias("root"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
        )
    return linked.join(paths, "message_id", "left").select(
        F.col("root").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"), "message_id", "parent_id", "reply"
    )
