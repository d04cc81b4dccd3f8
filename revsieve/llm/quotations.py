"""Builds conversations from messages that quote each other.

Quoted lines start with one ``>`` per level. Neighbouring lines of one level form
a passage, which is normalised (markers removed, white space folded, lower case)
and hashed by sentence, so that a quotation is found however its lines were
wrapped; sentences of single lines are hashed too, for lists, headings and
greetings without a full stop. The hashes are joined to the messages that wrote such a passage themselves. A message
replies to the original of its outermost quotation. Replies are followed up to
the message that started them, and the quotations are removed from the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revsieve.llm.storage import stored

_MARKS = r"^(?:[ \t]?>)+"
_BREAK = "\x00"
_SENTENCE_END = r"\x00|(?<=[.!?]) |(?<=[。！？])"
#: Shorter parts of a quotation are looked up in its own conversation only.
MIN_FOREIGN = 20


def _level(line: Column) -> Column:
    marks = F.regexp_extract(line, _MARKS, 0)
    return F.length(marks) - F.length(F.replace(marks, F.lit(">"), F.lit("")))


def _plain(text: Column) -> Column:
    return F.lower(F.trim(F.regexp_replace(text, r"\s+", " ")))


def _parts(lines: Column, level: Column) -> Column:
    """Normalised sentences of the passages and of the lines at one quotation level, without repeats.

    Empty lines and lines of other levels end a passage.
    """
    own = F.transform(lines, lambda x: F.when(x["level"] == level, x["plain"]).otherwise(""))
    passages = F.array_join(F.transform(own, lambda x: F.when(x == "", _BREAK).otherwise(x)), " ")
    both = F.concat(passages, F.lit(_BREAK), F.array_join(own, _BREAK))
    return F.array_remove(F.array_distinct(F.transform(F.split(both, _SENTENCE_END), lambda x: F.trim(x))), "")


def _originals(messages: DataFrame) -> DataFrame:
    """(id, original): the message of whose text the outermost quotation of each message repeats most characters.

    Each quoted part has one original at most: the earliest message of the same
    conversation that wrote it. Failing that, a part of ``MIN_FOREIGN`` characters
    or more is looked up in the other conversations and counts if only one
    of them has it, so greetings and signatures link nothing. Of originals with
    equally much text the latest is taken.
    """
    read = lambda x: F.struct(_level(x).alias("level"), _plain(F.regexp_replace(x, _MARKS, "")).alias("plain"))
    lines = messages.select("id", F.transform(F.split("text", "\n"), read).alias("lines"))
    quoted_levels = F.transform(F.filter("lines", lambda x: (x["level"] > 0) & (x["plain"] != "")), lambda x: x["level"])
    lines = lines.withColumn("outermost", F.array_min(quoted_levels))
    hashed = lambda df, level: df.select("id", F.col("id.conv").alias("conv"), F.explode(_parts(F.col("lines"), level)).alias("part")).select(
        "id", "conv", F.xxhash64("part").alias("hash"), F.length("part").alias("size")
    )
    near = hashed(lines, F.lit(0)).groupBy("conv", "hash").agg(F.min("id").alias("near"), F.first("size").alias("near_size"))
    far = near.filter(F.col("near_size") >= MIN_FOREIGN).groupBy("hash").agg(F.min("near").alias("far"), F.count("*").alias("writers"))
    far = far.filter("writers = 1").drop("writers")
    quoted = hashed(lines.filter("outermost is not null"), F.col("outermost")).distinct()
    found = quoted.join(near.drop("near_size"), ["conv", "hash"], "left").join(far, "hash", "left")
    original = F.when(F.col("near") < F.col("id"), F.col("near")).when(F.col("far") < F.col("id"), F.col("far"))
    votes = found.select("id", "size", original.alias("original")).filter("original is not null")
    votes = votes.groupBy("id", "original").agg(F.sum("size").alias("size"))
    return votes.groupBy("id").agg(F.max(F.struct("size", "original"))["original"].alias("original"))


def _thread_starts(links: DataFrame) -> DataFrame:
    """(id, root, depth): each reply's first message, by steps that double in length."""
    steps = stored(links.select("id", F.col("original").alias("root"), F.lit(1).alias("depth")), "reply-steps")
    while True:
        onward = steps.select(F.col("id").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"))
        joined = steps.join(onward, "root", "left")
        moved = joined.select(
            "id", F.coalesce("next", "root").alias("root"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("next").isNotNull().alias("moved"),
        )
        moved = stored(moved, "reply-steps")
        steps = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            return steps


def link_quotations(
    df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """(conversation, turn, role, text, reply_conv, reply_turn, thread_conv, thread_turn, depth), one row per message.

    ``text`` has no quoted lines; ``reply_*`` name the message that is quoted,
    ``thread_*`` the one that started the exchange (the message itself if it
    quotes none that is known). Ordered by thread, then by conversation and turn, every
    message stands after the one it replies to. Repeated rows get the same links;
    NULL text is empty; rows with a NULL conversation or turn link with nothing.
    """
    messages = df.select(
        F.struct(F.col(conversation).alias("conv"), F.col(turn).alias("turn")).alias("id"),
        F.col(role).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    known = messages.filter("id.conv is not null and id.turn is not null")
    links = stored(_originals(known), "quotations")
    threads = links.join(_thread_starts(links), "id")
    is_own = lambda line: _level(line) == 0
    own_text = F.trim(F.array_join(F.filter(F.split("text", "\n"), is_own), "\n"))
    start = F.coalesce("root", "id")
    return messages.join(threads, "id", "left").select(
        F.col("id.conv").alias(conversation), F.col("id.turn").alias(turn), F.col("role").alias(role), own_text.alias(text),
        F.col("original.conv").alias("reply_conv"), F.col("original.turn").alias("reply_turn"),
        start["conv"].alias("thread_conv"), start["turn"].alias("thread_turn"), F.coalesce("depth", F.lit(0)).alias("depth"),
    )
