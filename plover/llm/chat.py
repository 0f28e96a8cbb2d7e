"""Turn reply trees into formatted training conversations.

A tree's root-to-leaf paths are found by self-joins that double the distance they reach,
so a path of n turns takes about log2(n) rounds. Branches are ranked by the mean score of
their turns, and each chosen path becomes one text. Turns are marked, control strings
inside texts are escaped reversibly, and the loss spans tell where the assistant speaks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plover.llm.components import stored
from plover.session import run_folder

TURN_START, TURN_END = "### ", "</turn>\n"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    r"""Break up control strings with backslashes: no ``###`` or ``</turn>`` is left."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    text = F.replace(text, F.lit("##"), F.lit("#\\#"))
    return F.replace(text, F.lit("</turn>"), F.lit("<\\/turn>"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def as_replies(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Plain conversations as trees in which each turn replies to the one before.

    Turns are ordered by number, nulls first; equal numbers by role and text.
    """
    order = Window.partitionBy(conversation).orderBy(turn, role, text)
    rows = turns.select(F.col(conversation).alias("thread"), F.row_number().over(order).cast("long").alias("node"), F.col(role).alias("role"), F.col(text).alias("text"))
    return rows.withColumns({"parent": F.when(F.col("node") > 1, F.col("node") - 1), "score": F.lit(0.0)})


def chosen_paths(replies: DataFrame, branches: int, folder: str) -> DataFrame:
    """(thread, leaf, node, depth) of every turn on the best ``branches`` paths of each thread."""
    here = [F.col("thread"), F.col("node")]
    score = F.coalesce("score", F.lit(0.0))
    jump = replies.select(*here, F.col("parent").alias("up"), score.alias("total"), F.lit(1).cast("long").alias("depth"))
    limit = replies.count()
    jumps: list[DataFrame] = []
    finished: list[DataFrame] = []
    while True:
        jump = stored(jump, folder, f"jump-{len(jumps)}")
        finished.append(jump.where("up is null"))
        # Turns that still have someone above them after so many steps are in a circle of replies.
        active = jump.where("up is not null")
        if active.isEmpty() or 1 << len(jumps) > 2 * limit:
            break
        jumps.append(active.select("thread", "node", "up"))
        # What a finished turn has above it was settled in an earlier round.
        above = reduce(DataFrame.unionByName, [*finished, active])
        above = above.select(F.col("thread").alias("t"), F.col("node").alias("n"), F.col("up").alias("further"), F.col("total").alias("more"), F.col("depth").alias("deeper"))
        jump = active.join(above, F.col("thread").eqNullSafe(F.col("t")) & (F.col("up") == F.col("n")), "left").select(
            *here, F.col("further").alias("up"), (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"), (F.col("depth") + F.coalesce("deeper", F.lit(0))).alias("depth")
        )
    jump = reduce(DataFrame.unionByName, finished)
    parents = replies.select(F.col("thread").alias("t"), F.col("parent").alias("n")).where("n is not null").distinct()
    leaves = jump.join(parents, F.col("thread").eqNullSafe(F.col("t")) & (F.col("node") == F.col("n")), "left_anti")
    ranked = leaves.withColumn("rank", F.row_number().over(Window.partitionBy("thread").orderBy(F.desc(F.col("total") / F.col("depth")), "node")))
    paths = stored(ranked.where(F.col("rank") <= branches).select("thread", F.col("node").alias("leaf"), "node"), folder, "paths-0")
    for number, step in enumerate(jumps):
        step = step.select(F.col("thread").alias("t"), F.col("node").alias("n"), "up")
        onward = paths.join(step, F.col("thread").eqNullSafe(F.col("t")) & (F.col("node") == F.col("n"))).select("thread", "leaf", F.col("up").alias("node"))
        paths = stored(paths.unionByName(onward), folder, f"paths-{number + 1}")
    depths = jump.select(F.col("thread").alias("t"), F.col("node").alias("n"), "depth")
    return paths.join(depths, F.col("thread").eqNullSafe(F.col("t")) & (F.col("node") == F.col("n"))).drop("t", "n")


def format_conversations(replies: DataFrame, branches: int = 1) -> DataFrame:
    """One row per chosen path: ``thread``, ``leaf``, ``formatted`` and ``loss_spans``.

    ``replies`` holds thread, node, parent, role, text and score; (thread, node) is unique.
    ``loss_spans`` lists start (from 0) and length, in characters of ``formatted``, of each
    assistant text. A null role or text is empty, a null score is 0, and a parent that
    doesn't exist makes a turn a root. Replies that form a circle have no root and are left
    out. Ties between branches go to the smaller leaf. Other columns are ignored.
    """
    folder = run_folder(replies.sparkSession, "conversations")
    replies = stored(replies.select("thread", "node", "parent", "role", "text", "score"), folder, "replies")
    said = replies.select(F.col("thread").alias("t"), F.col("node").alias("n"), "role", "text")
    turns = chosen_paths(replies, branches, folder).join(said, F.col("thread").eqNullSafe(F.col("t")) & (F.col("node") == F.col("n")))
    role = F.coalesce("role", F.lit(""))
    head = F.concat(F.lit(TURN_START), F.replace(escaped(role), F.lit(":"), F.lit("\\:")), F.lit(": "))
    turns = turns.select("thread", "leaf", "depth", role.alias("role"), head.alias("head"), escaped(F.coalesce("text", F.lit(""))).alias("body"))
    turns = turns.withColumn("whole", F.concat("head", "body", F.lit(TURN_END)))
    before = Window.partitionBy("thread", "leaf").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("whole").cast("long")).over(before), F.lit(0)) + F.length("head")
    turns = turns.withColumn("span", F.when(F.col("role") == LEARNED_ROLE, F.struct(start.alias("start"), F.length("body").alias("length"))))
    path = turns.groupBy("thread", "leaf").agg(F.sort_array(F.collect_list(F.struct("depth", "whole", "span"))).alias("turns"))
    return path.select(
        "thread", "leaf", F.array_join("turns.whole", "").alias("formatted"), F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans")
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text)."""
    pattern = r"(?s)### ((?:[^\\:]|\\.)*): (.*?)</turn>\n"
    roles, texts = (F.regexp_extract_all(formatted, F.lit(pattern), F.lit(i)) for i in (1, 2))
    return F.arrays_zip(F.transform(roles, unescaped).alias("role"), F.transform(texts, unescaped).alias("text"))


def read_learned(formatted: Column, spans: Column) -> Column:
    """All text under the loss spans, in order and with nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescaped(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"]))), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format whole conversations and describe what can be read back from the result."""
    out = format_conversations(as_replies(conversations))
    turns, learned = read_turns(F.col("formatted")), read_learned(F.col("formatted"), F.col("loss_spans"))
    out = out.select("thread", "formatted", turns.alias("turns"), learned.alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return out.select(
        F.col("thread").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )
