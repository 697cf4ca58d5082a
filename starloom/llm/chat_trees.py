"""Turn trees of replies into training conversations.

Messages name the message they answer. Self-joins that double their reach in
every round enumerate the path from each unanswered message up to its root;
paths are ranked by score, and each chosen one becomes one formatted string with
the spans that a model is trained on.

A turn is written as ``<|role|>``, a line break, the text, ``</s>`` and a line
break. Control strings inside texts get a backslash after their bracket, and one
more if they have some already, so they never act as marks and reading back
restores every text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import materialize, new_run_dir

END = "</s>\n"
#: What follows the bracket of a control string: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
_CONTROL = r"(\||/?s>|/?INST\]|/?SYS>>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, r"$1$2$3")


def reply_paths(messages: DataFrame) -> DataFrame:
    """(tree_id, leaf_id, node_id, height): every message on the path from each
    unanswered message, at height 0, up to its root.

    ``messages`` has tree_id, node_id and parent_id. A parent that is NULL or
    missing makes a root. Parents that form a loop raise ValueError. A path of n
    messages takes log2(n) rounds.
    """
    spark = messages.sparkSession
    work = new_run_dir(spark, "paths")
    nodes = messages.select("tree_id", "node_id", "parent_id")
    up = nodes.join(nodes.select("tree_id", F.col("node_id").alias("parent_id")), ["tree_id", "parent_id"])
    ups = [materialize(up.select("tree_id", "node_id", F.col("parent_id").alias("up_id")), f"{work}/up0")]
    answered = ups[0].select("tree_id", F.col("up_id").alias("node_id"))
    paths = nodes.join(answered, ["tree_id", "node_id"], "left_anti").select(
        "tree_id", F.col("node_id").alias("leaf_id"), "node_id", F.lit(0).cast("long").alias("height"))
    count = nodes.count()
    while not ups[-1].isEmpty():
        if 1 << len(ups) > 2 * count:
            raise ValueError("replies form a loop")
        last = ups[-1]
        further = last.join(last.select("tree_id", F.col("node_id").alias("up_id"), F.col("up_id").alias("top_id")),
                            ["tree_id", "up_id"])
        ups.append(materialize(further.select("tree_id", "node_id", F.col("top_id").alias("up_id")), f"{work}/up{len(ups)}"))
    for k, up in enumerate(ups[:-1]):
        higher = paths.join(up, ["tree_id", "node_id"]).select(
            "tree_id", "leaf_id", F.col("up_id").alias("node_id"), F.col("height") + (1 << k))
        paths = materialize(paths.unionAll(higher), f"{work}/paths{k}")
    return paths


def format_branches(messages: DataFrame, branches: int = 1, trained_role: str = "assistant") -> DataFrame:
    """One row for each of the ``branches`` best paths of every tree: tree_id,
    leaf_id, branch (1 is best), score, n_turns, ``formatted`` and ``loss_spans``,
    the code points [start, end) of the trained role's texts in it.

    ``messages`` has tree_id, node_id (unique in its tree), parent_id, role, text
    and score. Paths rank by their mean score, then by length, then by the lower
    leaf_id. A NULL text or role is empty and a NULL score 0. Other columns are
    not used. An empty table gives an empty table.
    """
    paths = reply_paths(messages)
    told = messages.select("tree_id", "node_id", F.coalesce("role", F.lit("")).alias("role"),
                           F.coalesce("text", F.lit("")).alias("text"), F.coalesce("score", F.lit(0.0)).alias("score"))
    ranked = (paths.join(told.select("tree_id", "node_id", "score"), ["tree_id", "node_id"])
              .groupBy("tree_id", "leaf_id").agg(F.avg("score").alias("score"), F.count(F.lit(1)).alias("n_turns")))
    best = Window.partitionBy("tree_id").orderBy(F.desc("score"), F.desc("n_turns"), "leaf_id")
    chosen = ranked.withColumn("branch", F.row_number().over(best)).where(F.col("branch") <= branches)

    head = F.concat(F.lit("<|"), F.regexp_replace("role", r"\|(\\*)>", r"|\\$1>"), F.lit("|>\n"))
    turns = (paths.join(chosen, ["tree_id", "leaf_id"]).join(told.drop("score"), ["tree_id", "node_id"])
             .withColumn("head", head).withColumn("body", escape(F.col("text")))
             .withColumn("size", F.length("head") + F.length("body") + len(END)))
    before = Window.partitionBy("tree_id", "leaf_id").orderBy(F.desc("height")).rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("size").over(before), F.lit(0)) + F.length("head")
    span = F.when(F.col("role") == trained_role,
                  F.struct(F.col("start"), (F.col("start") + F.length("body")).alias("end")))
    turns = turns.withColumn("start", start).select(
        "tree_id", "leaf_id", "branch", "score", "n_turns",
        F.struct((-F.col("height")).alias("at"), F.concat("head", "body", F.lit(END)).alias("turn"), span.alias("span")).alias("turn"))
    return (turns.groupBy("tree_id", "leaf_id", "branch", "score", "n_turns")
            .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .select("tree_id", "leaf_id", "branch", "score", "n_turns",
                    F.array_join("turns.turn", "").alias("formatted"),
                    F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of role and text."""
    parts = F.filter(F.split(formatted, END), lambda t: t != "")

    def turn(part: Column) -> Column:
        at = F.instr(part, "|>\n")
        return F.struct(F.regexp_replace(F.substring(part, F.lit(3), at - 3), r"\|\\(\\*)>", r"|$1>").alias("role"),
                        unescape(F.substring(part, at + 3, F.length(part))).alias("text"))
    return F.transform(parts, turn)


def trained_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, restored, with nothing between the spans."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")


def conversation_messages(conversations: DataFrame) -> DataFrame:
    """Rows of conv_id, turn, role and text as messages, each answering the one
    before it. Rows go by turn; rows of one turn by role and text, repeated rows
    one after another."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = conversations.select("conv_id", "role", "text", F.row_number().over(order).cast("long").alias("node_id"))
    return rows.select(F.col("conv_id").alias("tree_id"), "node_id",
                       F.when(F.col("node_id") > 1, F.col("node_id") - 1).alias("parent_id"),
                       "role", "text", F.lit(None).cast("double").alias("score"))
