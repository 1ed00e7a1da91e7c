"""Reply trees as training conversations: choose branches by score and write each as one marked-up text.

A turn is written as ``### role: text</turn>`` and a line feed. Where a text
holds ``### `` or ``</turn>`` itself, perhaps with backslashes inside already, it gets one
backslash more there; reading takes one away. So no text can open or end a turn,
and every text comes back exactly.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage, ship_package

HEAD, COLON, END = "### ", ": ", "</turn>\n"
_CONTROL = re.compile(r"(#|<)(\\*)(## |/turn>)")
_ESCAPED = re.compile(r"(#|<)\\(\\*)(## |/turn>)")
_TURN = re.compile(r"### ((?:[^\\:]|\\.)*): (.*?)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    """``text`` without control strings."""
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return _ESCAPED.sub(r"\1\2\3", text)


def format_turns(turns: list[tuple[str, str]], learn: str = "assistant") -> tuple[str, list[list[int]]]:
    """The conversation as one text, and [start, length] of each text by ``learn`` in it: the loss mask."""
    out, mask, at = [], [], 0
    for role, text in turns:
        head = HEAD + re.sub(r"([\\:])", r"\\\1", escape(role)) + COLON
        body = escape(text)
        if role == learn:
            mask.append([at + len(head), len(body)])
        out += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(out), mask


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    return [(unescape(re.sub(r"\\([\\:])", r"\1", m[1])), unescape(m[2])) for m in _TURN.finditer(formatted)]


def reply_paths(messages: DataFrame) -> DataFrame:
    """All messages on the way from each leaf up to its root: (leaf, node, up), ``up`` counted from the leaf.

    ``messages`` has node (unique, not null) and parent (null, or not among the
    nodes, at a root). Each self-join doubles the distance covered, so a thread
    of a thousand replies takes ten. Messages on a circle of replies, or below
    one, have no root and are left out.
    """
    nodes = messages.select("node", "parent")
    known = nodes.select(F.col("node").alias("known"))
    jumps = cut_lineage(nodes.join(known, F.col("parent") == F.col("known"), "left").select("node", F.col("known").alias("over")))
    parents = nodes.select(F.col("parent").alias("node")).where("node is not null").distinct()
    paths = cut_lineage(nodes.join(parents, "node", "left_anti").select(F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("up")))
    reach, most, moving = 1, nodes.count(), jumps.where("over is not null")
    while reach <= most and not moving.isEmpty():
        further = paths.join(moving, "node").select("leaf", F.col("over").alias("node"), (F.col("up") + reach).alias("up"))
        paths = cut_lineage(paths.union(further))
        moving = cut_lineage(moving.join(moving.select(F.col("node").alias("over"), F.col("over").alias("next")), "over").select("node", F.col("next").alias("over")))
        reach *= 2
    rooted = paths.join(jumps.where("over is null").select("node"), "node", "left_semi").select("leaf").distinct()
    return paths.join(rooted, "leaf", "left_semi")


def format_conversations(messages: DataFrame, branches: int = 1, learn: str = "assistant") -> DataFrame:
    """Write the best ``branches`` root-to-leaf paths of each reply tree as conversations.

    ``messages``: tree, node, parent, role, text, score. Paths are ranked by the
    sum of their scores (null counts 0), ties to the smaller leaf. Returns tree,
    branch (from 1), score, formatted, and loss, an array of (start, length) in code points.
    Null roles and texts are empty. A conversation is built in one row.
    """
    ship_package(messages.sparkSession)
    paths = reply_paths(messages).join(messages.select("tree", "node", "role", "text", "score"), "node")
    best = Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")
    scores = paths.groupBy("tree", "leaf").agg(F.sum(F.coalesce("score", F.lit(0.0))).alias("score"))
    chosen = scores.withColumn("branch", F.row_number().over(best)).where(F.col("branch") <= branches)
    turn = F.struct((-F.col("up")).alias("at"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = paths.join(chosen.select("leaf", "branch", F.col("score").alias("total")), "leaf").groupBy("tree", "leaf", "branch", F.col("total").alias("score")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns"))

    @F.pandas_udf("formatted string, loss array<struct<start: long, length: long>>")
    def write(turns: pd.Series) -> pd.DataFrame:
        rows = [format_turns([(t["role"], t["text"]) for t in x], learn) for x in turns]
        return pd.DataFrame({"formatted": [r[0] for r in rows], "loss": [[{"start": a, "length": n} for a, n in r[1]] for r in rows]})

    return turns.withColumn("out", write("turns")).select("tree", "branch", "score", "out.formatted", "out.loss")


def thread_messages(conversations: DataFrame) -> DataFrame:
    """Conversations without branches (conv_id, turn, role, text) as reply trees: each row answers the one before it.

    Rows with equal turns are ordered by role and text; null turns come first.
    Rows without conv_id form one conversation.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    name = F.coalesce(F.col("conv_id").cast("string"), F.lit("-"))
    place = F.row_number().over(order)
    rows = conversations.select("conv_id", "role", "text", name.alias("name"), place.alias("place"))
    return rows.select(
        F.col("conv_id").alias("tree"), F.concat_ws("/", "name", "place").alias("node"),
        F.when(F.col("place") > 1, F.concat_ws("/", "name", (F.col("place") - 1).cast("string"))).alias("parent"),
        "role", "text", F.lit(0.0).alias("score"))


def conversation_digests(formatted: DataFrame, learn: str = "assistant") -> DataFrame:
    """What each formatted conversation says when read back: turns and hashes of its turns and of its learnt texts.

    turns_sha256 covers role, line feed, text, line feed for each turn; loss_sha256
    the texts under the loss mask, one after another.
    """
    import hashlib

    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def digest(formatted: pd.Series, loss: pd.Series) -> pd.DataFrame:
        rows = []
        for text, mask in zip(formatted, loss, strict=True):
            turns = read_turns(text)
            learnt = "".join(unescape(text[m["start"]:m["start"] + m["length"]]) for m in mask)
            rows.append((len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                         len(learnt), hashlib.sha256(learnt.encode()).hexdigest(), len(text)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    ship_package(formatted.sparkSession)
    return formatted.withColumn("d", digest("formatted", "loss")).select(F.col("tree").alias("conv_id"), "d.*")
