"""Format conversations for training, from trees of replies.

A message may have several replies, so a conversation is a tree and every leaf
ends one path from its root.  Each iterative self-join doubles both the
distance that a message can look up its chain of parents and the part of every
path that is listed, so joins grow with the logarithm of the longest path.
Paths of a conversation are ranked by the sum of their messages' scores, and
each chosen one becomes one text with marked turns and a loss mask.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from mailsieve import runtime

START, BREAK, END = "<|turn|>", "<|text|>", "<|end|>"
# A control string of this or another common template: its first character,
# backslashes that escaping has added, and the rest.
_CONTROL = re.compile(r"([<\[])(\\*)(?=\||/?s>|/?SYS>>|/?INST\])")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(?=\||/?s>|/?SYS>>|/?INST\])")
_TURN = re.compile(re.escape(START) + r"(.*?)" + re.escape(BREAK) + r"(.*?)" + re.escape(END), re.S)

FORMATTED = T.StructType([
    T.StructField("formatted", T.StringType()),
    T.StructField("loss_spans", T.ArrayType(T.StructType([
        T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
    ]))),
])


def escape(text: str) -> str:
    """Put one more backslash into every control string, so none is left as it is."""
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """Undo ``escape`` exactly."""
    return _ESCAPED.sub(r"\1\2", text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """One text of all ``(role, text)`` turns, and the code point spans of the assistant's texts."""
    pieces, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{BREAK}", escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        pieces += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(pieces), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` turns that ``format_turns`` was given."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


@F.arrow_udf(returnType=FORMATTED)
def formatted_turns(paths: pa.Array) -> pa.Array:
    out = []
    for path in paths:
        text, spans = format_turns([(t["role"] or "", t["text"] or "") for t in path.as_py()])
        out.append({"formatted": text, "loss_spans": [{"start": a, "end": b} for a, b in spans]})
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return pa.array(out, type=pa.struct([("formatted", pa.string()), ("loss_spans", pa.list_(span))]))


DIGEST = T.StructType([
    T.StructField("n_turns", T.LongType()), T.StructField("turns_sha256", T.StringType()),
    T.StructField("loss_chars", T.LongType()), T.StructField("loss_sha256", T.StringType()),
    T.StructField("formatted_chars", T.LongType()),
])


@F.arrow_udf(returnType=DIGEST)
def read_back(texts: pa.Array, masks: pa.Array) -> pa.Array:
    """What a reader of the formatted text gets: its turns and the text under the loss mask, as digests."""
    out = []
    for text, mask in zip(texts, masks, strict=True):
        text = text.as_py()
        turns = read_turns(text)
        loss = "".join(unescape(text[s["start"]:s["end"]]) for s in mask.as_py())
        out.append({
            "n_turns": len(turns),
            "turns_sha256": hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
            "loss_chars": len(loss),
            "loss_sha256": hashlib.sha256(loss.encode()).hexdigest(),
            "formatted_chars": len(text),
        })
    return pa.array(out, type=pa.struct([
        ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
    ]))


def reply_chains(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """Messages of plain, unbranched conversations: each turn replies to the one before.

    Rows of one conversation are ordered by turn (nulls first), then role and
    text, so repeated turns follow each other.
    """
    order = Window.partitionBy(conv_col).orderBy(turn_col, "role", "text")
    place = F.row_number().over(order)
    return turns.select(
        F.col(conv_col).alias("conv_id"), place.alias("message_id"),
        F.when(place > 1, place - 1).alias("parent_id"), "role", "text", F.lit(0.0).alias("score"),
    )


def reply_paths(messages: DataFrame) -> DataFrame:
    """``conv_id, leaf_id, message_id, up``: every message on the path from each leaf to its root.

    ``up`` is the distance from the leaf.  A message whose parent is missing is
    a root; messages in a circle of replies have no leaf and no path.
    """
    ids = messages.select("conv_id", "message_id", "parent_id")
    known = ids.select(F.col("conv_id").alias("c"), F.col("message_id").alias("p"))
    jumps = ids.join(known, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("parent_id") == F.col("p"))).select(
        "conv_id", F.col("message_id").alias("start_id"), F.col("parent_id").alias("message_id"),
        F.lit(0).cast("long").alias("up"), F.lit(False).alias("listed"),
    )
    replied = ids.select(F.col("conv_id").alias("c"), F.col("parent_id").alias("p")).distinct()
    leaves = ids.join(
        replied, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("message_id") == F.col("p")), "left_anti"
    ).select("conv_id", F.col("message_id").alias("start_id"), "message_id", F.lit(0).cast("long"), F.lit(True))
    # Jumps span ``reach`` messages; listed are the messages nearer than that to their leaf.
    walks, reach = runtime.pin(jumps.union(leaves)), 1
    longest = walks.count()
    while reach <= longest and not walks.filter("not listed").isEmpty():
        jump = walks.filter("not listed").select(
            F.col("conv_id").alias("c"), F.col("start_id").alias("m"), F.col("message_id").alias("next")
        )
        further = walks.join(jump, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("message_id") == F.col("m"))).select(
            "conv_id", "start_id", F.col("next").alias("message_id"), (F.col("up") + reach).alias("up"), "listed"
        )
        walks = runtime.pin(walks.filter("listed").union(further))
        reach *= 2
    return walks.filter("listed").select("conv_id", F.col("start_id").alias("leaf_id"), "message_id", "up")


def format_conversations(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """``conv_id, leaf_id, branch, score, formatted, loss_spans``: one row per chosen path.

    ``messages`` has ``conv_id, message_id, parent_id, role, text, score``;
    message ids are unique within a conversation.  Branches are ranked from 1
    by summed score (null counts 0), ties by smaller leaf id; ``branches``
    keeps only that many per conversation.  Null roles and texts are empty.
    ``loss_spans`` are code point ranges of the assistant's texts.
    """
    said = messages.select(
        F.col("conv_id").alias("c"), F.col("message_id").alias("m"), "role", "text", F.coalesce("score", F.lit(0.0)).alias("score")
    )
    told = reply_paths(messages).join(said, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("message_id") == F.col("m")))
    paths = told.groupBy("conv_id", "leaf_id").agg(
        F.sum("score").alias("score"), F.sort_array(F.collect_list(F.struct((-F.col("up")).alias("at"), "role", "text"))).alias("path")
    )
    rank = Window.partitionBy("conv_id").orderBy(F.desc("score"), "leaf_id")
    ranked = paths.withColumn("branch", F.row_number().over(rank))
    if branches is not None:
        ranked = ranked.filter(F.col("branch") <= branches)
    return ranked.withColumn("out", formatted_turns("path")).select("conv_id", "leaf_id", "branch", "score", "out.*")
