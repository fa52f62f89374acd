"""Format reply trees as conversations, one for each chosen path from root to leaf."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens.llm.steps import stored

#: Marks around a turn: `<|turn|>role<|text|>text<|end|>`.
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Strings that chat templates give a meaning, split after their first character. In a role or
#: text, a backslash is put at the split; where there are some already, one more.
_REST = r"(\||/?s>|/?INST\]|<SYS>>|</SYS>>)"
_CONTROL, _ESCAPED = re.compile(r"([<\[])(\\*)" + _REST), re.compile(r"([<\[])(\\*)\\" + _REST)
#: The role whose texts a model learns to write.
LEARNED = "assistant"


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\2\\\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """(role, text) pairs as one string, and the spans of it that a model learns to write."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == LEARNED:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts.append(head + body + END)
        at += len(parts[-1])
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs of a formatted conversation."""
    turns = [part.partition(TEXT) for part in formatted.removeprefix(TURN).removesuffix(END).split(END + TURN)]
    return [(unescape(role), unescape(text)) for role, _, text in turns] if formatted else []


def root_paths(messages: DataFrame, best: int | None = None) -> DataFrame:
    """The messages on each path from a root to a leaf: tree_id, leaf_id, rank, message_id, depth.

    `messages` has tree_id, message_id, parent_id and score. A path's score is the sum of its
    messages'; rank orders a tree's paths by it, equal ones by leaf id, and `best` keeps only so
    many. A message whose parent is null or missing is a root; null scores count 0. Messages
    that lead into a circle are on no path. Message ids must differ within a tree.

    Self-joins double the distance to a known ancestor each time, so a chain of n messages
    takes log n joins to measure, and as many to list.
    """
    known = stored(messages.select("tree_id", "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).cast("double").alias("total")), "replies")
    parents = known.select("tree_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("there"))
    state = stored(known.join(parents, ["tree_id", "parent_id"], "left").select(
        "tree_id", "message_id", F.when(F.col("there"), F.col("parent_id")).alias("above"), F.lit(1).cast("long").alias("length"), "total"), "replies")
    steps, most = [], known.count()
    while 1 << len(steps) <= 2 * most and not state.where("above is not null").isEmpty():
        steps.append(state.where("above is not null").select("tree_id", "message_id", "above"))
        upper = state.select("tree_id", F.col("message_id").alias("above"), F.col("above").alias("next"),
                             F.col("length").alias("more"), F.col("total").alias("added"))
        further = state.where("above is not null").join(upper, ["tree_id", "above"], "left").select(
            "tree_id", "message_id", F.col("next").alias("above"), (F.col("length") + F.coalesce("more", F.lit(0))).alias("length"),
            (F.col("total") + F.coalesce("added", F.lit(0.0))).alias("total"))
        state = stored(state.where("above is null").select(further.columns).union(further), "replies")
    answered = known.where("parent_id is not null").select("tree_id", F.col("parent_id").alias("message_id")).distinct()
    order = Window.partitionBy("tree_id").orderBy(F.desc("total"), "message_id")
    leaves = state.where("above is null").join(answered, ["tree_id", "message_id"], "left_anti").withColumn("rank", F.row_number().over(order))
    if best is not None:
        leaves = leaves.where(F.col("rank") <= best)
    paths = leaves.select("tree_id", F.col("message_id").alias("leaf_id"), "rank", "message_id", F.col("length").alias("depth"))
    for k in reversed(range(len(steps))):
        both = F.array(F.struct("message_id", "depth"), F.struct(F.col("above").alias("message_id"), (F.col("depth") - (1 << k)).alias("depth")))
        paths = paths.join(steps[k], ["tree_id", "message_id"], "left").select(
            "tree_id", "leaf_id", "rank", F.explode(F.filter(both, lambda m: m["message_id"].isNotNull())).alias("m")).select(
            "tree_id", "leaf_id", "rank", "m.message_id", "m.depth")
    return paths


def format_trees(messages: DataFrame, best: int | None = None) -> DataFrame:
    """A conversation for each path: tree_id, leaf_id, rank, formatted, spans.

    `messages` has role and text besides the columns of `root_paths`; null ones count as empty.
    spans holds the start and end, in characters, of the texts that a model learns to write.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [format_turns([(t["role"], t["text"]) for t in turns]) for turns in batch["turns"].to_pylist()]
            spans = pa.array([[{"start": a, "end": b} for a, b in s] for _, s in made],
                             pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([batch["tree_id"], batch["leaf_id"], batch["rank"], pa.array([t for t, _ in made], pa.string()), spans],
                                             ["tree_id", "leaf_id", "rank", "formatted", "spans"])

    said = messages.select("tree_id", "message_id", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    turns = root_paths(messages, best).join(said, ["tree_id", "message_id"]).groupBy("tree_id", "leaf_id", "rank").agg(
        F.sort_array(F.collect_list(F.struct("depth", "role", "text"))).alias("turns"))
    return turns.mapInArrow(write, "tree_id long, leaf_id long, rank int, formatted string, spans array<struct<start:long,end:long>>")


def conversation_messages(conversations: DataFrame) -> DataFrame:
    """Rows of conv_id, turn, role and text as reply trees: each turn answers the one before.

    Equal turns of one conversation follow each other, ordered by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.select(F.col("conv_id").cast("long").alias("tree_id"), F.row_number().over(order).cast("long").alias("message_id"), "role", "text").select(
        "*", F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"), F.lit(0.0).alias("score"))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations and read them back: what each says, and what a model learns from it."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, formatted, spans in zip(*(batch[c].to_pylist() for c in ("tree_id", "formatted", "spans"))):
                turns = read_turns(formatted)
                learned = "".join(unescape(formatted[s["start"] : s["end"]]) for s in spans)
                said = "".join(f"{role}\n{text}\n" for role, text in turns)
                rows.append((conv_id, len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learned),
                             hashlib.sha256(learned.encode()).hexdigest(), len(formatted)))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 6, kinds)],
                                             ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return format_trees(stored(conversation_messages(conversations), "messages")).mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
