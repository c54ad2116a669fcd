"""Training conversations from reply trees: choose the best branches, write each as one marked-up text.

The markup is the common instruction format: ``<s>`` opens a conversation,
``[INST] role`` and a line break open a turn that the model reads and
`` [/INST]`` closes it, and ``</s>`` closes a turn that the model learns to
write. Where a text holds one of these marks itself, a backslash goes behind
the mark's first character, and reading back takes it out again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blobshift.llm.frames import save

OPEN, READ, READ_END, WRITE_END = "<s>", "[INST] ", " [/INST]", "</s>"
MARK = re.compile(r"([<\[])(\\*)(/?(?:s>|INST\]))")
ESCAPED = re.compile(r"([<\[])\\(\\*)(/?(?:s>|INST\]))")
TURN = re.compile(r"\[INST\] (?P<role>[^\n]*)\n(?P<read>.*?) \[/INST\]|(?P<write>.*?)</s>", re.DOTALL)

FORMATTED = "formatted string, loss_spans array<struct<start: bigint, stop: bigint>>"


def escape(text: str) -> str:
    return MARK.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def _escape_role(role: str) -> str:
    return escape(role).replace("%", "%25").replace("\n", "%0A")


def _unescape_role(role: str) -> str:
    return unescape(role.replace("%0A", "\n").replace("%25", "%"))


def format_turns(turns, learnt_role: str = "assistant") -> tuple[str, list[dict]]:
    """One conversation as text, and the spans of code points that the loss covers."""
    parts, at, spans = [OPEN], len(OPEN), []
    for turn in turns:
        role, text = turn["role"] or "", escape(turn["text"] or "")
        if role == learnt_role:
            spans.append({"start": at, "stop": at + len(text)})
            part = text + WRITE_END
        else:
            part = f"{READ}{_escape_role(role)}\n{text}{READ_END}"
        parts.append(part)
        at += len(part)
    return "".join(parts), spans


def read_turns(formatted: str, learnt_role: str = "assistant") -> Iterator[tuple[str, str]]:
    """The (role, text) pairs that ``format_turns`` wrote."""
    for m in TURN.finditer(formatted, len(OPEN)):
        if m["write"] is None:
            yield _unescape_role(m["role"]), unescape(m["read"])
        else:
            yield learnt_role, unescape(m["write"])


def _format(turns: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([format_turns(t) for t in turns], columns=["formatted", "loss_spans"])


def threads(conversations: DataFrame) -> DataFrame:
    """Plain conversations (``conv_id``, ``turn``, ``role``, ``text``) as reply trees without branches.

    Every row answers the one before it by ``turn``, then role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.select(
        F.col("conv_id").alias("tree"), F.row_number().over(order).cast("long").alias("message"), "role", "text"
    ).withColumn("parent", F.when(F.col("message") > 1, F.col("message") - 1))


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages on the ``branches`` best root-to-leaf paths of every reply tree.

    ``messages`` has ``tree``, ``message``, ``parent`` and optionally
    ``score``. Paths are ranked by the mean score of their messages (null: 0),
    then length, then the smaller leaf. Returns ``tree``, ``leaf``, ``rank``
    (from 1), ``place`` (from 0 at the root) and ``message``.

    A message whose parent is null or missing is a root. Messages that answer
    each other in a circle have no root and are on no path. ``message`` must
    be unique in its tree.

    Every self-join doubles the distance that a message knows of its
    ancestors, so a thread of a thousand replies takes ten joins, and no row
    grows with the length of a path. A tree takes part only in as many joins
    as its size can need, so a few long threads don't make the others costly.

    The saved steps hold many rows in few bytes. All joins with them are merge
    joins, as Spark would otherwise take them for small tables and gather them
    on the driver.
    """
    score = F.coalesce(F.col("score").cast("double"), F.lit(0.0)) if "score" in messages.columns else F.lit(0.0)
    nodes = messages.select(F.struct("tree").alias("tree"), "message", "parent", score.alias("total"))
    known = nodes.select("tree", F.col("message").alias("parent"), F.lit(True).alias("found"))
    steps = [
        _save_steps(
            nodes.join(known.hint("merge"), ["tree", "parent"], "left").select(
                "tree", "message", F.when(F.col("found"), F.col("parent")).alias("up"), "total", F.lit(1).cast("long").alias("length"),
                F.count(F.lit(1)).over(Window.partitionBy("tree")).alias("size"),
            )
        )
    ]
    largest = steps[0].agg(F.max("size")).first()[0] or 0
    parents = steps[0].select("tree", F.col("up").alias("message")).where("message is not null").distinct()
    leaves = steps[0].join(parents, ["tree", "message"], "left_anti").select("tree", "message")

    for k in range(largest.bit_length()):
        longer = steps[-1].where(F.col("size") >= 1 << k)
        above = longer.select(
            "tree", F.col("message").alias("up"), F.col("up").alias("further"),
            F.col("total").alias("more"), F.col("length").alias("longer"),
        )
        steps.append(
            _save_steps(
                longer.join(above, ["tree", "up"], "left").select(
                    "tree", "message", F.col("further").alias("up"),
                    (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"),
                    (F.col("length") + F.coalesce("longer", F.lit(0))).alias("length"),
                    "size",
                )
            )
        )

    # a tree's last step is the one after which its size allows no longer path
    last = [step.where(F.col("size") < 1 << k) for k, step in enumerate(steps)]
    order = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("length")), F.desc("length"), "message")
    best = save(
        leaves.join(reduce(DataFrame.union, last).where("up is null").hint("merge"), ["tree", "message"])
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= branches)
        .select("tree", F.col("message").alias("leaf"), "rank", (F.col("length") - 1).alias("place"), "message", "size"),
        "best-leaves",
    )
    on_path = best.where("false")
    for k in reversed(range(len(steps) - 1)):
        joining = best.where((F.col("size") >= 1 << k) & (F.col("size") < 2 << k))
        jump = steps[k].select("tree", "message", "up")
        here = F.struct("message", "place")
        there = F.struct(F.col("up").alias("message"), (F.col("place") - (1 << k)).alias("place"))
        on_path = on_path.union(joining).join(jump, ["tree", "message"]).select(
            "tree", "leaf", "rank", F.inline(F.when(F.col("up").isNull(), F.array(here)).otherwise(F.array(here, there))), "size"
        ).select(*best.columns)
    return on_path.select("tree.tree", "leaf", "rank", "place", "message")


def _save_steps(steps: DataFrame) -> DataFrame:
    return save(steps, "reply-steps").hint("merge")


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Each of the best branches of every reply tree as one training text.

    ``messages`` has ``tree``, ``message``, ``parent``, ``role``, ``text`` and
    optionally ``score`` (see ``best_branches``). Returns ``tree``, ``leaf``,
    ``rank``, ``formatted`` and ``loss_spans``, the spans of code points in
    ``formatted`` that hold what the assistant says. A null role or text
    counts as empty.
    """
    said = messages.select(F.struct("tree").alias("in_tree"), "message", "role", "text")
    chosen = best_branches(messages, branches).withColumn("in_tree", F.struct("tree"))
    turns = (
        chosen.join(said, ["in_tree", "message"])
        .groupBy("in_tree", "leaf", "rank")
        .agg(F.sort_array(F.collect_list(F.struct("place", "role", "text"))).alias("turns"))
    )
    return turns.withColumn("out", F.pandas_udf(_format, FORMATTED)("turns")).select("in_tree.tree", "leaf", "rank", "out.*")
