"""Conversations as training text, with Spark expressions only.

A conversation becomes ``<|start|>role<|text|>text<|end|>`` for each run of
turns by one role; turns inside a run are parted by ``<|next|>``. Where a text
or role holds ``<|``, or ``<`` and backslashes before a bar, one more backslash
goes before the bar, so no text can pass for a control string and reading back
gives the turns as they were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmetrics.llm.expressions import let, sums_before

START, TEXT, NEXT, END = "<|start|>", "<|text|>", "<|next|>", "<|end|>"


def escape(text: Column) -> Column:
    """``text`` without anything that reads as a control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``conv_id, formatted, loss_spans``: one training text per conversation.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.
    Turns go by ``turn``, then role and text; repeated rows are turns of their
    own. Null texts and roles count as empty. ``loss_spans`` lists the
    ``(start, length)`` of every text by ``trained_role``, in characters of
    ``formatted``. A conversation has to fit in one row.
    """
    rows = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(rows)).alias("turns"))

    def pieces(all_turns: Column) -> Column:
        def piece(t: Column, i: Column) -> Column:
            start = F.concat(F.lit(START), escape(t["role"]), F.lit(TEXT))
            same = F.get(all_turns, i - 1)["role"] == t["role"]
            before = F.when(i == 0, start).when(same, F.lit(NEXT)).otherwise(F.concat(F.lit(END), start))
            return F.struct(before.alias("before"), escape(t["text"]).alias("text"), t["role"].alias("role"))

        return F.transform(all_turns, piece)

    def written(parts: Column) -> Column:
        lengths = F.transform(parts, lambda p: F.length(p["before"]) + F.length(p["text"]))

        def span(p: Column, i: Column, before: Column) -> Column:
            start = F.get(before, i) + F.length(p["before"])
            return F.struct(start.alias("start"), F.length(p["text"]).alias("length"), p["role"].alias("role"))

        spans = let(sums_before(lengths), lambda before: F.transform(parts, lambda p, i: span(p, i, before)))
        text = F.concat(F.array_join(F.transform(parts, lambda p: F.concat(p["before"], p["text"])), ""), F.lit(END))
        trained = F.filter(spans, lambda s: s["role"] == trained_role)
        return F.struct(
            text.alias("formatted"),
            F.transform(trained, lambda s: F.struct(s["start"].alias("start"), s["length"].alias("length"))).alias("loss_spans"),
        )

    done = ordered.select("conv_id", let(let(F.col("turns"), pieces), written).alias("out"))
    return done.select("conv_id", "out.formatted", "out.loss_spans")


def read_turns(formatted: Column) -> Column:
    """The ``(role, text)`` turns of a formatted conversation, in order."""

    def run(block: Column) -> Column:
        halves = F.split(block, r"<\|text\|>", -1)
        role = unescape(F.replace(halves[0], F.lit(START)))
        return F.transform(
            F.split(halves[1], r"<\|next\|>", -1), lambda t: F.struct(role.alias("role"), unescape(t).alias("text"))
        )

    return F.flatten(F.transform(F.filter(F.split(formatted, r"<\|end\|>", -1), lambda b: b != ""), run))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation, read it back from the training text and report what it holds.

    ``turns_sha256`` digests role, line feed, text, line feed for each turn;
    ``loss_sha256`` all text under the loss mask.
    """
    done = format_conversations(turns)
    masked = F.transform("loss_spans", lambda s: F.substring(F.col("formatted"), s["start"] + 1, s["length"]))
    loss = F.array_join(F.transform(masked, unescape), "")
    read = done.withColumns({"turns": read_turns(F.col("formatted")), "loss": loss})
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
