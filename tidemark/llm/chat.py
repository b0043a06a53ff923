"""Chat formatting with Spark expressions only, reversible and with a loss mask.

A conversation becomes one text.  Control strings have the form ``<|name|>``:
``<|start|>role<|text|>first text<|next|>second text<|end|>`` for each run of
turns by one role.  Where a text or role holds ``<|`` itself, a backslash is put
between the two characters (one more where there are some already), so control
strings never occur inside texts and reading back restores every text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, NEXT, END = "<|start|>", "<|text|>", "<|next|>", "<|end|>"


def escape(text: Column) -> Column:
    """The text with no control string in it; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _split(text: Column, control: str) -> Column:
    return F.split(text, rf"\Q{control}\E")


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``formatted`` and ``loss_spans``.

    Turns are rows of ``conv_id``, ``turn``, ``role``, ``text``, taken by
    ascending ``turn``, nulls first, ties by role and text; repeated rows are
    repeated turns.  Null roles and texts count as empty.  ``loss_spans`` holds
    ``start`` (from 0) and ``length`` in code points of each text by
    ``trained_role``, which are what a model should learn to write.  A
    conversation is one row, so its text must fit in one task's memory.
    """
    escaped = turns.select("conv_id", F.struct("turn", escape(F.col("role")).alias("role"), escape(F.col("text")).alias("text")).alias("t"))
    sorted_turns = escaped.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    begins = F.transform("turns", lambda t, i: (i == 0) | (t.role != F.get("turns", i - 1).role))
    marked = sorted_turns.withColumn("turns", F.arrays_zip("turns", begins.alias("begins")))
    firsts = F.filter(F.transform("turns", lambda t, i: F.when(t.begins, i)), lambda i: i.isNotNull())
    runs = marked.withColumn("firsts", firsts)

    def merged(first: Column, k: Column) -> Column:
        following = F.coalesce(F.get("firsts", k + 1), F.size("turns"))
        texts = F.transform(F.slice("turns", first + 1, following - first), lambda t: t.turns.text)
        return F.concat(F.lit(START), F.get("turns", first).turns.role, F.lit(TEXT), F.array_join(texts, NEXT), F.lit(END))

    def step(state: Column, t: Column) -> Column:
        opening = F.when(state.at > 0, len(END)).otherwise(0) + len(START) + F.length(t.turns.role) + len(TEXT)
        start = state.at + F.when(t.begins, opening).otherwise(len(NEXT))
        length = F.length(t.turns.text)
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        trained = t.turns.role == F.lit(trained_role)
        return F.struct((start + length).alias("at"), F.when(trained, F.concat(state.spans, span)).otherwise(state.spans).alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start: int, length: int>>)").alias("spans"))
    return runs.select(
        "conv_id",
        F.array_join(F.transform("firsts", merged), "").alias("formatted"),
        F.aggregate("turns", nothing, step, lambda state: state.spans).alias("loss_spans"),
    )


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Turns and trained text read back from formatted texts.

    One row per input row: ``conv_id``, ``turns`` (array of ``role`` and
    ``text``) and ``loss_text``, all text under the loss mask.
    """

    def turns_of(run: Column) -> Column:
        parts = _split(F.substring(run, len(START) + 1, 2**31 - 1), TEXT)
        role = unescape(F.get(parts, F.lit(0)))
        return F.transform(_split(F.get(parts, F.lit(1)), NEXT), lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    runs = F.filter(_split(F.col("formatted"), END), lambda run: run != "")
    under_mask = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s.start + 1, s.length)))
    return formatted.select(
        "conv_id", F.flatten(F.transform(runs, turns_of)).alias("turns"), F.array_join(under_mask, "").alias("loss_text"), "formatted"
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and digest what was read."""
    read = read_conversations(format_conversations(turns))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
