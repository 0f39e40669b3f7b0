"""Formatting preference pairs for training.

A pair is a chosen and a rejected version of a conversation.  Their longest
common run of turns is rendered once as the prompt; what follows on either side
is a completion, in which only the assistant's words count towards the loss.
The result has one row per rendered turn, so a conversation of any length stays
spread over tasks; reading ``part`` in ``turn`` order gives the three strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"
_TURN = ("conv_id", "turn", "role", "text")


def _safe(text: Column) -> Column:
    """Text in which no control mark can be mistaken for a real one."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def preference_pairs(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """From two tables (conv_id, turn, role, text): the parts ``prompt``, ``chosen`` and ``rejected``.

    Columns: conv_id, part, turn, role, rendered, loss_start and loss_end (the
    characters of ``rendered`` that count towards the loss; equal where none
    do).  A repeated row counts once.  Several messages under one turn number
    belong to the prompt only if all of them are common.  Turns without a
    number come first, null texts are empty, and a null role is ``unknown``.
    Conversations without a difference are all prompt; those on one side only
    have no prompt.
    """
    both = (chosen.select(*_TURN, F.lit(True).alias("is_chosen"))
            .union(rejected.select(*_TURN, F.lit(False))))
    turns = both.groupBy(*_TURN).agg(F.bool_or("is_chosen").alias("in_chosen"),
                                     F.bool_or(~F.col("is_chosen")).alias("in_rejected"))
    place = F.struct(F.col("turn").isNotNull().alias("numbered"), F.col("turn"))
    keyed = turns.withColumn("place", place).withColumn("key", F.struct("conv_id"))
    split = (keyed.where(~(F.col("in_chosen") & F.col("in_rejected")))
             .groupBy("key").agg(F.min("place").alias("first_difference")))
    common = F.coalesce(F.col("place") < F.col("first_difference"), F.lit(True))
    parts = F.when(F.col("first_difference").isNull() | common, F.array(F.lit("prompt"))).otherwise(
        F.filter(F.array(F.when(F.col("in_chosen"), "chosen"), F.when(F.col("in_rejected"), "rejected")),
                 lambda part: part.isNotNull()))
    role = _safe(F.coalesce("role", F.lit("unknown")))
    head, body = F.concat(F.lit("<|"), role, F.lit("|>\n")), F.concat(_safe(F.col("text")), F.lit("<|end|>\n"))
    counts = (F.col("part") != "prompt") & (F.coalesce("role", F.lit("")) == ASSISTANT)
    start = F.length(head)
    return (keyed.join(split, "key", "left").withColumn("part", F.explode(parts))
            .select("conv_id", "part", "turn", "role", F.concat(head, body).alias("rendered"),
                    start.alias("loss_start"),
                    F.when(counts, F.length(F.concat(head, body)) - 1).otherwise(start).alias("loss_end")))
