"""Training text from dialogues, rendered once from each participant's point of view.

For every participant of a conversation, that speaker becomes the assistant and everybody else
a named user.  Only the assistant's words are to be learnt, which the masks say.

Turns are numbered and rendered one by one, so a conversation of any length is spread over the
cluster: its turns are dealt by range, and each range only needs the number of characters and
turns before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE, SYSTEM = "<|im_start|>", "<|im_end|>\n", "system"


def _shown(text: Column) -> Column:
    """Text that can't be mistaken for the marks around turns."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def rotate_perspectives(turns: DataFrame, block: int = 256) -> DataFrame:
    """One row per conversation, participant and turn: the turn as that participant's view has it.

    ``turns`` has conv_id, turn, role (the speaker) and text.  Returns conv_id, perspective
    (the speaker who is the assistant), position (from 0, in the order of turn, role, text),
    turn, speaker, rendered, is_target, and char_start, mask_start, mask_end: where the
    rendered turn begins in the view's whole text and which of its characters are learnt
    (mask_start = mask_end where none are).  Joining ``rendered`` by position gives the view.

    A system turn is an instruction to everybody: it is kept as such and nobody speaks it in a
    view of their own.  Null speakers are called "unknown", null texts are empty turns, null
    turn numbers come first, repeated rows are turns of their own, null conv_ids are left out,
    a conversation of only system turns has no view, and an empty table gives no rows.
    """
    t = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("speaker"), _shown(F.col("text")).alias("body"),
        F.floor(F.coalesce("turn", F.lit(0)) / block).alias("_block"))
    people = t.filter(F.col("speaker") != SYSTEM).select("conv_id", F.col("speaker").alias("perspective")).distinct()
    own = F.col("speaker") == F.col("perspective")
    head = (F.when(own, "assistant").when(F.col("speaker") == SYSTEM, SYSTEM)
            .otherwise(F.concat(F.lit("user name="), _shown(F.col("speaker")))))
    views = (t.join(people, "conv_id").withColumn("is_target", own)
             .withColumn("_head", F.concat(F.lit(OPEN), head, F.lit("\n")))
             .withColumn("rendered", F.concat("_head", "body", F.lit(CLOSE))))
    view = ["conv_id", "perspective"]
    in_block = Window.partitionBy(*view, "_block").orderBy("turn", "speaker", "body")
    so_far = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    length = F.char_length("rendered").cast("long")
    placed = (views.withColumn("_nth", F.row_number().over(in_block))
              .withColumn("_chars", F.sum(length).over(so_far) - length))
    blocks = views.groupBy(*view, "_block").agg(F.count(F.lit(1)).alias("_n"), F.sum(length).alias("_c"))
    before = Window.partitionBy(*view).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*view, "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_turns_before"),
                           F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_chars_before"))
    start = F.col("_chars_before") + F.col("_chars")
    learnt = start + F.char_length("_head")
    return placed.join(blocks, [*view, "_block"]).select(
        *view, (F.col("_turns_before") + F.col("_nth") - 1).alias("position"), "turn", "speaker", "rendered", "is_target",
        start.alias("char_start"), learnt.alias("mask_start"),
        F.when(F.col("is_target"), start + F.char_length("rendered") - 1).otherwise(learnt).alias("mask_end"))
