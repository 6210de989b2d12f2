"""Renders conversations once per participant, each time with that speaker as the assistant.

A dialogue of several people teaches every one of their parts: in each
rendering the chosen speaker's turns are the assistant's and are learned from,
while everyone else is a named user whose turns are masked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
#: Turns of one rendered part; longer conversations continue in the next.
PART_TURNS = 256
SYSTEM, UNNAMED = "system", "unknown"


def _plain(text: Column) -> Column:
    """A text that cannot open or close a turn itself."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def render_perspectives(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Render ``turns(conv_id, turn, role, text)`` from the view of every speaker.

    Returns ``conv_id, speaker, part, piece, text, mask``.  The mask lists
    stretches of the text, as ``length`` in characters and whether to
    ``learn`` from them: the speaker's own words and the mark that ends them.
    System turns keep their role, are masked and are nobody's perspective, so
    a conversation of system turns alone has no rows.

    A conversation is rendered in parts of ``part_turns`` turn numbers, which
    in order of ``part`` and ``piece`` make up the whole; several pieces occur
    only where turn numbers repeat so often that a part would hold more than
    four times that many turns.  Turns of equal number are ordered by role and
    text, null numbers come first, a null text is empty and a null role is
    called ``unknown``.  Rows without ``conv_id`` form one conversation.
    """
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit(UNNAMED)).alias("role"), _plain(F.col("text")).alias("text"))
    turns = turns.withColumn("part", F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(-1)).cast("long"))
    crowded = (turns.groupBy("conv_id", "part").count().where(F.col("count") > 4 * part_turns)
                    .select(F.col("conv_id").alias("_conv"), F.col("part").alias("_part"), F.ceil(F.col("count") / part_turns).alias("_pieces")))
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("part") == F.col("_part"))
    # the pieces of a crowded part follow its turn numbers, and hashes within one number
    piece = F.coalesce(F.pmod("turn", F.lit(part_turns)), F.lit(0)) * F.col("_pieces") + F.pmod(F.xxhash64("role", "text"), "_pieces")
    turns = turns.join(crowded, same, "left").withColumn("piece", F.coalesce(piece, F.lit(0)).cast("long")).drop("_conv", "_part", "_pieces")

    speakers = (turns.where(F.col("role") != SYSTEM).select(F.col("conv_id").alias("_conv"), F.col("role").alias("speaker")).distinct())
    views = turns.join(speakers, F.col("conv_id").eqNullSafe(F.col("_conv")))
    own = F.col("role") == F.col("speaker")
    head = F.when(own, F.lit("assistant")).when(F.col("role") == SYSTEM, F.lit(SYSTEM)).otherwise(F.concat(F.lit("user name="), _plain(F.col("role"))))
    opening, said = F.concat(F.lit(OPEN), head, F.lit("\n")), F.concat("text", F.lit(CLOSE))
    line = F.struct("turn", "role", F.col("text").alias("words"), F.concat(opening, said, F.lit("\n")).alias("text"),
                    F.length(opening).alias("before"), F.length(said).alias("said"), own.alias("own"))
    stretch = lambda length, learn: F.struct(length.cast("int").alias("length"), learn.alias("learn"))
    mask = F.flatten(F.transform("lines", lambda t: F.array(
        stretch(t["before"], F.lit(False)), stretch(t["said"], t["own"]), stretch(F.lit(1), F.lit(False)))))
    return (views.groupBy("conv_id", "speaker", "part", "piece").agg(F.sort_array(F.collect_list(line)).alias("lines"))
                 .select("conv_id", "speaker", "part", "piece", F.array_join(F.transform("lines", lambda t: t["text"]), "").alias("text"),
                         mask.alias("mask")))
