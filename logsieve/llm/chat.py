"""Chat formatting: each dialogue once per participant, with that speaker as the assistant.

The others appear as named users, and only the assistant's words are trained on.
Long dialogues are cut into parts of consecutive turns, so no task holds a
whole dialogue of unbounded length. Every participant gets every part, also those
in which they are silent, and each part opens with the instructions given before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.llm.common import read, saved

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def defused(text: Column) -> Column:
    """Text in which turn markers can't open or close a turn; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<\|(?=im_(start|end)\|>)", "< |")


def long_dialogues(placed: DataFrame, instructions: str) -> DataFrame:
    """conv_id, participants and given (the instructions with their parts) of dialogues with more than one part."""
    instructs = F.col("name") == instructions
    return (placed.where("conv_id is not null").groupBy("conv_id")
            .agg(F.collect_set(F.when(~instructs, F.col("name"))).alias("participants"),
                 F.sort_array(F.collect_set(F.when(instructs, F.struct("turn", "part", "text")))).alias("given"),
                 F.min("part").alias("first"), F.max("part").alias("last"))
            .where("first < last").drop("first", "last"))


def rotate(turns: DataFrame, part_turns: int = 64, instructions: str = "system") -> DataFrame:
    """One row per dialogue, part and participant: the rendered text and the spans to train on.

    ``trained`` holds start and end (exclusive) in characters of what the
    participant says, end markers included. Turns of the role ``instructions``
    stay as they are and get no rendering of their own. Exact repeats of a turn
    count once; different texts with one turn number follow in order of role
    and text. A null role is the speaker "unknown". Rows without a dialogue or a turn
    number can't be placed and form parts of their own, with negative numbers. Without a turn
    number, instructions count as given first and other turns as said last.
    ``n_turns`` counts the turns in the text, with the instructions it opens with.
    """
    name = F.regexp_replace(F.coalesce(F.nullif(F.trim("role"), F.lit("")), F.lit("unknown")), r"[\s<|>]+", "_")
    unplaced = -1 - F.pmod(F.xxhash64("role", "text"), F.lit(1 << 20))
    part = F.when(F.col("conv_id").isNotNull() & F.col("turn").isNotNull(), F.floor(F.col("turn") / part_turns))
    placed = turns.select("conv_id", "turn", F.coalesce(part, unplaced).alias("part"), name.alias("name"),
                          defused(F.col("text")).alias("text"))
    said = (placed.distinct().groupBy("conv_id", "part")
            .agg(F.sort_array(F.collect_list(F.struct("turn", "name", "text"))).alias("turns")))
    # A dialogue of one part shows its participants itself, so mostly this table is small.
    known = said.join(saved(long_dialogues(placed, instructions), "long-dialogues"), "conv_id", "left")
    before = F.filter("given", lambda g: (g["part"] != F.col("part")) & ((F.col("part") < 0) | (g["part"] < F.col("part"))))
    # Of repeated instructions the last counts.
    latest = F.reverse(F.array_distinct(F.reverse(F.transform(before, lambda g: g["text"]))))
    opening = F.transform(latest, lambda t: F.named_struct(F.lit("name"), F.lit(instructions), F.lit("text"), t))
    speakers = F.coalesce("participants", F.array_except(F.array_distinct("turns.name"), F.array(F.lit(instructions))))
    here = F.transform("turns", lambda t: F.named_struct(F.lit("name"), t["name"], F.lit("text"), t["text"]))
    parts = known.select("conv_id", "part", F.when(F.col("given").isNull(), here).otherwise(F.concat(opening, here)).alias("turns"),
                         F.explode(speakers).alias("speaker"))

    def header(turn: Column) -> Column:
        role = (F.when(turn["name"] == F.col("speaker"), F.lit("assistant"))
                .when(turn["name"] == instructions, F.lit(instructions)).otherwise(F.concat(F.lit("user name="), turn["name"])))
        return F.concat(F.lit(OPEN), role, F.lit("\n"))

    rendered = parts.withColumn("pieces", F.transform("turns", lambda t: F.struct(
        header(t).alias("header"), F.concat(t["text"], F.lit(CLOSE)).alias("body"),
        (t["name"] == F.col("speaker")).alias("own"))))
    # The running length of the text, and the spans of the speaker's own turns.
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def extend(done: Column, piece: Column) -> Column:
        begin = done["at"] + F.length(piece["header"])
        end = begin + F.length(piece["body"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(piece["own"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    text = F.array_join(F.transform("pieces", lambda p: F.concat(p["header"], p["body"])), "")
    return rendered.select("conv_id", "part", "speaker", F.size("turns").alias("n_turns"), text.alias("text"),
                           F.aggregate("pieces", start, extend)["spans"].alias("trained"))


def rotated_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation, rendered from each participant's side."""
    return rotate(read(spark, data_dir, "conversations"))
