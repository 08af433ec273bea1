"""Chat formatting: conversations logged again after every turn collapse to their longest version.

A logged conversation is a snapshot if another one begins with exactly its
turns.  Rolling hashes of the turn prefixes find that without comparing texts:
the hash of a prefix combines one hash per turn, made from its place, role and
text.  Only conversations that no other one extends are rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.llm.common import broadcast_if_small, materialized, read_table

#: Turns rendered into one text; longer conversations give several, so no row grows without end.
TURNS_PER_TEXT = 64
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with ``at``, their place in the conversation from 0, and its rolling ``prefix``.

    Turns are sorted across the cluster and numbered in two steps, within each
    sorted part and then over the parts, so a conversation of any length is
    spread over tasks.  Rows that repeat a turn word by word count once; ties
    in ``turn`` go by role and text.  Rows without a conversation are left out.
    """
    keys = ["conv_id", "turn", "role", "text"]
    rows = turns.where("conv_id is not null").select(*keys).distinct()
    parts = materialized(rows.repartitionByRange(*keys).select(*keys, F.spark_partition_id().alias("part")), "sorted-turns")
    inside = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
    sizes = parts.groupBy("conv_id", "part").agg(F.count("*").alias("n"))
    before = sizes.select("conv_id", "part", (F.sum("n").over(Window.partitionBy("conv_id").orderBy("part")) - F.col("n")).alias("before"))
    placed = parts.withColumn("row", F.row_number().over(inside)).join(before, ["conv_id", "part"])
    placed = placed.withColumn("at", F.col("before") + F.col("row") - 1)
    hashed = materialized(placed.select(*keys, "part", "at", *_turn_hash()), "numbered-turns")
    totals = hashed.groupBy("conv_id", "part").agg(F.bit_xor("h1").alias("h1"), F.bit_xor("h2").alias("h2"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    start = totals.select("conv_id", "part", *(F.coalesce(F.bit_xor(h).over(earlier), F.lit(0)).alias(f"from_{h}") for h in ("h1", "h2")))
    running = Window.partitionBy("conv_id", "part").orderBy("at")
    prefix = F.struct(*(F.bit_xor(h).over(running).bitwiseXOR(F.col(f"from_{h}")).alias(h) for h in ("h1", "h2")))
    return hashed.join(start, ["conv_id", "part"]).select(*keys, "at", prefix.alias("prefix"))


def _turn_hash() -> list[Column]:
    told = lambda c: (F.col(c).isNull(), F.coalesce(F.col(c), F.lit("")))
    return [F.xxhash64(F.lit(salt), "at", *told("role"), *told("text")).alias(name) for salt, name in ((1, "h1"), (2, "h2"))]


def maximal_conversations(numbered: DataFrame) -> DataFrame:
    """(conv_id, n_turns, n_snapshots) of the conversations that no other begins with; of equal ones the smallest id stays.

    ``n_snapshots`` counts the equal conversations that it stands for, itself included.
    """
    length = numbered.groupBy("conv_id").agg(F.max(F.struct("at", "prefix")).alias("last"))
    whole = length.groupBy("last").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_snapshots"))
    ends = numbered.join(length.select("conv_id", F.col("last.at").alias("end")), "conv_id")
    inner = ends.where("at < end").select(F.struct("at", "prefix").alias("last")).distinct()
    return whole.join(inner, "last", "left_anti").select("conv_id", (F.col("last.at") + 1).alias("n_turns"), "n_snapshots")


def rendered(numbered: DataFrame, chosen: DataFrame, turns_per_text: int = TURNS_PER_TEXT) -> DataFrame:
    """(conv_id, part, n_turns, text): the turns of the ``chosen`` conversations with role marks, a text per ``turns_per_text`` turns."""
    said = lambda column, default: F.replace(F.coalesce(column, F.lit(default)), F.lit("<|im_"), F.lit("<| im_"))  # no marks but our own
    turn = F.concat(F.lit(OPEN), said("role", "user"), F.lit("\n"), said("text", ""), F.lit(CLOSE))
    rows = numbered.join(broadcast_if_small(chosen.select("conv_id")), "conv_id")
    texts = rows.groupBy("conv_id", F.floor(F.col("at") / turns_per_text).cast("int").alias("part")).agg(
        F.sort_array(F.collect_list(F.struct("at", turn.alias("text")))).alias("turns"))
    return texts.select("conv_id", "part", F.size("turns").alias("n_turns"), F.array_join(F.transform("turns", lambda t: t["text"]), "").alias("text"))


def chat_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All logged conversations as training texts, each only in its longest version."""
    numbered = materialized(numbered_turns(read_table(spark, sf_dir, "conversations")), "turns")
    return rendered(numbered, materialized(maximal_conversations(numbered), "maximal-conversations"))
