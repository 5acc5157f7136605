"""Shards of equal row count that keep linked documents together.

Documents are linked when their texts are equal.  Every document starts in a
shard given by a hash of its identifier.  Then, in rounds of Spark joins, the
documents of a group move towards the shard that already holds most of the
group and has room for all of it.  A group that no shard can hold fills as few
shards as it needs.  Documents that found no room ask again, for the shards that
have some left.  Documents without links make up the difference at the end, so
every shard gets its exact share.

Rounds never look at single documents.  The copies of one text in one of
``PIECES`` hash pieces move as one bundle with a weight, so a text that makes
up a third of the corpus is at most ``PIECES`` rows of the bundle table.
Shares, loads and offsets are one number per shard or per slice of a shard.
"""

from __future__ import annotations

import uuid
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.text import read_documents, text_or_empty
from ordermart.session import ensure_checkpoint_dir

#: Bundles that the copies of one text can form for each shard.
PIECES_PER_SHARD = 16
#: Slices of the hash range in which moves into a shard are admitted.
ADMISSION_SLICES = 1024
#: Slices of a shard in which its rows are numbered.
NUMBERING_SLICES = 256
#: Bytes a stored row needs beside its text.
ROW_OVERHEAD = 16


def _entry(values: list[int], position: Column) -> Column:
    """The entry of ``values`` at a 1-based position."""
    return F.element_at(F.array(*[F.lit(v).cast("bigint") for v in values]), position)


def _first_above(ends: list[int], number: Column) -> Column:
    """1-based position of the first entry of the ascending ``ends`` above ``number``."""
    return F.size(F.filter(F.array(*map(F.lit, ends)), lambda end: end <= number)) + 1


def _homes(bundles: DataFrame, room: list[int]) -> DataFrame:
    """The shards that each group should lie in: ``group, homes, free``.

    ``homes`` are the fewest shards that hold the group, the fullest first;
    each comes with the room in it and in those before it, ``free`` in all.
    """
    own = bundles.groupBy("group", "shard").agg(F.sum("weight").alias("weight"), F.max("weight").alias("largest"))
    # A further shard, drawn by its room, for groups whose own shards are full.
    ends = list(accumulate(room))
    further = own.select("group").distinct().select(
        "group",
        (_first_above(ends, F.pmod(F.xxhash64("group", F.lit(ends[-1])), F.lit(ends[-1]))) - 1).alias("shard"),
        F.lit(0).cast("bigint").alias("weight"),
        F.lit(0).cast("bigint").alias("largest"),
    )
    votes = own.unionByName(further).groupBy("group", "shard").agg(
        F.sum("weight").alias("weight"), F.max("largest").alias("largest")
    )
    group = Window.partitionBy("group")
    free = _entry(room, F.col("shard") + 1)
    # Room that can't take a bundle of the group is no room for it.
    votes = (
        votes.withColumn("size", F.sum("weight").over(group))
        .withColumn("free", F.when(free >= F.max("largest").over(group), free).otherwise(0))
        .withColumn("holds", F.col("weight") + F.col("free"))
    )
    best_first = group.orderBy(
        F.desc(F.col("holds") >= F.col("size")), F.desc("weight"), F.xxhash64("group", "shard"), "shard"
    )
    before = best_first.rowsBetween(Window.unboundedPreceding, -1)
    return (
        votes.withColumn("held", F.coalesce(F.sum("holds").over(before), F.lit(0)))
        .withColumn("end", F.sum("free").over(best_first.rowsBetween(Window.unboundedPreceding, 0)))
        .where(F.col("held") < F.col("size"))
        .groupBy("group")
        .agg(F.array_sort(F.collect_list(F.struct("end", "shard"))).alias("homes"), F.max("end").alias("free"))
    )


def _moves(bundles: DataFrame, room: list[int]) -> DataFrame:
    """The bundles after one round of moves."""
    drawn = F.pmod(F.xxhash64("group", "piece"), F.col("free"))
    target = F.element_at(F.filter("homes", lambda home: home["end"] > drawn), 1)["shard"]
    away = ~F.exists("homes", lambda home: home["shard"] == F.col("shard"))
    asked = bundles.join(_homes(bundles, room), "group").select(
        "group",
        "piece",
        "weight",
        "shard",
        F.when(away & (F.col("free") > 0), target).alias("target"),
        F.pmod(F.xxhash64("group", "piece", F.lit("slice")), F.lit(ADMISSION_SLICES)).alias("slice"),
    )
    queue = Window.partitionBy("target").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    queued = (
        asked.where(F.col("target").isNotNull())
        .groupBy("target", "slice")
        .agg(F.sum("weight").alias("asking"))
        .withColumn("earlier", F.coalesce(F.sum("asking").over(queue), F.lit(0)))
        .select("target", "slice", (_entry(room, F.col("target") + 1) - F.col("earlier")).alias("left"))
    )
    # The slice at the limit is admitted bundle by bundle, so a shard with room for one takes one.
    within = Window.partitionBy("target", "slice").orderBy("weight", "group", "piece")
    moved = F.coalesce(F.sum("weight").over(within.rowsBetween(Window.unboundedPreceding, 0)) <= F.col("left"), F.lit(False))
    return (
        asked.join(queued, ["target", "slice"], "left")
        .withColumn("moved", moved)
        .select("group", "piece", "weight", F.when(F.col("moved"), F.col("target")).otherwise(F.col("shard")).alias("shard"))
    )


def _gather_groups(rows: DataFrame, shares: list[int]) -> DataFrame:
    """Shard of every bundle of linked documents: ``group, piece, shard``."""
    shards = len(shares)
    pieces = rows.groupBy("group", "piece").agg(F.count(F.lit(1)).alias("weight"))
    linked = pieces.groupBy("group").agg(F.sum("weight").alias("size")).where(F.col("size") > 1)
    bundles = (
        pieces.join(linked, "group", "left_semi")
        .withColumn("shard", (F.col("piece") % shards).cast("int"))
        .checkpoint()
    )
    # Read from files, as the planner's size estimates multiply with every round of joins.
    folder = f"{ensure_checkpoint_dir(rows.sparkSession)}/shards-{uuid.uuid4().hex}"
    kept, least_parts = bundles, None
    for number in count():
        loads = {
            r["shard"]: r
            for r in bundles.groupBy("shard", "group")
            .agg(F.sum("weight").alias("load"))
            .groupBy("shard")
            .agg(F.sum("load").alias("load"), F.count(F.lit(1)).alias("parts"))
            .collect()
        }
        # Groups lie in fewer parts after every round, or the last round was in vain.
        parts = sum(r["parts"] for r in loads.values())
        if least_parts is not None and parts >= least_parts:
            break
        kept, least_parts = bundles, parts
        room = [max(0, share - (loads[s]["load"] if s in loads else 0)) for s, share in enumerate(shares)]
        if not any(room):
            break
        _moves(bundles, room).write.parquet(f"{folder}/{number}")
        bundles = rows.sparkSession.read.schema(bundles.schema).parquet(f"{folder}/{number}")
    return kept.select("group", "piece", "shard")


def assign_shards(
    docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Place every row in one of ``shards`` shards whose row counts differ by at most one.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``:
    ``slot`` numbers the rows of a shard from 0 without gaps; ``grown_shard``
    is NULL, as a further shard would place all rows anew.  NULL text counts as
    empty, repeated rows each take a slot, an empty table gives no rows, and
    other columns of the input are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = text_or_empty(text_col)
    rows = docs.select(
        F.col(f"`{id_col}`").alias("doc_id"),
        (F.octet_length(text) + ROW_OVERHEAD).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("group"),
        F.pmod(F.xxhash64(F.col(f"`{id_col}`")), F.lit(shards * PIECES_PER_SHARD)).alias("piece"),
    ).checkpoint()
    total = rows.count()
    shares = [total // shards + (s < total % shards) for s in range(shards)]

    bundles = _gather_groups(rows, shares)
    placed = rows.join(bundles, ["group", "piece"], "left").select(
        "doc_id",
        "size",
        "text_crc32",
        F.coalesce("shard", (F.col("piece") % shards).cast("int")).alias("shard"),
        # Linked documents are numbered first, so that the others make room.
        (
            F.when(F.col("shard").isNull(), NUMBERING_SLICES).otherwise(0)
            + F.pmod(F.xxhash64("doc_id", F.lit("slice")), F.lit(NUMBERING_SLICES))
        ).alias("slice"),
    ).checkpoint()

    slices = placed.groupBy("shard", "slice").agg(F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select("shard", "slice", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset"))
    numbered = placed.join(F.broadcast(offsets), ["shard", "slice"]).withColumn(
        "position",
        F.col("offset") + F.row_number().over(Window.partitionBy("shard", "slice").orderBy("doc_id")) - 1,
    )

    loads = {r["shard"]: r["rows"] for r in slices.groupBy("shard").agg(F.sum("rows").alias("rows")).collect()}
    loads = [loads.get(s, 0) for s in range(shards)]
    surplus_before = [0, *accumulate(max(0, load - share) for load, share in zip(loads, shares))]
    gap_ends = list(accumulate(max(0, share - load) for load, share in zip(loads, shares)))

    own = F.col("shard") + 1
    share = _entry(shares, own)
    stays = F.col("position") < share
    surplus = _entry(surplus_before, own) + F.col("position") - share
    return (
        numbered.withColumn("stays", stays)
        .withColumn("surplus", F.when(~F.col("stays"), surplus))
        .withColumn("taker", F.when(~F.col("stays"), _first_above(gap_ends, F.col("surplus"))))
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.lit("rows").alias("law"),
            F.when(F.col("stays"), F.col("shard")).otherwise(F.col("taker") - 1).cast("int").alias("shard"),
            F.when(F.col("stays"), F.col("position"))
            # A shard's gap ends at its share, so count back from there.
            .otherwise(_entry(shares, F.col("taker")) - _entry(gap_ends, F.col("taker")) + F.col("surplus"))
            .cast("bigint")
            .alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"),
        )
    )


def run_assign_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and slot of every document, over 40 shards."""
    return assign_shards(read_documents(spark, source_dir))
