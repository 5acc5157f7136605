"""Mix a corpus from its sources in wanted proportions, by entropy balancing.

Every document gets a rate: how often the mix should take it, from 0 to
``MOST_COPIES``.  Of all rates that give each source its target of words, those
are wanted that stray least, in entropy, from taking every document once.  They
have a known form: the odds of a document grow exponentially with its length
times one number per source, its tilt.  The tilts solve a convex problem with
one equation per source, by Newton's method.

Documents of one source and length have the same rate, so all steps work on a
table of lengths, never on documents.  Each Newton step is a Spark job that sums
the words which the present tilts would take.

Rates become whole copies by walking through a source in order of length and
taking a document more whenever the summed rates pass a whole number.  That
misses the target by less than the longest document; of ``OFFSETS`` places to
start from, the one that comes closest is used.  All sums are decimal numbers,
whose result doesn't depend on the order in which tasks deliver them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.text import read_documents, text_or_empty
from ordermart.session import ensure_checkpoint_dir

#: Weights of the sources in their order, repeating.
WEIGHTS = (3, 1, 2)
#: Words of the whole mix, as a share of the corpus.
MIX_SHARE = 1.5
#: How often a document can be taken at most.
MOST_COPIES = 2
#: Words by which a source's expected total may miss its target.
TOLERANCE = 0.5
#: Newton steps, halvings included, after which an error is raised.
MOST_STEPS = 200
#: Places to start rounding from that are compared.
OFFSETS = 64
#: Runs that the documents of one source and length are numbered in.
CUTS = 1024

#: Sums of rates; a wider type would make Spark round sums of two such numbers.
_EXACT = "decimal(28,9)"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = MIX_SHARE) -> DataFrame:
    """``sizes``, one row per ``part`` with its ``source_size``, with the words to take from each.

    Words are shared out by weight.  A source that can't give its share gives
    all it can, and the others share the rest.  Sources fill up in order of
    what they can give per weight, so whether one does follows from sums over
    the table in that order.
    """
    most = (MOST_COPIES * F.col("source_size")).cast("double")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    filling = Window.orderBy(F.col("most") / F.col("weight"), "part")
    everything = Window.partitionBy()
    placed = (
        sizes.withColumn("place", F.row_number().over(Window.orderBy("part")) - 1)
        .withColumn("weight", weight)
        .withColumn("most", most)
        .withColumn("wanted", F.sum("source_size").over(everything) * F.lit(share))
        .withColumn("given", F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("sharing", F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("per_weight", (F.col("wanted") - F.col("given")) / F.col("sharing"))
        .withColumn("full", F.col("most") <= F.col("per_weight") * F.col("weight"))
    )
    # The first source that doesn't fill up settles what a weight is worth to all after it.
    level = F.min(F.when(~F.col("full"), F.struct(F.col("most") / F.col("weight"), "part", "per_weight"))).over(everything)
    target = F.when(F.col("full"), F.col("most")).otherwise(level["per_weight"] * F.col("weight"))
    return placed.select("part", "source_size", "rows", target.alias("target"))


def _scaled_size() -> Column:
    """Length of a document in mean lengths of its source; NULL in a source without words."""
    return F.col("size") * F.col("rows_in_source") / F.nullif("source_size", F.lit(0))


def _rate() -> Column:
    """Rate of a document, by its length and its source's tilt."""
    odds = F.exp(-F.col("tilt") * _scaled_size())
    return F.when(F.col("target") >= MOST_COPIES * F.col("source_size"), F.lit(float(MOST_COPIES))).otherwise(
        MOST_COPIES / (1 + (MOST_COPIES - 1) * odds)
    )


def balance(lengths: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with the ``tilt`` of each source.

    ``lengths`` counts the ``rows`` of each ``part`` and ``size``.  A Newton
    step that leaves the known bounds of a tilt is replaced by their middle.
    """
    unknown = F.lit(None).cast("double")
    state = targets.withColumnRenamed("rows", "rows_in_source").select(
        "*", F.lit(0.0).alias("tilt"), unknown.alias("low"), unknown.alias("high"), F.lit(False).alias("solved")
    )
    words = F.col("rows") * F.col("size")
    change = _rate() * (1 - _rate() / MOST_COPIES) * _scaled_size()
    for _ in range(MOST_STEPS):
        sums = (
            lengths.join(state, "part")
            .groupBy("part")
            .agg(
                F.sum((words * _rate()).cast(_EXACT)).cast("double").alias("taken"),
                F.sum((words * change).cast(_EXACT)).cast("double").alias("slope"),
            )
        )
        gap = F.col("taken") - F.col("target")
        newton = F.col("tilt") - gap / F.nullif("slope", F.lit(0.0))
        # A bound that isn't known yet lies beyond twice the present tilt.
        low = F.when(gap < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(gap > 0, F.col("tilt")).otherwise(F.col("high"))
        reach = 2 * F.abs("tilt") + 1
        middle = (F.coalesce("new_low", F.col("tilt") - 2 * reach) + F.coalesce("new_high", F.col("tilt") + 2 * reach)) / 2
        inside = (F.col("newton") > F.coalesce("new_low", F.col("tilt") - reach)) & (
            F.col("newton") < F.coalesce("new_high", F.col("tilt") + reach)
        )
        state = (
            state.join(sums, "part")
            .withColumn("solved", F.abs(gap) <= TOLERANCE)
            .withColumn("newton", newton)
            .withColumn("new_low", low)
            .withColumn("new_high", high)
            .withColumn("tilt", F.when(F.col("solved"), F.col("tilt")).when(inside, F.col("newton")).otherwise(middle))
            .withColumn("low", F.col("new_low"))
            .withColumn("high", F.col("new_high"))
            .select(state.columns)
            .checkpoint()
        )
        if state.where(~F.col("solved")).isEmpty():
            return state
    raise RuntimeError(f"the rates of some sources were not found in {MOST_STEPS} steps")


def _with_start(lengths: DataFrame) -> DataFrame:
    """``lengths`` with its rate in ``whole`` copies and a ``rest``, and the best ``start`` of rounding."""
    before = Window.partitionBy("part").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    rated = (
        lengths.withColumn("rate", F.round(_rate(), 9).cast("decimal(12,9)"))
        .withColumn("whole", F.floor("rate"))
        .withColumn("rest", (F.col("rate") - F.col("whole")).cast("decimal(12,9)"))
        .withColumn("passed", F.coalesce(F.sum((F.col("rest") * F.col("rows")).cast(_EXACT)).over(before), F.lit(0)).cast(_EXACT))
    )
    offset = (F.col("step") / F.lit(OFFSETS)).cast("decimal(12,9)")
    end = F.col("passed") + F.col("offset") + F.col("rest") * F.col("rows")
    copies = F.col("whole") * F.col("rows") + F.floor(end) - F.floor(F.col("passed") + F.col("offset"))
    best = (
        rated.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(OFFSETS - 1))))
        .withColumn("offset", offset)
        .groupBy("part", "offset", "target")
        .agg(F.sum(copies * F.col("size")).alias("taken"))
        .groupBy("part")
        .agg(F.min_by("offset", F.struct(F.abs(F.col("taken") - F.col("target")), "offset")).alias("offset"))
    )
    return rated.join(best, "part").withColumn("start", (F.col("passed") + F.col("offset")).cast(_EXACT))


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"
) -> DataFrame:
    """How often a mix in the wanted proportions takes each row of ``docs``.

    Returns ``doc_id, size, source_size, target, taken, copies``.  ``size`` is the
    number of words, ``source_size`` that of the whole source and ``target`` the
    words wanted from it; ``taken`` is ``size`` times ``copies``.

    NULL text has no words, and adds none however often it is taken.  NULL is a
    source of its own, the last one.  Repeated rows each count, and share out
    their copies; an empty table gives no rows, and other columns are ignored.
    The same rows always give the same mix.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    source = F.col(f"`{source_col}`").cast("string")
    measured = docs.select(
        F.col(f"`{id_col}`").alias("doc_id"),
        # Sorts like the source, with NULL at the end.
        F.coalesce(F.concat(F.lit("0"), source), F.lit("1")).alias("part"),
        F.regexp_count(text_or_empty(text_col), F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint").alias("size"),
    ).withColumn("cut", F.pmod(F.xxhash64("doc_id"), F.lit(CUTS))).checkpoint()

    runs = measured.groupBy("part", "size", "cut").agg(F.count(F.lit(1)).alias("rows"))
    lengths = runs.groupBy("part", "size").agg(F.sum("rows").alias("rows")).checkpoint()
    sizes = lengths.groupBy("part").agg(
        F.sum(F.col("rows") * F.col("size")).alias("source_size"), F.sum("rows").alias("rows")
    )
    tilted = balance(lengths, source_targets(sizes).checkpoint())
    started = _with_start(lengths.join(tilted, "part"))

    earlier = Window.partitionBy("part", "size").orderBy("cut").rowsBetween(Window.unboundedPreceding, -1)
    placed = runs.select("part", "size", "cut", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("earlier")).join(
        started.select("part", "size", "source_size", "target", "whole", "rest", "start"), ["part", "size"]
    )
    place = F.col("earlier") + F.row_number().over(Window.partitionBy("part", "size", "cut").orderBy("doc_id")) - 1
    passed = F.col("start") + F.col("rest") * F.col("place")
    copies = F.col("whole") + F.floor(passed + F.col("rest")) - F.floor(passed)
    return (
        measured.join(placed, ["part", "size", "cut"])
        .withColumn("place", place)
        .withColumn("copies", copies.cast("int"))
        .select(
            "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
        )
    )


def run_mix_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mix of all documents from their sources."""
    return mix_sources(read_documents(spark, source_dir))
