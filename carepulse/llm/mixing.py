"""Mixing sources to target weights.

Each source has a weight.  The sources share a word budget by weight, but no
source is repeated more than ``max_epochs`` times: sources above that limit
are clamped to it and their excess is shared among the others by weight, again
and again until nobody is above (capped water-filling).  A source's target
then becomes repetitions of its documents: a whole number for all of them, and
one more for a seeded sample that fills the fraction left over, the last few of
which are chosen by size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.llm.common import keep, read_documents, text_of, word_count

# Slots of the seeded order in which a source's documents are sampled; only one slot per source is sorted.
SLOTS = 1024
# So many times a source's largest document is left to documents chosen by size.
CHOSEN = 4
# So many documents of each order of magnitude are tried for the rest of a source's target.
CHOICE = 64


def cycled_weights(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, ... over the sources in code-point order, NULL last; one row per source."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.select("source", ((place - 1) % 3 + 1).cast("double").alias("weight"))


def water_level(sources: DataFrame, total: float, max_epochs: float) -> float:
    """The amount per unit of weight at which the clamped targets add up to ``total``.

    Every round clamps the sources that the last level lifted above their
    limit and shares the rest of the total among the others.  Each round is
    one aggregate that returns three numbers.  Infinite if all are clamped.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level, clamped = 0.0, -1
    while True:
        above = F.col("weight") * F.lit(level) > cap
        row = sources.agg(
            F.coalesce(F.sum(F.when(above, cap)), F.lit(0.0)).alias("taken"),
            F.coalesce(F.sum(F.when(~above, F.col("weight"))), F.lit(0.0)).alias("open_weight"),
            F.count(F.when(above, 1)).alias("clamped"),
        ).first()
        if row.clamped == clamped:
            return level
        if row.open_weight <= 0:
            return float("inf")
        clamped, level = row.clamped, (total - row.taken) / row.open_weight


def _slot(order: Column) -> Column:
    return F.pmod(order, F.lit(SLOTS))


def with_copies(
    documents: DataFrame, weights: DataFrame | None = None, max_epochs: float = 3.0, seed: int = 17
) -> DataFrame:
    """``documents`` with a struct column ``_mix``: size, source_size, target and copies of each row.

    ``weights`` has one row (source, weight) per source; sources it lacks get
    no share, and without it the weights are 1, 2, 3 repeating.  A NULL source
    is a source of its own, a NULL text has no words, and sources without
    words get a target of 0.  Identical repeated rows get equally many copies.
    Other columns pass through; one named ``_mix`` is replaced.
    """
    size = word_count(text_of())
    order = F.xxhash64(F.lit(seed), F.col("doc_id"), size)
    sizes = keep(documents.select("doc_id", "source", size.alias("size"), order.alias("order")), "mixing-sizes")

    # One row per source and slot; everything below works on these sums and on single slots.
    slots = keep(
        sizes.groupBy("source", _slot(F.col("order")).alias("slot")).agg(F.sum("size").alias("slot_size"), F.max("size").alias("largest")),
        "mixing-slots",
    )
    totals = slots.groupBy("source").agg(F.sum("slot_size").alias("source_size"), F.max("largest").alias("largest"))
    given = cycled_weights(totals) if weights is None else weights.select("source", F.col("weight").cast("double"))
    given = given.withColumnRenamed("source", "_named")
    sources = keep(
        totals.join(given, F.col("source").eqNullSafe(F.col("_named")), "left").select(
            "source", "source_size", "largest", F.coalesce("weight", F.lit(0.0)).alias("weight")
        ),
        "mixing-sources",
    )
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = water_level(sources, float(total), max_epochs)
    cap = F.col("source_size") * F.lit(float(max_epochs))
    share = F.when(F.col("weight") > 0, F.col("weight") * F.lit(level)).otherwise(0.0)
    targets = sources.withColumn("target", F.least(share, cap)).withColumn(
        "whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    )
    targets = targets.withColumn("part", F.col("target") - F.col("whole") * F.col("source_size"))
    # The last few documents are chosen by size, so that they end near the target.
    targets = targets.withColumn("drawn", F.greatest(F.col("part") - CHOSEN * F.col("largest"), F.lit(0.0)))

    # The slot in which the running size of the seeded order reaches what is drawn.
    so_far = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    running = slots.drop("largest").withColumn("before", F.coalesce(F.sum("slot_size").over(so_far), F.lit(0)))
    named = targets.withColumnRenamed("source", "_named")
    cuts = running.join(named, F.col("source").eqNullSafe(F.col("_named"))).where(
        (F.col("before") < F.col("drawn")) & (F.col("before") + F.col("slot_size") >= F.col("drawn"))
    )
    cuts = cuts.select(F.col("source").alias("_cut_source"), F.col("slot").alias("cut"), "before")
    plan = keep(
        targets.join(cuts, F.col("source").eqNullSafe(F.col("_cut_source")), "left").select(
            F.col("source").alias("_named"), "source_size", "target", "whole", "part", "drawn",
            F.coalesce("cut", F.lit(-1)).alias("cut"), "before",
        ),
        "mixing-plan",
    )

    # Within that slot, documents join in order until the next one would exceed it.
    in_source = F.col("source").eqNullSafe(F.col("_named"))
    edge = sizes.join(plan, in_source & (_slot(F.col("order")) == F.col("cut"))).groupBy(
        "source", "order", "doc_id", "size", "before", "drawn"
    ).agg(F.count(F.lit(1)).alias("rows"))
    up_to = Window.partitionBy("source").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    filled = edge.withColumn("filled", F.col("before") + F.sum(F.col("size") * F.col("rows")).over(up_to))
    picked = keep(filled.where("filled <= drawn").select("source", "order", "filled"), "mixing-edge")
    picked = keep(picked.select("source", "order").unionByName(_top_up(sizes, plan, picked)).distinct(), "mixing-picked")

    # The documents travel as one column, so none of theirs can clash with those used here.
    plan = plan.select("_named", F.struct("source_size", "target", "whole", "cut").alias("plan"))
    picked = picked.select(F.col("source").alias("picked_source"), F.col("order").alias("picked_order"))
    rows = documents.select(F.struct("*").alias("document"), F.col("source").alias("own_source"), size.alias("size"), order.alias("order"))
    joined = rows.join(plan, F.col("own_source").eqNullSafe(F.col("_named")), "left").join(
        picked, (F.col("order") == F.col("picked_order")) & F.col("own_source").eqNullSafe(F.col("picked_source")), "left"
    )
    extra = (_slot(F.col("order")) < F.col("plan.cut")) | F.col("picked_order").isNotNull()
    mix = F.struct(
        "size",
        F.col("plan.source_size").alias("source_size"),
        F.col("plan.target").alias("target"),
        (F.col("plan.whole") + F.when(extra, 1).otherwise(0)).cast("long").alias("copies"),
    )
    return joined.select(*[F.col("document")[c].alias(c) for c in documents.columns if c != "_mix"], mix.alias("_mix"))


def _top_up(sizes: DataFrame, plan: DataFrame, picked: DataFrame) -> DataFrame:
    """(source, order) of the documents that fill what the draw has left open.

    The largest document that still fits comes first.  A few documents of every
    order of magnitude are enough to choose from, whatever the source's size.
    """
    reached = picked.groupBy(F.col("source").alias("reached_source")).agg(F.max("filled").alias("filled"))
    gaps = plan.join(reached, F.col("_named").eqNullSafe(F.col("reached_source")), "left").select(
        "_named", "cut", (F.col("part") - F.coalesce("filled", "before", F.lit(0))).alias("gap")
    )
    taken = picked.select(F.col("source").alias("taken_source"), F.col("order").alias("taken_order"))
    open_rows = (
        sizes.join(gaps, F.col("source").eqNullSafe(F.col("_named")))
        .where((F.col("size") > 0) & (F.col("size") < 2 * F.col("gap")) & (_slot(F.col("order")) >= F.col("cut")))
        .join(taken, F.col("source").eqNullSafe(F.col("taken_source")) & (F.col("order") == F.col("taken_order")), "left_anti")
        .withColumn("magnitude", F.floor(F.log2("size")))
    )
    first = Window.partitionBy("source", "magnitude").orderBy("order", "doc_id")
    choice = open_rows.withColumn("rank", F.rank().over(first)).where(F.col("rank") <= CHOICE)
    choice = choice.groupBy("source", "gap", "order", "doc_id", "size").agg(F.count(F.lit(1)).alias("rows"))
    by_size = F.sort_array(F.collect_list(F.struct((F.col("size") * F.col("rows")).alias("mass"), "order")), asc=False)

    def step(acc: Column, item: Column) -> Column:
        orders = F.concat(acc["orders"], F.array(item["order"]))
        fits = F.struct((acc["gap"] - item["mass"]).alias("gap"), orders.alias("orders"), acc["spare"].alias("spare"))
        too_large = F.struct(acc["gap"].alias("gap"), acc["orders"].alias("orders"), item.alias("spare"))
        return F.when(item["mass"] <= acc["gap"], fits).otherwise(too_large)

    def ended(acc: Column) -> Column:
        """The smallest document that did not fit joins too if that brings the sum nearer."""
        nearer = acc["spare"]["mass"] < 2 * acc["gap"]
        return F.when(nearer, F.concat(acc["orders"], F.array(acc["spare"]["order"]))).otherwise(acc["orders"])

    start = F.struct(
        "gap", F.array().cast("array<bigint>").alias("orders"), F.lit(None).cast("struct<mass:bigint,order:bigint>").alias("spare")
    )
    sorted_rows = choice.groupBy("source", "gap").agg(by_size.alias("items"))
    return sorted_rows.select("source", F.explode(F.aggregate("items", start, step, ended)).alias("order"))


def repeated(documents: DataFrame, **options) -> DataFrame:
    """The mixture itself: every document as often as the mix takes it, with the columns of ``documents``."""
    mixed = with_copies(documents, **options).where(F.col("_mix.copies") > 0)
    again = F.explode(F.sequence(F.lit(1), F.col("_mix.copies").cast("int")))
    return mixed.withColumn("_mix", again).select(*documents.columns)


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How often the mixture takes each document: sizes, its source's target, and the words taken."""
    mixed = with_copies(read_documents(spark, folder).select("doc_id", "source", "text"))
    return mixed.select(
        "doc_id", "_mix.size", "_mix.source_size", "_mix.target",
        (F.col("_mix.size") * F.col("_mix.copies")).alias("taken"),
    )
