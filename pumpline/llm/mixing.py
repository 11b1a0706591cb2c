"""Mixing sources to target weights: whole copies first, then Pareto order sampling of the rest.

A source that is to give 1.4 times its size gives every text once. For the other 0.4, each text
draws random odds; texts are ranked by these over their inclusion odds, and the first ones that
fill the target are taken once more. The sample has a fixed size and unequal probabilities.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored

#: Ranks lie in [0, 1) and are searched through this many bins at each level.
_BINS, _LEVELS = 4096, 3


def _size() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _rank() -> Column:
    """The text's place in the order: odds of a draw fixed by its id and text, over inclusion odds
    that grow with the square root of its size. Mapped to [0, 1), which keeps the order."""
    draw = (F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    odds = draw / (1 - draw)
    return F.when(F.col("size") > 0, odds / (odds + F.sqrt("size"))).otherwise(F.lit(1 - 2.0**-40))


def _sized(documents: DataFrame) -> DataFrame:
    return documents.withColumn("size", _size()).withColumn("rank", _rank())


def targets(sizes: DataFrame, weights: Sequence[float], total: float, most: float) -> DataFrame:
    """Add ``target`` to the table of ``source, source_size``, one row per source.

    Sources in order of their names, null last, take the ``weights`` in turn and share ``total``
    times all sizes. None gets more than ``most`` times its size; the rest shares what that leaves
    by weight. So there is a level at which each source gets the smaller of its limit and its
    weight times the level."""
    by_name, everyone = Window.orderBy(F.asc_nulls_last("source")), Window.partitionBy()
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    by_limit = Window.orderBy("_full", F.asc_nulls_last("source"))
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    return (
        sizes.withColumn("_weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn.cast("int")))
        .withColumn("_limit", F.lit(float(most)) * F.col("source_size"))
        .withColumn("_full", F.col("_limit") / F.col("_weight"))
        .withColumn("_left", F.lit(float(total)) * F.sum("source_size").over(everyone) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
        .withColumn("_heavy", F.sum("_weight").over(everyone) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))
        .withColumn("_level", F.when(F.col("_full") >= F.col("_left") / F.col("_heavy"), F.col("_left") / F.col("_heavy")))
        .withColumn("_level", F.min_by("_level", F.when(F.col("_level").isNotNull(), F.col("_full"))).over(everyone))
        .withColumn("target", F.least("_limit", F.coalesce(F.col("_level") * F.col("_weight"), F.col("_limit"))))
        .select("source", "source_size", "target")
    )


def plan_mix(sized: DataFrame, weights: Sequence[float] = (3, 1, 2), total: float = 1.5, most: float = 2.0) -> DataFrame:
    """For each source: ``source_size, target``, the whole ``copies`` of every text, and the ``cut``
    below whose rank a text is taken once more.

    The cut is found by summing sizes in bins of the rank, then in finer bins of the bin where the
    target is reached. No source's texts are ever sorted in one task."""
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = stored(
        targets(sizes, weights, total, most)
        .withColumn("copies", F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0)) + 1e-12), F.lit(0)).cast("int"))
        .withColumn("open", F.greatest(F.col("target") - F.col("copies") * F.col("source_size"), F.lit(0.0)))
        .withColumn("low", F.lit(0.0)),
        "mix-targets",
    )
    width = 1.0
    for _ in range(_LEVELS):
        width /= _BINS
        here = plan.select(F.col("source").alias("name"), "low", "open")
        inside = (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("low") + width * _BINS)
        bins = (
            sized.join(here, sized.source.eqNullSafe(here.name)).where(inside)
            .groupBy("name", "low", "open", F.floor((F.col("rank") - F.col("low")) / width).alias("bin")).agg(F.sum("size").alias("words"))
            .withColumn("until", F.sum("words").over(Window.partitionBy("name").orderBy("bin")))
            .where("until >= open").groupBy("name")
            .agg(F.min("bin").alias("bin"), F.min_by("until", "bin").alias("until"), F.min_by("words", "bin").alias("words"))
        )
        plan = stored(
            plan.drop("words").join(bins, plan.source.eqNullSafe(bins.name), "left").select(
                "source", "source_size", "target", "copies",
                (F.col("open") - F.coalesce(F.col("until") - F.col("words"), F.lit(0))).alias("open"),
                (F.col("low") + F.coalesce("bin", F.lit(0)) * width).alias("low"),
                F.coalesce("words", F.lit(0)).alias("words"),
            ),
            "mix-targets",
        )
    nearer = F.when(2 * F.col("open") > F.col("words"), width).otherwise(0.0)
    return plan.select("source", "source_size", "target", "copies", (F.col("low") + nearer).alias("cut"))


def _taken(sized: DataFrame, plan: DataFrame) -> DataFrame:
    named = plan.withColumnRenamed("source", "_source")
    return sized.join(named, sized.source.eqNullSafe(named._source)).withColumn("copies", F.col("copies") + (F.col("rank") < F.col("cut")).cast("int"))


def mix_sizes(documents: DataFrame, weights: Sequence[float] = (3, 1, 2), total: float = 1.5, most: float = 2.0) -> DataFrame:
    """How often the mix takes each text: ``doc_id, size, source_size, target, copies, taken``.

    ``size`` counts the words of ``text`` (0 for null) and ``taken`` those that the mix takes,
    repeats included. Null is a source like any other. Equal rows share one draw, and every run
    draws alike."""
    sized = stored(_sized(documents.select("doc_id", "text", "source")).drop("text"), "mix-sizes")
    return _taken(sized, plan_mix(sized, weights, total, most)).select(
        "doc_id", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")
    )


def mix_documents(documents: DataFrame, weights: Sequence[float] = (3, 1, 2), total: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mixed corpus itself: each row of ``documents`` as often as the mix takes it."""
    columns = documents.columns
    own = documents.select(F.struct("*").alias("row"), "doc_id", "text", "source")
    narrow = stored(_sized(documents.select("doc_id", "text", "source")).drop("text"), "mix-sizes")
    taken = _taken(_sized(own), plan_mix(narrow, weights, total, most)).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*(F.col("row")[c].alias(c) for c in columns))
