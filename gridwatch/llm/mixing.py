"""Mixing document sources to target weights by systematic sampling.

All sources together keep their size. Each gets a share of it by weight, but
never more than a fixed number of copies of what it has. Within a source the
documents stand in a line, each as long as its expected number of copies; a
grid of whole numbers, shifted by one random offset for the source, is laid
over the line, and a document is taken once for each grid point it covers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridwatch.llm.storage import free_name, stored
from gridwatch.llm.words import WORD

#: Parts into which documents of one source and about one size are split, so none holds too many.
SPLITS = 32


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sized: DataFrame, weights: Sequence[float], most_copies: int) -> DataFrame:
    """``(source, source_size, target)`` for the sources of ``sized(source, size)``.

    Sources take their weights in code point order, null last. A target that
    would exceed ``most_copies`` times its source's size stops there, and the
    rest is shared among the others by weight. With the sources ordered by size
    per weight, those that stop come first, so running sums find the level up
    to which the others fill.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn % len(weights) + 1)
    full = totals.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(most_copies))
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.sum("most").over(order) + F.col("most")
    open_weight = F.sum("weight").over(everything) - F.sum("weight").over(order) + F.col("weight")
    levels = full.withColumn("level", left / open_weight).withColumn("nth", F.row_number().over(order))
    fills = F.when(F.col("most") > F.col("level") * F.col("weight"), F.struct("nth", "level"))
    level = F.min(fills).over(everything)["level"]
    target = F.coalesce(F.least("most", level * F.col("weight")), F.col("most"))
    return levels.select("source", "source_size", target.alias("target"))


def plan_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_copies: int = 3, seed: int = 42,
             id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """``(id, size, source_size, target, copies, taken)`` for every row of ``docs``.

    ``size`` is the number of words (0 for null), ``copies`` how often the mix
    takes the document and ``taken`` the words it so contributes. Null is a
    source of its own. The result depends on the rows and ``seed`` only. Rows
    stand in order of size, so a source's taken words come within about one
    document of its target. Repeated rows each have a place in the line.
    """
    sized = stored(docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"),
                               word_count(F.col(text_column)).alias("size")), "sizes")
    sized = sized.withColumns({"band": F.floor(F.log2(F.col("size") + 1) * 16).cast("int"),
                               "part": F.pmod(F.xxhash64("id"), F.lit(SPLITS)).cast("int")})
    targets = source_targets(sized, weights, most_copies)
    cell = ("source", "band", "part")
    earlier = Window.partitionBy("source").orderBy("band", "part").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("rows").over(earlier), F.lit(0))
    cells = sized.groupBy(*cell).agg(F.count(F.lit(1)).alias("rows")).withColumn("before", before)
    cells = (cells.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
             .select(F.struct(*cell).alias("cell"), "before", "source_size", "target"))
    nth = F.row_number().over(Window.partitionBy(*cell).orderBy("size", "id"))
    ranked = sized.withColumn("nth", nth).withColumn("own", F.struct(*cell))
    placed = ranked.join(cells, F.col("own").eqNullSafe(F.col("cell")))
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    place = F.col("before") + F.col("nth")
    copies = F.floor(place * rate + offset) - F.floor((place - 1) * rate + offset)
    return (placed.withColumn("copies", F.least(copies, F.lit(most_copies)).cast("bigint"))
            .select(F.col("id").alias(id_column), "size", "source_size", F.col("target").cast("double").alias("target"),
                    "copies", (F.col("copies") * F.col("size")).alias("taken")))


def mix_sources(docs: DataFrame, id_column: str = "doc_id", **settings) -> DataFrame:
    """``docs`` as mixed: each row as often as the plan takes it, columns unchanged.

    Rows that share an id all come as often as the one taken most. Rows
    without an id can't be matched to the plan and come once.
    """
    copies, own = free_name(docs, "copies"), free_name(docs, "planned_id")
    plan = plan_mix(docs, id_column=id_column, **settings).where(F.col(id_column).isNotNull())
    plan = stored(plan.groupBy(F.col(id_column).alias(own)).agg(F.max("copies").alias(copies)), "mix")
    times = F.array_repeat(F.lit(1), F.coalesce(F.col(copies), F.lit(1)).cast("int"))
    joined = docs.join(plan, F.col(id_column) == F.col(own), "left")
    return joined.select(*docs.columns, F.explode(times).alias(copies)).drop(copies)
