"""Mixing document sources to target weights.

Every document gets a random but repeatable place in its source from a hash of
its id.  Word counts are summed per source and per range of that hash, the sums
are accumulated over the ranges, and only the one range in which a source's
budget ends is looked at row by row.  A source whose budget exceeds its size is
repeated whole as often as it fits, and the rest comes from its first documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotline.session import checkpoint_dir

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Ranges of the hash per source; only one of them is ever sorted per source.
RANGES = 1 << 14
BROADCAST_SOURCES = 50_000
SALTS = 256


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def place_in_source(doc_id: Column, seed: int) -> Column:
    """A hash of the id as a number from 0 to 2**63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 1)


def source_targets(totals: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, source_size)``.

    Sources in code point order, null last, take the weights in turn and share
    the whole size by weight.  No target exceeds ``max_repeats`` times its source;
    what is cut off there is shared among the others by weight again, until none
    is above its limit.
    """
    order = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    pattern = F.array(*[F.lit(float(w)) for w in weights])
    everything = Window.partitionBy()
    limited = (totals.withColumn("weight", F.element_at(pattern, (order % len(weights) + 1).cast("int")))
               .withColumn("limit", (F.col("source_size") * max_repeats).cast("double"))
               .withColumn("ratio", F.col("limit") / F.col("weight")))
    # Sources reach their limits in order of limit per weight.  The level at which
    # the others share what is left is right once the next source is below its limit.
    earlier = (Window.orderBy("ratio", F.asc_nulls_last("source"))
               .rowsBetween(Window.unboundedPreceding, -1))
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))))
    shared = (limited.withColumn("level", level)
              .withColumn("level", F.min(F.when(F.col("level") <= F.col("ratio"),
                                                F.struct("ratio", "level"))).over(everything)["level"]))
    return shared.select("source", "source_size",
                         F.least(F.col("limit"), F.coalesce(F.col("level") * F.col("weight"), F.lit(0.0)))
                         .alias("target"))


def mixture_plan(sized: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """One row per source: its target and where in the source the budget ends.

    ``sized`` has ``source``, ``size``, ``place`` and ``row`` (a distinct number per
    row).  Every document is taken ``repeats`` times; those before
    ``(cut_place, cut_row)`` once more, and of the document at the cut
    ``cut_words`` words more.
    """
    spot = F.shiftright(F.col("place"), 63 - (RANGES - 1).bit_length())
    ranged = sized.withColumn("spot", spot)
    sums = ranged.groupBy("source", "spot").agg(F.sum("size").alias("words"))
    totals = sums.groupBy("source").agg(F.sum("words").alias("source_size"))
    budget = F.round("target").cast("long")
    targets = (source_targets(totals, weights, max_repeats)
               .withColumn("repeats", F.when(F.col("source_size") > 0,
                                             F.floor(budget / F.col("source_size"))).otherwise(0))
               .withColumn("rest", budget - F.col("repeats") * F.col("source_size")))
    before = Window.partitionBy("source").orderBy("spot").rowsBetween(Window.unboundedPreceding, -1)
    reached = sums.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
    ends = (_of_source(reached, targets.select(F.col("source").alias("of"), "rest"))
            .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))
            .select("of", F.col("spot").alias("end"), "before", "rest"))
    earlier = (Window.partitionBy("source").orderBy("place", "row")
               .rowsBetween(Window.unboundedPreceding, -1))
    last = (ranged.join(ends, F.col("source").eqNullSafe(F.col("of")) & (F.col("spot") == F.col("end")))
            .withColumn("before", F.col("before") + F.coalesce(F.sum("size").over(earlier), F.lit(0)))
            .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("size")))
            .select("of", F.col("place").alias("cut_place"), F.col("row").alias("cut_row"),
                    (F.col("rest") - F.col("before")).alias("cut_words"), F.col("size").alias("cut_size")))
    return (_of_source(targets, last, "left")
            .select("source", "source_size", "target", F.col("repeats").cast("int").alias("repeats"),
                    "cut_place", "cut_row", "cut_words", "cut_size"))


def _of_source(rows: DataFrame, plan: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``rows`` to a table with one row per source in ``of``; null is a source."""
    return rows.join(plan, F.col("source").eqNullSafe(F.col("of")), how)


def _planned(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Documents with their source's plan, without gathering a source in one task.

    The plan is counted first: with up to ``BROADCAST_SOURCES`` sources every task
    gets a copy, otherwise the documents of a source are dealt over ``SALTS`` parts.
    """
    plan = plan.withColumnRenamed("source", "of").checkpoint()
    if plan.count() <= BROADCAST_SOURCES:
        return _of_source(rows, F.broadcast(plan))
    dealt = plan.withColumn("of_part", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.join(dealt, F.col("source").eqNullSafe(F.col("of"))
                     & (F.pmod(F.col("place"), F.lit(SALTS)) == F.col("of_part")))


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    checkpoint_dir(docs.sparkSession)
    return docs.select("doc_id", F.col("source").cast("string").alias("source"),
                       word_count(F.col("text")).alias("size"),
                       place_in_source(F.col("doc_id"), seed).alias("place"),
                       F.monotonically_increasing_id().alias("row")).checkpoint()


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3,
                seed: int = 17) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)``: words taken from each document.

    The words taken from a source add up to its target, rounded to a whole word.
    A null source is a source of its own, null texts have size 0, repeated rows are
    documents of their own, and an empty table gives an empty result.  Columns
    other than ``doc_id``, ``text`` and ``source`` are not read.
    """
    sized = _sized(docs, seed)
    plan = mixture_plan(sized, weights, max_repeats)
    at, cut = F.struct("place", "row"), F.struct(F.col("cut_place"), F.col("cut_row"))
    extra = F.when(at < cut, F.col("size")).when(at == cut, F.col("cut_words")).otherwise(F.lit(0))
    return (_planned(sized, plan)
            .select("doc_id", "size", "source_size", "target",
                    (F.col("repeats") * F.col("size")
                     + F.when(F.col("cut_place").isNull(), F.lit(0)).otherwise(extra)).cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3,
                    seed: int = 17) -> DataFrame:
    """The rows of ``docs`` in the mixture, whole and with all their columns.

    A document taken several times is returned as often; the document at which a
    budget ends is returned once more if at least half of it fits.
    """
    plan = mixture_plan(_sized(docs, seed), weights, max_repeats)
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("doc"),
                       F.col("source").cast("string").alias("source"),
                       place_in_source(F.col("doc_id"), seed).alias("place"))
    once_more = ((F.col("place") < F.col("cut_place"))
                 | ((F.col("place") == F.col("cut_place")) & (F.col("cut_words") * 2 >= F.col("cut_size"))))
    copies = F.col("repeats") + F.coalesce(once_more, F.lit(False)).cast("int")
    return (_planned(rows, plan)
            .select("doc", F.explode(F.array_repeat(F.lit(0), copies)))
            .select("doc.*"))
