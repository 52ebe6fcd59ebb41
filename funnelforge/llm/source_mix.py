"""Mixing document sources to target weights by Pareto order sampling.

Every source has a target size in words.  A source whose target is r times
its size takes each document floor(r) times for certain; the rest of the
target is an unequal-probability sample: documents are ranked by random odds
over inclusion odds, and the lowest ranks are taken until the sample has the
size that is missing.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelforge.llm.tables import store
from funnelforge.llm.words import words

#: Documents in a range of ranks, on average.  Only the range in which a source reaches its target is sorted.
RANGE_DOCUMENTS = 10_000


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``n_ranges`` (of ranks) and ``target``.

    Sources in code-point order (null last) get ``weights`` in turn and split
    ``share`` times the total size by weight.  A target stops at ``most``
    times its source's size; what is over goes to the others by weight, until
    none is above.  Sources fill up in the order of size over weight, so the
    level that the open ones share follows from running sums over that order.
    """
    w = F.element_at(F.array(*[F.lit(float(x)) for x in weights]), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    by_source = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.ceil(F.count(F.lit(1)) / RANGE_DOCUMENTS).alias("n_ranges")
    )
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = by_source.withColumn("place", F.row_number().over(by_name)).withColumn("weight", w)
    limit = most * F.col("source_size")
    by_fill = Window.orderBy(limit / F.col("weight"), "place")
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_fill.rowsBetween(0, Window.unboundedFollowing)
    total = share * F.sum("source_size").over(Window.partitionBy())
    # The level per unit of weight if all sources before this one are full and this and later ones are open.
    level = (total - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    filled = ranked.withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") <= limit)
    shared = F.min(F.when(F.col("open"), F.struct(limit / F.col("weight"), "place", "level"))).over(Window.partitionBy())
    target = F.coalesce(F.least(limit, shared["level"] * F.col("weight")), limit)
    return filled.select("source", "source_size", "n_ranges", target.alias("target"))


def _uniform(seed: int, *columns: Column) -> Column:
    """A number strictly between 0 and 1 that depends on the row's values alone."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11).cast("double") + 0.5) / F.lit(float(2**53))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """How often the mix takes each document: ``doc_id, source, size, source_size, target, copies, taken``.

    ``size`` is the number of words (null text: 0) and ``taken`` is ``copies``
    times ``size``.  Sampling stops before the document that would pass the
    target; documents ranked behind it then fill the gap where they fit.
    Draws depend only on document id, size and ``seed``, so reruns agree.  A
    null source is a source of its own; repeated rows are documents of their
    own; null ids are allowed; other columns are ignored; an empty table gives
    an empty mix.
    """
    sizes = store(
        docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size")), "document_sizes"
    )
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = source_targets(sizes, weights, share, most).withColumn("rate", rate)
    plan = plan.withColumn("certain", F.floor("rate")).withColumn("inclusion", F.col("rate") - F.col("certain"))
    plan = store(plan.withColumn("missing", F.col("target") - F.col("certain") * F.col("source_size")), "source_targets")
    drawn = _with_source(sizes, plan)

    u = _uniform(seed, F.col("doc_id"), F.col("size"))
    p = F.col("inclusion")
    drawn = drawn.withColumn("rank", F.when(p > 0, (u / (1 - u)) / (p / (1 - p))))
    # The odds of a rank, times those of inclusion, are spread evenly as a probability: equal ranges hold about equally many documents.
    odds = F.col("rank") * p / (1 - p)
    drawn = drawn.withColumn("range", F.floor(F.col("n_ranges") * odds / (1 + odds)))

    by_rank = Window.partitionBy("source").orderBy("range")
    ranges = drawn.where(p > 0).groupBy("source", "range", "missing").agg(F.sum("size").alias("here"))
    upto = ranges.withColumn("upto", F.sum("here").over(by_rank))
    cut = upto.where(F.col("upto") > F.col("missing")).groupBy("source").agg(
        F.min(F.struct("range", (F.col("missing") - F.col("upto") + F.col("here")).alias("gap"))).alias("cut")
    )
    drawn = _with_source(drawn, cut, "left")
    drawn = drawn.withColumn("sampled", (p > 0) & (F.col("cut").isNull() | (F.col("range") < F.col("cut.range"))))
    at_cut = (p > 0) & F.coalesce(F.col("range") == F.col("cut.range"), F.lit(False))
    copies = F.col("certain") + F.col("sampled").cast("long")
    result = ("doc_id", "source", "size", "source_size", "target", "certain", "sampled")
    filled = _fill(drawn.where(at_cut).select("doc_id", "source", "size", "source_size", "target", "certain", "rank", F.col("cut.gap").alias("gap")))
    mixed = drawn.where(~at_cut | at_cut.isNull()).select(*result).union(filled.select(*result))
    return mixed.select(*result[:5], copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def _with_source(docs: DataFrame, by_source: DataFrame, how: str = "inner") -> DataFrame:
    """Join columns of one row per source to its documents; null is a source too."""
    own = by_source.withColumnRenamed("source", "joined_source")
    return docs.join(own, docs["source"].eqNullSafe(own["joined_source"]), how).drop("joined_source")


def _fill(docs: DataFrame) -> DataFrame:
    """Mark as ``sampled`` the documents that fill each source's ``gap``: lowest rank first, each that still fits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, gap = object(), 0.0
        for batch in batches:
            sampled = []
            for own, size, whole_gap in zip(*(batch.column(c).to_pylist() for c in ("source", "size", "gap")), strict=True):
                if own != source:
                    source, gap = own, whole_gap
                sampled.append(size <= gap)
                gap -= size * sampled[-1]
            yield batch.append_column("sampled", pa.array(sampled, pa.bool_()))

    in_order = docs.repartition("source").sortWithinPartitions("source", "rank", "doc_id", "size")
    return in_order.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("sampled", T.BooleanType())]))
