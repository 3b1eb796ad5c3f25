"""Mixing sources of documents to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from maturecast.llm.tables import free_name

#: Weights dealt to the sources in order, again and again.
WEIGHTS = (5.0, 2.0, 1.0)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, repeats: int = 2) -> DataFrame:
    """Words to take from each source of ``sizes`` (source, source_size).

    Sources in code-point order, null last, get the weights in turn and split
    ``share`` of all words by them. A source gives at most ``repeats`` times its size;
    what is above is shared again by weight. With sources sorted by size over
    weight, the full ones come first, so running sums find the level of the others.
    """
    ranked = sizes.withColumn("_rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("_rank") % len(weights) + 1).cast("int"))
    ranked = ranked.withColumn("_weight", weight).withColumn("_cap", F.col("source_size").cast("double") * repeats)
    fill = F.col("_cap") / F.col("_weight")
    before = Window.orderBy(fill, "_rank").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    left = F.sum("source_size").over(whole) * share - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    open_ = F.sum("_weight").over(whole) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    leveled = ranked.withColumn("_level", left / open_)
    # The first source that isn't full sets the level.
    level = F.min(F.when(F.col("_level") < fill, F.struct(fill.alias("fill"), "_rank", "_level"))).over(whole)["_level"]
    target = F.least("_cap", F.coalesce(level, F.lit(float("inf"))) * F.col("_weight"))
    return leveled.select("source", "source_size", target.alias("target"))


def _within(start: Column, size: Column, target: Column) -> Column:
    """The part of the words from ``start`` on that comes before ``target``."""
    return F.greatest(F.lit(0.0), F.least(size.cast("double"), target - start))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, repeats: int = 2) -> DataFrame:
    """Choose how many words of each document a mix takes, so that sources meet their targets.

    Documents of a source are shuffled by hash, again for each repeat. A
    document's virtual finish time is its source's words up to its end, divided by the
    source's target. Served in that order, all sources reach their targets together at
    time 1, where the total budget is used up; there the order is cut, through the
    one document per source that spans it. Running sums are taken in slices of the
    shuffled order and over the slices' totals, so a source with most documents is
    spread over many tasks.

    ``docs`` needs doc_id, text and source. Returns, per row and in the mix's order,
    doc_id, row_key (hash of doc_id, source and text), size, source, source_size, target, taken
    (words taken, repeats counted) and finish (virtual time of the first pass). Null text
    has size 0; a null source is a source. Equal rows share what is taken of them evenly.
    """
    sized = docs.select(
        "doc_id",
        "source",
        F.xxhash64("doc_id", "source", "text").alias("row_key"),
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
    ).checkpoint()
    same = sized.groupBy("source", "row_key", "doc_id", "size").agg(F.count("*").alias("_rows"))
    same = same.withColumn("_words", F.col("size") * F.col("_rows")).withColumn("_slice", F.shiftrightunsigned("row_key", 52))
    slices = same.groupBy("source", "_slice").agg(F.sum("_words").alias("_slice_words"))
    earlier = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_before", F.coalesce(F.sum("_slice_words").over(earlier), F.lit(0))).drop("_slice_words")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, repeats)
    marks = slices.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        "s.source", "_slice", "_before", "source_size", "target"
    )
    running = Window.partitionBy("source", "_slice").orderBy("row_key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    queued = same.withColumn("_end", F.sum("_words").over(running)).alias("q").join(
        marks.alias("m"), F.col("q.source").eqNullSafe(F.col("m.source")) & (F.col("q._slice") == F.col("m._slice"))
    )
    end = F.col("_before") + F.col("_end")
    taken = sum(
        (_within(end - F.col("_words") + F.col("source_size") * k, F.col("_words"), F.col("target")) for k in range(repeats)), F.lit(0.0)
    )
    return queued.select(
        "doc_id", "row_key", "size", "q.source", "source_size", "target",
        F.floor(taken / F.col("_rows")).alias("taken"),
        F.when(F.col("target") > 0, end / F.col("target")).alias("finish"),
        F.explode(F.array_repeat(F.lit(True), F.col("_rows").cast("int"))).alias("_row"),
    ).drop("_row").orderBy("finish", "row_key")


def take_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents of ``mix``, each as often as the mix takes it, with the columns of ``docs``.

    A document that the mix takes in part is kept whole; there is one per source.
    Null and empty texts have no words to take and go; equal rows come equally often.
    """
    key, copy = free_name(docs, "row_key"), free_name(docs, "_copy")
    times = mix.filter("taken > 0").select(F.col("row_key").alias(key), F.ceil(F.col("taken") / F.col("size")).cast("int").alias("_times")).distinct()
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "source", "text"))
    return keyed.join(times, key).withColumn(copy, F.explode(F.array_repeat(F.lit(0), times["_times"]))).select(docs.columns)


def mixed_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document the mix takes."""
    return mix_sources(spark.read.parquet(f"{source_dir}/documents.parquet")).drop("row_key")
