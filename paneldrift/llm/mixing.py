"""Mixing sources of documents to target weights by systematic sampling.

Each document of a source is expected as often as the source's target is of its size. Documents are laid
in a row, their expected copies are summed up, one random offset is added, and a document is taken
once for every whole number that its stretch crosses. Its copies thus never differ by one or more from
what is expected. Documents are laid out by size, and of some random offsets that is used which brings the words
taken nearest to the target.

Only DataFrame functions are used. A source with very many documents is laid out in runs of bounded
size, each of which continues the sum of the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paneldrift.llm.tables import documents, written

WORD = r"[^\x20\x09-\x0D]+"
#: No source is repeated more often than this.
MOST_COPIES = 3
#: Documents ordered by size in one task at a time.
RUN_DOCUMENTS = 5000
#: Random offsets drawn for a source, of which that is used whose documents come nearest to the target in words.
OFFSETS = 32
#: Weights of the sources in order of their names, repeating.
CYCLE = (5, 2, 1)


def word_count(text: str = "text") -> F.Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def sized(docs: DataFrame, *more: F.Column) -> DataFrame:
    """doc_id, source and size (words) of every row, and the columns ``more``."""
    return docs.select("doc_id", "source", word_count().alias("size"), *more)


def source_sizes(rows: DataFrame) -> DataFrame:
    """Documents and words of each source (columns source, size); null is a source of its own."""
    return rows.groupBy("source").agg(F.count("*").alias("documents"), F.sum("size").alias("source_size"))


def source_targets(sizes: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """``sizes`` (source, source_size, weight) with target: the sources' words shared out by weight.

    A source gets at most ``most`` times its size; what is above goes to the others by weight. There is one
    row per source, so the windows over all of them are small.
    """
    limit = F.col("source_size") * most / F.col("weight")
    order = Window.orderBy(limit, F.col("source").asc_nulls_last())
    every, before = Window.partitionBy(), order.rowsBetween(Window.unboundedPreceding, -1)
    full = F.coalesce(F.sum(F.col("source_size") * most).over(before), F.lit(0))
    left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    # What a unit of weight gets if exactly the sources before this one are at their limit.
    share = (F.sum("source_size").over(every) - full) / left
    return (
        sizes.select("*", limit.alias("limit"), share.alias("share"), F.row_number().over(order).alias("place"))
        .withColumn("open", F.min(F.when(F.col("share") <= F.col("limit"), F.struct("place", "share"))).over(every))
        .withColumn("target", F.when(F.col("place") < F.col("open.place"), F.col("source_size") * F.lit(float(most)))
                    .otherwise(F.col("open.share") * F.col("weight")))
        .drop("limit", "share", "place", "open")
    )


def with_copies(rows: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """``rows`` (doc_id, source, size) with source_size, target and copies.

    ``targets`` has source, documents, source_size and target. The same rows and seed give the same copies.
    Texts without words are taken as others are; a source without any words is not taken.
    """
    spark = rows.sparkSession
    plan = written(spark, targets.select(
        F.col("source").alias("of"), "source_size", "target", F.ceil(F.col("documents") / RUN_DOCUMENTS).alias("runs")), "source-targets")

    def in_runs(rows: DataFrame) -> DataFrame:
        return rows.join(plan, F.col("source").eqNullSafe(F.col("of"))).withColumn("run", F.pmod(F.xxhash64("doc_id", F.lit(seed)), "runs"))

    earlier = Window.partitionBy("of").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    before = written(spark, in_runs(rows.select("doc_id", "source")).groupBy("of", "run").count().select(
        F.col("of").alias("before_of"), F.col("run").alias("before_run"), F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")), "source-runs")

    def in_places(rows: DataFrame) -> DataFrame:
        place = F.col("before") + F.row_number().over(Window.partitionBy("of", "run").orderBy("size", "doc_id"))
        same = F.col("of").eqNullSafe(F.col("before_of")) & (F.col("run") == F.col("before_run"))
        return in_runs(rows).join(before, same).withColumn("place", place)

    def copies(offset: F.Column) -> F.Column:
        rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
        return (F.floor(rate * F.col("place") + offset) - F.floor(rate * (F.col("place") - 1) + offset)).cast("int")

    drawn = [F.pmod(F.xxhash64("of", F.lit(seed), F.lit(i)), F.lit(1 << 20)) / (1 << 20) for i in range(OFFSETS)]
    totals = in_places(rows.select("doc_id", "source", "size")).groupBy("of", "target").agg(
        *[F.sum(copies(u) * F.col("size")).alias(f"taken_{i}") for i, u in enumerate(drawn)])
    offsets = written(spark, totals.select(F.col("of").alias("offset_of"), F.array_min(F.array(*[
        F.struct(F.abs(F.col(f"taken_{i}") - F.col("target")), u.alias("offset")) for i, u in enumerate(drawn)]))["offset"].alias("offset")), "source-offsets")
    return (
        in_places(rows).join(offsets, F.col("of").eqNullSafe(F.col("offset_of")))
        .withColumn("copies", copies(F.col("offset"))).select(*rows.columns, "source_size", "target", "copies")
    )


def cycle_weights(sizes: DataFrame) -> DataFrame:
    """``sizes`` with the weights of ``CYCLE`` in order of source, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, CYCLE)), (place % len(CYCLE) + 1).cast("int")))


def mix_sources(docs: DataFrame) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, in the columns of ``docs``."""
    targets = source_targets(cycle_weights(source_sizes(sized(docs))))
    taken = with_copies(sized(docs, F.struct("*").alias("row")), targets)
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix takes of every document: doc_id, size, source_size, target and taken, in words."""
    rows = written(spark, sized(documents(spark, tables_dir)), "document-sizes")
    taken = with_copies(rows, source_targets(cycle_weights(source_sizes(rows))))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")
