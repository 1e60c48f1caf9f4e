"""Hard negatives for contrastive training: per anchor, rows of other labels that score nearly as high as its positives.

Anchors meet all rows in blocks of both. A block keeps only what can be in the result: first each anchor's
highest-scoring rows of its own label, then, once the score windows below these are known, the first rows of
other labels in each window. The pairs that are kept are shuffled by anchor and sorted within
partitions by (anchor, descending score, id), a secondary sort. An iterator reads them in that order: a positive
opens a window, and the rows after it are its negatives until the window is full. No anchor's pairs are
ever held together, and no shuffle holds all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paneldrift.llm.tables import written
from paneldrift.session import ship_package

POSITIVES = 5
NEGATIVES = 3
#: A negative scores at least the first and at most the second percentage of its positive's score.
WINDOW = 50, 95
#: Steps into which one unit of a vector's component is divided, so that scores are exact whole numbers.
STEPS = 256
#: Anchors and rows compared in one block.
ANCHORS, ROWS = 1024, 4096

_NONE = np.iinfo(np.int64).min


def whole_vectors(column: pa.Array) -> np.ndarray:
    """One row of whole numbers per vector; shorter vectors are filled up with zeros."""
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), sizes.max(initial=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return np.floor(STEPS * out)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of ``a`` with those of ``b``, in 64-bit arithmetic."""
    if a.shape[1] != b.shape[1]:
        width = max(a.shape[1], b.shape[1])
        a, b = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))
    if a.shape[1] * np.abs(a).max(initial=0) * np.abs(b).max(initial=0) < 2**53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def highest(scores: np.ndarray, count: int) -> np.ndarray:
    """Marks the ``count`` highest scores of each row, the first ones among equals; never one that is ``_NONE``."""
    if scores.shape[1] <= count:
        return scores != _NONE
    least = np.partition(scores, -count, axis=1)[:, -count, None]
    above, equal = scores > least, scores == least
    return (above | equal & (np.cumsum(equal, axis=1) <= count - above.sum(1, keepdims=True))) & (scores != _NONE)


def _own_label(scores, anchors: pa.Table, rows: pa.Table) -> np.ndarray:
    label, ids = (np.equal.outer(anchors[c].to_numpy(), rows[c].to_numpy()) for c in ("label", "vec_id"))
    return highest(np.where(label & ~ids, scores, _NONE), POSITIVES)


def _other_labels(scores, anchors: pa.Table, rows: pa.Table) -> np.ndarray:
    other = np.not_equal.outer(anchors["label"].to_numpy(), rows["label"].to_numpy())
    windows, kept = anchors["positives"].to_pylist(), np.zeros(scores.shape, bool)
    for i in range(POSITIVES):
        # No score lies between 50 % and 95 % of a negative one, which stands for a positive that isn't there.
        positive = np.array([w[i] if i < len(w) else -1 for w in windows])[:, None]
        inside = other & (100 * scores >= WINDOW[0] * positive) & (100 * scores <= WINDOW[1] * positive)
        kept |= highest(np.where(inside, scores, _NONE), NEGATIVES)
    return kept


def scored_pairs(rows: DataFrame, anchors: DataFrame, choose: Callable) -> DataFrame:
    """anchor_id, vec_id and score of the pairs that ``choose`` marks in each block of anchors and rows."""
    blocks, parts = (-(-x.count() // size) or 1 for x, size in ((anchors, ANCHORS), (rows, ROWS)))
    of = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1))).alias
    met = anchors.select("*", F.lit(True).alias("anchor"), of(blocks)("block"), every(parts)("part")).unionByName(
        rows.select("*", F.lit(False).alias("anchor"), every(blocks)("block"), of(parts)("part")), allowMissingColumns=True)

    def meet(block: pa.Table) -> pa.Table:
        block = block.sort_by("vec_id")
        first, second = (block.filter(x) for x in (block["anchor"], pc.invert(block["anchor"])))
        scores = inner_products(*(whole_vectors(x["embedding"].combine_chunks()) for x in (first, second)))
        one, other = np.nonzero(choose(scores, first, second))
        return pa.table({"anchor_id": first["vec_id"].take(one), "vec_id": second["vec_id"].take(other), "score": scores[one, other]})

    return met.groupBy("block", "part").applyInArrow(meet, "anchor_id bigint, vec_id bigint, score bigint")


def _negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads pairs by anchor, highest score first, and gives each positive its first negatives."""
    low, high = WINDOW
    anchor, windows = None, []
    for batch in batches:
        found = []
        for of, row, score, negative in zip(*(batch.column(c).to_pylist() for c in ("anchor_id", "vec_id", "score", "negative"))):
            if of != anchor:
                anchor, windows = of, []
            if not negative:
                windows.append([row, score, 0])
                continue
            windows = [w for w in windows if w[2] < NEGATIVES and 100 * score >= low * w[1]]
            for window in windows:
                if 100 * score <= high * window[1]:
                    window[2] += 1
                    found.append((of, window[0], window[2], row, window[1], score))
        columns = zip(*found) if found else [[]] * 6
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)],
            ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])


def hard_negatives(vectors: DataFrame, anchor: Column) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``vectors`` has vec_id, label and embedding; ``anchor`` tells which of its rows are anchors. Scores are inner
    products of whole numbers (components times 256, rounded down), in 64-bit arithmetic. The highest come
    first, equal ones by vec_id. An anchor's positives are its first five other rows of the same label.
    Each gets the first three rows of other labels that score 50 to 95 % of what it does; there may be
    fewer or none.

    Rows with a null in vec_id, label or vector, or a component that is null or not finite, take no part. Of
    rows that share a vec_id the one with the smallest label, then vector, counts. Vectors of different length are
    compared as if the shorter one ended in zeros. Other columns are not read.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    rows = whole.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
    rows = written(spark, rows, "vectors")
    anchors = rows.where(anchor)

    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    positives = scored_pairs(rows, anchors, _own_label).withColumn("place", F.row_number().over(order))
    positives = written(spark, positives.where(F.col("place") <= POSITIVES).drop("place"), "positives")
    scores = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("score").alias("positives"))
    negatives = scored_pairs(rows, written(spark, anchors.join(scores, "vec_id"), "anchors"), _other_labels)

    pairs = positives.withColumn("negative", F.lit(False)).union(negatives.withColumn("negative", F.lit(True)))
    return pairs.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "vec_id").mapInArrow(
        _negatives, "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")
