"""Ranked search: the documents that match each of many queries best, found with two trees.

1. Documents become vectors of the queries' terms. Counts over all of them give the weight of each term.
2. Queries and documents are both arranged in trees. A node of documents holds, for each term, the most that
   one of them can gain from it; a node of queries holds the terms of all of them. The sum over
   the terms of both nodes bounds every score between them.
3. A pair of nodes whose bound is below the weakest of the queries' lowest kept scores can't change a result
   and is left out with all its documents and queries. Other pairs are divided, down to single ones.
4. Each task returns the best of its documents, and the best of those are the result.

Queries are taken in blocks of bounded size, each in one pass over the documents, so no task holds
more than a block however many queries there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paneldrift.llm.contamination import benchmark_table
from paneldrift.llm.tables import documents, written
from paneldrift.llm.text import ALNUM, slices, spread, text_bytes, word_hashes
from paneldrift.session import ship_package

TOP = 10
#: Bytes of query texts in a block.
BLOCK_BYTES = 1_000_000
#: Nodes or documents below a node of documents, and nodes or queries below one of queries.
DOCUMENTS_BELOW, QUERIES_BELOW = 16, 8
#: Documents in one tree.
TREE = 4096


def text_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of each text, repeats included, and where each text's begin."""
    return word_hashes(*text_bytes(column), ALNUM)[:2]


def term_vectors(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """doc_id, size (terms with repeats) and, for the given terms (ascending hashes), numbers and counts."""
    ship_package(docs.sparkSession)
    names = ["doc_id", "size", "terms", "counts"]

    def vectors(batches):
        for batch in batches:
            for part in slices(batch):
                hashes, starts = text_terms(part.column("text"))
                code = np.searchsorted(terms, hashes)
                known = np.flatnonzero(np.append(terms, np.uint64(0))[code] == hashes) if len(terms) else code[:0]
                text = np.searchsorted(starts, known, "right") - 1
                held, counts = np.unique(text * len(terms) + code[known], return_counts=True)
                text, code = np.divmod(held, max(1, len(terms)))
                at = pa.array(np.searchsorted(text, np.arange(len(part) + 1)).astype(np.int32))
                lists = (pa.ListArray.from_arrays(at, pa.array(x.astype(np.int32))) for x in (code, counts))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(starts)), *lists], names)

    return docs.select("doc_id", "text").mapInArrow(vectors, "doc_id bigint, size bigint, terms array<int>, counts array<int>")


@dataclass(frozen=True)
class QueryTree:
    """Levels of nodes, single queries first; a node holds the terms of the nodes below it."""

    order: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]

    @staticmethod
    def of(terms: np.ndarray, starts: np.ndarray, common: np.ndarray) -> QueryTree:
        """``common`` tells in how many documents each term is. Queries that share common terms lie together."""
        first = [sorted(terms[a:b], key=lambda t: (-common[t], t)) for a, b in zip(starts, starts[1:])]
        order = np.array(sorted(range(len(first)), key=lambda i: first[i]), np.int64)
        below, levels = [np.array(first[i]) for i in order], []
        while True:
            levels.append((np.concatenate(below), np.cumsum([0, *map(len, below)])))
            if len(below) <= QUERIES_BELOW:
                return QueryTree(order, levels)
            below = [np.unique(np.concatenate(below[i : i + QUERIES_BELOW])) for i in range(0, len(below), QUERIES_BELOW)]


class Search:
    """The best documents so far of each query of a tree, from the documents added."""

    def __init__(self, tree: QueryTree, weights: np.ndarray, count: int = TOP):
        self.tree, self.weights = tree, weights
        self.scores = np.zeros((len(tree.order), count), np.int64)
        self.ids = np.full((len(tree.order), count), np.iinfo(np.int64).max)
        self.gains = np.zeros((DOCUMENTS_BELOW, len(weights)), np.int64)
        self._weigh()

    def _weigh(self) -> None:
        """The least score of each query that can still change its result, and the least of those below each node."""
        self.weakest = [np.maximum(self.scores[:, -1], 1)]
        for _ in self.tree.levels[1:]:
            below = self.weakest[-1]
            self.weakest.append(np.minimum.reduceat(below, np.arange(0, len(below), QUERIES_BELOW)))

    def add(self, ids: np.ndarray, starts: np.ndarray, terms: np.ndarray, gains: np.ndarray) -> None:
        """Documents with their terms and what each term gains a query that has it; every document has a term."""
        self.doc_ids, self.starts, self.terms, self.worth = ids, starts, terms, gains * self.weights[terms]
        top = len(self.tree.levels) - 1
        self._visit(0, len(ids), top, np.arange(len(self.tree.levels[top][1]) - 1))

    def _bounds(self, a: int, b: int, step: int, level: int, nodes: np.ndarray) -> np.ndarray:
        """For each run of ``step`` documents from ``a`` to ``b`` and each query node, the most that a pair can score."""
        low, high = self.starts[a], self.starts[b]
        run = np.repeat(np.arange(b - a) // step, np.diff(self.starts[a : b + 1]))
        terms = self.terms[low:high]
        np.maximum.at(self.gains, (run, terms), self.worth[low:high])
        held, starts = self.tree.levels[level]
        size = starts[nodes + 1] - starts[nodes]
        node, place = spread(size)
        found = np.add.reduceat(self.gains[: run[-1] + 1, held[starts[nodes][node] + place]], np.cumsum(size) - size, axis=1)
        self.gains[run, terms] = 0
        return found

    def _visit(self, a: int, b: int, level: int, nodes: np.ndarray) -> None:
        step = 1
        while step * DOCUMENTS_BELOW < b - a:
            step *= DOCUMENTS_BELOW
        bounds = self._bounds(a, b, step, level, nodes)
        if step == 1 and level == 0:
            return self._keep(self.doc_ids[a:b], nodes, bounds)
        for i, first in enumerate(range(a, b, step) if step > 1 else [a]):
            # Single documents go on together until the queries are single too.
            bound = bounds[i] if step > 1 else bounds.max(0)
            left = nodes[bound >= self.weakest[level][nodes]]
            if not len(left):
                continue
            if level:
                left = (left[:, None] * QUERIES_BELOW + np.arange(QUERIES_BELOW)).ravel()
                left = left[left < len(self.weakest[level - 1])]
            self._visit(first, min(first + step, b) if step > 1 else b, max(0, level - 1), left)

    def _keep(self, ids: np.ndarray, queries: np.ndarray, scores: np.ndarray) -> None:
        better = (scores >= self.weakest[0][queries]).any(0)
        queries, scores = queries[better], scores.T[better]
        if len(queries):
            scores = np.hstack([self.scores[queries], scores])
            ids = np.hstack([self.ids[queries], np.broadcast_to(ids, (len(queries), len(ids)))])
            first = np.lexsort((ids, -scores))[:, : self.scores.shape[1]]
            self.scores[queries], self.ids[queries] = (np.take_along_axis(x, first, 1) for x in (scores, ids))
            self._weigh()


def _best(vectors: DataFrame, tree: QueryTree, weights: np.ndarray, texts: int, total: int, top: int) -> DataFrame:
    """query (its number), doc_id and score of each task's best documents."""

    def search(batches: Iterator[pa.RecordBatch]):
        found = Search(tree, weights, top)
        for batch in batches:
            size, terms = batch.column("size").to_numpy(), batch.column("terms")
            starts = terms.offsets.to_numpy().astype(np.int64)
            starts, code = starts - starts[0], terms.flatten().to_numpy()
            count = batch.column("counts").flatten().to_numpy().astype(np.int64)
            length = 10 + 90 * size * texts // total
            gain = 10**9 * count // (1000 * count + 8 * np.repeat(length, np.diff(starts)))
            # Documents with the same most frequent term and a like length share a node.
            most = np.maximum.reduceat(count << 32 | code, starts[:-1]) & 0xFFFFFFFF
            order = np.lexsort((length, most))
            for a in range(0, len(order), TREE):
                docs = order[a : a + TREE]
                sizes = starts[docs + 1] - starts[docs]
                doc, place = spread(sizes)
                at = starts[docs][doc] + place
                found.add(batch.column("doc_id").to_numpy()[docs], np.concatenate([[0], np.cumsum(sizes)]), code[at], gain[at])
        query, place = np.nonzero(found.scores)
        yield pa.RecordBatch.from_arrays(
            [pa.array(tree.order[query]), pa.array(found.ids[query, place]), pa.array(found.scores[query, place])], ["query", "doc_id", "score"])

    return vectors.where("size(terms) > 0").mapInArrow(search, "query bigint, doc_id bigint, score bigint")


def ranked_search(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """item_id, rank, doc_id and score of the ``top`` documents that match each query best.

    ``queries`` has item_id and text. Terms are runs of letters, digits and characters beyond ASCII, A to Z in
    lower case. A document scores, for each term of the query that it has, the term's weight (larger the fewer
    documents have it) times its share, which grows with its count and shrinks with the document's length. All of it
    is whole-number arithmetic, so results repeat exactly. Only scores above 0 count; equal ones are
    ranked by doc_id.

    A null, empty or wordless text has no terms: such a query finds nothing, and such a document is not counted.
    Rows of ``queries`` that share an item_id, null included, are one query with the terms of all. A document that
    stands in several rows is counted and ranked as often. Rows of ``docs`` without doc_id take no part. Other
    columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.where("doc_id is not null")
    kind = queries.schema["item_id"].dataType.simpleString()
    queries = queries.groupBy("item_id").agg(F.concat_ws(" ", F.collect_list("text")).alias("text"))
    blocks = -(-(queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES)
    found = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id bigint, score bigint")
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        hashes, starts = text_terms(rows["text"])
        terms = np.unique(hashes)
        held = [np.unique(np.searchsorted(terms, hashes[a:b])) for a, b in zip(starts, starts[1:])]
        rows, held = rows.filter(pa.array([len(x) > 0 for x in held], pa.bool_())), [x for x in held if len(x)]
        if not held:
            continue
        vectors = written(spark, term_vectors(docs, terms), "term-vectors")
        texts, total = vectors.agg(F.count_if(F.col("size") > 0), F.sum("size")).first()
        if not total:
            continue
        counts = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
        common = np.zeros(len(terms), np.int64)
        common[counts["term"].to_numpy()] = counts["count"].to_numpy()
        weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * n + 1))) for n in common.tolist()])
        tree = QueryTree.of(np.concatenate(held), np.cumsum([0, *map(len, held)]), common)
        names = spark.createDataFrame(pa.table({"query": np.arange(len(rows)), "item_id": rows["item_id"]}))
        best = _best(vectors, tree, weights, texts, total, top)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        found = found.unionByName(best.join(names, "query").select("item_id", "rank", "doc_id", "score"))
    return found


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark text best."""
    return ranked_search(documents(spark, tables_dir), benchmark_table(spark, tables_dir))
