"""Benchmark texts found in training documents with a positional inverted index.

The index is sharded by document: each task stores, for the documents it holds, the ascending word
positions of every term that the benchmark uses. A phrase is looked up as search engines do it: the
posting list of its rarest term gives the candidate places, and the lists of its other terms, shifted
by their place in the phrase and taken from rare to frequent, are intersected with them. No posting
is shuffled. The benchmark's phrases go to every task, in blocks of bounded size: a benchmark larger than
one block is looked up block by block, and the words that any block hits are united per document.

Phrases are all runs of ten consecutive words of a benchmark text, or the whole text if it is shorter.
A proximity match has every word of the phrase at most ``SLOP`` places away from where the phrase
has it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneldrift.llm.tables import documents
from paneldrift.llm.text import ALNUM, shingles, slices, spread, text_bytes, word_hashes
from paneldrift.session import ship_package

PHRASE_WORDS = 10
SLOP = 2
#: Characters of benchmark text that the driver and each task hold at once; one longer text is a block of its own.
BLOCK_CHARS = 4_000_000


@dataclass(frozen=True)
class Phrases:
    """Different phrases of a benchmark: numbers of their terms (-1 beyond their end), and who has them."""

    terms: np.ndarray
    words: np.ndarray
    item_ids: list[str]
    items: np.ndarray
    of: np.ndarray


def benchmark_phrases(benchmark: DataFrame, width: int = PHRASE_WORDS) -> Phrases:
    """Phrases of a benchmark (item_id, text). Null, empty and wordless texts have none."""
    rows = benchmark.select(F.col("item_id").cast("string"), "text").toArrow().combine_chunks()
    ids = [x if x is not None else "" for x in rows.column("item_id").to_pylist()]
    data, starts = text_bytes(rows.column("text"))
    hashes, at, _ = word_hashes(data, starts, ALNUM)
    terms, codes = np.unique(hashes, return_inverse=True)
    phrase, first = shingles(hashes, at, width)
    item, place = spread(np.diff(first))
    begin = at[:-1][item] + place
    keep, number = np.unique(phrase, return_index=True, return_inverse=True)[1:]
    index = begin[keep][:, None] + np.arange(width)
    padded = np.append(codes, np.full(width, -1))
    words = np.where(index < at[1:][item[keep]][:, None], padded[index], -1)
    return Phrases(terms, words, ids, item, number)


def benchmark_blocks(benchmark: DataFrame) -> list[DataFrame]:
    """The benchmark's rows in blocks of about ``BLOCK_CHARS`` characters."""
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_CHARS))
    if blocks == 1:
        return [benchmark]
    return [benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i) for i in range(blocks)]


class Postings:
    """Positions of each benchmark term in some documents, laid end to end with gaps between documents."""

    def __init__(self, hashes: np.ndarray, starts: np.ndarray, phrases: Phrases, gap: int = PHRASE_WORDS + SLOP):
        text, place = spread(np.diff(starts))
        position = starts[:-1][text] + gap * text + place
        code = np.searchsorted(phrases.terms, hashes)
        known = code < len(phrases.terms)
        known[known] = phrases.terms[code[known]] == hashes[known]
        order = np.argsort(code[known].astype(np.int32), kind="stable")
        self.positions = position[known][order]
        self.starts = np.searchsorted(code[known][order], np.arange(len(phrases.terms) + 1))

    def matches(self, phrase: np.ndarray, slop: int) -> np.ndarray:
        """Where the phrase begins, every word within ``slop`` places of its own."""
        terms = phrase[phrase >= 0]
        sizes = self.starts[terms + 1] - self.starts[terms]
        order = np.argsort(sizes, kind="stable")
        begin = None
        for i in order:
            places = self.positions[self.starts[terms[i]] : self.starts[terms[i] + 1]] - i
            if begin is None:
                begin = places if not slop else np.unique(places[:, None] + np.arange(-slop, slop + 1))
            else:
                near = np.searchsorted(places, begin - slop)
                begin = begin[(near < len(places)) & (places[np.minimum(near, len(places) - 1)] <= begin + slop)]
            if not len(begin):
                break
        return begin

    def possible(self, phrases: Phrases) -> np.ndarray:
        """Phrases all of whose terms occur."""
        there = np.append(np.diff(self.starts) > 0, True)
        return np.flatnonzero(there[phrases.words].all(1))


def text_matches(column: pa.Array, phrases: Phrases, slop: int = 0) -> tuple[np.ndarray, ...]:
    """Words per text, the text and place of every hit word, and every (text, item) with an exact and with any match."""
    data, starts = text_bytes(column)
    hashes, at, _ = word_hashes(data, starts, ALNUM)
    gap = PHRASE_WORDS + SLOP
    postings = Postings(hashes, at, phrases, gap)
    home = at[:-1] + gap * np.arange(len(at) - 1)
    edges = np.zeros(int(at[-1]) + gap * len(at) + 1, np.int32)
    exact, loose = [], []
    by_phrase = np.argsort(phrases.of, kind="stable")
    bounds = np.searchsorted(phrases.of[by_phrase], np.arange(len(phrases.words) + 1))
    for p in postings.possible(phrases):
        items = phrases.items[by_phrase[bounds[p] : bounds[p + 1]]]
        begin = postings.matches(phrases.words[p], 0)
        if len(begin):
            edges[begin] += 1
            edges[begin + (phrases.words[p] >= 0).sum()] -= 1
            exact += [(t, i) for t in set(np.searchsorted(home, begin, "right") - 1) for i in items]
        if slop:
            begin = postings.matches(phrases.words[p], slop)
            loose += [(t, i) for t in set(np.searchsorted(home, begin + slop, "right") - 1) for i in items]
    hit = np.flatnonzero(np.cumsum(edges) > 0)
    text = np.searchsorted(home, hit, "right") - 1
    return np.diff(at), text, hit - home[text], set(exact), set(loose)


def block_matches(docs: DataFrame, block: DataFrame, slop: int) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, row_key): doc_id, row_key, n_words, places of hit words, items and near_items."""
    phrases = docs.sparkSession.sparkContext.broadcast(benchmark_phrases(block))

    def search(batches):
        known = phrases.value
        for batch in batches:
            for part in slices(batch):
                words, text, place, exact, loose = text_matches(part.column("text"), known, slop)
                items, near = ([set() for _ in range(len(part))] for _ in range(2))
                for found, pairs in ((items, exact), (near, loose)):
                    for row, item in pairs:
                        found[row].add(known.item_ids[item])
                hits = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(part) + 1)), pa.int32()), pa.array(place, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("row_key"), pa.array(words), hits, pa.array([sorted(x) for x in items], pa.list_(pa.string())),
                     pa.array([sorted(y - x) for x, y in zip(items, near)], pa.list_(pa.string()))],
                    ["doc_id", "row_key", "n_words", "hits", "items", "near_items"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", "row_key").mapInArrow(
        search, f"doc_id {kind}, row_key bigint, n_words bigint, hits array<bigint>, items array<string>, near_items array<string>")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, slop: int = SLOP) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_hit (words inside exact matches), items and near_items.

    ``items`` lists the item_ids with an exact match as text, sorted; ``near_items`` those with a proximity
    match only. A null text has no words. An item without an id counts under an empty one. Other columns
    are not read.
    """
    ship_package(docs.sparkSession)
    first, *others = benchmark_blocks(benchmark)
    rows = docs.select("doc_id", "text", (F.xxhash64("doc_id", "text") if others else F.lit(0).cast("bigint")).alias("row_key"))
    found = block_matches(rows, first, slop)
    if others:
        more = reduce(DataFrame.union, [block_matches(rows, block, slop) for block in others])
        united = lambda name: F.array_distinct(F.flatten(F.collect_set(name))).alias(f"more_{name}")
        more = more.where("size(items) + size(near_items) > 0").groupBy("row_key").agg(*map(united, ("hits", "items", "near_items")))
        both = lambda name: F.array_sort(F.array_union(name, F.coalesce(f"more_{name}", F.array())))
        found = found.join(more, "row_key", "left").select("doc_id", "n_words", *(both(c).alias(c) for c in ("hits", "items", "near_items")))
        found = found.withColumn("near_items", F.array_except("near_items", "items"))
    return found.select("doc_id", "n_words", F.size("hits").cast("bigint").alias("n_hit"), "items", "near_items")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, without an exact match of the benchmark."""
    spark = docs.sparkSession
    ship_package(spark)
    blocks = benchmark_blocks(benchmark)
    if len(blocks) > 1:
        key = F.xxhash64("doc_id", "text")
        rows = docs.select("doc_id", "text", key.alias("row_key"))
        hit = reduce(DataFrame.union, [block_matches(rows, block, 0).where("size(hits) > 0").select("row_key") for block in blocks])
        return docs.join(hit, key == hit["row_key"], "left_anti")
    phrases = spark.sparkContext.broadcast(benchmark_phrases(benchmark))

    def clean(batches):
        for batch in batches:
            for part in slices(batch):
                hits = np.bincount(text_matches(part.column("text"), phrases.value)[1], minlength=len(part))
                yield part.filter(pa.array(hits == 0))

    return docs.mapInArrow(clean, docs.schema)


def benchmark_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how much of it repeats benchmark texts, and a digest of the items it repeats."""
    found = benchmark_matches(documents(spark, tables_dir), benchmark_table(spark, tables_dir))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("bigint").alias("n_near_items"),
    )
