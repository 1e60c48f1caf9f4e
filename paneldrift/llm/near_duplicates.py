"""Near-duplicate documents: sets of five-word shingles that share three quarters of their union.

1. Each document's set is sketched by rounds of hashed bin placement: in round i every shingle is thrown
   into one bin, with a value above those of earlier rounds, and bins keep their least value. Rounds go
   on until no bin is empty; from round T on, each round aims at one bin, so none can stay empty. Bins
   of two sketches agree as often as their sets overlap, and the number that agree is as concentrated
   as for independent samples.
2. Documents with equal sets are one class from here on, however many copies there are.
3. Bins are joined to bands. Classes that share a band are linked to the smallest one that has it,
   which gives candidate families without listing pairs.
4. The full sets of each family are compared in parts of bounded size, every pair of a part exactly.
   Families of one part are then done. Larger ones are dealt out twice, which ties their bulk together,
   and the classes that are still outside the bulk are compared with every part of the family.
5. Where more classes than a part holds are outside the bulk, the family is first split: two sets that
   share 75 % have one of their rarest shingles in common, so only classes connected by these stay together.
   Documents that merely share a frequent half fall apart there and are never compared.

Two documents that share 75 % of their shingles have a common band with a probability of 99.998 %.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paneldrift.llm.graph import components
from paneldrift.llm.tables import documents, written
from paneldrift.llm.text import SPACED, mix, per_text, shingles, signed, slices, text_bytes, word_hashes
from paneldrift.session import ship_package

BANDS, BAND_BINS = 40, 5
BINS = BANDS * BAND_BINS
#: A pair is linked if its common shingles are at least this percentage of all its shingles.
PERCENT = 75
#: Classes compared with one another in one task at a time.
PART = 512


def distinct_shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's different shingles, ascending, and where each text's begin."""
    data, starts = text_bytes(column)
    words, of, _ = word_hashes(data, starts, SPACED)
    hashes, at = shingles(words, of)
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(at)))


def sketch(hashes: np.ndarray, starts: np.ndarray, bins: int = BINS) -> np.ndarray:
    """One row of ``bins`` values per set; rows of empty sets are all ones."""
    count = len(starts) - 1
    out = np.full(count * bins, ~np.uint64(0))
    text = np.repeat(np.arange(count), np.diff(starts))
    live = hashes
    for i in range(2 * bins):
        if not len(live):
            break
        thrown = mix(live + np.uint64((i * 0xD1342543DE82EF95 + 1) % 2**64))
        bin_ = (thrown >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32) if i < bins else np.uint64(i - bins)
        np.minimum.at(out, text * bins + np.asarray(bin_).astype(np.int64), np.uint64(i << 54) | mix(thrown) >> np.uint64(10))
        open_ = (out.reshape(count, bins) == ~np.uint64(0)).any(1)[text]
        live, text = live[open_], text[open_]
    return out.reshape(count, bins)


def document_sets(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, the identity of the shingle set (a, b), and its bands."""
    ship_package(docs.sparkSession)

    def sets(batches):
        for batch in batches:
            for part in slices(batch):
                hashes, starts = distinct_shingles(part.column("text"))
                first, second = (signed(per_text(np.add, mix(hashes + np.uint64(k)), starts)) for k in (1, 2))
                bands = np.zeros((len(part), BANDS), np.uint64)
                bins = sketch(hashes, starts).reshape(len(part), BANDS, BAND_BINS)
                for i in range(BAND_BINS):
                    bands = mix(bands + bins[:, :, i])
                bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(starts)), pa.array(first), pa.array(second),
                     pa.ListArray.from_arrays(np.arange(len(part) + 1, dtype=np.int32) * BANDS, pa.array(signed(bands).ravel()))],
                    ["doc_id", "n_shingles", "a", "b", "bands"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sets, f"doc_id {kind}, n_shingles bigint, a bigint, b bigint, bands array<bigint>")


def linked(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each set of a part, the index of the first set that it is connected to by links."""
    size = np.diff(starts)
    codes = np.unique(hashes, return_inverse=True)[1]
    shared = np.bincount(codes) > 1
    text = np.repeat(np.arange(len(size)), size)[shared[codes]]
    codes = (np.cumsum(shared) - 1)[codes[shared[codes]]]
    common = np.zeros((len(size), len(size)), np.float32)
    order = np.argsort(codes, kind="stable")
    text, codes = text[order], codes[order]
    width = 4096
    for low in range(0, int(codes[-1]) + 1 if len(codes) else 0, width):
        a, b = np.searchsorted(codes, (low, low + width))
        held = np.zeros((len(size), width), np.float32)
        held[text[a:b], codes[a:b] - low] = 1
        common += held @ held.T
    link = 100 * common >= PERCENT * (size[:, None] + size[None, :] - common)
    root = np.arange(len(size))
    while True:
        low = np.where(link, root[None, :], len(size)).min(1, initial=len(size))
        low = np.minimum(root, low)
        low = low[low]
        if (low == root).all():
            return root
        root = low


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from each class to the first that it is connected to in its part; rows arrive sorted by part."""
    part, ids, sets = None, [], []

    def found() -> pa.RecordBatch:
        starts = np.concatenate([[0], np.cumsum([len(x) for x in sets])])
        root = linked(np.concatenate(sets), starts)
        own = np.array(ids)
        apart = own != own[root]
        return pa.RecordBatch.from_arrays([pa.array(own[apart]), pa.array(own[root][apart])], ["a", "b"])

    for batch in batches:
        for rows in slices(batch):
            hashes, starts = distinct_shingles(rows.column("text"))
            for i, (of, doc) in enumerate(zip(rows.column("part").to_pylist(), rows.column("doc_id").to_pylist())):
                if of != part and ids:
                    yield found()
                    ids, sets = [], []
                part = of
                ids.append(doc)
                sets.append(hashes[starts[i] : starts[i + 1]])
    if ids:
        yield found()


def compared(docs: DataFrame, parts: DataFrame) -> DataFrame:
    """Exact links (a, b) within each part; ``parts`` has doc_id and part."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        docs.select("doc_id", "text").join(parts, "doc_id").repartition("part").sortWithinPartitions("part", "doc_id")
        .mapInArrow(_compare, f"a {kind}, b {kind}")
    )


def class_links(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Links (a, b) that connect every class of near-duplicates; ``classes`` has doc_id and bands."""
    spark = docs.sparkSession
    bands = classes.select("doc_id", F.explode("bands").alias("band"))
    centres = bands.groupBy("band").agg(F.min("doc_id").alias("centre"), F.count("*").alias("n")).where("n > 1")
    near = bands.join(centres, "band").where("doc_id != centre").select(F.col("doc_id").alias("a"), F.col("centre").alias("b"))
    family = components(near).withColumnsRenamed({"node": "doc_id", "root": "family"})
    size = family.groupBy("family").agg(F.ceil(F.count("*") / PART).alias("parts"))
    family = written(spark, family.join(size, "family"), "families")
    deals = F.when(F.col("parts") > 1, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    home = F.pmod(F.xxhash64("doc_id", "deal"), F.col("parts"))
    dealt = family.withColumn("deal", F.explode(deals)).select("doc_id", F.xxhash64("family", "deal", home).alias("part"))
    links = written(spark, compared(docs, dealt), "near-links")

    # Only large families are left: what is outside a family's largest component meets all of its parts.
    large = family.where("parts > 1")
    root = components(links.join(large, links["a"] == large["doc_id"], "left_semi"))
    large = written(spark, large.join(root, large["doc_id"] == root["node"], "left").select(
        "doc_id", "family", "parts", F.coalesce("root", "doc_id").alias("root")), "large-families")
    crowded = outside_bulk(large).groupBy("family").count().where(F.col("count") > PART).select("family")
    crowded = written(spark, crowded, "crowded-families")
    if not crowded.isEmpty():
        again = large.join(crowded, "family", "left_semi")
        split = rare_families(docs, again.select("doc_id", "family"))
        size = split.groupBy("family").agg(F.ceil(F.count("*") / PART).alias("parts"))
        split = split.join(size, "family").join(large.select("doc_id", "root"), "doc_id").select(large.columns)
        large = written(spark, large.join(crowded, "family", "left_anti").unionByName(split), "split-families")
    return links.union(written(spark, compared(docs, remaining_parts(large)), "rest-links"))


def outside_bulk(large: DataFrame) -> DataFrame:
    """doc_id, family and parts of classes outside their family's largest component (column root)."""
    bulk = large.groupBy("family", "root").count().groupBy("family").agg(F.max_by("root", F.struct("count", "root")).alias("bulk"))
    return large.join(bulk, "family").where("root != bulk").select("doc_id", "family", "parts")


def remaining_parts(large: DataFrame) -> DataFrame:
    """doc_id and part, so that every class outside a family's bulk shares a part with every class of the family."""
    outside = outside_bulk(large)
    blocks = outside.groupBy("family").agg(F.ceil(F.count("*") / PART).alias("blocks"))
    series = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))
    meets = outside.join(blocks, "family").select(
        "doc_id", "family", F.pmod(F.xxhash64("doc_id"), "blocks").alias("block"), series("parts").alias("home"))
    hosts = large.join(blocks, "family").select(
        "doc_id", "family", series("blocks").alias("block"), F.pmod(F.xxhash64("doc_id", F.lit(0)), "parts").alias("home"))
    return meets.union(hosts).select("doc_id", F.xxhash64("family", "block", "home").alias("part")).distinct()


def rare_families(docs: DataFrame, members: DataFrame) -> DataFrame:
    """doc_id and family, by shared rare shingles within the families of ``members`` (doc_id, family).

    Shingles are ordered by the classes of the family that have them. If two sets share 75 % of their union,
    the first quarter of each in that order, and one more, have a shingle in common: no link is lost. Classes
    that share none of theirs are left out.
    """
    def exploded(batches):
        for batch in batches:
            for part in slices(batch):
                hashes, starts = distinct_shingles(part.column("text"))
                row = pa.array(np.repeat(np.arange(len(part)), np.diff(starts)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(row), part.column("family").take(row), pa.array(signed(hashes))], ["doc_id", "family", "shingle"])

    spark = docs.sparkSession
    texts = docs.select("doc_id", "text").join(members, "doc_id")
    kind = {f.name: f.dataType.simpleString() for f in texts.schema}
    own = texts.select("doc_id", "family", "text").mapInArrow(exploded, f"doc_id {kind['doc_id']}, family {kind['family']}, shingle bigint")
    own = written(spark, own, "family-shingles")
    held = own.groupBy("family", "shingle").agg(F.count("*").alias("classes"))
    of = Window.partitionBy("doc_id")
    rank = F.row_number().over(of.orderBy("classes", "shingle"))
    first = own.join(held, ["family", "shingle"]).withColumns({"rank": rank, "size": F.count("*").over(of)})
    first = first.where(100 * (F.col("rank") - 1) <= (100 - PERCENT) * F.col("size")).where("classes > 1")
    first = written(spark, first.select("doc_id", "family", "shingle"), "rare-shingles")
    centres = first.groupBy("family", "shingle").agg(F.min("doc_id").alias("b"))
    near = first.join(centres, ["family", "shingle"]).select(F.col("doc_id").alias("a"), "b").distinct()
    return components(near).withColumnsRenamed({"node": "doc_id", "root": "family"})


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id (the smallest doc_id reachable by links) and kept, for every row.

    Words are runs of anything but ASCII white space, A to Z in lower case. A document of fewer than five
    words has one shingle, all its words. A null, empty or blank text has none and is linked with nothing.
    Rows that share a doc_id are taken for one document. Other columns are not read.
    """
    spark = docs.sparkSession
    sets = written(spark, document_sets(docs), "shingle-sets")
    full = sets.where("n_shingles > 0")
    first = written(spark, full.groupBy("a", "b").agg(F.min(F.struct("doc_id", "bands")).alias("first")).select("a", "b", "first.*"), "classes")
    root = written(spark, components(class_links(docs, first.select("doc_id", "bands"))), "components")
    of = first.join(root, first["doc_id"] == root["node"], "left").select("a", "b", F.coalesce("root", "doc_id").alias("component"))
    found = full.select("doc_id", "n_shingles", "a", "b").join(written(spark, of, "class-components"), ["a", "b"])
    rows = found.select("doc_id", "n_shingles", F.col("component").alias("component_id")).union(
        sets.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
    return rows.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, that with the smallest doc_id.

    Of rows that share a doc_id one stays, that with the first text. Rows without a doc_id all stay.
    """
    gone = near_duplicates(docs).where("not kept").select("doc_id")
    kept = docs.join(gone, "doc_id", "left_anti").select(docs.columns)
    repeated = written(docs.sparkSession, docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return kept
    one = kept.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(
        F.min_by(F.struct(*docs.columns), F.struct(F.coalesce("text", F.lit("")))).alias("row"))
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).union(one.select("row.*"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(documents(spark, tables_dir))
