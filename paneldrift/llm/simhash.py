"""Near-duplicate documents by SimHash: 64-bit fingerprints that differ in at most two bits.

1. Each bit of a document's fingerprint is the majority of that bit over the hashes of its three-word shingles.
2. Fingerprints that differ in two bits agree on one of any three groups of bits. They are dealt out by
   each of three runs of bits; those with equal runs meet in a bucket. A bucket with too many different
   fingerprints is dealt out again by three runs of the bits that are left, and so on. Once twelve
   bits are left a bucket can't be too large, so no bucket is capped and no link is lost.
3. Buckets are compared bit-sliced: a word holds one bit of 64 fingerprints, and counters made of such
   words add up 64 distances at once. Words whose 64 distances all exceed the radius are abandoned.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from paneldrift.llm.graph import components
from paneldrift.llm.tables import documents, written
from paneldrift.llm.text import per_text, signed, slices, spread
from paneldrift.session import ship_package

SHINGLE_WORDS = 3
SEED = 42
#: Linked fingerprints differ in this many bits at most.
RADIUS = 2
#: Different fingerprints in a bucket, at most; a power of two.
BUCKET = 4096
#: Planes of bits compared before words are abandoned.
STEP = 8

_FULL = ~np.uint64(0)
_LANES = np.uint64(0x0101010101010101)


def shingle_hashes(text: bytes, width: int = SHINGLE_WORDS) -> np.ndarray:
    """XXH64 of every ``width`` consecutive words, joined by spaces; of all words if there are fewer."""
    words = text.lower().split()
    runs = zip(*(words[i:] for i in range(width))) if len(words) >= width else [words] if words else []
    return np.fromiter(map(xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), np.uint64)


def majority_bits(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per text, the bits that more than half of its hashes have. A text without hashes has none."""
    n = np.diff(starts)
    # Eight counters of eight bits fit into a word, so that up to 255 hashes are added at once.
    chunks = -(-n // 255)
    text, place = spread(chunks)
    first, of = starts[:-1][text] + 255 * place, np.concatenate([[0], np.cumsum(chunks)])
    out = np.zeros(len(n), np.uint64)
    if not len(hashes):
        return out
    for bit in range(8):
        sums = np.add.reduceat(hashes >> np.uint64(bit) & _LANES, first).view(np.uint8).reshape(-1, 8)
        for byte in range(8):
            count = per_text(np.add, sums[:, byte].astype(np.int64), of)
            out |= (2 * count > n).astype(np.uint64) << np.uint64(8 * byte + bit)
    return out


def text_fingerprints(column: pa.Array) -> np.ndarray:
    """The fingerprint of each text; zero for a text without words."""
    hashes = [shingle_hashes(x or b"") for x in column.cast(pa.large_binary()).to_pylist()]
    return majority_bits(np.concatenate([np.zeros(0, np.uint64), *hashes]), np.cumsum([0, *map(len, hashes)]))


def close_pairs(prints: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """All places i < j whose fingerprints differ in at most ``radius`` bits (1 or more)."""
    n = len(prints)
    width = -(-n // 64)
    bits = np.zeros((64 * width, 64), np.uint8)
    bits[:n] = np.unpackbits(prints.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)
    own = np.where(bits[:n].T > 0, _FULL, np.uint64(0))
    one, word = np.nonzero(np.arange(width) >= np.arange(n)[:, None] // 64)
    # A lane is over once its distance exceeds the radius. Places up to one's own and beyond the end begin so.
    lane = np.uint64(2) << (one % 64).astype(np.uint64)
    over = np.where(word == one // 64, lane - np.uint64(1), np.uint64(0))
    if n % 64:
        over[word == width - 1] |= _FULL << np.uint64(n % 64)
    # Counters begin as far from overflowing as the radius allows.
    size = radius.bit_length()
    counters = [np.where((2**size - 1 - radius) >> i & 1, _FULL, np.uint64(0)).repeat(len(one)) for i in range(size)]
    for at in range(64):
        if at % STEP == 0:
            open_ = over != _FULL
            one, word, over, counters = one[open_], word[open_], over[open_], [c[open_] for c in counters]
        carry = planes[at][word] ^ own[at][one]
        for c in counters:
            c ^= carry
            carry &= ~c
        over |= carry
    open_ = np.flatnonzero(over != _FULL)
    where, place = np.nonzero(np.unpackbits((~over[open_]).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return one[open_][where], 64 * word[open_][where] + place


def first_linked(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` places, the first that links connect it to."""
    root = np.arange(n)
    while True:
        low = root.copy()
        np.minimum.at(low, i, root[j])
        np.minimum.at(low, j, root[i])
        low = low[low]
        if (low == root).all():
            return root
        root = low


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from each document to the first that it is connected to; rows arrive sorted by bucket."""

    def found(rows: pa.Table) -> pa.RecordBatch:
        prints = rows["fingerprint"].to_numpy().astype(np.int64).view(np.uint64)
        root = first_linked(len(prints), *close_pairs(prints))
        apart = np.flatnonzero(root != np.arange(len(root)))
        ids = rows["doc_id"].combine_chunks()
        return pa.RecordBatch.from_arrays([ids.take(pa.array(apart)), ids.take(pa.array(root[apart]))], ["a", "b"])

    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, rows]) if held else rows
        while len(held) >= 2 * BUCKET:
            # Whole buckets are compared together; what is found between buckets is a link as well.
            mask, value = (held[c][: 2 * BUCKET].to_numpy() for c in ("mask", "value"))
            cut = int(np.flatnonzero((mask[1:] != mask[:-1]) | (value[1:] != value[:-1]))[-1]) + 1
            yield found(held[:cut])
            held = held[cut:]
    if held:
        yield found(held)


def _thirds(mask: int) -> list[int]:
    """``mask`` with each of three runs of its unset bits added, as signed numbers."""
    unset = [i for i in range(64) if not mask >> i & 1]
    cuts = [len(unset) * k // 3 for k in range(4)]
    return [mask | sum(1 << i for i in unset[a:b]) for a, b in zip(cuts, cuts[1:])]


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all close fingerprints; ``prints`` has a doc_id for each different fingerprint."""
    spark = prints.sparkSession
    kind = prints.schema["doc_id"].dataType.simpleString()
    number = lambda x: F.lit(x - 2**64 if x >> 63 else x).cast("bigint")
    masks, rows, links = [0], prints.select("doc_id", "fingerprint", F.lit(0).cast("bigint").alias("mask")), None
    while True:
        finer = F.create_map(*(c for m in masks for c in (number(m), F.array(*map(number, _thirds(m))))))
        dealt = rows.select("doc_id", "fingerprint", F.explode(finer[F.col("mask")]).alias("mask"))
        # The same bits can be reached in different order.
        dealt = dealt.distinct() if links else dealt
        dealt = dealt.withColumn("value", F.col("fingerprint").bitwiseAND(F.col("mask")))
        sizes = dealt.groupBy("mask", "value").count().where("count > 1")
        rows = written(spark, dealt.join(sizes, ["mask", "value"]), "buckets")
        small = rows.where(F.col("count") <= BUCKET).repartition("mask", "value").sortWithinPartitions("mask", "value")
        found = written(spark, small.drop("count").mapInArrow(_compare, f"a {kind}, b {kind}"), "close-links")
        links = links.union(found) if links else found
        rows = rows.where(F.col("count") > BUCKET)
        if rows.isEmpty():
            return links
        masks = sorted({x for m in masks for x in _thirds(m)})


def document_prints(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint (as a signed number) of every row."""
    ship_package(docs.sparkSession)

    def prints(batches):
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(signed(text_fingerprints(part.column("text"))))], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(prints, f"doc_id {kind}, fingerprint bigint")


def simhash_groups(docs: DataFrame) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id (the smallest doc_id reachable by links) of every row.

    Words are runs of anything but ASCII white space, A to Z in lower case. A document of fewer than three
    words has one shingle, all its words. A null, empty or blank text has the fingerprint zero, which is
    linked like any other. Repeated rows each get their row in the result. A row without doc_id gets the
    group of its fingerprint. Other columns are not read.
    """
    spark = docs.sparkSession
    prints = written(spark, document_prints(docs), "fingerprints")
    first = written(spark, prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "different-fingerprints")
    root = components(fingerprint_links(first.where("doc_id is not null")))
    of = first.join(root, first["doc_id"] == root["node"], "left").select("fingerprint", F.coalesce("root", "doc_id").alias("component_id"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return prints.join(written(spark, of, "fingerprint-groups"), "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints are linked."""
    return simhash_groups(documents(spark, tables_dir))
