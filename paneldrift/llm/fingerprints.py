"""Short fingerprints of texts whose difference tells how much of the text differs.

Every three consecutive bytes of a text are hashed to one of ``BUCKETS`` buckets. The fingerprint holds,
for each bucket, the quarter of all buckets that its count falls into, and the text's length on a
logarithmic scale. It is a string of hexadecimal digits: two for the length, then two per four buckets.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paneldrift.llm.tables import documents, written
from paneldrift.llm.text import slices, text_bytes
from paneldrift.session import ship_package

BUCKETS = 256
#: Difference at which two texts count as wholly unlike.
UNLIKE = 1.25 * BUCKETS
#: Each step of the length scale is so much longer than the one before.
LENGTH_STEP = 1.2

_DIGEST = "n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def digests(texts: list[str]) -> np.ndarray:
    """A row per text: its length code, then the quarter (0 to 3) of each bucket."""
    data, starts = text_bytes(pa.array(texts, pa.string()))
    size = np.diff(starts)
    triple = np.zeros(len(data), np.uint32)
    wide = data.astype(np.uint32)
    triple[:-2] = (wide[:-2] << 16) | (wide[1:-1] << 8) | wide[2:]
    bucket = (triple * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
    place = np.repeat(np.arange(len(texts)), size) * BUCKETS + bucket
    within = np.ones(len(data), bool)
    for last in (1, 2):
        within[(starts[1:] - last)[size >= last]] = False
    counts = np.bincount(place[within], minlength=len(texts) * BUCKETS).reshape(-1, BUCKETS)
    cuts = np.sort(counts, 1)[:, [BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    quarter = (counts[:, :, None] > cuts[:, None, :]).sum(2)
    length = np.minimum(np.log1p(size) / np.log(LENGTH_STEP), 255).astype(int)
    return np.hstack([length[:, None], quarter]).astype(np.int16)


def as_text(digest: np.ndarray) -> list[str]:
    """Digests as strings."""
    packed = (digest[:, 1:].reshape(len(digest), -1, 4) * [64, 16, 4, 1]).sum(2)
    return [row.tobytes().hex() for row in np.hstack([digest[:, :1], packed]).astype(np.uint8)]


def from_text(fingerprints: list[str]) -> np.ndarray:
    """The digests that ``as_text`` wrote."""
    rows = np.frombuffer(bytes.fromhex("".join(fingerprints)), np.uint8).reshape(len(fingerprints), -1)
    quarters = (rows[:, 1:, None] >> np.array([6, 4, 2, 0], np.uint8)) & 3
    return np.hstack([rows[:, :1], quarters.reshape(len(rows), -1)]).astype(np.int16)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """1 for equal digests, down to 0. A bucket in the opposite quarter counts double."""
    apart = np.abs(a[:, 1:] - b[:, 1:])
    length = np.abs(a[:, 0] - b[:, 0])
    return np.maximum(0, 1 - ((apart + 3 * (apart == 3)).sum(1) + 2 * length) / UNLIKE)


def _edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by as much of the beginning of ``following``."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


def _digest_chain(texts: list[str]) -> list[pa.Array]:
    """Columns of ``_DIGEST`` for all texts but the last, each with the one after it."""
    edited = [_edited(a, b) for a, b in zip(texts, texts[1:])]
    own, changed = digests(texts), digests(edited)
    return [
        pa.array([len(t) for t in texts[:-1]], pa.int64()),
        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
        pa.array(as_text(own[:-1]), pa.string()), pa.array(as_text(changed), pa.string()),
        pa.array(likeness(own[:-1], changed), pa.float64()), pa.array(likeness(own[:-1], own[1:]), pa.float64()),
    ]


def neighbour_digests(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text, of the text edited with the next document, and how near both are.

    The next document is that with the next smaller doc_id, after the smallest the greatest. A null text counts
    as empty. Rows that share a doc_id are ordered by text. Other columns are not read.

    Documents are sorted by range and each task walks through its own; only the last one of a task has its next
    document elsewhere. The first and last text of every task are kept to resolve these afterwards.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", *[x.split()[0] for x in _DIGEST.split(", ")], "edge", "text"]

    def walk(batches):
        last = None
        for batch in batches:
            for part in slices(batch):
                ids, texts = part.column("doc_id"), part.column("text").to_pylist()
                if last is None:
                    yield edge(ids[:1], texts[0], 1)
                else:
                    ids, texts = pa.concat_arrays([last[0], ids]), [last[1], *texts]
                last = ids[-1:], texts[-1]
                if len(texts) > 1:
                    none = len(texts) - 1
                    yield pa.RecordBatch.from_arrays([ids[:-1], *_digest_chain(texts), pa.array([0] * none, pa.int32()), pa.nulls(none, pa.string())], names)
        if last:
            yield edge(*last, 2)

    def edge(ids, text, which):
        blank = [pa.nulls(1, t) for t in (pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2)]
        return pa.RecordBatch.from_arrays([ids, *blank, pa.array([which], pa.int32()), pa.array([text], pa.string())], names)

    def resolve(batches):
        for batch in batches:
            for i in range(len(batch)):
                pair = [batch.column(c)[i].as_py() for c in ("text", "following")]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[i : i + 1], *_digest_chain(pair)], names[:-2])

    order = [F.col("doc_id").desc(), F.col("text").desc()]
    sorted_ = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).repartitionByRange(order[0]).sortWithinPartitions(*order)
    walked = written(spark, sorted_.mapInArrow(walk, f"doc_id {kind}, {_DIGEST}, edge int, text string"), "digests")
    line = Window.orderBy(F.col("doc_id").desc(), "edge")
    first = F.first("text").over(line.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    ends = walked.where("edge > 0").withColumn("following", F.coalesce(F.lead("text").over(line), first)).where("edge = 2")
    return walked.where("edge = 0").select(names[:-2]).union(
        ends.select("doc_id", "text", "following").mapInArrow(resolve, f"doc_id {kind}, {_DIGEST}"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of an edited copy of each, with their likeness."""
    return neighbour_digests(documents(spark, tables_dir))
