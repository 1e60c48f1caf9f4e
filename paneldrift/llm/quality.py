"""Document quality from a linear-chain conditional random field over lines.

Every line of a text is labelled good or bad. A line's evidence is its own make-up (symbols, capitals,
table bars, repeated words, ...) and that of the lines before and after it; the chain ties neighbouring
labels together, so that one odd line in sound prose counts for little. A document's score is the
mean probability of a good line, weighted by line length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneldrift.llm.tables import documents
from paneldrift.llm.text import SPACED, per_text, slices, spread, text_bytes, word_hashes
from paneldrift.session import ship_package

#: Labelled documents that the field is fitted on; a fixed, evenly spread sample of all labelled ones.
TRAINING_DOCUMENTS = 4000
#: Documents that score less are rejected.
THRESHOLD = 0.3
STEPS, RATE, PENALTY = 150, 0.1, 1e-3

_CLASSES = [bytes(range(0x41, 0x5B)), b"0123456789", b" ", b"|", b"!?", b"#$%&*@^~<>{}[]\\=+_", b".,;:"]


@dataclass(frozen=True)
class LineField:
    """Weights of the fitted field; ``change[i, j]`` scores label j following label i."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    change: np.ndarray


def line_bounds(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where lines begin and end, and where each text's lines begin. An empty text has one empty line."""
    breaks = np.flatnonzero(data == 10)
    first = np.searchsorted(breaks, starts)
    text, place = spread(np.diff(first) + 1)
    padded = np.concatenate([breaks, [len(data)]])
    at = first[:-1][text] + place
    begin = np.where(place == 0, starts[:-1][text], padded[np.maximum(at - 1, 0)] + 1)
    end = np.minimum(padded[np.minimum(at, len(breaks))], starts[1:][text])
    return begin, end, np.concatenate([[0], np.cumsum(np.diff(first) + 1)])


def line_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A row of features per line, where each text's lines begin, and each line's length in bytes."""
    data, starts = text_bytes(column)
    begin, end, lines = line_bounds(data, starts)
    words, _, at = word_hashes(data, starts, SPACED)
    size = np.maximum(end - begin, 1)

    def share(mask: np.ndarray, left: np.ndarray, right: np.ndarray, of: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(mask, dtype=np.int32)])
        return (total[right] - total[left]) / of

    left, right = np.searchsorted(at, begin), np.searchsorted(at, end)
    count = np.maximum(right - left, 1)
    own = [share(np.isin(data, np.frombuffer(c, np.uint8)), begin, end, size) for c in _CLASSES]
    for lag in (1, 2):
        same = np.zeros(len(words), bool)
        same[lag:] = words[lag:] == words[:-lag]
        own.append(share(same, left, right, count))
    own += [np.log1p(end - begin), np.log1p(right - left), np.minimum(size / count, 30)]
    own = np.stack(own, 1).astype(np.float32)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[lines[:-1]] = own[lines[:-1]]
    after[lines[1:] - 1] = own[lines[1:] - 1]
    return np.hstack([own, before, after]), lines, end - begin


def _pass(evidence: np.ndarray, lines: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of label 1 at every line from the lines up to it, and from those after it."""
    count = np.diff(lines)
    order = np.argsort(-count, kind="stable")
    active = len(count) - np.searchsorted(np.sort(count), np.arange(count.max()), "right")
    forward, backward = evidence.copy(), np.zeros_like(evidence)
    first, last = lines[:-1][order], lines[1:][order] - 1
    for t in range(1, count.max()):
        at = first[: active[t]] + t
        m = forward[at - 1]
        forward[at] += np.logaddexp(change[0, 1], change[1, 1] + m) - np.logaddexp(change[0, 0], change[1, 0] + m)
        at = last[: active[t]] - t
        m = evidence[at + 1] + backward[at + 1]
        backward[at] = np.logaddexp(change[1, 0], change[1, 1] + m) - np.logaddexp(change[0, 0], change[0, 1] + m)
    return forward, backward


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def _standard(features: np.ndarray, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return np.hstack([np.clip((features - centre) / scale, -8, 8), np.ones((len(features), 1), np.float32)])


def fit_lines(features: np.ndarray, lines: np.ndarray, labels: np.ndarray) -> LineField:
    """Fit the field by gradient ascent on the likelihood of the labels, every document counting alike.

    Every line takes its document's label. Without any documents all scores are 0.5.
    """
    width = features.shape[1]
    if not len(labels):
        return LineField(np.zeros(width), np.ones(width), np.zeros(width + 1), np.zeros((2, 2)))
    centre, scale = features.mean(0), features.std(0) + 1e-3
    x = _standard(features, centre, scale)
    count = np.diff(lines)
    y, share = np.repeat(labels, count).astype(float), np.repeat(1 / count, count) / len(count)
    joined = np.ones(len(y), bool)
    joined[lines[1:] - 1] = False
    left = np.flatnonzero(joined)
    pair = (2 * y[left] + y[left + 1]).astype(int)
    params = np.zeros(width + 5)
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, STEPS + 1):
        weights, change = params[:-4], params[-4:].reshape(2, 2)
        evidence = x @ weights
        forward, backward = _pass(evidence, lines, change)
        slope = np.empty_like(params)
        slope[:-4] = x.T @ (share * (y - _sigmoid(forward + backward)))
        m, r = forward[left], evidence[left + 1] + backward[left + 1]
        joint = np.stack([change[0, 0] + 0 * m, change[0, 1] + r, change[1, 0] + m, change[1, 1] + m + r])
        joint = np.exp(joint - joint.max(0))
        joint /= joint.sum(0)
        slope[-4:] = np.bincount(pair, share[left], 4) - joint @ share[left]
        slope -= PENALTY * params
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        params = params + RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return LineField(centre, scale, params[:-4], params[-4:].reshape(2, 2))


def text_scores(column: pa.Array, field: LineField) -> np.ndarray:
    """Each text's length-weighted mean probability of a good line."""
    features, lines, size = line_features(column)
    forward, backward = _pass(_standard(features, field.centre, field.scale) @ field.weights, lines, field.change)
    weight = size + 1.0
    return per_text(np.add, weight * _sigmoid(forward + backward), lines) / per_text(np.add, weight, lines)


def fit_quality(spark: SparkSession, labelled: DataFrame, limit: int = TRAINING_DOCUMENTS) -> LineField:
    """Fit the field on documents with columns text and quality (0 or 1), ``limit`` of them at most."""
    ship_package(spark)

    def features(batches):
        for batch in batches:
            for part in slices(batch):
                x, lines, _ = line_features(part.column("text"))
                rows = [x[a:b].tobytes() for a, b in zip(lines, lines[1:])]
                yield pa.RecordBatch.from_arrays([part.column("quality"), pa.array(rows, pa.binary())], ["quality", "features"])

    rows = (
        labelled.where("quality in (0, 1)").select("text", F.col("quality").cast("int").alias("quality"))
        .limit(limit).mapInArrow(features, "quality int, features binary").toPandas()
    )
    width = line_features(pa.array([""]))[0].shape[1]
    parts = [np.frombuffer(x, np.float32).reshape(-1, width) for x in rows["features"]]
    lines = np.concatenate([[0], np.cumsum([len(x) for x in parts], dtype=np.int64)]).astype(np.int64)
    return fit_lines(np.concatenate([np.zeros((0, width), np.float32), *parts]), lines, rows["quality"].to_numpy())


def quality_scores(docs: DataFrame, field: LineField) -> DataFrame:
    """doc_id and score (0 to 1) of every row; a null text scores as an empty one. Other columns are not read."""
    ship_package(docs.sparkSession)

    def score(batches):
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(text_scores(part.column("text"), field))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def keep_good(docs: DataFrame, field: LineField, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores at least ``threshold``."""
    ship_package(docs.sparkSession)

    def good(batches):
        for batch in batches:
            for part in slices(batch):
                yield part.filter(pa.array(text_scores(part.column("text"), field) >= threshold))

    return docs.mapInArrow(good, docs.schema)


def held_out() -> F.Column:
    """Whether a document is kept from training, to measure the scores on."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def training_documents(spark: SparkSession, docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Text and quality of ``limit`` labelled documents, taken in an order that no content decides."""
    sample = (
        labels.where(~held_out() & F.col("quality").isNotNull()).select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "quality").limit(limit)
    )
    return docs.select("doc_id", "text").join(sample, "doc_id").select("text", "quality")


def fitted_field(spark: SparkSession, docs: DataFrame, tables_dir: str) -> LineField:
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    return fit_quality(spark, training_documents(spark, docs, labels))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score and predicted (1 from a score of 0.3)."""
    docs = documents(spark, tables_dir)
    scores = quality_scores(docs, fitted_field(spark, docs, tables_dir))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
