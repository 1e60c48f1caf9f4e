"""Language of a text from a bidirectional gated recurrent network over its bytes.

The network reads the text forwards and backwards in windows of ``WINDOW`` bytes and gives every byte a
probability for each language; a document's probabilities are the means over all its bytes. It is
trained here, by backpropagation through time, on windows of labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneldrift.llm.tables import documents
from paneldrift.llm.text import per_text, slices, spread, text_bytes
from paneldrift.session import ship_package

#: Labelled documents that the network is trained on, and windows taken from each, evenly spaced.
TRAINING_DOCUMENTS, WINDOWS_EACH = 4000, 4
WINDOW, UNITS = 64, 8
STEPS, BATCH, RATE = 250, 128, 0.02
UNKNOWN = "und"
#: Windows read side by side; their states then fit into a processor's cache.
ABREAST = 2048


@dataclass(frozen=True)
class ByteNetwork:
    """Per direction, input weights by byte and recurrent weights for gate, reset and candidate; output weights."""

    languages: list[str]
    inputs: tuple[np.ndarray, np.ndarray]
    recurrent: tuple[np.ndarray, np.ndarray]
    output: np.ndarray


def windows(data: np.ndarray, starts: np.ndarray, width: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into rows of ``width`` bytes, the last of each text filled up with 0; and rows per text."""
    count = -(-np.diff(starts) // width)
    text, place = spread(count)
    begin = starts[:-1][text] + place * width
    at = begin[:, None] + np.arange(width)
    padded = np.append(data, np.zeros(width, np.uint8))
    return np.where(at < starts[1:][text][:, None], padded[at], np.uint8(0)), count


def _states(codes: np.ndarray, inputs: np.ndarray, recurrent: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Hidden states, one row of units per step and window; ``codes`` has a row per step."""
    n = recurrent.shape[0]
    state = np.zeros((codes.shape[1], n), np.float32)
    out = np.empty((*codes.shape, n), np.float32)
    for t, code in enumerate(codes):
        came, past = inputs.take(code, 0), state @ recurrent
        gates = np.tanh((came[:, : 2 * n] + past[:, : 2 * n]) * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)
        gate, reset = gates[:, :n], gates[:, n:]
        new = np.tanh(came[:, 2 * n :] + reset * past[:, 2 * n :])
        if keep is not None:
            keep.append((state, gate, reset, new, past[:, 2 * n :]))
        state = state + gate * (new - state)
        out[t] = state
    return out


def _slopes(codes: np.ndarray, recurrent: np.ndarray, kept: list, slope: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagation through time: slopes of input and recurrent weights from those of the states."""
    n = recurrent.shape[0]
    by_byte, by_state = np.zeros((256, 3 * n), np.float32), np.zeros_like(recurrent)
    carried = np.zeros_like(slope[0])
    for t in range(len(codes) - 1, -1, -1):
        state, gate, reset, new, past = kept[t]
        total = slope[t] + carried
        candidate = total * gate * (1 - new**2)
        d_gate = total * (new - state) * gate * (1 - gate)
        d_reset = candidate * past * reset * (1 - reset)
        inner = np.hstack([d_gate, d_reset, candidate * reset])
        by_state += state.T @ inner
        np.add.at(by_byte, codes[t], np.hstack([d_gate, d_reset, candidate]))
        carried = total * (1 - gate) + inner @ recurrent.T
    return by_byte, by_state


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(-1, keepdims=True))
    return x / x.sum(-1, keepdims=True)


def _ones(states: np.ndarray) -> np.ndarray:
    return np.concatenate([states, np.ones((*states.shape[:-1], 1), np.float32)], -1)


def train(rows: np.ndarray, labels: np.ndarray, languages: list[str], seed: int = 1) -> ByteNetwork:
    """Train on windows (rows of bytes) with the index of their language; every byte is a training case."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    params = [draw(256, 3 * UNITS), draw(256, 3 * UNITS), draw(UNITS, 3 * UNITS), draw(UNITS, 3 * UNITS), draw(2 * UNITS + 1, len(languages))]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    for step in range(1, (STEPS if len(languages) > 1 else 0) + 1):
        pick = rng.integers(0, len(rows), BATCH)
        codes = np.ascontiguousarray(rows[pick].T)
        kept: tuple[list, list] = ([], [])
        ahead = _states(codes, params[0], params[2], kept[0])
        back = _states(codes[::-1], params[1], params[3], kept[1])[::-1]
        joint = _ones(np.concatenate([ahead, back], -1))
        slope = _softmax(joint @ params[4])
        slope[:, np.arange(BATCH), labels[pick]] -= 1
        slope *= (codes > 0)[:, :, None] / np.float32(max(1, (codes > 0).sum()))
        into = slope @ params[4][:-1].T
        first = _slopes(codes, params[2], kept[0], into[:, :, :UNITS])
        second = _slopes(codes[::-1], params[3], kept[1], into[::-1, :, UNITS:])
        grads = [first[0], second[0], first[1], second[1], np.tensordot(joint, slope, ((0, 1), (0, 1)))]
        for p, g, (mean, square) in zip(params, grads, moments):
            mean += 0.1 * (g - mean)
            square += 0.01 * (g**2 - square)
            p -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
    return ByteNetwork(languages, (params[0], params[1]), (params[2], params[3]), params[4])


def text_languages(column: pa.Array, network: ByteNetwork) -> np.ndarray:
    """Per text, the mean over its bytes of each language's probability; 0 for texts without bytes."""
    data, starts = text_bytes(column)
    rows, count = windows(data, starts)
    sums = np.zeros((len(rows), len(network.languages)), np.float32)
    for low in range(0, len(rows), ABREAST):
        codes = np.ascontiguousarray(rows[low : low + ABREAST].T)
        ahead = _states(codes, network.inputs[0], network.recurrent[0])
        back = _states(codes[::-1], network.inputs[1], network.recurrent[1])[::-1]
        odds = ahead @ network.output[:UNITS] + back @ network.output[UNITS:-1] + network.output[-1]
        sums[low : low + ABREAST] = (_softmax(odds) * (codes > 0)[:, :, None]).sum(0)
    at = np.concatenate([[0], np.cumsum(count)])
    total = np.stack([per_text(np.add, x, at) for x in sums.T], 1)
    return total / np.maximum(total.sum(1, keepdims=True), 1e-9)


def training_windows(docs: DataFrame, limit: int = TRAINING_DOCUMENTS) -> DataFrame:
    """lang and window (its bytes) of evenly spaced windows of ``limit`` labelled documents (doc_id, text, lang)."""
    ship_package(docs.sparkSession)

    def cut(batches):
        for batch in batches:
            for part in slices(batch):
                rows, count = windows(*text_bytes(part.column("text")))
                last = np.cumsum(count)
                text = np.repeat(np.arange(len(count)), np.minimum(count, WINDOWS_EACH))
                place = spread(np.minimum(count, WINDOWS_EACH))[1]
                at = (last - count)[text] + place * count[text] // np.minimum(count, WINDOWS_EACH)[text]
                yield pa.RecordBatch.from_arrays([part.column("lang").take(pa.array(text)), pa.array([rows[i].tobytes() for i in at], pa.binary())], ["lang", "window"])

    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sample = labelled.select("doc_id", "lang").orderBy(F.xxhash64("doc_id"), "lang").limit(limit)
    return docs.select("doc_id", "text").join(sample, "doc_id").select("lang", "text").mapInArrow(cut, "lang string, window binary")


def fit_languages(docs: DataFrame, limit: int = TRAINING_DOCUMENTS) -> ByteNetwork:
    """Train a network on ``limit`` of the documents (doc_id, text, lang) at most; those without a language don't count."""
    rows = training_windows(docs, limit).toPandas().sort_values(["lang", "window"])
    languages, labels = np.unique(rows["lang"].to_numpy(str), return_inverse=True)
    return train(np.frombuffer(b"".join(rows["window"]), np.uint8).reshape(-1, WINDOW), labels, languages.tolist())


def predict_languages(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every row.

    A text that is null or has no letter is ``und`` with score 0, and so is every text if the network was
    trained on no document. Columns other than doc_id and text are not read.
    """
    ship_package(docs.sparkSession)
    names = np.array([*network.languages, UNKNOWN])

    def predict(batches):
        for batch in batches:
            for part in slices(batch):
                known = part.column("letters").to_numpy(zero_copy_only=False).astype(bool) & (len(names) > 1)
                odds = text_languages(part.column("text"), network) if len(names) > 1 else np.zeros((len(part), 1))
                best = np.where(known, odds.argmax(1), len(names) - 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names[best].tolist(), pa.string()), pa.array(np.where(known, odds.max(1), 0).astype(float))],
                    ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    return docs.select("doc_id", "text", letters).mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document: doc_id, held_out (kept from training), lang_pred and score."""
    docs = documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    network = fit_languages(docs.where(~held_out))
    return predict_languages(docs, network).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
