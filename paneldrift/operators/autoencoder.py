"""A dense autoencoder trained data-parallel on Spark partitions, and its reconstruction error.

Network: ``13 -> 64 ReLU, dropout 0.2 -> 32 ReLU -> 8 linear -> 32 ReLU -> 64 ReLU, dropout 0.2
-> 13 linear``, dense layers with biases, initialised uniformly in ``+-1/sqrt(fan_in)``, trained by
Adam (beta 0.9 / 0.999, eps 1e-8) on mean squared error over shuffled mini-batches.

Training is federated averaging (McMahan et al., 2017): the rows are hash-partitioned and sorted
once; in each round every partition starts from the shared weights and Adam state, trains
``local_epochs`` epochs over its own rows inside one ``mapInPandas`` task, and emits its weights,
Adam moments and losses as (kind, position, value) rows. A grouped aggregate sums each position
over the partitions, weighted by rows and in partition order, so the driver only ever receives one
model's worth of numbers however many partitions train. Shuffles and dropout masks are seeded by
(seed, epoch, partition), and sums run in a fixed order, so a run repeats exactly. Scoring is a ``mapInPandas`` pass with the
weights shipped in the closure.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paneldrift.operators.cumulative import exact_quantile
from paneldrift.schema import FEATURES
from paneldrift.session import ship_package

DEFAULT_HIDDEN = (64, 32, 8, 32, 64)
# Layers (0-based) whose output is followed by dropout, and whose activation is linear.
DEFAULT_DROPOUT_AFTER = (0, 4)
DEFAULT_LINEAR = (2,)


@dataclass
class Network:
    sizes: list[int]
    linear: tuple[int, ...] = DEFAULT_LINEAR
    dropout_after: tuple[int, ...] = DEFAULT_DROPOUT_AFTER
    dropout: float = 0.2

    @property
    def n_layers(self) -> int:
        return len(self.sizes) - 1

    def shapes(self) -> list[tuple[int, int]]:
        return [(self.sizes[i], self.sizes[i + 1]) for i in range(self.n_layers)]

    def n_params(self) -> int:
        return sum(a * b + b for a, b in self.shapes())

    def activation(self, layer: int) -> str:
        if layer == self.n_layers - 1 or layer in self.linear:
            return "linear"
        return "relu"

    def unflatten(self, flat: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        out, pos = [], 0
        for a, b in self.shapes():
            w = flat[pos : pos + a * b].reshape(a, b)
            pos += a * b
            bias = flat[pos : pos + b]
            pos += b
            out.append((w, bias))
        return out

    def init(self, seed: int) -> np.ndarray:
        rng = np.random.default_rng(seed)
        parts = []
        for a, b in self.shapes():
            bound = 1.0 / math.sqrt(a)
            parts.append(rng.uniform(-bound, bound, size=a * b))
            parts.append(rng.uniform(-bound, bound, size=b))
        return np.concatenate(parts)


def autoencoder_network(n_features: int = len(FEATURES), hidden=DEFAULT_HIDDEN, **kw) -> Network:
    return Network([n_features, *hidden, n_features], **kw)


def forward(net: Network, flat: np.ndarray, x: np.ndarray, rng=None):
    """Output and the per-layer cache; dropout only when ``rng`` is given (training)."""
    params = net.unflatten(flat)
    a = x
    cache = []
    for layer, (w, b) in enumerate(params):
        z = a @ w + b
        out = np.maximum(z, 0.0) if net.activation(layer) == "relu" else z
        mask = None
        if rng is not None and layer in net.dropout_after and net.dropout > 0:
            keep = 1.0 - net.dropout
            mask = (rng.random(out.shape) < keep) / keep
            out = out * mask
        cache.append((a, z, mask))
        a = out
    return a, cache


def loss_and_grad(net: Network, flat: np.ndarray, x: np.ndarray, rng=None):
    """Mean squared reconstruction error of the batch and its gradient."""
    y, cache = forward(net, flat, x, rng)
    diff = y - x
    loss = float(np.mean(diff * diff))
    grad_a = 2.0 * diff / diff.size
    params = net.unflatten(flat)
    grads: list = [None] * net.n_layers
    for layer in range(net.n_layers - 1, -1, -1):
        a_in, z, mask = cache[layer]
        g = grad_a if mask is None else grad_a * mask
        if net.activation(layer) == "relu":
            g = g * (z > 0)
        w, _ = params[layer]
        grads[layer] = (a_in.T @ g, g.sum(axis=0))
        grad_a = g @ w.T
    flat_grad = np.concatenate([np.concatenate([gw.ravel(), gb]) for gw, gb in grads])
    return loss, flat_grad


@dataclass
class AdamState:
    params: np.ndarray
    m: np.ndarray
    v: np.ndarray
    t: int = 0

    @classmethod
    def fresh(cls, params: np.ndarray) -> "AdamState":
        return cls(params.copy(), np.zeros_like(params), np.zeros_like(params), 0)


def adam_step(s: AdamState, grad: np.ndarray, lr: float, b1=0.9, b2=0.999, eps=1e-8) -> None:
    s.t += 1
    s.m = b1 * s.m + (1 - b1) * grad
    s.v = b2 * s.v + (1 - b2) * grad * grad
    m_hat = s.m / (1 - b1**s.t)
    v_hat = s.v / (1 - b2**s.t)
    s.params = s.params - lr * m_hat / (np.sqrt(v_hat) + eps)


def train_local(
    net: Network,
    state: AdamState,
    x: np.ndarray,
    epochs: list[int],
    batch_size: int,
    lr: float,
    seed: int,
    part: int,
) -> tuple[AdamState, list[tuple[float, int]]]:
    """Train in place over ``x`` for the given epoch numbers; per epoch (loss sum, batches)."""
    history = []
    for epoch in epochs:
        rng = np.random.default_rng([seed, epoch, part])
        order = rng.permutation(len(x))
        total, batches = 0.0, 0
        for start in range(0, len(x), batch_size):
            batch = x[order[start : start + batch_size]]
            loss, grad = loss_and_grad(net, state.params, batch, rng)
            adam_step(state, grad, lr)
            total += loss
            batches += 1
        history.append((total, batches))
    return state, history


#: Partitions' results that one task adds up.
FAN_IN = 16
_ROUND_SCHEMA = "part int, totals array<double>"


@dataclass
class TrainedAutoencoder:
    net: Network
    params: np.ndarray
    features: list[str]
    history: list[dict] = field(default_factory=list)


def fit_autoencoder(
    scaled: DataFrame,
    features: list[str] = FEATURES,
    epochs: int = 50,
    batch_size: int = 512,
    lr: float = 1e-3,
    seed: int = 42,
    local_epochs: int = 5,
    rows_per_partition: int = 50_000,
    net: Network | None = None,
    order_by: tuple[str, ...] = ("ticker", "date"),
) -> TrainedAutoencoder:
    """Fit the autoencoder on already-scaled rows; returns weights and the per-epoch mean batch loss."""
    net = net or autoencoder_network(len(features))
    ship_package(scaled.sparkSession)
    rows = scaled.select(*order_by, *[F.col(f).cast("double").alias(f) for f in features])
    n = rows.count()
    if n == 0:
        raise ValueError("no rows to train the autoencoder on")
    parts = max(1, math.ceil(n / rows_per_partition))
    data = rows.repartition(parts, *order_by).sortWithinPartitions(*order_by)
    data = data.select(*features).persist()
    global_state = AdamState.fresh(net.init(seed))
    history: list[dict] = []
    try:
        epoch = 0
        while epoch < epochs:
            round_epochs = list(range(epoch, min(epochs, epoch + local_epochs)))
            trained = _train_round(data, net, global_state, round_epochs, batch_size, lr, seed, features)
            global_state, round_history = _average(summed(trained, parts), global_state, round_epochs)
            history.extend(round_history)
            epoch += len(round_epochs)
    finally:
        data.unpersist()
    return TrainedAutoencoder(net, global_state.params, list(features), history)


def _train_round(data, net, state, round_epochs, batch_size, lr, seed, features) -> DataFrame:
    """One round of local training on every partition; each returns one row with all that ``_average`` needs."""
    params, m, v, t = state.params, state.m, state.v, state.t

    def run(batches):
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        frames = [f[features].to_numpy(dtype=np.float64) for f in batches]
        n = sum(map(len, frames))
        if not n:
            return
        local = AdamState(params.copy(), m.copy(), v.copy(), t)
        local, hist = train_local(net, local, np.concatenate(frames), round_epochs, batch_size, lr, seed, part)
        losses, counts = np.array(hist, dtype=np.float64).T
        # Weights count by the partition's rows; the rest are plain sums.
        totals = np.concatenate([n * local.params, n * local.m, n * local.v, losses, counts, [n * (local.t - t), n, 1]])
        yield pd.DataFrame({"part": np.array([part], np.int32), "totals": [totals]})

    return data.mapInPandas(run, _ROUND_SCHEMA)


def summed(rows: DataFrame, parts: int) -> np.ndarray:
    """The sum of the ``totals`` of up to ``parts`` partitions.

    Whole vectors are added ``FAN_IN`` at a time, in the order of partitions so that runs repeat exactly, and the
    sums again, until one is left for the driver.
    """

    def add(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("part")
        return pd.DataFrame({"part": group["part"].iloc[:1] // FAN_IN, "totals": [np.sum(np.stack(group["totals"]), axis=0)]})

    while parts > 1:
        rows = rows.groupBy(F.floor(F.col("part") / FAN_IN)).applyInPandas(add, _ROUND_SCHEMA)
        parts = math.ceil(parts / FAN_IN)
    return np.array(rows.collect()[0]["totals"])


def _average(totals: np.ndarray, state: AdamState, round_epochs) -> tuple[AdamState, list[dict]]:
    size, epochs = state.params.size, len(round_epochs)
    params, m, v, losses, counts, (steps, rows, partitions) = np.split(totals, np.cumsum([size, size, size, epochs, epochs]))
    history = [
        {"epoch": epoch + 1, "loss": float(loss / count), "batches": int(count), "partitions": int(partitions)}
        for epoch, loss, count in zip(round_epochs, losses, counts)
    ]
    return AdamState(params / rows, m / rows, v / rows, state.t + round(steps / rows)), history


def reconstruction_errors(
    scaled: DataFrame,
    model: TrainedAutoencoder,
    keep: tuple[str, ...] = ("ticker", "date", "period"),
    out_col: str = "error",
) -> DataFrame:
    """Per row, the mean over features of ``(z - net(z))^2``, dropout off."""
    net, params, features = model.net, model.params, model.features
    keep = list(keep)
    ship_package(scaled.sparkSession)

    def run(batches):
        for pdf in batches:
            x = pdf[features].to_numpy(dtype=np.float64)
            if len(x):
                y, _ = forward(net, params, x)
                err = np.mean((x - y) ** 2, axis=1)
            else:
                err = np.zeros(0)
            out = pdf[keep].copy()
            out[out_col] = err
            yield out

    schema = ", ".join(f"{c} {scaled.schema[c].dataType.simpleString()}" for c in keep) + f", {out_col} double"
    return scaled.select(*keep, *features).mapInPandas(run, schema)


def model_tables(spark, model: TrainedAutoencoder) -> dict[str, DataFrame]:
    """Weights (one row per layer tensor) and metadata as small DataFrames, for saving."""
    layers = model.net.unflatten(model.params)
    weights = []
    for i, (w, b) in enumerate(layers):
        weights.append((i, "weight", int(w.shape[0]), int(w.shape[1]), [float(x) for x in w.ravel()]))
        weights.append((i, "bias", 1, int(b.shape[0]), [float(x) for x in b]))
    wdf = spark.createDataFrame(weights, "layer int, kind string, rows int, cols int, values array<double>")
    meta = spark.createDataFrame(
        [(i + 1, f) for i, f in enumerate(model.features)], "position int, feature string"
    )
    hist = spark.createDataFrame(
        [(h["epoch"], float(h["loss"]), h["batches"], h["partitions"]) for h in model.history],
        "epoch int, loss double, batches long, partitions int",
    )
    return {"weights": wdf, "features": meta, "history": hist}


def load_model(spark, path: str, net: Network | None = None) -> TrainedAutoencoder:
    """Read weights saved by ``model_tables`` back into a model."""
    feats = [r["feature"] for r in spark.read.parquet(f"{path}/features").orderBy("position").collect()]
    rows = spark.read.parquet(f"{path}/weights").orderBy("layer", F.desc("kind")).collect()
    net = net or autoencoder_network(len(feats))
    flat = np.concatenate([np.asarray(r["values"], dtype=np.float64) for r in rows])
    return TrainedAutoencoder(net, flat, feats, [])


def error_summary(
    errors: DataFrame, baseline: str = "baseline", exclude: tuple[str, ...] = ("unknown",)
) -> DataFrame:
    """Per period: n, mean, population std and interpolated 95th percentile of the error; ratio to baseline.

    The percentile is exact and read from running counts (``exact_quantile``), so no period is sorted in one task.
    """
    e = errors.where(~F.col("period").isin(*exclude))
    moments = e.groupBy("period").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("error").alias("mean_error"),
        F.stddev_pop("error").alias("std_error"),
    )
    p95 = exact_quantile(e, ["period"], "error", 0.95, out="p95_error")
    stats = moments.join(p95, "period")
    base = stats.where(F.col("period") == baseline).select("mean_error").first()
    base_mean = F.lit(base["mean_error"] if base is not None else None).cast("double")
    return stats.select(
        "period", "n", "mean_error", "std_error", "p95_error",
        F.try_divide(F.col("mean_error"), base_mean).alias("ratio"),
    )
