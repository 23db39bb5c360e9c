"""The global LSTM forecaster: LSTM(64) -> Dense(32, ReLU) -> Dense(1), in NumPy on executors.

Training is iterative parameter mixing: the pooled training windows are
hashed into shards of bounded size; each epoch the current weights are
broadcast, every shard runs mini-batch Adam over its own windows in a
``mapInPandas`` task, and the shards' weights and optimiser moments are
averaged, weighted by their window counts, by an aggregate on the executors.
Only the averaged weights (19,009 numbers) reach the driver.  With one shard
this is ordinary mini-batch training.

Scoring and the recursive forecast run in ``mapInPandas``: each Arrow batch
holds many SKUs and every step is one batched forward pass.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.session import checkpoint_dir

HIDDEN = 64
DENSE = 32
LEARNING_RATE = 1e-3
BETA1, BETA2, EPSILON = 0.9, 0.999, 1e-7
BATCH = 64
MAX_SHARD_ROWS = 16_384
FAN = 32  # shards whose weights are added up together

# Parameter blocks in storage order: name -> shape (input width 1).
SHAPES = (
    ("W", (1, 4 * HIDDEN)),
    ("U", (HIDDEN, 4 * HIDDEN)),
    ("b", (4 * HIDDEN,)),
    ("W1", (HIDDEN, DENSE)),
    ("b1", (DENSE,)),
    ("W2", (DENSE, 1)),
    ("b2", (1,)),
)
N_PARAMS = sum(int(np.prod(s)) for _, s in SHAPES)


def unpack(theta: np.ndarray) -> dict[str, np.ndarray]:
    out, at = {}, 0
    for name, shape in SHAPES:
        size = int(np.prod(shape))
        out[name] = theta[at : at + size].reshape(shape)
        at += size
    return out


def init_params(seed: int) -> np.ndarray:
    """Glorot-uniform kernels, an orthogonal recurrent kernel, zero biases with forget bias 1."""
    rng = np.random.default_rng(seed)

    def glorot(fan_in: int, fan_out: int) -> np.ndarray:
        limit = math.sqrt(6.0 / (fan_in + fan_out))
        return rng.uniform(-limit, limit, size=(fan_in, fan_out))

    q, r = np.linalg.qr(rng.normal(size=(4 * HIDDEN, HIDDEN)))
    q = q * np.sign(np.diag(r))
    b = np.zeros(4 * HIDDEN)
    b[HIDDEN : 2 * HIDDEN] = 1.0
    parts = {
        "W": glorot(1, 4 * HIDDEN),
        "U": q.T,
        "b": b,
        "W1": glorot(HIDDEN, DENSE),
        "b1": np.zeros(DENSE),
        "W2": glorot(DENSE, 1),
        "b2": np.zeros(1),
    }
    return np.concatenate([parts[n].ravel() for n, _ in SHAPES])


@lru_cache(maxsize=2)
def _scratch(n: int, steps: int, dtype: np.dtype) -> tuple[np.ndarray, ...]:
    """Arrays for the gates, states and their slopes in a batch, used again for each batch of a pass."""
    states = (np.empty((steps + 1, height, n), dtype) for height in (4 * HIDDEN, HIDDEN + 2, HIDDEN, HIDDEN))
    return *states, np.empty((4 * HIDDEN, n), dtype), np.empty((4 * HIDDEN, n), dtype)


def forward(theta: np.ndarray, x: np.ndarray, keep: bool = False):
    """Predictions for windows ``x`` (batch, steps); with ``keep`` also the cache for backward.  Computes in the type of ``theta``.

    A column is a window.  The state ``h`` has two more rows, the input and a one, so one product gives
    all of a step's gates; a sigmoid is a stretched tanh, so one call does too.
    """
    p = unpack(theta)
    n, steps = x.shape
    kernel = np.vstack([p["U"], p["W"], p["b"]]).T.copy()
    sigmoids = slice(0, 2 * HIDDEN), slice(3 * HIDDEN, 4 * HIDDEN)
    for part in sigmoids:
        kernel[part] *= 0.5
    gates, h, c, tc = _scratch(n, steps, theta.dtype)[:4] if keep else (
        np.empty((1, height, n), theta.dtype) for height in (4 * HIDDEN, HIDDEN + 2, HIDDEN, HIDDEN)
    )
    h[0, :HIDDEN], h[:, HIDDEN + 1], c[0] = 0.0, 1.0, 0.0
    for t in range(steps):
        k, new = (t, t + 1) if keep else (0, 0)  # without ``keep`` every step takes the place of the last one
        h[k, HIDDEN] = x[:, t]
        z = gates[k]
        np.matmul(kernel, h[k], out=z)
        np.tanh(z, out=z)
        for part in sigmoids:
            z[part] *= 0.5
            z[part] += 0.5
        i, f, g, o = z.reshape(4, HIDDEN, n)
        np.multiply(f, c[k], out=c[new])
        np.multiply(i, g, out=tc[k])
        c[new] += tc[k]
        np.tanh(c[new], out=tc[k])
        np.multiply(o, tc[k], out=h[new, :HIDDEN])
    a1 = h[steps if keep else 0, :HIDDEN].T @ p["W1"] + p["b1"]
    r1 = np.maximum(a1, 0.0)
    y = (r1 @ p["W2"] + p["b2"])[:, 0]
    if keep:
        return y, (gates, h, c, tc, a1, r1)
    return y


def loss_and_grad(theta: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    """Mean squared error of a batch and its gradient by backpropagation through time."""
    p = unpack(theta)
    pred, (gates, h, c, tc, a1, r1) = forward(theta, x, keep=True)
    n, steps = x.shape
    err = pred - y.astype(theta.dtype, copy=False)
    loss = float(np.mean(err * err))
    d_out = (2.0 / n) * err[:, None]
    grad = np.empty_like(theta)
    g = unpack(grad)
    g["W2"][:] = r1.T @ d_out
    g["b2"][:] = d_out.sum(axis=0)
    d_a1 = (d_out @ p["W2"].T) * (a1 > 0)
    g["W1"][:] = h[steps, :HIDDEN] @ d_a1
    g["b1"][:] = d_a1.sum(axis=0)
    dh = p["W1"] @ d_a1.T
    dc = np.zeros_like(dh)
    slope, d = _scratch(n, steps, theta.dtype)[4:]
    kernel = np.zeros((HIDDEN + 2, 4 * HIDDEN), theta.dtype)
    for t in range(steps - 1, -1, -1):
        z = gates[t]
        i, f, gg, o = z.reshape(4, HIDDEN, n)
        # The slope of a sigmoid s is s (1 - s), that of a tanh g is 1 - g^2.
        np.subtract(1.0, z, out=slope)
        slope *= z
        slope[2 * HIDDEN : 3 * HIDDEN] = 1.0 - gg * gg
        dc += dh * o * (1.0 - tc[t] * tc[t])
        for k, (a, b) in enumerate(((dc, gg), (dc, c[t]), (dc, i), (dh, tc[t]))):
            np.multiply(a, b, out=d[k * HIDDEN : (k + 1) * HIDDEN])
        d *= slope
        kernel += h[t] @ d.T
        if t:
            dh = p["U"] @ d
            dc *= f
    g["U"][:], g["W"][:], g["b"][:] = kernel[:HIDDEN], kernel[HIDDEN], kernel[HIDDEN + 1]
    return loss, grad


def adam_epoch(theta, m, v, step, x, y, rng):
    """One pass of mini-batch Adam over (x, y) in a seeded random order."""
    order = rng.permutation(len(y))
    for start in range(0, len(y), BATCH):
        idx = order[start : start + BATCH]
        _, grad = loss_and_grad(theta, x[idx], y[idx])
        step += 1
        m = BETA1 * m + (1 - BETA1) * grad
        v = BETA2 * v + (1 - BETA2) * grad * grad
        theta = theta - (LEARNING_RATE / (1 - BETA1**step)) * m / (np.sqrt(v / (1 - BETA2**step)) + EPSILON)
    return theta, m, v, step


def _to_bytes(arr: np.ndarray, kind: type = np.float64) -> bytes:
    buf = io.BytesIO()
    np.save(buf, arr.astype(kind), allow_pickle=False)
    return buf.getvalue()


def _from_bytes(raw: bytes) -> np.ndarray:
    return np.load(io.BytesIO(raw), allow_pickle=False)


def shard_count(n_windows: int) -> int:
    """As many shards as keep each under the size bound, so the model depends on the data alone."""
    return max(math.ceil(n_windows / MAX_SHARD_ROWS), 1)


def fit_lstm(train_windows: DataFrame, epochs: int = 12, seed: int = 42, window: int = 14, shards: int | None = None) -> DataFrame:
    """Train the LSTM on ``train_windows`` (x, y) for ``max(3, epochs)`` epochs; a one-row weights table."""
    spark = train_windows.sparkSession
    checkpoint_dir(spark)
    n = train_windows.count()
    if n == 0:
        raise ValueError("no training windows")
    k = shards or shard_count(n)
    # Each partition of the checkpointed table is one shard with fixed content, packed into one row,
    # so every epoch is a narrow map over k tasks with no shuffle to merge.
    sharded = (
        train_windows.select("sku_id", "pos", "x", "y")
        .repartition(k, F.xxhash64(F.lit(seed), "sku_id", "pos"))
        .sortWithinPartitions("sku_id", "pos")
        .select("x", "y", F.spark_partition_id().alias("shard"))
        .mapInArrow(_pack, "shard int, x binary, y binary")
        .checkpoint(eager=True)
    )
    theta = init_params(seed)
    m = np.zeros_like(theta)
    v = np.zeros_like(theta)
    step = 0
    for epoch in range(max(3, int(epochs))):
        state = spark.sparkContext.broadcast((_to_bytes(theta), _to_bytes(m), _to_bytes(v), step))
        shards_out = sharded.mapInPandas(
            _shard_trainer(state, epoch, seed),
            "shard int, n long, steps long, theta array<double>, m array<double>, v array<double>",  # times n
        )
        mixed = added_shards(shards_out, k).first()
        state.unpersist()
        total = float(mixed.n)
        theta = mixed.theta.toArray() / total
        m = mixed.m.toArray() / total
        v = mixed.v.toArray() / total
        step += int(round(mixed.steps / total))
    return spark.createDataFrame([(_to_bytes(theta), int(window))], "theta binary, window int")


def added_shards(shards: DataFrame, k: int, fan: int = FAN) -> DataFrame:
    """The sums of k shards' row-weighted weights and moments as one row, added on executors in a tree.

    Each level adds up groups of ``fan`` shards, so that no group grows with the number of shards.
    """
    rows = shards.withColumn("steps", F.col("steps") * F.col("n"))
    for name in ("theta", "m", "v"):
        rows = rows.withColumn(name, array_to_vector(name))
    while k > 1:
        groups = rows.groupBy((F.col("shard") / fan).cast("int").alias("shard"))
        sums = [Summarizer.sum(F.col(name)).alias(name) for name in ("theta", "m", "v")]
        rows = groups.agg(F.sum("n").alias("n"), F.sum("steps").alias("steps"), *sums)
        k = math.ceil(k / fan)
    return rows


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A partition's windows as one row of single-precision arrays, the precision that training computes in."""
    xs, ys, shard = [], [], 0
    for batch in batches:
        if batch.num_rows:
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False)
            xs.append(x.reshape(batch.num_rows, -1).astype(np.float32))
            ys.append(batch.column("y").to_numpy(zero_copy_only=False).astype(np.float32))
            shard = batch.column("shard")[0].as_py()
    if xs:
        row = {"shard": [shard], "x": [_to_bytes(np.concatenate(xs), np.float32)], "y": [_to_bytes(np.concatenate(ys), np.float32)]}
        yield pa.RecordBatch.from_pydict(row, pa.schema([("shard", pa.int32()), ("x", pa.binary()), ("y", pa.binary())]))


def _shard_trainer(state, epoch: int, seed: int):
    """One epoch of one shard: Adam over its windows from the broadcast state."""

    def train_shard(batches):
        for pdf in batches:
            for row in pdf.itertuples():
                yield trained(int(row.shard), _from_bytes(row.x), _from_bytes(row.y))

    def trained(shard: int, xs: np.ndarray, ys: np.ndarray) -> pd.DataFrame:
        raw_theta, raw_m, raw_v, st = state.value
        rng = np.random.default_rng([seed, epoch, shard])
        start = (_from_bytes(raw).astype(np.float32) for raw in (raw_theta, raw_m, raw_v))
        th, mm, vv, st2 = adam_epoch(*start, st, xs, ys, rng)
        th, mm, vv = (a.astype(np.float64) for a in (th, mm, vv))
        weight = float(len(ys))
        return pd.DataFrame(
            {
                "shard": [shard],
                "n": [len(ys)],
                "steps": [st2 - st],
                "theta": [th * weight],
                "m": [mm * weight],
                "v": [vv * weight],
            }
        )

    return train_shard


def save_lstm(model: DataFrame, out: str) -> None:
    model.coalesce(1).write.mode("overwrite").parquet(f"{out}/lstm")


def load_lstm(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema("theta binary, window int").parquet(f"{out}/lstm")


def _spread_for_python(df: DataFrame) -> DataFrame:
    """Spread rows over at least every task slot before CPU-heavy Python work.

    An explicit partition count is kept as given by adaptive execution, which
    would otherwise merge a small but expensive input into a single task.
    """
    spark = df.sparkSession
    n = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    return df.repartition(n)


def score_windows(windows: DataFrame, model: DataFrame) -> DataFrame:
    """One-step predictions (yhat) for window rows carrying ``x``."""
    theta = model.first().theta
    spark = windows.sparkSession
    bc = spark.sparkContext.broadcast(theta)
    cols = windows.columns

    def predict(batches):
        th = _from_bytes(bc.value)
        for pdf in batches:
            if len(pdf) == 0:
                continue
            xs = np.stack(pdf["x"].to_numpy()).astype(np.float64)
            pdf = pdf.copy()
            pdf["yhat"] = forward(th, xs)
            yield pdf

    inputs = windows.select(*cols)
    schema = T.StructType(inputs.schema.fields + [T.StructField("yhat", T.DoubleType())])
    return _spread_for_python(inputs).mapInPandas(predict, schema)


def _recursive(th: np.ndarray, seeds: np.ndarray, mu: np.ndarray, sigma: np.ndarray, horizon: int) -> np.ndarray:
    w = seeds.copy()
    out = np.zeros((w.shape[0], horizon))
    for k in range(horizon):
        z = forward(th, (w - mu[:, None]) / sigma[:, None])
        y = np.maximum(mu + sigma * z, 0.0)
        out[:, k] = y
        w = np.concatenate([w[:, 1:], y[:, None]], axis=1)
    return out


def forecast_from_tails(tails: DataFrame, model: DataFrame, config, key: tuple[str, ...] = ("sku_id",)) -> DataFrame:
    """``tails`` with backtest and forecast arrays from the LSTM, as the linear model adds them."""
    bc = tails.sparkSession.sparkContext.broadcast(model.first().theta)
    w, h = config.window, config.holdout
    inputs = tails.select(*key, "tail_units", "mu", "sigma")
    doubles = T.ArrayType(T.DoubleType())
    schema = T.StructType(
        inputs.select(*key).schema.fields + [T.StructField("backtest", doubles), T.StructField("forecast", doubles)]
    )

    def run(batches):
        th = _from_bytes(bc.value)
        for pdf in batches:
            if len(pdf) == 0:
                continue
            tail = np.stack(pdf["tail_units"].to_numpy()).astype(np.float64)
            mu = pdf["mu"].to_numpy(dtype=np.float64)
            sigma = pdf["sigma"].to_numpy(dtype=np.float64)
            out = pdf[list(key)].copy()
            out["backtest"] = list(_recursive(th, tail[:, :w], mu, sigma, h))
            out["forecast"] = list(_recursive(th, tail[:, h : h + w], mu, sigma, config.horizon))
            yield out

    return tails.join(_spread_for_python(inputs).mapInPandas(run, schema), list(key))
