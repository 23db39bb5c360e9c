"""Text quality from raw bytes: a small convolutional network in NumPy.

Two banks of learned filters read overlapping chunks of the whole text: one sees the bytes
themselves, the other how far a chunk repeats itself after 2 to 17 bytes.  The strongest
answer of each filter anywhere in the text goes into one probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import slices, table, utf8

#: Bytes that a byte filter sees and steps over; filters of each bank.
WIDE, STEP, FILTERS, ECHOES = 8, 4, 16, 8

#: Distances at which a chunk is compared with itself, the chunk's bytes, and its step.
LAGS, CHUNK, HOP = np.arange(2, 18), 32, 16


@dataclass
class Network:
    bytes_: np.ndarray  # place in the chunk x byte x filter
    echoes: np.ndarray  # lag x filter
    bias: np.ndarray  # of all filters
    out: np.ndarray
    shift: np.ndarray

    @classmethod
    def new(cls, seed: int = 7) -> Network:
        random = np.random.default_rng(seed)
        shapes = (WIDE, 256, FILTERS), (len(LAGS), ECHOES), FILTERS + ECHOES, FILTERS + ECHOES, 1
        return cls(*(random.normal(0, 0.3, shape).astype(np.float32) for shape in shapes))

    def parts(self) -> list[np.ndarray]:
        return [self.bytes_, self.echoes, self.bias, self.out, self.shift]


def _chunks(data: np.ndarray, offsets: np.ndarray, wide: int, step: int) -> tuple[np.ndarray, np.ndarray]:
    """First bytes of the chunks that cover each text, and the first chunk of each text.  Texts end in ``wide`` spare bytes."""
    many = np.maximum(1, -(-(np.diff(offsets) - wide) // step))
    first = np.cumsum(many) - many
    return np.arange(many.sum()) * step + np.repeat(offsets[:-1] - first * step, many), first


def _strongest(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.maximum.reduceat(values, first, axis=0)


def _spaced(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with a gap of line ends after each, so that no chunk reads into the next text."""
    gap = CHUNK + int(LAGS[-1])
    edges = offsets + gap * np.arange(len(offsets))
    out = np.full(edges[-1], 10, np.uint8)
    inside = np.ones(len(out), bool)
    inside[(edges[1:, None] - 1 - np.arange(gap)).ravel()] = False
    out[inside] = data
    return out, edges


def _echo(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Chunk x lag: the share of the chunk's bytes that come again after the lag."""
    out = np.empty((len(at), len(LAGS)), np.float32)
    for k, lag in enumerate(LAGS):
        same = np.append(0, np.cumsum(data[lag:] == data[:-lag], dtype=np.int32))
        out[:, k] = (same[np.minimum(at + CHUNK, len(same) - 1)] - same[np.minimum(at, len(same) - 1)]) / CHUNK
    return out


def _features(net: Network, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """The strongest answer of each filter in each text, and what the training needs to find its place.

    That is the spaced bytes and, for each bank, the answers of all chunks, the first chunk of
    each text, and what a chunk is: its place in the bytes, or its echoes.
    """
    data, offsets = _spaced(data, offsets)
    at, first = _chunks(data, offsets, CHUNK, STEP)
    values = net.bytes_[0][data[at]]
    for k in range(1, WIDE):
        values += net.bytes_[k][data[at + k]]
    place, begin = _chunks(data, offsets, CHUNK + int(LAGS[-1]), HOP)
    echo = _echo(data, place)
    heard = echo @ net.echoes
    best = np.concatenate([_strongest(values, first), _strongest(heard, begin)], 1) + net.bias
    return np.maximum(best, 0), data, [(values, first, at), (heard, begin, echo)]


def scores(net: Network, texts: pa.Array) -> np.ndarray:
    """The probability of label 1 for each whole text."""
    data, offsets = utf8(texts)
    out = np.zeros(len(texts))
    for a, b in slices(offsets, 1 << 19):
        best, _, _ = _features(net, data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
        out[a:b] = 1 / (1 + np.exp(-np.clip(best @ net.out + net.shift, -30, 30)))
    return out


def fit(texts: pa.Array, labels: np.ndarray, epochs: int = 30, seed: int = 7) -> Network:
    """Train by Adam on batches of whole texts; each filter learns from the chunk it answers most strongly."""
    net, random = Network.new(seed), np.random.default_rng(seed)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in net.parts()]
    weight = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(len(labels)), -(-len(labels) // 32)):
            data, offsets = utf8(texts.take(pa.array(rows)))
            best, spaced, banks = _features(net, data, offsets)
            guess = 1 / (1 + np.exp(-np.clip(best @ net.out + net.shift, -30, 30)))
            error = ((guess - labels[rows]) * weight[rows] / len(rows)).astype(np.float32)
            back = error[:, None] * net.out * (best > 0)
            grads = [np.zeros_like(net.bytes_), np.zeros_like(net.echoes), back.sum(0), best.T @ error, error.sum(keepdims=True)]
            for bank, (values, first, seen) in enumerate(banks):
                for row, (a, b) in enumerate(zip(first, [*first[1:], len(values)])):
                    top = a + values[a:b].argmax(0)
                    if bank == 0:
                        letters = spaced[seen[top][:, None] + np.arange(WIDE)]
                        for k in range(WIDE):
                            grads[0][k, letters[:, k], np.arange(FILTERS)] += back[row, :FILTERS]
                    else:
                        grads[1] += seen[top].T * back[row, FILTERS:]
            step += 1
            for part, grad, (mean, square) in zip(net.parts(), grads, moments):
                mean += 0.1 * (grad - mean)
                square += 0.001 * (grad * grad - square)
                part -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return net


def train(documents: DataFrame, labels: DataFrame, use: Column, most: int = 600, text: str = "text", key: str = "doc_id", label: str = "quality") -> Network:
    """Fit on up to ``most`` labelled documents of each class among those where ``use`` holds, chosen by the hash of their key.

    The bound keeps the training within one task.  Without labelled documents of both
    classes the network gives every text the same probability: that of the class there is.
    """
    known = labels.where(use & F.col(label).isin(0, 1)).select(key, F.col(label).cast("int").alias("label"))
    chosen = [known.where(F.col("label") == x).orderBy(F.xxhash64(key), key).limit(most) for x in (0, 1)]
    rows = documents.select(key, text).join(chosen[0].unionByName(chosen[1]), key).select(F.col(text).alias("text"), "label", F.xxhash64(key).alias("order"))

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = table(batches, text=pa.string(), label=pa.int32(), order=pa.int64()).sort_by([("order", "ascending"), ("text", "ascending")])
        labels = known.column("label").to_numpy()
        if len(set(labels)) == 2:
            net = fit(known.column("text").combine_chunks(), labels)
        else:
            net = Network.new()
            net.out[:] = 0
            net.shift[:] = (30 if labels[0] else -30) if len(labels) else 0
        yield pa.RecordBatch.from_arrays([pa.array([p.tobytes()]) for p in net.parts()], list("abcde"))

    fitted = rows.repartition(1).mapInArrow(learn, "a binary, b binary, c binary, d binary, e binary").first()
    return Network(*(np.frombuffer(x, np.float32).reshape(p.shape).copy() for x, p in zip(fitted, Network.new().parts())))


def with_quality(documents: DataFrame, net: Network, text: str = "text", score: str = "score") -> DataFrame:
    """Add each text's probability of good quality; null counts as an empty text."""
    return documents.withColumn(score, F.arrow_udf(lambda texts: pa.array(scores(net, texts)), "double")(text))
