"""SimHash fingerprints and groups of near copies by covering locality-sensitive hashing.

Two fingerprints that differ in at most r bits agree on all bits of at least one of
2^(r+1) - 1 masks: give every bit a vector of r + 1 bits, and let mask v hold the bits whose
vectors have an odd product with v.  Up to r vectors always leave a v with even products.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.session import checkpoint_dir

from .text import LOWER, slices, spans, table, utf8, words

SEED = 42

#: Fingerprints that are compared in one task; fuller buckets are split by more masks.
CROWD = 1 << 14


def simhashes(texts: pa.Array, size: int) -> np.ndarray:
    """The 64-bit SimHash of each text over its shingles of ``size`` words; 0 for texts without words."""
    data, offsets = utf8(texts)
    out = np.zeros(len(texts), np.uint64)
    for a, b in slices(offsets):
        part = np.append(LOWER[data[offsets[a] : offsets[b]]], np.uint8(32))
        start, stop, edge = words(part[:-1], offsets[a : b + 1] - offsets[a])
        if not len(start):
            continue
        length = stop - start + 1
        end = np.cumsum(length) - 1
        text = spans(part, start, length)
        text[end] = 32
        many = np.diff(edge)
        count = np.where(many > 0, np.maximum(many - size + 1, 1), 0)
        rows = np.flatnonzero(count)
        first = np.arange(count.sum()) + np.repeat(edge[:-1] - np.cumsum(count) + count, count)
        last = np.minimum(first + size - 1, np.repeat(edge[1:], count) - 1)
        begin, text, of = (end - length + 1)[first].tolist(), text.tobytes(), xxhash.xxh64_intdigest
        hashes = np.array([of(text[i:j], SEED) for i, j in zip(begin, end[last].tolist())], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        sums = np.add.reduceat(bits, np.cumsum(count)[rows] - count[rows], axis=0, dtype=np.int64)
        ones = (2 * sums > count[rows][:, None]).astype(np.uint8)
        out[a + rows] = np.packbits(ones, axis=1, bitorder="little").view(np.uint64).ravel()
    return out


def covering_masks(radius: int, free: int = (1 << 64) - 1) -> list[int]:
    """Masks of the free bits such that any ``radius`` of these bits are all outside some mask."""
    bits = [b for b in range(64) if free >> b & 1]
    vectors = {b: 1 + k % ((2 << radius) - 1) for k, b in enumerate(bits)}
    return [sum(1 << b for b in bits if (vectors[b] & v).bit_count() % 2) for v in range(1, 2 << radius)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _links(radius: int):
    """Link the fingerprints of each bucket that are near, with as few pairs as connect them."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.int64()
        mask, key, prints, node = (c.to_numpy() for c in table(batches, mask=kind, key=kind, print=kind, node=kind).columns)
        order = np.lexsort((node, key, mask))
        mask, key, prints, node = mask[order], key[order], prints[order].view(np.uint64), node[order]
        edge = np.append(np.flatnonzero((np.diff(key, prepend=0) != 0) | (np.diff(mask, prepend=0) != 0) | (np.arange(len(key)) == 0)), len(key))
        size = np.diff(edge)
        two = edge[:-1][size == 2]
        two = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= radius]
        found = [(node[two], node[two + 1])]
        for a, n in zip(edge[:-1][size > 2].tolist(), size[size > 2].tolist()):
            own, label = prints[a : a + n], np.arange(n)
            while True:
                low = label.copy()
                for i in range(0, n, 512):
                    near = np.bitwise_count(own[i : i + 512, None] ^ own) <= radius
                    low[i : i + 512] = np.where(near, label, n).min(1)
                low = low[low]
                if (low == label).all():
                    break
                label = low
            other = np.flatnonzero(label != np.arange(n))
            found.append((node[a + label[other]], node[a + other]))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["low", "high"])

    return run


def near_pairs(prints: DataFrame, radius: int) -> DataFrame:
    """Pairs (low, high) of nodes that connect all distinct fingerprints within ``radius`` bits of each other."""

    def bucketed(rows: DataFrame, masks: Column) -> DataFrame:
        rows = rows.select("print", "node", F.explode(masks).alias("mask"))
        return rows.select("mask", F.col("print").bitwiseAND(F.col("mask")).alias("key"), "print", "node")

    rows = bucketed(prints, F.array(*(F.lit(_signed(m)) for m in covering_masks(radius))))
    pairs = None
    while True:
        full = rows.groupBy("mask", "key").count().where(F.col("count") > CROWD).drop("count").checkpoint()
        fits = rows.join(full, ["mask", "key"], "left_anti") if not full.isEmpty() else rows
        found = fits.repartition("mask", "key").mapInArrow(_links(radius), "low bigint, high bigint")
        pairs = found if pairs is None else pairs.unionByName(found)
        if fits is rows:
            return pairs.distinct()
        # Members of a full bucket agree on its mask, so further masks over the other bits part them.
        masks = {r["mask"] for r in full.select("mask").distinct().collect()}
        finer = {m: [_signed(m & (1 << 64) - 1 | x) for x in covering_masks(radius, ~m & (1 << 64) - 1)] for m in masks}
        split = F.coalesce(*(F.when(F.col("mask") == m, F.array(*map(F.lit, x))) for m, x in finer.items()))
        rows = bucketed(rows.join(full, ["mask", "key"], "left_semi").withColumn("masks", split).drop("mask"), F.col("masks")).distinct().checkpoint()


def components(pairs: DataFrame) -> DataFrame:
    """Each node of an undirected graph with the smallest node it is connected to (``node``, ``component``).

    Every round links a node's larger neighbours, then its smaller ones, to the smallest.
    """
    pairs = pairs.select(F.greatest("low", "high").alias("node"), F.least("low", "high").alias("component")).checkpoint()
    while True:
        both = pairs.unionByName(pairs.select(F.col("component").alias("node"), F.col("node").alias("component")))
        # Stored, so that the join below deals both sides anew and can split a node with very many neighbours.
        lowest = both.groupBy("node").agg(F.least("node", F.min("component")).alias("lowest")).checkpoint()
        larger = both.join(lowest, "node").where("component > node").select(F.col("component").alias("node"), F.col("lowest").alias("component")).distinct()
        lowest = larger.groupBy("node").agg(F.min("component").alias("lowest"))
        smaller = larger.join(lowest, "node").select(F.explode(F.array("node", "component")).alias("node"), F.col("lowest").alias("component"))
        after = smaller.where("node > component").distinct().checkpoint()
        same = [x.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first() for x in (pairs, after)]
        if same[0] == same[1]:
            return after
        pairs = after


def near_copies(documents: DataFrame, size: int = 4, radius: int = 4, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Fingerprint every text and group those linked by at most ``radius`` differing bits.

    Returns the key, ``fingerprint`` (bigint) and ``component_id``, the smallest key that can
    be reached over links.  A text with fewer words than a shingle is one shingle; without
    words, or null, its fingerprint is 0 and is linked like any other.  Rows with a null key
    are fingerprinted, link nothing, and have the group of their equals.
    """
    checkpoint_dir(documents.sparkSession)
    printed = F.arrow_udf(lambda texts: pa.array(simhashes(texts, size).view(np.int64)), "bigint")
    rows = documents.select(F.col(key).cast("bigint").alias(key), printed(text).alias("fingerprint")).checkpoint()
    prints = rows.groupBy(F.col("fingerprint").alias("print")).agg(F.min(key).alias("node")).checkpoint()
    linked = components(near_pairs(prints.where("node is not null"), radius))
    group = prints.join(linked, "node", "left").select(F.col("print").alias("fingerprint"), F.coalesce("component", "node").alias("component_id"))
    return rows.join(group, "fingerprint").select(key, "fingerprint", "component_id")
