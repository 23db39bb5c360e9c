"""Packing of tokenised documents into sequences of one length with a steady mixture of sources.

Every source is a queue of tokens.  Each sequence is a round of deficit round-robin: a
source may send its share of the sequence, and what rounding leaves it short of is carried
to the next round.  As the credit after any number of rounds follows from the totals, every
partition can start at its own place and cut its documents where the rounds end.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.session import checkpoint_dir

from .bpe import vocabulary

#: Tokens in a sequence, and the id behind each document.
LENGTH, END = 4096, 2


class Rounds:
    """How many tokens each queue has sent after any number of rounds."""

    def __init__(self, totals: list[int], weights: list[float] | None = None, length: int = LENGTH) -> None:
        self.length, self.total = length, sum(totals)
        self.rounds = -(-self.total // length)
        self.phases: list[tuple[int, list[int], list[int]]] = []  # first token, sent before, sent in this phase
        sent, left = [0] * len(totals), list(totals)
        while any(left):
            now = self._phase(left, weights) if weights else list(left)
            self.phases.append((sum(sent), sent, now))
            sent, left = [a + b for a, b in zip(sent, now)], [a - b for a, b in zip(left, now)]

    def _phase(self, left: list[int], weights: list[float]) -> list[int]:
        """As many rounds as all queues with tokens can serve by weight, or one in which some run dry."""
        open_ = [q for q, x in enumerate(left) if x]
        weigh = sum(weights[q] for q in open_)
        share = {q: weights[q] / weigh if weigh else 1 / len(open_) for q in open_}
        rounds = min(int(left[q] / (self.length * share[q])) for q in open_ if share[q])
        room = min(max(rounds, 1) * self.length, sum(left))
        now = [0] * len(left)
        for q in sorted(open_, key=lambda q: left[q] / share[q] if share[q] else np.inf):
            rest = sum(share[x] for x in open_ if not now[x])
            now[q] = min(left[q], int((room - sum(now)) * share[q] / rest) if rest else 0)
        for q in sorted(open_, key=lambda q: now[q] - left[q]):
            now[q] += min(left[q] - now[q], room - sum(now))
        return now

    def sent(self, rounds: np.ndarray) -> np.ndarray:
        """A row for each queue: the tokens that it has sent after these rounds."""
        exact = np.int64 if self.total < 1 << 31 else object
        at = np.minimum(rounds.astype(exact) * self.length, self.total)
        out = np.zeros((len(self.phases[0][1]), len(at)), exact)
        for first, before, now in self.phases:
            here = (at >= first) & (at <= first + sum(now))
            # Each queue takes its part of what the queues before it left over, so the parts add up and never fall.
            rest, left = at[here] - first, sum(now)
            for q, x in enumerate(now):
                part = rest * x // left if left else rest
                out[q, here] = before[q] + part
                rest, left = rest - part, left - x
        return out.astype(np.int64)

    def pieces(self, queue: int, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
        """Cut documents that lie one behind another in a queue: the document, first token, length, sequence and place in it."""
        low, high = (bisect_right(range(self.rounds), int(x), key=lambda k: int(self.sent(np.array([k]))[queue, 0])) - 1 for x in (start[0], start[-1] + size[-1] - 1))
        sent = self.sent(np.arange(low, high + 2))
        wall = sent[queue]
        offset = np.diff(sent[:queue]).sum(0) if queue else np.zeros(len(wall) - 1, np.int64)
        first, last = np.searchsorted(wall, start, "right") - 1, np.searchsorted(wall, start + size - 1, "right") - 1
        many = last - first + 1
        doc = np.repeat(np.arange(len(start)), many)
        at = np.arange(len(doc)) - np.repeat(np.cumsum(many) - many, many) + first[doc]
        a, b = np.maximum(start[doc], wall[at]), np.minimum((start + size)[doc], wall[at + 1])
        doc, at, a, b = (x[b > a] for x in (doc, at, a, b))
        return doc, a - start[doc], b - a, at + low, offset[at] + a - wall[at]


def pack(documents: DataFrame, tokenizer: str, weights: dict[str, float] | None = None, text: str = "text", key: str = "doc_id", source: str = "source") -> DataFrame:
    """Pack all tokens of all documents into sequences of 4096; only the last one is shorter.

    A document's tokens are those of its text, then one end token.  ``weights`` gives the
    sources' target shares; others have weight 0 and come when the named ones are used up.
    Without it every sequence has the corpus' own mixture.  One row per piece: the key,
    ``start`` and ``length`` of the piece in its document, ``ids`` (little-endian unsigned
    32-bit numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.  A null
    or empty text is an end token alone; rows without a source form a queue of their own.
    The driver sees one row per source.
    """
    checkpoint_dir(documents.sparkSession)

    def tokenised(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ahead: dict[str, int] = {}
        part = TaskContext.get().partitionId()
        encoder = vocabulary(tokenizer)
        kind = np.uint16 if len(encoder.bytes) <= 1 << 16 else np.uint32
        for batch in batches:
            tokens, offsets = encoder.encode(batch.column(2))
            tokens = np.insert(tokens.astype(kind), offsets[1:], END)
            offsets = offsets + np.arange(len(offsets))
            before = []
            for queue, n in zip(batch.column(1).to_pylist(), np.diff(offsets).tolist()):
                before.append(ahead.get(queue, 0))
                ahead[queue] = before[-1] + n
            ids = pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer((offsets * kind().itemsize).astype(np.int32)), pa.py_buffer(tokens)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([part] * len(batch), pa.int32()), pa.array(before, pa.int64()), pa.array(np.diff(offsets), pa.int64()), ids],
                ["key", "queue", "part", "before", "size", "ids"],
            )

    queue = F.when(F.col(source).isNull(), "").otherwise(F.concat(F.lit("="), F.col(source)))
    kind = documents.schema[key].dataType.simpleString()
    tokens = documents.select(F.col(key).alias("key"), queue.alias("queue"), F.col(text).alias("text"))
    tokens = tokens.mapInArrow(tokenised, f"key {kind}, queue string, part int, before bigint, size bigint, ids binary").checkpoint()

    sums = tokens.groupBy("queue", "part").agg(F.sum("size").alias("sum")).checkpoint()
    totals = {r["queue"]: r["sum"] for r in sums.groupBy("queue").agg(F.sum("sum").alias("sum")).orderBy("queue").collect()}
    names = list(totals)
    rounds = Rounds(list(totals.values()), weights and [weights.get(x[1:], 0.0) for x in names])
    earlier = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = sums.select("queue", "part", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("begin"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            queues = np.array([names.index(x) for x in batch.column("queue").to_pylist()])
            start, size = batch.column("start").to_numpy(), batch.column("size").to_numpy()
            order = np.lexsort((start, queues))
            for rows in np.split(order, np.flatnonzero(np.diff(queues[order])) + 1):
                if not len(rows):
                    continue
                doc, first, length, sequence, offset = rounds.pieces(int(queues[rows[0]]), start[rows], size[rows])
                ids = batch.column("ids").take(pa.array(rows)).to_pylist()
                kind = np.dtype(f"<u{len(ids[0]) // int(size[rows[0]])}")
                wide = [np.frombuffer(x, kind).astype("<u4").tobytes() for x in ids]
                cuts = [wide[d][4 * a : 4 * (a + n)] for d, a, n in zip(doc.tolist(), first.tolist(), length.tolist())]
                at = pa.array(rows[doc])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(at), *map(pa.array, (first, length)), pa.array(cuts, pa.binary()), batch.column("size").take(at), pa.array(sequence), pa.array(offset)],
                    [key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
                )

    placed = tokens.join(begins, ["queue", "part"]).select("key", "queue", (F.col("begin") + F.col("before")).alias("start"), "size", "ids")
    return placed.mapInArrow(cut, f"`{key}` {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")
