"""An n-gram language model with Katz backoff over a whole corpus.

Counts live in buckets by context, spread over the executors; a chunk of documents asks
for the ones it needs.  An n-gram seen in training keeps its Good-Turing discounted share, and
what the discounts free is spread over the unseen words by their probabilities after the
context without its first word, and so on down to single words.  So the probabilities of all
known words and one unknown one sum to 1 after every context.  A context that stands in one
chunk only is counted there and never sent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .exchange import answered, asked, buckets, by_bucket, chunked, dump, load, stored, to_buckets, told, unpacked
from .text import LOWER, ODD, Rolling, mix, slices, utf8, words

#: Counts up to this one are discounted.
CUT = 5

#: Questions about n-grams of three words or more, most of them different, are put in so many
#: parts, one after the other, so that only one part is on disk at a time.
PARTS = 3

#: Stand for the end of a text, which is a token, and for its beginning, which is only a context.
END, BEGIN = np.uint64(0x0E4D), np.uint64(0xB361)


def discounts(times: np.ndarray) -> np.ndarray:
    """What share of a count r = 0, 1 ... CUT is kept, from the number of items seen 1 ... CUT + 1 times.

    Good-Turing: r counts as (r + 1) times the items seen r + 1 times over those seen r
    times, where a line through the logarithms smooths these numbers.  Where a small corpus
    gives no falling line, half an occurrence is taken off.
    """
    r = np.arange(1, CUT + 2)
    known = times > 0
    if known.sum() > 1:
        slope = np.polyfit(np.log(r[known]), np.log(times[known]), 1)[0]
        if slope < -1:
            return np.append(0.0, (1 + 1 / r[:-1]) ** (slope + 1))
    return np.append(0.0, (r[:-1] - 0.5) / r[:-1])


def _kept(count: np.ndarray, kept: np.ndarray) -> np.ndarray:
    """The counts after the discounts."""
    return count * np.where(count > CUT, 1.0, kept[np.minimum(count, CUT)])


@dataclass
class Grams:
    """The different n-grams of a chunk for one n, each a context and the word after it."""

    at: np.ndarray  # the n-gram that ends at each token
    seen: np.ndarray  # how often each is in the chunk's training texts
    contexts: np.ndarray  # hashes of the different contexts
    ended: np.ndarray  # each context as one of the shorter n-grams, or -1 before the first word
    context: np.ndarray  # of each n-gram
    after: np.ndarray  # its last word
    lower: np.ndarray  # the n-gram without its first word, as one of the shorter ones


class Tokens:
    """The words of a chunk's texts as hashes, an end after each text, and the n-grams up to an order."""

    def __init__(self, chunk: pa.Table, text: str, key: str, order: int) -> None:
        self.rows = unpacked(chunk, key)
        data, offsets = utf8(self.rows.column(text))
        found, many = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for a, b in slices(offsets):
            part = LOWER[data[offsets[a] : offsets[b]]]
            start, stop, edge = words(part, offsets[a : b + 1] - offsets[a])
            found.append(np.insert(Rolling(part).of(start, stop), edge[1:], END))
            many.append(np.diff(edge) + 1)
        token, many = np.concatenate(found), np.concatenate(many)
        self.edge = np.append(0, np.cumsum(many))
        learn = np.repeat(self.rows.column("learn from").to_numpy().astype(bool), many)
        self.words, self.word = np.unique(token, return_inverse=True)
        self.seen = np.bincount(self.word, learn, len(self.words)).astype(np.int64)
        self.grams: list[Grams] = []
        shorter, before, history = self.word, token, np.zeros(len(token), np.uint64)
        for _ in range(order - 1):
            before = np.append(BEGIN, before)[:-1]
            before[self.edge[:-1]] = BEGIN
            history = mix(history + before * np.uint64(ODD))
            contexts, first, context = np.unique(history, return_index=True, return_inverse=True)
            ended = np.where(np.isin(first, self.edge), -1, shorter[first - 1])
            gram, first, at = np.unique(context << 32 | self.word, return_index=True, return_inverse=True)
            seen = np.bincount(at, learn, len(gram)).astype(np.int64)
            self.grams.append(Grams(at, seen, contexts, ended, gram >> 32, gram & 0xFFFFFFFF, shorter[first]))
            shorter = at


def _joined(answers: list[tuple[np.ndarray, ...]], k: int, kind: type = np.int64) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(x[k] for x in answers)])


def _coded(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values and the place of each number among them: probabilities repeat often, and must stay exact."""
    values, place = np.unique(x.astype(np.float64), return_inverse=True)
    return values, place.astype(np.uint32)


def _times(count: np.ndarray) -> np.ndarray:
    """How many items were seen 1 ... CUT + 1 times, and more often."""
    return np.bincount(np.minimum(count, CUT + 2), minlength=CUT + 3)[1:]


def _cuts(bucket: np.ndarray) -> Iterator[tuple[int, int, int]]:
    edge = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket)).tolist()
    yield from ((int(bucket[a]), a, b) for a, b in zip(edge, edge[1:]))


def _count_words(payloads: list[bytes]) -> list[bytes]:
    """Training counts of the words that each chunk asks for, whether others ask too, and the steps between
    the words' places in the bucket; the first answer also sums up the bucket."""
    asks = [load(x) for x in payloads]
    _, place, chunks = np.unique(np.concatenate([x[0] for x in asks]), return_inverse=True, return_counts=True)
    count = np.bincount(place, np.concatenate([x[1] for x in asks])).astype(np.int64)
    sums = np.append(_times(count), count.sum())
    cut = np.cumsum([len(x[0]) for x in asks])[:-1]
    parts = zip(np.split(count[place], cut), np.split((chunks > 1)[place], cut), np.split(place, cut))
    return [dump(x, y, np.diff(z, prepend=0), sums * (k == 0)) for k, (x, y, z) in enumerate(parts)]


def _by_size(owner: np.ndarray, count: np.ndarray, owners: int) -> np.ndarray:
    """For each owner, how many of its counts are 1 ... CUT, and the sum of its larger ones."""
    size = np.minimum(count, CUT + 1) - 1
    held = np.bincount(owner * (CUT + 1) + size, np.where(count > CUT, count, 1), owners * (CUT + 1))
    return held.reshape(-1, CUT + 1).astype(np.int64)


def _count_grams(payloads: list[bytes]) -> list[bytes]:
    """Training counts of n-grams and whether other chunks ask too; for each context the counts of its known n-grams, and the chance of their last words after the shorter context."""
    asks = [load(x) for x in payloads]
    size, word, seen = (np.concatenate([x[k] for x in asks]) for k in (1, 2, 3))
    context = np.concatenate([np.cumsum(x[0]) for x in asks])
    lower = np.concatenate([x[4][x[5]] for x in asks])
    own = sum(x[6] for x in asks)
    cut = np.cumsum([[len(x[0]), len(x[2])] for x in asks], axis=0)[:-1].T
    contexts, of = np.unique(context, return_inverse=True)
    gram = mix(np.repeat(context, size) + mix(word))
    _, first, place, chunks = np.unique(gram, return_index=True, return_inverse=True, return_counts=True)
    count = np.bincount(place, seen, len(first)).astype(np.int64)
    chance = np.zeros(len(first))
    chance[place[seen > 0]] = lower[seen > 0]
    known = count > 0
    owner = np.repeat(of, size)[first[known]]
    held = _by_size(owner, count[known], len(contexts))
    covered = np.bincount(owner, chance[known], len(contexts)).astype(float)  # of no items it gives integers
    times = _times(count) + own
    parts = zip(np.split(count[place], cut[1]), np.split((chunks > 1)[place], cut[1]), np.split(held[of], cut[0]), np.split(covered[of], cut[0]))
    return [dump(x, y, np.ascontiguousarray(z.T), *_coded(c), times * (k == 0)) for k, (x, y, z, c) in enumerate(parts)]


def _sums(answers: DataFrame, at: int, size: int) -> np.ndarray:
    """The sum of what the buckets say about themselves."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for payload in batch.column(0).to_pylist():
                total += load(payload)[at]
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in total], [f"c{k}" for k in range(size)])

    names = [f"c{k}" for k in range(size)]
    row = answers.select("payload").mapInArrow(run, ", ".join(f"{c} bigint" for c in names)).agg(*(F.sum(c) for c in names)).first()
    return np.array([x or 0 for x in row], np.int64)


def score_texts(documents: DataFrame, learn: Column, text: str = "text", key: str = "doc_id", order: int = 3) -> DataFrame:
    """Learn a model from the rows where ``learn`` holds and score every whole text with it.

    A word's chance depends on the ``order`` - 1 words before it.  Words are runs without ASCII
    white space, A-Z lower-cased; each text ends with an end token.  Adds ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability
    under single words with one added to each count) and ``score`` (the model's).  Columns with
    these names are replaced.  A null text is an end token alone.  Without training rows all
    known probability is 0, and both scores stay finite.
    """
    made = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    documents = documents.drop(*(c for c in documents.columns if c.lower() in made))
    n = buckets(documents)
    packed = chunked(documents.withColumn("learn from", F.coalesce(learn, F.lit(False))), key)

    def ask_words(chunk: pa.Table) -> Iterator[tuple[int, bytes]]:
        of = Tokens(chunk, text, key, 1)
        for bucket, a, b in _cuts(to_buckets(of.words, n)):
            yield bucket, dump(of.words[a:b], of.seen[a:b])

    singles = stored(answered(asked(packed, ask_words), _count_words))
    stats = _sums(singles, 3, CUT + 3)
    total, types = int(stats[-1]), int(stats[:-1].sum())
    kept = discounts(stats[: CUT + 1])
    known = (stats[:CUT] * kept[1:] * np.arange(1, CUT + 1)).sum() + total - (stats[:CUT] * np.arange(1, CUT + 1)).sum()
    # The words' discounts are what an unknown word gets; a corpus without rare words leaves it one occurrence.
    unknown = max(total - known, 0.0) / total if total else 1.0
    scale = 1.0
    if unknown <= 0:
        unknown, scale = 1 / (total + 1), total / (total + 1)

    def spread(of: Tokens, grams: Grams, count: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, ...]:
        """Where each n-gram is counted: by its context, and for frequent contexts also by its word.

        ``count`` and ``shared`` are those of the shorter n-grams.  A chunk asks for a context
        wherever its n-grams may be, as each bucket knows a part, but not for one that no other
        chunk has or no training text.  Returns whether each context is asked for, and in the
        order of the questions the contexts, the n-grams, where those of each context begin,
        and the buckets.
        """
        begin = grams.ended < 0
        often = np.where(begin, 0, count[grams.ended])
        sent = begin | shared[grams.ended] & (often > 0)
        context = np.flatnonzero(sent)
        ways = np.minimum(often[context] * 8 * n // max(total, 1) + 1, n)
        home = to_buckets(grams.contexts[context], n)
        asked_context = np.repeat(np.arange(len(context)), ways)
        begins = np.cumsum(ways) - ways
        bucket = (home[asked_context] + np.arange(len(asked_context)) - begins[asked_context]) % n
        order = np.argsort(bucket, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        gram = np.flatnonzero(sent[grams.context])
        place = (np.cumsum(sent) - 1)[grams.context[gram]]
        turn = (mix(of.words[grams.after[gram]]) % ways[place].astype(np.uint64)).astype(np.int64)
        question = rank[begins[place] + turn]
        edge = np.append(0, np.cumsum(np.bincount(question, minlength=len(order))))
        return sent, context[asked_context[order]], gram[np.argsort(question, kind="stable")], edge, bucket[order]

    def chances(of: Tokens, answers: pa.Table, discounted: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        """The words' counts, and of the longest n-grams that are counted: count, whether other chunks have them, and probability."""
        level = answers.column("level").to_numpy()
        told_words = by_bucket(answers.filter(pa.array(level == 1)))
        words_ = count = _joined(told_words, 0)
        shared = _joined(told_words, 1, bool)
        chance = np.where(count > 0, scale * _kept(count, kept) / max(total, 1), unknown)
        r = np.append(np.arange(1, CUT + 1), 1)
        for k, (grams, share) in enumerate(zip(of.grams, discounted), 2):
            sent, context, gram, _, _ = spread(of, grams, count, shared)
            got = by_bucket(answers.filter(pa.array(level == k)))
            lower = chance[grams.lower]
            count, shared = grams.seen.copy(), np.zeros(len(grams.seen), bool)
            own = np.flatnonzero((count > 0) & ~sent[grams.context])
            held = _by_size(grams.context[own], count[own], len(sent)).astype(float)
            covered = np.bincount(grams.context[own], lower[own], len(sent)).astype(float)  # of no items it gives integers
            count[gram], shared[gram] = _joined(got, 0), _joined(got, 1, bool)
            np.add.at(held, context, np.concatenate([held[:0], *(x[2].T for x in got)]))
            np.add.at(covered, context, np.concatenate([covered[:0], *(x[3][x[4]] for x in got)]))
            after, used = held @ r, held @ (r * np.append(share[1:], 1.0))
            # A context with frequent n-grams only frees nothing; it counts as seen once more, before an unseen word.
            after = after + ((after > 0) & (used > after - 1e-9))
            with np.errstate(divide="ignore", invalid="ignore"):
                free = np.where(after > 0, (1 - used / after) / np.maximum(1 - covered, 1e-12), 1.0)
                chance = np.where(count > 0, _kept(count, share) / after[grams.context], free[grams.context] * lower)
        return words_, count, shared, chance

    def ask_grams(discounted: list[np.ndarray], part: int, parts: int) -> Callable[[pa.Table, pa.Table], Iterator[tuple[int, bytes]]]:
        """One part of the questions for n-grams one word longer than those whose discounts are known."""

        def ask(chunk: pa.Table, answers: pa.Table) -> Iterator[tuple[int, bytes]]:
            of = Tokens(chunk, text, key, len(discounted) + 2)
            _, count, shared, chance = chances(of, answers, discounted)
            # A word's number is its place in its bucket, so different words never share one.
            told_words = by_bucket(answers.filter(pa.array(answers.column("level").to_numpy() == 1)))
            place = np.concatenate([np.zeros(0, np.int64), *(np.cumsum(x[2]) for x in told_words)])
            number = (place * n + to_buckets(of.words, n)).astype(np.uint64)
            grams = of.grams[-1]
            sent, context, gram, edge, bucket = spread(of, grams, count, shared)
            word, seen = number[grams.after[gram]], grams.seen[gram]
            lower = np.where(seen > 0, chance[grams.lower[gram]], 0.0)
            own = _times(grams.seen[~sent[grams.context]])  # goes with the first question
            for to, a, b in _cuts(bucket):
                if to % parts != part:
                    continue
                x = slice(edge[a], edge[b])
                steps = np.diff(grams.contexts[context[a:b]], prepend=np.uint64(0))
                yield to, dump(steps, np.diff(edge[a : b + 1]), word[x], seen[x], *_coded(lower[x]), own * (a == 0))

        return ask

    discounted: list[np.ndarray] = []
    answers = singles.withColumn("level", F.lit(1))
    for level in range(2, order + 1):
        parts = PARTS if level > 2 else 1
        asks = (ask_grams([*discounted], part, parts) for part in range(parts))
        grams = reduce(DataFrame.unionByName, [stored(answered(asked(packed, ask, answers), _count_grams)) for ask in asks])
        discounted.append(discounts(_sums(grams, 5, CUT + 2)[: CUT + 1]))
        answers = answers.unionByName(grams.withColumn("level", F.lit(level)))

    def score(key_: tuple, chunk: pa.Table, answers: pa.Table) -> pa.Table:
        of = Tokens(chunk, text, key, order)
        count, _, _, model = chances(of, answers, discounted)
        model = np.log10(model)[of.grams[-1].at if of.grams else of.word]
        base = np.log10((count + 1) / (total + 1 * (types + 1)))[of.word]
        out = of.rows.drop_columns(["learn from"])
        first = of.edge[:-1]
        sums = [np.add.reduceat(x, first) if len(first) else x for x in ((count > 0)[of.word].astype(np.int64), base, model)]
        for name, x in zip(made, (np.diff(of.edge), sums[0], np.full(len(first), total), sums[1], sums[2])):
            out = out.append_column(name, pa.array(x))
        return out

    schema = documents.limit(0)
    for name, kind in zip(made, ("bigint", "bigint", "bigint", "double", "double")):
        schema = schema.withColumn(name, F.lit(None).cast(kind))
    return told(packed, answers, score, schema.schema)
