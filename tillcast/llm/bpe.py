"""Byte-pair encoding of whole columns of texts: guess, check, and merge only where the guess fails.

The distinct words of a batch are encoded together.  Greedy longest match proposes each
word's tokens.  They are right if each neighbouring pair, encoded alone, stays that pair;
the pairs are few, so their answers are kept.  Words that fail are merged exactly.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import Rolling, mix, slices, spans, utf8

#: Kinds of characters that split patterns tell apart.
LETTER, NUMBER, OTHER, BLANK, SPACE = range(5)

#: What may follow an apostrophe as a token of its own.
ENDINGS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

#: Longer words are merged in one array instead of one row each.
ROW = 32

#: Bytes of text whose distinct words are encoded together: more saves time, less saves memory.
TOGETHER = 1 << 22

#: Tokens that are decoded together.
DECODED = 1 << 18

NEVER = np.iinfo(np.int32).max


class Lookup:
    """Positions of 64-bit keys, found for whole arrays at once; -1 for others."""

    def __init__(self, keys: np.ndarray) -> None:
        self.bits = max(4, int(8 * len(keys)).bit_length())
        self.keys, self.at = np.zeros(1 << self.bits, np.uint64), np.full(1 << self.bits, -1, np.int32)
        left, slot = np.arange(len(keys), dtype=np.int32), self._slot(keys)
        while len(left):
            free = self.at[slot[left]] < 0
            self.at[slot[left[free]]] = left[free]
            left = left[self.at[slot[left]] != left]
            slot[left] = (slot[left] + 1) & (len(self.at) - 1)
        self.keys[self.at >= 0] = keys[self.at[self.at >= 0]]

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def of(self, keys: np.ndarray) -> np.ndarray:
        slot = self._slot(keys)
        out = self.at[slot]
        wrong = np.flatnonzero((self.keys[slot] != keys) & (out >= 0))
        while len(wrong):
            slot[wrong] = (slot[wrong] + 1) & (len(self.at) - 1)
            out[wrong] = self.at[slot[wrong]]
            wrong = wrong[(self.keys[slot[wrong]] != keys[wrong]) & (out[wrong] >= 0)]
        return out


@lru_cache(1)
def _kinds() -> np.ndarray:
    """The kind of every code point."""
    out = np.full(0x110000, OTHER, np.uint8)
    for point in range(0x110000):
        kind = unicodedata.category(chr(point))[0]
        if kind in "LN":
            out[point] = LETTER if kind == "L" else NUMBER
    out[[*range(9, 14), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = BLANK
    out[32] = SPACE
    return out


def _kind_of(data: np.ndarray) -> np.ndarray:
    """The kind of the character that each byte belongs to."""
    out = _kinds()[data]
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        more = 1 + (data[lead] >= 0xE0).astype(np.int64) + (data[lead] >= 0xF0)
        point = data[lead].astype(np.int64) & (0x3F >> more)
        for k in (1, 2, 3):
            long = more >= k
            point[long] = point[long] << 6 | data[lead[long] + k] & 0x3F
        kind = _kinds()[np.minimum(point, 0x10FFFF)]
        for k in range(4):
            long = more >= k
            out[lead[long] + k] = kind[long]
    return out


def split(data: np.ndarray, offsets: np.ndarray, spaces: bool) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of each word: letters, numbers or other signs, and ``'s`` and its like.

    With ``spaces``, a space goes with the word behind it and other white space forms words
    too, so that nothing is lost; without, white space goes and each digit is a word.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    kind = _kind_of(data)
    white = kind >= BLANK
    alike = np.minimum(kind, BLANK)
    begin = np.zeros(n + 1, bool)
    begin[offsets] = True
    cut = begin.copy()
    begin[1:n] |= alike[1:] != alike[:-1]
    if spaces:
        last = np.flatnonzero(white[:-1] & ~white[1:] & ~cut[1:n])
        begin[last + 1] = kind[last] != SPACE
        for _ in range(3):
            last = np.where(data[last] & 0xC0 == 0x80, last - 1, last)
        begin[last] = True
    else:
        begin[:n] |= (kind == NUMBER) & (data & 0xC0 != 0x80)
    mark = np.flatnonzero((data == 39) & begin[:n])
    text = data[np.minimum(mark[:, None] + [1, 2], n - 1)]
    left = offsets[np.searchsorted(offsets, mark, "right")] - mark - 1
    for end in ENDINGS:
        at = mark[(text[:, : len(end)] == list(end)).all(1) & (left >= len(end))]
        begin[at + 1] = False
        begin[at + 1 + len(end)] = True
    start = np.flatnonzero(begin[:n])
    stop = np.append(start[1:], n)
    return (start, stop) if spaces else (start[~white[start]], stop[~white[start]])


class Bpe:
    """A byte-level vocabulary with its merges, read from a tokenizer's JSON text."""

    def __init__(self, tokenizer: str) -> None:
        parts = json.loads(tokenizer)
        model = parts["model"]
        ids, end = model["vocab"], model.get("end_of_word_suffix") or ""
        #: Whether white space is kept, and whether texts are composed and lower-cased first.
        self.spaces, self.folds = parts["pre_tokenizer"]["type"] == "ByteLevel", parts["normalizer"] is not None
        self.special = {x["content"]: x["id"] for x in parts["added_tokens"]}
        # Bytes that are no visible Latin-1 sign stand in the vocabulary as the signs from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        sign = {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(sorted({*range(256)} - {*shown}))}
        self.inner = np.array([ids.get(sign[b], -1) for b in range(256)], np.int32)
        self.final = np.array([ids.get(sign[b] + end, -1) for b in range(256)], np.int32)
        merges = [x.split(" ") if isinstance(x, str) else x for x in model["merges"]]
        left, right = (np.array([ids[x[k]] for x in merges], np.uint64) for k in (0, 1))
        self.pairs = Lookup(left << np.uint64(32) | right)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int32)
        back = {c: b for b, c in sign.items()}
        self.bytes = [b""] * (max(ids.values(), default=0) + 1)
        closes = np.zeros(len(self.bytes), bool)
        for token, k in ids.items():
            if token not in self.special:
                closes[k] = bool(end) and token.endswith(end)
                self.bytes[k] = bytes(back[c] for c in (token[: -len(end)] if closes[k] else token))
        for token, k in self.special.items():
            self.bytes += [b""] * (k + 1 - len(self.bytes))
            self.bytes[k] = token.encode()
        self.closes = np.append(closes, np.zeros(len(self.bytes) - len(closes), bool))
        self.length = np.array([len(x) for x in self.bytes])
        self.letters = np.frombuffer(b"".join(self.bytes), np.uint8)
        self.first = np.cumsum(self.length) - self.length
        whole = np.flatnonzero((self.length > 0) & ~np.isin(np.arange(len(self.bytes)), list(self.special.values())))
        text = Rolling(self.letters).of(self.first[whole], self.first[whole] + self.length[whole])
        self.of_text, self.whole = Lookup(mix(text ^ self.closes[whole].astype(np.uint64))), whole
        self.known, self.fits = np.zeros(0, np.uint64), np.zeros(0, bool)
        tokens, edge = self._merge(self.letters, self.first[whole], self.length[whole], self.closes[whole])
        self.alone = np.zeros(len(self.bytes), bool)
        self.alone[whole] = (np.diff(edge) == 1) & (tokens[np.minimum(edge[:-1], len(tokens) - 1)] == whole)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint32).astype(np.uint64)
        found = self.pairs.of(key.ravel()).reshape(key.shape)
        return np.where((left < 0) | (right < 0) | (found < 0), NEVER, found)

    def _units(self, data: np.ndarray, start: np.ndarray, length: np.ndarray, closed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        stop, letter = np.cumsum(length), spans(data, start, length)
        units = self.inner[letter]
        units[stop[closed] - 1] = self.final[letter[stop[closed] - 1]]
        return units, stop

    def _merge(self, data: np.ndarray, start: np.ndarray, length: np.ndarray, closed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact encoding of the strings: their tokens end to end, and the n + 1 offsets."""
        groups, sizes = [], np.zeros(len(start), np.int64)
        for low, high in ((0, 4), (4, 8), (8, 16), (16, ROW), (ROW, None)):
            at = np.flatnonzero((length > low) & (length <= (high or NEVER)))
            if len(at):
                units, stop = self._units(data, start[at], length[at], closed[at])
                if high:
                    table = np.full((len(at), high), -1, np.int32)
                    table[np.arange(high) < length[at][:, None]] = units
                    table = self._merge_rows(table)
                    size = (table >= 0).sum(1)
                    tokens = table[table >= 0]
                else:
                    tokens, size = self._merge_long(units, stop)
                sizes[at] = size
                groups.append((at, tokens, size))
        edge = np.append(0, np.cumsum(sizes))
        out = np.empty(edge[-1], np.int32)
        for at, tokens, size in groups:
            stop = np.cumsum(size)
            out[np.arange(stop[-1]) + np.repeat(edge[at] - stop + size, size)] = tokens
        return out, edge

    def _merge_rows(self, table: np.ndarray) -> np.ndarray:
        """Merge each row's pair of lowest rank, the leftmost first, until no row has one."""
        rank = np.full(table.shape, NEVER, np.int32)
        rank[:, :-1] = self._rank(table[:, :-1], table[:, 1:])
        out, row, column = table, np.arange(len(table)), np.arange(table.shape[1])
        table = table.copy()
        while len(row):
            at = rank.argmin(1)
            best = rank[np.arange(len(row)), at]
            go = best < NEVER
            out[row[~go]] = table[~go]
            row, table, rank, at, best = row[go], table[go], rank[go], at[go], best[go]
            each = np.arange(len(row))
            table[each, at] = self.merged[best]
            source = np.minimum(column + (column > at[:, None]), len(column) - 1)
            table = np.take_along_axis(table, source, 1)
            table[:, -1] = -1
            rank = np.take_along_axis(rank, np.minimum(column + (column >= at[:, None]), len(column) - 1), 1)
            rank[:, -1] = NEVER
            rank[each, at] = self._rank(table[each, at], table[each, np.minimum(at + 1, len(column) - 1)])
            inside = np.flatnonzero(at > 0)
            rank[inside, at[inside] - 1] = self._rank(table[inside, at[inside] - 1], table[inside, at[inside]])
        return out

    def _merge_long(self, units: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for long words: all places of the lowest pair at once, as no merge makes a lower one."""
        tokens = np.insert(units, stop[:-1], -1)
        rank = self._rank(tokens[:-1], tokens[1:])
        while len(rank) and (low := rank.min()) < NEVER:
            at = np.flatnonzero(rank == low)
            run = np.cumsum(np.diff(at, prepend=-2) > 1)
            at = at[(np.arange(len(at)) - np.searchsorted(run, run)) % 2 == 0]
            tokens[at] = self.merged[low]
            tokens, rank = np.delete(tokens, at + 1), np.delete(rank, at)
            at -= np.arange(len(at))
            for near in (at - 1, at):
                near = near[(near >= 0) & (near < len(rank))]
                rank[near] = self._rank(tokens[near], tokens[near + 1])
        wall = np.append(np.flatnonzero(tokens < 0), len(tokens))
        return tokens[tokens >= 0], np.diff(wall, prepend=-1) - 1

    def _fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether two tokens side by side stay as they are when their text is encoded."""
        key, place = np.unique(left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64), return_inverse=True)
        new = key[~np.isin(key, self.known, assume_unique=True)]
        if len(new):
            a, b = (new >> np.uint64(32)).astype(np.int64), (new & np.uint64(0xFFFFFFFF)).astype(np.int64)
            both = np.stack([a, b], 1).ravel()
            size = self.length[both]
            text = spans(self.letters, self.first[both], size)
            size = size.reshape(-1, 2).sum(1)
            tokens, edge = self._merge(text, np.cumsum(size) - size, size, self.closes[b])
            two = np.diff(edge) == 2
            fits = np.zeros(len(new), bool)
            fits[two] = (tokens[edge[:-1][two]] == a[two]) & (tokens[edge[:-1][two] + 1] == b[two])
            if len(self.known) > 1 << 22:  # what is kept is only there to save time
                self.known, self.fits = key[:0], fits[:0]
                new, fits = key, self._fit(key >> np.uint64(32), key & np.uint64(0xFFFFFFFF))
                return fits[place]
            order = np.argsort(every := np.concatenate([self.known, new]))
            self.known, self.fits = every[order], np.concatenate([self.fits, fits])[order]
        return self.fits[np.searchsorted(self.known, key)][place]

    def words(self, data: np.ndarray, start: np.ndarray, length: np.ndarray, hashed: Rolling) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of each word end to end, and the n + 1 offsets."""
        closing = bool((self.inner != self.final).any())
        short = np.flatnonzero((length > 0) & (length <= ROW))
        guess = np.full((len(short), ROW), -1, np.int32)
        good = np.ones(len(short), bool)
        row, at, stop, column = np.arange(len(short)), start[short].copy(), (start + length)[short], 0
        while len(row):
            found, left = np.full(len(row), -1, np.int32), np.arange(len(row))
            size = stop[row] - at
            while len(left):
                end = at[left] + size[left]
                text = hashed.of(at[left], end)
                token = self.of_text.of(mix(text ^ (closing & (end == stop[row[left]])).astype(np.uint64)))
                found[left] = np.where(token < 0, -1, self.whole[token])
                left = left[token < 0]
                size[left] -= 1
                left = left[size[left] > 0]
            hit = found >= 0
            good[row[~hit]] = False
            row, at, found, size = row[hit], at[hit], found[hit], size[hit]
            guess[row, column] = found
            at, column = at + size, column + 1
            go = at < stop[row]
            row, at = row[go], at[go]
        good &= self.alone[np.maximum(guess, 0)].all(1, where=guess >= 0)
        one, two = np.nonzero((guess[:, 1:] >= 0) & good[:, None])
        bad = ~self._fit(guess[one, two], guess[one, two + 1])
        good[one[bad]] = False
        rest = np.ones(len(start), bool)
        rest[short[good]] = False
        rest = np.flatnonzero(rest)
        exact, edges = self._merge(data, start[rest], length[rest], np.full(len(rest), True))
        sizes = np.zeros(len(start), np.int64)
        sizes[rest], guess = np.diff(edges), guess[good]
        sizes[short[good]] = (guess >= 0).sum(1)
        edge = np.append(0, np.cumsum(sizes))
        out = np.empty(edge[-1], np.int32)
        exactly = np.zeros(len(start), bool)
        exactly[rest] = True
        exactly = np.repeat(exactly, sizes)
        out[exactly], out[~exactly] = exact, guess[guess >= 0]
        return out, edge

    def _encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of texts without special tokens, end to end, and how many each text has."""
        starts, stops, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for a, b in slices(offsets):
            base = offsets[a]
            part = data[base : offsets[b]]
            start, stop = split(part, offsets[a : b + 1] - base, self.spaces)
            hashes.append(Rolling(part).of(start, stop))
            starts.append(start + base)
            stops.append(stop + base)
        start, stop = np.concatenate(starts), np.concatenate(stops)
        _, first, word = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
        length = (stop - start)[first]
        edge = np.cumsum(length)
        text = spans(data, start[first], length)
        tokens, edges = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for a, b in slices(np.append(0, edge)):
            own = text[edge[a] - length[a] : edge[b - 1]]
            at = np.cumsum(length[a:b]) - length[a:b]
            ids, ends = self.words(own, at, length[a:b], Rolling(own))
            tokens.append(ids)
            edges.append(ends[1:] + edges[-1][-1])
        edge = np.concatenate(edges)
        size = np.diff(edge)[word]
        return spans(np.concatenate(tokens), edge[word], size), np.diff(np.append(0, np.cumsum(size))[np.searchsorted(start, offsets)])

    def plain(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of texts as they are, the names of special tokens too: end to end, and how many each text has."""
        parts = [(np.zeros(0, np.int32), np.zeros(0, np.int64))]
        parts += [self._encode(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in slices(offsets, TOGETHER)]
        tokens, size = (np.concatenate(x) for x in zip(*parts))
        return tokens, size

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of a column of texts end to end, and the n + 1 offsets; a null text is empty.

        The name of a special token within a text stands for that token, as in the tokenizer itself.
        """
        data, offsets = utf8(texts)
        whole = data.tobytes()
        parts, special, of = [], [], []
        if any(x.encode() in whole for x in self.special):
            cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
            for k, text in enumerate(texts.to_pylist()):
                for part in cut.split(text or ""):
                    special.append(self.special.get(part, -1))
                    parts.append("" if part in self.special else part)
                    of.append(k)
            texts = pa.array(parts, pa.string())
            data, offsets = utf8(texts)
        if self.folds:
            data, offsets = utf8(pa.array([unicodedata.normalize("NFC", x or "").replace("\u03a3", "\u03c3").lower() for x in texts.to_pylist()], pa.large_string()))
        tokens, size = self.plain(data, offsets)
        if of:
            named = np.array(special)
            where = np.cumsum(size + (named >= 0)) - 1
            out = np.zeros(where[-1] + 1, np.int32)
            plain = np.ones(len(out), bool)
            plain[where[named >= 0]] = False
            out[plain], out[~plain] = tokens, named[named >= 0]
            tokens, size = out, np.bincount(of, size + (named >= 0)).astype(np.int64)
        return tokens, np.append(0, np.cumsum(size))

    def decode(self, tokens: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The texts of n lists of tokens, given end to end with their n + 1 offsets."""
        texts = []
        for first, last in slices(offsets, DECODED):
            own = tokens[offsets[first] : offsets[last]]
            size = self.length[own]
            edge = np.append(0, np.cumsum(size))[offsets[first : last + 1] - offsets[first]]
            text = spans(self.letters, self.first[own], size).tobytes()
            texts.append(pa.array([text[a:b].decode("utf-8", "replace") for a, b in zip(edge, edge[1:])], pa.string()))
        return pa.concat_arrays(texts) if texts else pa.array([], pa.string())


@lru_cache(2)
def vocabulary(tokenizer: str) -> Bpe:
    """The vocabulary of a tokenizer's JSON text, made once per Python process."""
    return Bpe(tokenizer)


def with_tokens(frame: DataFrame, tokenizer: str, text: str = "text", tokens: str = "tokens") -> DataFrame:
    """Add the token ids of a text column, ``array<int>``, as the tokenizer gives them without added special tokens.

    ``tokenizer`` is the JSON text of a byte-level BPE tokenizer.  Null and empty texts have no tokens.
    """

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        ids, offsets = vocabulary(tokenizer).encode(texts)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))

    return frame.withColumn(tokens, encoded(text))


def with_text(frame: DataFrame, tokenizer: str, tokens: str = "tokens", text: str = "text") -> DataFrame:
    """Add the text that a column of token ids stands for; special tokens give their names, null gives an empty text."""

    @F.arrow_udf("string")
    def decoded(ids: pa.Array) -> pa.Array:
        size = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        return vocabulary(tokenizer).decode(pc.list_flatten(ids).to_numpy(zero_copy_only=False), np.append(0, np.cumsum(size)))

    return frame.withColumn(text, decoded(tokens))
