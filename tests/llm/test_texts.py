"""Text operators against direct computations on small tables with odd rows."""

from __future__ import annotations

import collections
import math
import os
import re
import zlib

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillcast.llm import bpe, jobs, katz, packing, repeats, sharding, simhash, winnowing
from tillcast.llm.collection_bwt import sorted_suffixes
from tests.llm.conftest import invented

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def tokenizer(name: str) -> tuple[str, Tokenizer]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(path, encoding="utf-8") as file:
        return file.read(), Tokenizer.from_file(path)


@given(st.lists(st.binary(max_size=12).map(lambda x: bytes(b % 3 for b in x)), min_size=1, max_size=8))
@settings(max_examples=100, deadline=None)
def test_suffixes_are_sorted_with_their_common_prefixes(strings):
    length = np.array([len(x) for x in strings])
    data = np.frombuffer(b"".join(strings) + b"\0", np.uint8)
    owner, size, shared = sorted_suffixes(data, np.cumsum(length) - length, length)
    suffixes = [strings[o][len(strings[o]) - n :] for o, n in zip(owner, size)]
    assert suffixes == sorted(suffixes) and len(suffixes) == length.sum() + len(strings)
    assert [len(os.path.commonprefix([a, b])) for a, b in zip(suffixes, suffixes[1:])] == shared[1:].tolist()


def without_repeats(texts: dict[int, str]) -> dict[int, bytes]:
    first: dict[bytes, int] = {}
    data = {k: t.encode() for k, t in sorted(texts.items())}
    for k, t in data.items():
        for p in range(len(t) - 49):
            first.setdefault(t[p : p + 50], k)
    out = {}
    for k, t in data.items():
        gone = bytearray(len(t))
        for p in range(len(t) - 49):
            if first[t[p : p + 50]] < k:
                gone[p : p + 50] = b"\1" * 50
        out[k] = bytes(b for b, x in zip(t, gone) if not x)
    return out


@pytest.mark.parametrize("crowd", [repeats.CROWD, 3, 0])
def test_repeats_go_from_all_but_the_first_document(odd_documents, texts, crowd):
    rows = repeats.remove_repeats(odd_documents, crowd=crowd)
    got = rows.collect()
    assert {r.doc_id: bytes(r.kept) for r in got} == without_repeats(texts)
    assert all(r.n_removed == r.n_bytes - len(r.kept) and (r.n_spans > 0) == (r.n_removed > 0) for r in got)
    assert set(odd_documents.columns) <= set(rows.columns)
    assert repeats.remove_repeats(odd_documents.limit(0)).count() == 0


def test_a_frequent_phrase_among_different_words(spark):
    phrase = "the same thirty letters or so here "
    texts = {i: f"{invented(12, i % 90)} {phrase * (1 + i % 2)}{invented(12, i % 70)}" for i in range(300)}
    documents = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    for crowd in (repeats.CROWD, 50):
        got = {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(documents, crowd=crowd).collect()}
        assert got == without_repeats(texts)


@given(st.text(alphabet="ab'stre lvdm\n\t1é日😀Σİ<|>", max_size=60))
@settings(max_examples=150, deadline=None)
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_tokens_equal_the_tokenizer(name, text):
    source, own = tokenizer(name)
    import pyarrow as pa

    ids, offsets = bpe.vocabulary(source).encode(pa.array([text, None, text + " " + text]))
    want = [own.encode(x, add_special_tokens=False).ids for x in (text, "", text + " " + text)]
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == want


def test_long_texts_are_decoded_in_slices(monkeypatch):
    import pyarrow as pa

    source, _ = tokenizer("byte_bpe_50k.json")
    texts = [invented(300, 1) * 20, "", "é" * 5000, invented(10, 2)]
    monkeypatch.setattr(bpe, "DECODED", 1000)
    monkeypatch.setattr(bpe, "TOGETHER", 5000)
    assert bpe.vocabulary(source).decode(*bpe.vocabulary(source).encode(pa.array(texts))).to_pylist() == texts
    assert bpe.vocabulary(source).decode(np.zeros(0, int), np.zeros(1, int)).to_pylist() == []


def test_decoding_gives_the_texts_back(odd_documents, texts):
    source, own = tokenizer("byte_bpe_50k.json")
    rows = bpe.with_text(bpe.with_tokens(odd_documents, source), source, text="back").select("doc_id", "tokens", "back").collect()
    assert {r.doc_id: r.back for r in rows} == texts
    assert {r.doc_id: r.tokens for r in rows} == {k: own.encode(t, add_special_tokens=False).ids for k, t in texts.items()}


@pytest.mark.parametrize("weights", [None, {"s": 3.0, "t": 1.0}])
def test_packing_places_every_token_once(odd_documents, texts, weights):
    source, own = tokenizer("word_bpe_49k.json")
    rows = packing.pack(odd_documents, source, weights).collect()
    room = collections.defaultdict(list)
    parts = collections.defaultdict(list)
    for r in rows:
        room[r.sequence_id].append((r.offset, r.length))
        parts[r.doc_id].append((r.start, bytes(r.ids)))
    for doc, text in texts.items():
        ids = np.array([*own.encode(text, add_special_tokens=False).ids, packing.END], "<u4")
        assert b"".join(x for _, x in sorted(parts[doc])) == ids.tobytes()
    for k, spots in room.items():
        spots.sort()
        assert [o for o, _ in spots] == [sum(n for _, n in spots[:i]) for i in range(len(spots))]
        assert sum(n for _, n in spots) == packing.LENGTH or k == max(room)
    assert packing.pack(odd_documents.limit(0), source, weights).count() == 0


def test_rounds_keep_to_the_weights_while_all_queues_last():
    rounds = packing.Rounds([50_000, 90_000, 7], [0.5, 0.5, 0.0], length=100)
    sent = rounds.sent(np.arange(rounds.rounds + 1))
    assert (np.diff(sent) >= 0).all() and sent[:, -1].tolist() == [50_000, 90_000, 7]
    assert (np.diff(sent).sum(0)[:-1] == 100).all()
    assert (np.diff(sent[:, :1000])[:2] == 50).all()


@pytest.mark.parametrize("order", [2, 3])
def test_language_model_sums_to_one_and_scores_as_defined(odd_documents, texts, order):
    learn = F.col("doc_id") % 3 != 0
    rows = {r.doc_id: r for r in katz.score_texts(odd_documents, learn, order=order).collect()}
    words = {k: [*WORD.findall(t.encode().translate(LOWER)), "end"] for k, t in texts.items()}
    before = lambda w, i, n: tuple([*[None] * n, *w][i : i + n])
    single = collections.Counter(x for k, w in words.items() if k % 3 for x in w)
    longer = [collections.Counter((before(w, i, n), x) for k, w in words.items() if k % 3 for i, x in enumerate(w)) for n in range(1, order)]
    total, types = sum(single.values()), len(single)
    discounts = [katz.discounts(np.array([collections.Counter(c.values())[r] for r in range(1, katz.CUT + 2)])) for c in (single, *longer)]
    kept = lambda n, d: n * (d[n] if n <= katz.CUT else 1)
    place = {w: k for k, w in enumerate([*single, "unknown"])}
    alone = np.array([kept(n, discounts[0]) / total for n in single.values()] + [0.0])
    alone[-1] = 1 - alone.sum()
    model = {(): alone}
    for counts, share in zip(longer, discounts[1:]):
        after = collections.defaultdict(dict)
        for (context, b), n in counts.items():
            after[context][b] = n
        for context, seen in after.items():
            size, used = sum(seen.values()), sum(kept(n, share) for n in seen.values())
            size += used > size - 1e-9
            lower, at = model[context[1:]], [place[b] for b in seen]
            model[context] = lower * (1 - used / size) / (1 - lower[at].sum())
            model[context][at] = [kept(n, share) / size for n in seen.values()]
            assert math.isclose(model[context].sum(), 1)
    for k, w in words.items():
        score = 0
        for i, b in enumerate(w):
            context = before(w, i, order - 1)
            while context not in model:
                context = context[1:]
            score += math.log10(model[context][place.get(b, -1)])
        assert math.isclose(rows[k].score, score, abs_tol=1e-6)
        assert math.isclose(rows[k].base_score, sum(math.log10((single[b] + 1) / (total + types + 1)) for b in w), abs_tol=1e-6)
        assert (rows[k].n_tokens, rows[k].n_known) == (len(w), sum(b in single for b in w))
    assert katz.score_texts(odd_documents.limit(0), learn, order=order).count() == 0
    assert all(math.isfinite(r.score) for r in katz.score_texts(odd_documents, F.lit(False), order=order).collect())


def simhash_of(text: str, size: int = 4) -> int:
    words = WORD.findall(text.encode().translate(LOWER))
    shingles = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(x, 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_are_the_components_of_all_links(odd_documents, texts, monkeypatch):
    prints = {k: simhash_of(t) for k, t in texts.items()}
    group = {k: k for k in texts}
    for _ in texts:
        group = {k: min(group[x] for x in texts if (prints[k] ^ prints[x]).bit_count() <= 4) for k in texts}
    for crowd in (simhash.CROWD, 2):  # a low limit makes full buckets split
        monkeypatch.setattr(simhash, "CROWD", crowd)
        rows = simhash.near_copies(odd_documents).collect()
        assert {r.doc_id: r.fingerprint & (1 << 64) - 1 for r in rows} == prints
        assert {r.doc_id: r.component_id for r in rows} == group
    assert simhash.near_copies(odd_documents.limit(0)).count() == 0


@given(st.sets(st.integers(0, 63), max_size=4))
def test_some_mask_avoids_any_four_bits(bits):
    assert any(all(not m >> b & 1 for b in bits) for m in simhash.covering_masks(4))


def test_fingerprints_keep_the_rightmost_lowest_gram_of_every_window(spark):
    text = "a b c d e a b c d e a b c d e f g h i j k l m n o p a b"
    row = winnowing.with_picks(spark.createDataFrame([(text,), (None,)], "text string"), "text", "picks")
    kept, empty = (r.picks for r in row.select("picks").collect())
    grams = row.select(F.explode(F.sequence(F.lit(0), F.lit(len(text.split()) - winnowing.GRAM))).alias("i")).limit(len(text.split()) - winnowing.GRAM + 1)
    words = F.split(F.lit(text), " ")
    hashed = grams.select("i", F.xxhash64(*(F.xxhash64(F.get(words, F.col("i") + k)) for k in range(winnowing.GRAM))).alias("h")).orderBy("i").collect()
    high = [r.h >> 32 for r in hashed]
    want = {min(range(i, i + winnowing.WINDOW), key=lambda k: (high[k], -k)) for i in range(len(high) - winnowing.WINDOW + 1)}
    assert {0xFFFFFFFF - (p & 0xFFFFFFFF) for p in kept} == want and len(empty) == 1


def test_texts_of_forty_characters_or_without_spaces_stay_alike(spark):
    texts = [invented(1000, k).replace(" ", "")[: 40 + 211 * k] for k in range(12)] + [invented(9, k) + " " * (k % 3) for k in range(40, 60)]
    texts += [invented(200, k) for k in range(60, 66)] + ["日本語の文章には空白がありませんから文字を数えます" * 2, "x" * 50]
    rows = winnowing.edited_fingerprints(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert all(len(t) >= 30 for t in texts) and all(r.near_edited > 0.1 for r in rows if len(r.text) >= 40)
    assert sum(r.near_next > 0 for r in rows) <= 2


def test_edited_texts_take_from_the_next_document(odd_documents, texts):
    rows = winnowing.edited_fingerprints(odd_documents).collect()
    ids = sorted(texts)
    after = {a: texts[b] for a, b in zip(ids, ids[1:] + ids[:1])}
    assert {r.doc_id: r.edited for r in rows} == {k: t[: len(t) - len(t) // 4] + after[k][: len(t) // 4] for k, t in texts.items()}
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in rows)
    same = {r.doc_id: r.picks for r in rows}
    assert same[0] == same[4] and same[0] != same[5]
    assert winnowing.edited_fingerprints(odd_documents.limit(0)).count() == 0


def test_shards_fit_their_limit(odd_documents, texts):
    rows = sharding.sharded(odd_documents, 2000).collect()
    shards = collections.defaultdict(list)
    for r in rows:
        shards[r.shard].append(len(texts[r.doc_id].encode()))
        assert r.n_bytes == len(texts[r.doc_id].encode())
    assert len(rows) == len(texts) and all(sum(x) <= 2000 or len(x) == 1 for x in shards.values())
    assert all(not (a != b and b.startswith(a)) for a in shards for b in shards)
    assert {r.shard_bytes for r in rows} == {sum(x) for x in shards.values()}
    assert sharding.sharded(odd_documents.limit(0), 2000).count() == 0


@pytest.mark.parametrize("limit", [2000, 1 << 30])
def test_documents_are_written_to_their_shards(spark, odd_documents, texts, scratch_dir, monkeypatch, limit):
    odd_documents.write.parquet(f"{scratch_dir}/documents.parquet")
    stored = []
    write = sharding.write_shards
    monkeypatch.setattr(sharding, "write_shards", lambda rows, path: (write(rows, path), stored.append(path)))
    monkeypatch.setattr(jobs, "SHARD_BYTES", limit)
    rows = {r.doc_id: r for r in jobs.sharded_documents(spark, scratch_dir).collect()}
    want = {r.doc_id: r for r in sharding.sharded(odd_documents, limit).select("doc_id", "shard", "n_bytes", "shard_bytes", "shard_rows").collect()}
    assert rows == want and len(stored) == 1
    kept = sharding.read_shards(spark, stored[0], odd_documents.schema).select("doc_id", "text", "shard").collect()
    assert {r.doc_id: (r.text or "", r.shard) for r in kept} == {k: (t, want[k].shard) for k, t in texts.items()}
