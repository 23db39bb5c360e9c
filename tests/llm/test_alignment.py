"""Token alignment against a direct comparison of all byte ranges."""

from __future__ import annotations

import collections
import hashlib
import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillcast.llm import alignment, jobs


def _tokens(text: str) -> list[list[tuple[int, int, int]]]:
    """Id, first byte and end of the tokens of both tokenizers; none where they do not give the text back."""
    folder = os.environ["TOKENIZER_DIR"]
    own = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    own.encode_special_tokens = True
    other = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    back = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(sorted({*range(256)} - {*shown}))}
    out = []
    if text:
        a = [(k, bytes(back[c] for c in own.id_to_token(k))) for k in own.encode(" " + text, add_special_tokens=False).ids]
        b = [(k, bytes([int(other.id_to_piece(k)[3:5], 16)]) if other.is_byte(k) else other.id_to_piece(k).replace("▁", " ").encode()) for k in other.encode(text)]
        if b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode():
            for side in (a, b):
                ends = np.cumsum([len(x) for _, x in side]).tolist()
                out.append([(k, e - len(x), e) for (k, x), e in zip(side, ends)])
    return out or [[], []]


def expected(texts: dict[int, str]) -> dict[int, tuple]:
    links, groups, tokens = {}, {}, {}
    for doc, text in texts.items():
        a, b = tokens[doc] = _tokens(text)
        links[doc] = collections.Counter((x, y) for x, s, e in a for y, t, f in b if s < f and t < e)
        written, begin = [], 0
        for end in sorted({e for _, _, e in a} & {e for _, _, e in b}):
            written.append("|".join(",".join(str(k) for k, s, e in side if begin <= s and e <= end) for side in (a, b)))
            begin = end
        groups[doc] = ";".join(written)
    count = collections.Counter(x for pairs in links.values() for x in pairs)
    best = collections.Counter()
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    return {
        doc: (
            *map(len, tokens[doc]), len(groups[doc].split(";")) if groups[doc] else 0, sum(pairs.values()),
            sum(n for x, n in pairs.items() if count[x] == best[x[0]]), sum(n * count[x] for x, n in pairs.items()),
            hashlib.sha256(groups[doc].encode()).hexdigest() if groups[doc] else "",
        )
        for doc, pairs in links.items()
    }


def test_aligned_tokens_equal_a_comparison_of_all_ranges(spark, odd_documents, texts, scratch_dir, monkeypatch):
    monkeypatch.setattr(alignment, "LINKS", 500)  # several chunks
    odd = {900: "▁ no space", 901: "日本語 text\twith\ttabs", 902: "  two  blanks  ", 903: "\x00 zero", 904: "<s>|;,</s>", 905: "😀" * 9}
    extra = spark.createDataFrame(list(odd.items()), "doc_id long, text string")
    odd_documents.drop("n_tokens").unionByName(extra, allowMissingColumns=True).write.parquet(f"{scratch_dir}/documents.parquet")
    want = expected({k: t for k, t in (texts | odd).items() if len(t) < 10_000})
    rows = {r.doc_id: tuple(r)[1:] for r in jobs.aligned_tokens(spark, scratch_dir).collect()}
    assert rows.keys() == (texts | odd).keys()
    long = {k for k, t in texts.items() if len(t) >= 10_000}
    assert {k: r[:4] + r[6:] for k, r in rows.items() if k not in long} == {k: r[:4] + r[6:] for k, r in want.items()}
    small = spark.read.parquet(f"{scratch_dir}/documents.parquet").where("length(text) < 10000 or text is null")
    small.write.parquet(f"{scratch_dir}/small/documents.parquet")
    assert {r.doc_id: tuple(r)[1:] for r in jobs.aligned_tokens(spark, f"{scratch_dir}/small").collect()} == want


def test_other_columns_stay_and_empty_tables_are_empty(spark, odd_documents):
    folder = jobs.tokenizer_text("byte_bpe_50k.json"), jobs.piece_model("piece_bpe_32k.model")
    twice = odd_documents.union(odd_documents)
    rows = alignment.with_alignment(twice, *folder, into="place")
    assert sorted(rows.columns) == sorted(twice.columns) and rows.count() == twice.count()
    pairs = alignment.with_alignment(twice, *folder).selectExpr("*", "alignment.links").drop("alignment")
    counted = alignment.with_pair_counts(pairs)
    assert counted.columns == [*twice.columns, "n_best", "count_sum"] and counted.count() == twice.count()
    assert alignment.with_pair_counts(pairs.limit(0)).count() == 0


@given(st.lists(st.integers(0, 200), min_size=1, max_size=60, unique=True), st.lists(st.integers(0, 200), max_size=20))
@settings(max_examples=100, deadline=None)
def test_galloping_finds_the_first_value_not_below(values, targets):
    values = np.sort(values)
    targets = np.minimum(np.array(targets, int), values[-1])
    last = np.full(len(targets), len(values) - 1)
    for low in (np.zeros(len(targets), int), np.maximum(np.searchsorted(values, targets) - 3, 0)):
        assert (alignment.gallop(values, targets, low, last) == np.searchsorted(values, targets)).all()
