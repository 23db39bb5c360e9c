"""The figures and digests that the jobs report, on small tables with odd rows."""

from __future__ import annotations

import base64
import hashlib
import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from tillcast.llm import jobs

sha = lambda data: hashlib.sha256(data).hexdigest()


def test_reports_of_documents(spark, odd_documents, texts, scratch_dir):
    odd_documents.write.parquet(f"{scratch_dir}/documents.parquet")
    own = {n: Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], n)) for n in ("byte_bpe_50k.json", "word_bpe_49k.json")}
    encode = lambda name, text: own[name].encode(text, add_special_tokens=False).ids
    want = {}
    for k, text in texts.items():
        ids = encode("byte_bpe_50k.json", text)
        want[k] = len(ids), sha(",".join(map(str, ids)).encode()), sha(own["byte_bpe_50k.json"].decode(ids, skip_special_tokens=False).encode())
    assert {r.doc_id: tuple(r)[1:] for r in jobs.encoded_documents(spark, scratch_dir).collect()} == want
    for r in jobs.packed_documents(spark, scratch_dir).collect():
        ids = np.array([*encode("word_bpe_49k.json", texts[r.doc_id]), 2], "<u4")
        assert r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
    rows = {r.doc_id: r for r in jobs.documents_without_repeats(spark, scratch_dir).collect()}
    assert rows.keys() == texts.keys() and rows[0].kept_sha256 == sha(texts[0].encode()) and rows[4].kept_sha256 == sha(b"")
    prints = {r.doc_id: r for r in jobs.near_copy_groups(spark, scratch_dir).collect()}
    assert prints[1].fingerprint == "0" * 16 and prints[4].component_id == 0 and all(len(r.fingerprint) == 16 for r in prints.values())


def test_report_of_archived_pages(spark, scratch_dir):
    # Pages made up for the test.
    html = {7: "<p>é</p>", 3: "<p>é</p>", 5: None, 9: ""}
    spark.createDataFrame([(k, "http://a", h) for k, h in html.items()], "page_id long, url string, html string").write.parquet(f"{scratch_dir}/pages.parquet")
    got = {r.page_id: tuple(r)[1:5] for r in jobs.archived_pages(spark, scratch_dir).collect()}
    digest = lambda x: base64.b32encode(hashlib.sha1(x.encode()).digest()).decode()
    assert got == {
        3: (9, digest(html[3]), "response", None), 7: (9, digest(html[3]), "revisit", 3),
        5: (0, digest(""), "response", None), 9: (0, digest(""), "revisit", 5),
    }
