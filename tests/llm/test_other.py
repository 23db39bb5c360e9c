"""Archives, quality, nearest vectors and the pipeline on small tables."""

from __future__ import annotations

import base64
import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.conftest import data_root
from tillcast.llm import jobs, knn, quality, warc


def test_archives_give_every_payload_back(spark, scratch_dir):
    # Pages made up for the test: equal, empty and null payloads, and text that looks like a record.
    html = ["<p>é</p>", "", None, "<p>é</p>", "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", "x\n", "<p>é</p>"]
    pages = spark.createDataFrame([(k + 5, f"http://a/{k}\r\nX: y", h, "z") for k, h in enumerate(html)], "page_id long, url string, html string, digest string")
    warc.write_warc(pages.repartition(2), f"{scratch_dir}/all", date="2025-01-01T00:00:00Z")
    rows = {r.record_id: r for r in warc.read_warc(spark, f"{scratch_dir}/all").collect()}
    assert len(rows) == len(html)
    for k, h in enumerate(html):
        row, payload = rows[f"<urn:page:{k + 5}>"], (h or "").encode()
        first = min(i for i, x in enumerate(html) if (x or "") == (h or ""))
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode() and row.payload_bytes == len(payload)
        assert (row.record_type, row.refers_to) == (("response", None) if first == k else ("revisit", f"<urn:page:{first + 5}>"))
        assert row.payload == (payload if first == k else None)
    heads = warc.read_warc(spark, f"{scratch_dir}/all", payload=False)
    assert "payload" not in heads.columns and heads.where("record_type = 'revisit'").count() == 3
    warc.write_warc(pages, f"{scratch_dir}/large", date="2025-01-01T00:00:00Z", least=5)
    assert warc.read_warc(spark, f"{scratch_dir}/large").where("record_type = 'revisit'").count() == 2
    warc.write_warc(pages.limit(0), f"{scratch_dir}/none", date="2025-01-01T00:00:00Z")
    assert warc.read_warc(spark, f"{scratch_dir}/none").count() == 0


def test_quality_on_documents_held_out(spark, odd_documents):
    root = os.path.join(data_root(), "sf0.1")
    rows = jobs.scored_documents(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").where("held_out").toPandas()
    assert len(rows) > 500 and (rows.predicted == rows.quality).mean() > 0.98
    assert (rows.predicted[rows.quality == 1] == 1).mean() > 0.99
    labels = spark.createDataFrame([(0, 1), (5, 1), (99, 0)], "doc_id long, quality int")
    net = quality.train(odd_documents, labels, F.lit(True))
    odd = quality.with_quality(odd_documents, net).collect()
    assert len(odd) == odd_documents.count() and all(r.score > 0.9 for r in odd)


def test_quality_learns_from_a_very_long_text_as_from_a_short_one():
    fitted = [
        quality.fit(pa.array(["good words " * times, "zz" * 40, "good", "zzzz"]), np.array([1, 0, 1, 0]), epochs=2)
        for times in (2000, 500_000)  # the same chunks, in 22 kB and 5.5 MB
    ]
    assert all((a == b).all() for a, b in zip(*(net.parts() for net in fitted)))


def test_nearest_vectors_equal_a_full_search(spark):
    random = np.random.default_rng(2)
    data = np.concatenate([random.integers(-50, 50, (400, 6)), np.zeros((20, 6), int), np.ones((20, 6), int) * 30])
    rows = [(k, v.tolist(), "x") for k, v in enumerate(data)] + [(900, None, "x"), (910, [1, None], "x")]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>, id string").repartition(5)
    got = {tuple(r) for r in knn.top_products(table, F.col("vec_id") % 10 == 0, 5).collect()}
    want = set()
    for q in range(0, len(data), 10):
        score = data @ data[q]
        best = [k for k in np.lexsort((np.arange(len(data)), -score)) if k != q][:5]
        want |= {(q, n + 1, int(k), int(score[k])) for n, k in enumerate(best)}
    assert got == want
    few = knn.top_products(table.where("vec_id < 3"), F.lit(True), 5)
    assert few.count() == 6
    assert knn.top_products(table.limit(0), F.lit(True), 5).count() == 0


def test_many_equal_vectors(spark):
    rows = spark.range(5000).select(F.col("id").alias("vec_id"), F.array(F.lit(3), F.lit(4)).cast("array<long>").alias("vector")).repartition(3)
    got = knn.top_products(rows, F.col("vec_id") % 1000 == 0, 3).collect()
    assert {(r.query_id, r.rank, r.vec_id, r.score) for r in got} == {
        (q, n + 1, v, 25) for q in range(0, 5000, 1000) for n, v in enumerate([k for k in range(4) if k != q][:3])
    }


def test_pipeline_stages_keep_clashing_columns_and_odd_texts(spark, odd_documents, texts):
    import corpus_pipeline as pipeline

    passage = "p" * 30 + " passage that two documents share, é " + "q" * 30
    extra = [(800, "� start " + passage, "s", 1), (801, passage + " end � of text", "t", 2)]
    docs = odd_documents.select("doc_id", "text", "source", "kept").union(spark.createDataFrame(extra, "doc_id long, text string, source string, kept int"))
    rows = {r.doc_id: r for r in pipeline.without_repeats(spark, docs, "").collect()}
    assert rows[800].text == extra[0][1] and rows[801].text == " end � of text"
    assert rows[800].kept == 1 and rows[801].kept == 2 and all(rows[k].kept == 5 for k in texts if k in rows)
    for name, stage in pipeline.STAGES[1:]:
        assert stage(spark, docs.limit(0), "").count() == 0
        assert stage(spark, docs, "").count() > 0


def test_pipeline_keeps_good_documents_once(spark):
    import corpus_pipeline as pipeline

    root = os.path.join(data_root(), "sf0.001")
    rows = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in pipeline.STAGES[:-1]:
        after = stage(spark, rows, root)
        assert after.columns == rows.columns and 0 < after.count() <= rows.count()
        rows = after
    good = spark.read.parquet(f"{root}/labels.parquet").where("quality = 1 and toxic = 0").count()
    assert rows.count() > 0.5 * good
    assert pipeline.run(spark, root).select("doc_id").distinct().count() == rows.count()
