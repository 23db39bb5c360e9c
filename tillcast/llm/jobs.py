"""Jobs over a folder of tables (documents, labels, pages, embeddings), each (spark, root) -> DataFrame."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.session import work_path

from . import alignment, bpe, clustering, katz, knn, neighbours, packing, quality, repeats, sharding, simhash, warc, winnowing

#: Bytes of text in a shard.
SHARD_BYTES = 4 << 20


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer in a folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def piece_model(name: str, folder: str | None = None) -> bytes:
    """A sentence-piece model in a folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


#: A text with a lower probability of good quality is rejected.
QUALITY = 0.3


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training: one of ``parts`` equal parts by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page as WARC, read the archive back, and report each page's record and digest."""
    path = work_path(spark, f"warc-{uuid.uuid4()}")
    warc.write_warc(spark.read.parquet(f"{root}/pages.parquet"), path, date="2025-01-01T00:00:00Z")
    records = warc.read_warc(spark, path)
    number = r"^<urn:page:(-?\d+)>$"
    response = F.col("record_type") == "response"
    return records.withColumn("sha1", F.sha1("payload")).select(
        F.regexp_extract("record_id", number, 1).cast("bigint").alias("page_id"),
        F.when(response, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("bigint").alias("payload_bytes"),
        F.when(response, warc.base32("sha1")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        F.regexp_extract("refers_to", number, 1).try_cast("bigint").alias("refers_to"),
        "target_uri",
    )


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of what is left."""
    out = repeats.remove_repeats(_documents(spark, root).select("doc_id", "text"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document in training sequences of 4096 tokens with the corpus' mixture of sources."""
    pieces = packing.pack(_documents(spark, root), tokenizer_text("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every text as token ids and back, as digests."""
    tokenizer = tokenizer_text("byte_bpe_50k.json")
    ids = bpe.with_tokens(_documents(spark, root), tokenizer).select("doc_id", "tokens")
    back = bpe.with_text(ids, tokenizer)
    return back.select(
        "doc_id",
        F.size("tokens").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("tokens").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def quality_network(spark: SparkSession, documents: DataFrame, root: str) -> quality.Network:
    """A quality classifier fitted to the labelled documents that are not held out."""
    return quality.train(documents, spark.read.parquet(f"{root}/labels.parquet"), ~held_out(5, 0))


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability of good quality."""
    documents = _documents(spark, root).select("doc_id", "text")
    scored = quality.with_quality(documents, quality_network(spark, documents, root))
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= QUALITY).cast("int").alias("predicted"))


def fingerprinted_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every text and an edited one, and how alike they and the next text are."""
    rows = winnowing.edited_fingerprints(_documents(spark, root))
    digest = lambda picks: F.lpad(F.lower(F.hex(F.xxhash64(picks))), 16, "0")
    return rows.select(
        "doc_id",
        F.char_length("text").cast("bigint").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        digest("picks").alias("fingerprint"),
        digest("edited_picks").alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """The log10 probability of every text under a backoff model of the documents that are not held out."""
    away = held_out(7, 2)
    rows = katz.score_texts(_documents(spark, root).select("doc_id", "text"), ~away)
    return rows.select("doc_id", away.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash of every document and the group of near copies it belongs to."""
    rows = simhash.near_copies(_documents(spark, root))
    return rows.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def _finite(vector: str) -> Column:
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, by inner product in steps of 1/256."""
    rows = spark.read.parquet(f"{root}/embeddings.parquet").where(_finite("embedding"))
    rows = rows.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return knn.top_products(rows, F.col("vec_id") % 50 == 0)


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents in shards of at most SHARD_BYTES of text, read them back, and report what each shard holds."""
    path = work_path(spark, f"shards-{uuid.uuid4()}")
    rows = sharding.sharded(_documents(spark, root), SHARD_BYTES).drop("n_bytes", "shard_bytes", "shard_rows")
    sharding.write_shards(rows, path)
    stored = sharding.read_shards(spark, path, rows.schema)
    stored = stored.select("doc_id", "shard", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"))
    shard = Window.partitionBy("shard")
    return stored.withColumns({"shard_bytes": F.sum("n_bytes").over(shard), "shard_rows": F.count("*").over(shard)})


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every text, and how common the pairs that they link are."""
    rows = _documents(spark, root).select("doc_id", "text")
    rows = alignment.with_alignment(rows, tokenizer_text("byte_bpe_50k.json"), piece_model("piece_bpe_32k.model"))
    figures = ("n_a", "n_b", "n_groups", "n_links")
    digest = F.when(F.col("alignment.groups") != "", F.sha2("alignment.groups", 256)).otherwise("")
    rows = rows.select("doc_id", *(f"alignment.{c}" for c in figures), digest.alias("groups_sha256"), "alignment.links")
    return alignment.with_pair_counts(rows).select("doc_id", *figures, "n_best", "count_sum", "groups_sha256")


def clustered_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding, in steps of 1/1024, with its cluster among eight and how tight the clusters are."""
    rows = spark.read.parquet(f"{root}/embeddings.parquet").where(_finite("embedding"))
    rows = rows.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector"))
    rows = clustering.cluster(rows)
    digest = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)
    return rows.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def approximate_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """About the twenty best matches of every twentieth embedding among all others, by inner product."""
    rows = spark.read.parquet(f"{root}/embeddings.parquet")
    return neighbours.nearest(rows, F.col("vec_id") % 20 == 0, vector="embedding")
