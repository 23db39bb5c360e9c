"""From raw documents to training sequences: filter, deduplicate, pack.

Each stage takes (spark, docs, root) and works on all documents that the one before kept.
``root`` is the folder of tables, of which the first stage reads the quality labels.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import jobs, packing, quality, repeats, simhash
from tillcast.session import work_path


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    net = jobs.quality_network(spark, docs, root)
    score = "score"
    while score in docs.columns:
        score += "_"
    return quality.with_quality(docs, net, score=score).where(F.col(score) >= jobs.QUALITY).drop(score)


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id; documents without an id stay."""
    groups = simhash.near_copies(docs.select("doc_id", "text"))
    return docs.join(groups.where("doc_id > component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Texts without the passages that earlier documents have; a document of which nothing is left goes.

    A cut may fall within a character, whose rest goes too.  ``n_chars`` follows the text.
    """
    names = [c if c in ("doc_id", "text") else f"own_{k}" for k, c in enumerate(docs.columns)]  # the operator adds columns of its own
    rows = repeats.remove_repeats(docs.toDF(*names))
    # The rest of a cut character turns into U+FFFD and goes.  Those that the text has itself are written otherwise meanwhile.
    aside = [("\ufdd0", "\ufdd0a"), ("\ufffd", "\ufdd0b")]
    rest = F.col("kept").cast("string")
    for sign, other in aside:
        rest = F.replace(rest, F.lit(sign), F.lit(other))
    rest = F.replace(F.make_valid_utf8(rest), F.lit("\ufffd"), F.lit(""))
    for sign, other in reversed(aside):
        rest = F.replace(rest, F.lit(other), F.lit(sign))
    cut = F.col("n_removed") > 0
    rows = rows.withColumn("text", F.when(cut, rest).otherwise(F.col("text"))).where(~cut | (F.col("text") != ""))
    if "n_chars" in docs.columns:
        size = names[docs.columns.index("n_chars")]
        rows = rows.withColumn(size, F.when(cut, F.char_length("text")).otherwise(F.col(size)).cast(docs.schema["n_chars"].dataType))
    return rows.select(names).toDF(*docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The pieces of documents that fill each training sequence, with their token ids."""
    return packing.pack(docs, jobs.tokenizer_text("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", good_documents),
    ("near copies", one_of_each_group),
    ("repeated passages", without_repeats),
    ("packing", training_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table, each written to the shared checkpoint folder and read back."""
    rows = spark.read.parquet(f"{root}/documents.parquet")
    folder = work_path(spark, f"corpus-{uuid.uuid4()}")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, rows, root).write.parquet(f"{folder}/{k}")
        rows = spark.read.parquet(f"{folder}/{k}")
    return rows
