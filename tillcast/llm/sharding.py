"""Shards of bounded size by extendible hashing.

Rows fall into buckets by the first bits of their key's hash.  Only a bucket that is too
large is split, on one more bit, until every shard fits its limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.session import checkpoint_dir

#: Bits of the hash; rows that share them all, such as rows with one key, stay together.
BITS = 63


def _prefix(depth: int, place: str = "place") -> Column:
    return F.call_function("shiftright", F.col(place), F.lit(BITS - depth))


def directory(rows: DataFrame, limit: int) -> DataFrame:
    """The shards of rows with a ``place`` (the hash) and ``size``: ``depth``, ``prefix``, ``shard_bytes`` and ``shard_rows``.

    Starts at the depth where shards of equal size would fit.  One pass per further bit
    reads only the rows of buckets that are still too large.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    depth = max(0, -(-total // limit) - 1).bit_length()
    done, left = None, rows
    while True:
        sums = left.groupBy(_prefix(depth).alias("prefix")).agg(
            F.sum("size").alias("shard_bytes"), F.count("*").alias("shard_rows"), (F.min("place") == F.max("place")).alias("single")
        )
        sums = sums.withColumn("depth", F.lit(depth)).checkpoint()
        fits = (F.col("shard_bytes") <= limit) | F.col("single")
        shards = sums.where(fits).drop("single")
        done = shards if done is None else done.unionByName(shards)
        large = sums.where(~fits).select("prefix")
        if large.isEmpty():
            return done
        left = left.withColumn("prefix", _prefix(depth)).join(large, "prefix", "left_semi").drop("prefix")
        depth += 1


def sharded(frame: DataFrame, limit: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Give every row its shard: ``shard`` (the bits its hash begins with), ``n_bytes``, ``shard_bytes`` and ``shard_rows``.

    No shard has more than ``limit`` bytes of text, unless rows with one key alone do; such
    a shard holds only them.  Null and empty texts have 0 bytes, and rows with a null key
    share a hash.  Columns with the four names are replaced.  An empty table has no shards.
    """
    checkpoint_dir(frame.sparkSession)
    made = ("shard", "n_bytes", "shard_bytes", "shard_rows")
    place = "place"
    while place in [c.lower() for c in frame.columns]:
        place += "_"
    rows = frame.withColumns({
        place: F.call_function("shiftrightunsigned", F.xxhash64(key), F.lit(64 - BITS)),
        "n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint"),
    })
    sizes = rows.select(F.col(place).alias("place"), F.col("n_bytes").alias("size")).checkpoint()
    shards = directory(sizes, limit).checkpoint()
    depths = [r["depth"] for r in shards.select("depth").distinct().collect()]  # one row for each bit at most
    # A hash has one prefix of each depth, and just one of them is a shard.
    ways = F.array(*(F.struct(F.lit(d).alias("depth"), _prefix(d).alias("prefix")) for d in depths or [0]))
    bits = F.when(F.col("depth") == 0, "").otherwise(F.expr("lpad(bin(prefix), depth, '0')"))
    found = sizes.select("place").distinct().select(F.col("place").alias(place), F.inline(ways)).join(shards, ["depth", "prefix"])
    found = found.select(place, bits.alias("shard"), "shard_bytes", "shard_rows")
    return rows.drop("shard", "shard_bytes", "shard_rows").join(found, place).select(*(c for c in frame.columns if c.lower() not in made), *made)


def write_shards(frame: DataFrame, path: str) -> None:
    """Write rows that have a ``shard``, one folder and one file for each."""
    frame.repartition("shard").write.partitionBy("shard").parquet(path, compression="zstd")


def read_shards(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read rows of the given columns back from their shards.

    ``shard`` is read as the string it is: as numbers, '0101' and '101' would be one shard.
    A table that fits one shard has it under the empty name, which a folder cannot bear.
    """
    columns = [x for x in schema if x.name.lower() != "shard"]
    rows = spark.read.schema(T.StructType([*columns, T.StructField("shard", T.StringType())])).parquet(path)
    return rows.withColumn("shard", F.coalesce("shard", F.lit("")))
