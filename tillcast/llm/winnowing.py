"""Document fingerprints by winnowing, in built-in functions only.

Every run of ``GRAM`` words is hashed, and of every ``WINDOW`` neighbouring hashes the
smallest is kept with its position, the rightmost of equal ones.  Two texts that share
GRAM + WINDOW - 1 words in a row therefore share a kept hash.

Texts with few words for their length, or few at all, are fingerprinted by runs of characters too:
there, one changed letter would spoil all runs of words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .text import spare

#: Words in a gram, and neighbouring grams of which one is kept.
GRAM, WINDOW = 5, 4

#: The same for characters.
LETTERS, NEAR = 8, 8

#: Texts with fewer characters, or with more for each kept run of words, are fingerprinted by characters too.
SHORT, SPARSE = 512, 64


def with_picks(frame: DataFrame, text: str, name: str) -> DataFrame:
    """Add the kept grams of a text in order, as numbers: 32 bits of hash, then 32 that fall with the position.

    Words are split at white space, case is kept.  A text with fewer words than a gram is one
    gram, and an empty or null one is the gram of an empty word.
    """
    high, low = F.lit(-1 << 32), F.lit((1 << 32) - 1)
    words = F.transform(F.split(F.coalesce(F.col(text), F.lit("")), r"\s+"), lambda w: F.xxhash64(w))

    def first_of(size: int) -> Column:
        """Where each run of ``size`` items begins; an array that is too short is one run."""
        return F.sequence(F.lit(0), F.greatest(F.size(name) - size, F.lit(0)))

    def gram(i: Column) -> Column:
        # Of equal hashes the later position makes the smaller number.
        return F.xxhash64(*(F.get(name, i + k) for k in range(GRAM))).bitwiseAND(high).bitwiseOR(low - i)

    frame = frame.withColumn(name, words)
    frame = frame.withColumn(name, F.transform(first_of(GRAM), gram))
    return frame.withColumn(name, F.array_distinct(F.transform(first_of(WINDOW), lambda i: F.least(*(F.get(name, i + k) for k in range(WINDOW))))))


def with_fingerprint(frame: DataFrame, text: str, name: str) -> DataFrame:
    """Add the kept runs of words of :func:`with_picks` and, where words are few, those of characters behind them."""
    frame = with_picks(frame, text, name)
    letters = spare(frame, "letters")
    size = F.char_length(F.coalesce(F.col(text), F.lit("")))
    few = (size >= LETTERS) & ((size < SHORT) | (size > SPARSE * F.size(name)))
    runs = F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{LETTERS}}}))"), F.lit(1))
    # As with words, the later of equal hashes makes the smaller number.
    hashed = F.transform(runs, lambda x, i: F.xxhash64(x).bitwiseAND(F.lit(-1 << 32)).bitwiseOR(F.lit((1 << 32) - 1) - i))
    frame = frame.withColumn(letters, F.when(few, hashed))
    starts = F.sequence(F.lit(0), F.greatest(F.size(letters) - NEAR, F.lit(0)))
    kept = F.array_distinct(F.transform(starts, lambda i: F.least(*(F.get(letters, i + k) for k in range(NEAR)))))
    return frame.withColumn(name, F.when(F.col(letters).isNull(), F.col(name)).otherwise(F.concat(name, kept))).drop(letters)


def likeness(a: str, b: str) -> Column:
    """Twice the hashes that two fingerprints share over the hashes that they have, 0 to 1."""
    a, b = (F.array_distinct(F.transform(x, lambda p: F.shiftright(p, 32))) for x in (a, b))
    return 2.0 * F.size(F.array_intersect(a, b)) / (F.size(a) + F.size(b))


def in_ranges(documents: DataFrame, key: str, text: str) -> DataFrame:
    """Deal rows to ranges of ascending keys, each with the first row of the next range behind its own.

    Adds ``range`` and ``place``: the order within a range, and first whether the row is such
    a guest.  The last range's guest is the first row of all.  Equal keys follow each other by
    text; a null key comes before all others.
    """
    order = F.coalesce(F.col(key).cast("bigint"), F.lit(-1 << 63))
    many = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = documents.agg(F.percentile_approx(order, [k / many for k in range(1, many)], 100 * many)).first()[0] or [0]
    cuts = sorted({*cuts})
    # Binary search for the number of cuts below the key.
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(len(cuts).bit_length()))))
    own = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(F.array(*map(F.lit, cuts)), at + step - 1) < order, at + step).otherwise(at))
    first = {r[0]: r[1] for r in documents.groupBy(own.alias("range")).agg(F.min(order)).collect()}  # a row for each range
    full = sorted(first)
    before = dict(zip(full, full[-1:] + full[:-1]))
    of = lambda values, kind: F.get(F.array(*(F.lit(values.get(k)).cast(kind) for k in range(len(cuts) + 1))), F.col("range"))
    place = lambda guest: F.struct(F.lit(guest).alias("guest"), order.alias("order"), F.col(text).alias("text")).alias("place")
    rows = documents.withColumn("range", own)
    guests = rows.where(order == of(first, "bigint")).withColumn("range", of(before, "int"))
    return rows.withColumn("place", place(False)).unionByName(guests.withColumn("place", place(True))).repartition("range")


def edited_fingerprints(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text, the text with its last quarter replaced, and the next text.

    The last floor(n / 4) of n characters give way to the first as many, or all, of the next
    document by ascending key; after the last document comes the first.  Returns the key,
    ``text``, ``edited``, the fingerprints ``picks`` and ``edited_picks``, and the likenesses
    ``near_edited`` and ``near_next``.  A null text is empty.
    """
    rows = documents.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = with_fingerprint(in_ranges(rows, key, "text"), "text", "picks")
    after = Window.partitionBy("range").orderBy("place")
    rows = rows.withColumns({"next": F.lead("text").over(after), "next_picks": F.lead("picks").over(after)}).where("not place.guest")
    size, quarter = F.char_length("text"), F.floor(F.char_length("text") / 4).cast("int")
    rows = rows.withColumn("edited", F.concat(F.substring("text", F.lit(1), size - quarter), F.substring("next", F.lit(1), quarter)))
    rows = with_fingerprint(rows, "edited", "edited_picks")
    return rows.select(key, "text", "edited", "picks", "edited_picks", likeness("picks", "edited_picks").alias("near_edited"), likeness("picks", "next_picks").alias("near_next"))
