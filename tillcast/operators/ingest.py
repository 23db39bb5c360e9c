"""Validation and normalisation of uploaded sales CSV files held as text lines.

Uploads arrive as one row per line (file_id, line_no, line).  Each line is
split into fields with one regular expression (quoted fields may hold commas
and doubled quotes), the header of each file becomes a small per-file table
of column positions, and every check is an aggregate per file.  All of it is
built-in Spark expressions; nothing is parsed in Python.

Checks run in a fixed order and the first failure is a file's reason:
not_csv, unreadable, empty, missing_columns, bad_dates, bad_units,
short_history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.scalar import round_half_even
from tillcast.sources.tables import SALES_COLUMNS

REQUIRED_COLUMNS = ("date", "sku_id", "units_sold")
OPTIONAL_COLUMNS = ("store_id", "sku_name", "category", "unit_price", "revenue", "promo_flag")
DEFAULT_STORE = "STR-UPLOAD-01"
DEFAULT_CATEGORY = "General"
DEFAULT_PRICE = 100.0

# Sketches of distinct texts have 2^14 registers: a standard error of under 1%.
SKETCH_BITS = 14

# One CSV field behind its comma: a quoted part, with doubled quotes inside, up to its closing quote or the
# line's end, and what follows up to the next comma; or a run of non-commas.
# Possessive repeats keep no way back, so a field of any length needs no stack.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+(?:"[^,]*+|\z)|[^,]*+)'
# The quoted part of such a field, and what follows its closing quote.
QUOTED_PATTERN = r'^"([^"]*+(?:""[^"]*+)*+)(?:"((?s:.*+)))?\z'
# A finite decimal number: digits with an optional point and exponent, no NaN or infinity.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An ISO date, optionally followed by a time of day.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"
REASONS = ("not_csv", "unreadable", "empty", "missing_columns", "bad_dates", "bad_units", "short_history")


def _unquoted(field: Column) -> Column:
    """The text of a CSV field: enclosing quotes removed and doubled quotes undone; text behind the closing quote stays."""
    inner, rest = (F.regexp_extract(field, QUOTED_PATTERN, k) for k in (1, 2))
    return F.when(field.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)).otherwise(field)


def split_lines(lines: DataFrame) -> DataFrame:
    """Lines as field arrays: one trailing carriage return dropped, a BOM dropped from line 0.

    Adds ``text`` (the cleaned line), ``fields`` (unquoted field texts) and
    ``is_blank`` (nothing left on the line).
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    text = F.when(F.col("line_no") == 0, F.regexp_replace(text, "^\ufeff", "")).otherwise(text)
    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), F.col("_text")), F.lit(FIELD_PATTERN), 1)
    fields = F.transform("_raw", _unquoted)
    return (
        lines.withColumn("_text", text)
        .withColumn("_raw", raw_fields)
        .select(
            "file_id",
            "line_no",
            "line",
            F.col("_text").alias("text"),
            fields.alias("fields"),
            (F.col("_text") == "").alias("is_blank"),
        )
    )


def headers(split: DataFrame) -> DataFrame:
    """Per file: header names trimmed and lower-cased, in file order (files with a line 0)."""
    names = F.transform("fields", lambda f: F.lower(F.regexp_replace(f, r"^\s+|\s+$", "")))
    return split.where(F.col("line_no") == 0).select("file_id", names.alias("header_names"))


def header_audit(hdr: DataFrame) -> DataFrame:
    """How each header maps onto the canonical columns: missing, defaulted and dropped names."""
    names = F.col("header_names")
    missing = F.array_sort(
        F.filter(F.array(*[F.lit(c) for c in REQUIRED_COLUMNS]), lambda c: ~F.array_contains(names, c))
    )
    defaulted = F.filter(F.array(*[F.lit(c) for c in OPTIONAL_COLUMNS]), lambda c: ~F.array_contains(names, c))
    canonical = F.array(*[F.lit(c) for c in SALES_COLUMNS])
    dropped = F.filter(names, lambda n: ~F.array_contains(canonical, n))
    return hdr.select(
        "file_id",
        "header_names",
        missing.alias("missing_required"),
        defaulted.alias("defaulted"),
        dropped.alias("dropped"),
    )


def blank(c: Column) -> Column:
    """Whether a cell is null or has white space only."""
    return c.isNull() | (F.regexp_replace(c, r"\s", "") == "")


def _is_decimal(c: Column) -> Column:
    return F.coalesce(c.rlike(DECIMAL_PATTERN) & (F.abs(c.try_cast("double")) < float("inf")), F.lit(False))


def _is_date(c: Column) -> Column:
    day = F.to_date(F.try_to_timestamp(F.substring(c, 1, 10), F.lit("yyyy-MM-dd")))
    full = F.when(
        F.length(c) > 10, F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    ).otherwise(F.lit(True))
    return F.coalesce(c.rlike(DATE_PATTERN) & day.isNotNull() & full, F.lit(False))


def parse_date(c: Column, formats: tuple[str, ...] = ()) -> Column:
    """The day of an ISO date or date-time cell, else of the first extra format that parses it."""
    iso = F.when(_is_date(c), F.to_date(F.substring(c, 1, 10)))
    extra = [F.to_date(F.try_to_timestamp(c, F.lit(f))) for f in formats]
    return F.coalesce(iso, *extra) if extra else iso


def data_lines(split: DataFrame, hdr: DataFrame) -> DataFrame:
    """Non-empty data lines with their header, field counts and one cell column per canonical name.

    A cell column is null when the file lacks that column; ``has_<name>``
    says whether the header holds it.
    """
    rows = split.where((F.col("line_no") > 0) & ~F.col("is_blank")).join(hdr, "file_id", "left")
    names = F.coalesce(F.col("header_names"), F.array().cast("array<string>"))
    cols = [
        "file_id",
        "line_no",
        "line",
        F.size("fields").alias("n_fields"),
        F.size(names).alias("n_header"),
    ]
    for c in SALES_COLUMNS:
        idx = F.array_position(names, c)
        cols.append((idx > 0).alias(f"has_{c}"))
        cols.append(F.when(idx > 0, F.try_element_at("fields", idx.cast("int"))).alias(f"cell_{c}"))
    return rows.select(*cols)


def line_flags(lines: DataFrame) -> DataFrame:
    """Per data line: field-count mismatch and each malformed-cell flag."""
    fits = F.col("n_fields") == F.col("n_header")
    date, units = F.col("cell_date"), F.col("cell_units_sold")
    price, promo, sku = F.col("cell_unit_price"), F.col("cell_promo_flag"), F.col("cell_sku_id")
    return lines.select(
        "*",
        (~fits).alias("bad_field_count"),
        (fits & F.col("has_date") & ~_is_date(date)).alias("bad_date"),
        (fits & F.col("has_units_sold") & (blank(units) | ~_is_decimal(units))).alias("bad_units"),
        (fits & F.col("has_unit_price") & ~blank(price) & ~_is_decimal(price)).alias("bad_price"),
        (fits & F.col("has_promo_flag") & ~blank(promo) & ~_is_decimal(promo)).alias("bad_promo"),
        (fits & F.col("has_sku_id") & (F.coalesce(sku, F.lit("")) == "")).alias("blank_sku"),
        F.when(fits & ~blank(sku), sku).alias("sku_text"),
    )


def sku_line_counts(flags: DataFrame) -> DataFrame:
    """Data lines per (file, non-blank SKU text)."""
    return flags.where(F.col("sku_text").isNotNull()).groupBy("file_id", "sku_text").agg(
        F.count(F.lit(1)).alias("sku_lines")
    )


def file_verdicts(files: DataFrame, split: DataFrame, min_rows: int = 30, max_offenders: int = 5) -> DataFrame:
    """One row per file: accepted, or the first failed check with its explanation."""
    hdr = headers(split)
    flags = line_flags(data_lines(split, hdr))
    per_file = flags.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if("bad_field_count").alias("n_bad_count"),
        F.count_if("bad_date").alias("n_bad_date"),
        F.count_if("bad_units").alias("n_bad_units"),
    )
    counts = sku_line_counts(flags)
    short = counts.where(F.col("sku_lines") < min_rows)
    first = Window.partitionBy("file_id").orderBy("sku_text")
    offenders = (
        short.withColumn("_r", F.row_number().over(first))
        .where(F.col("_r") <= max_offenders)
        .groupBy("file_id")
        .agg(F.transform(F.sort_array(F.collect_list(F.struct("_r", "sku_text"))), lambda r: r["sku_text"]).alias("_offenders"))
    )
    audit = header_audit(hdr).select("file_id", "missing_required")
    joined = (
        files.select("file_id", "file_name")
        .join(per_file, "file_id", "left")
        .join(audit, "file_id", "left")
        .join(offenders, "file_id", "left")
    )
    missing = F.coalesce(
        F.col("missing_required"), F.array(*[F.lit(c) for c in sorted(REQUIRED_COLUMNS)])
    )
    n_data = F.coalesce(F.col("data_lines"), F.lit(0))
    reason = (
        F.when(~F.lower(F.col("file_name")).endswith(".csv"), F.lit("not_csv"))
        .when(F.coalesce(F.col("n_bad_count"), F.lit(0)) > 0, F.lit("unreadable"))
        .when(n_data == 0, F.lit("empty"))
        .when(F.size(missing) > 0, F.lit("missing_columns"))
        .when(F.col("n_bad_date") > 0, F.lit("bad_dates"))
        .when(F.col("n_bad_units") > 0, F.lit("bad_units"))
        .when(F.col("_offenders").isNotNull(), F.lit("short_history"))
    )
    empty = F.array().cast("array<string>")
    return joined.select(
        "file_id",
        "file_name",
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
        F.when(reason == "missing_columns", missing).otherwise(empty).alias("missing_columns"),
        F.when(reason == "short_history", F.col("_offenders")).otherwise(empty).alias("offenders"),
        n_data.cast("long").alias("data_lines"),
    )


def cell_problems(files: DataFrame, split: DataFrame) -> DataFrame:
    """Every malformed line or cell of .csv files whose header has all required columns."""
    hdr = header_audit(headers(split)).where(F.size("missing_required") == 0).select("file_id", "header_names")
    csv_files = files.where(F.lower(F.col("file_name")).endswith(".csv")).select("file_id")
    lines = data_lines(split.join(csv_files, "file_id", "left_semi"), hdr).where(F.col("n_header") > 0)
    flags = line_flags(lines.join(hdr.select("file_id"), "file_id", "left_semi"))
    def problem(name: str, column: str | None, hit: str) -> Column:
        value = F.col(f"cell_{column}") if column else F.lit(None).cast("string")
        return F.struct(
            F.lit(name).alias("problem"),
            F.lit(column).cast("string").alias("column"),
            value.alias("value"),
            F.col(hit).alias("hit"),
        )

    problems = F.array(
        problem("field_count", None, "bad_field_count"),
        problem("bad_date", "date", "bad_date"),
        problem("bad_units", "units_sold", "bad_units"),
        problem("bad_price", "unit_price", "bad_price"),
        problem("bad_promo", "promo_flag", "bad_promo"),
        problem("blank_sku", "sku_id", "blank_sku"),
    )
    exploded = flags.select("file_id", "line_no", "line", F.inline(F.filter(problems, lambda p: F.coalesce(p["hit"], F.lit(False)))))
    return exploded.select(
        "file_id",
        F.col("line_no").cast("int").alias("line_no"),
        "problem",
        "column",
        "value",
        F.col("line").alias("raw_line"),
    )


def _number(c: Column) -> Column:
    return F.when(_is_decimal(c), c.cast("double"))


def cell_flags(cells: DataFrame, formats: tuple[str, ...] = ()) -> DataFrame:
    """Bad-date and bad-units flags of text cells (``cell_<name>`` and ``has_<name>`` columns)."""
    date, units = F.col("cell_date"), F.col("cell_units_sold")
    bad_date = F.col("has_date") & parse_date(date, formats).isNull()
    bad_units = F.col("has_units_sold") & (blank(units) | ~_is_decimal(units))
    return cells.withColumn("bad_date", bad_date).withColumn("bad_units", bad_units)


def coerce_cells(flags: DataFrame, formats: tuple[str, ...] = (), empty: Callable[[Column], Column] = blank) -> DataFrame:
    """Canonical typed columns from text cells, with defaults where ``empty``; dates in ISO form or any of ``formats``."""
    ids = flags.withColumn("file_id", F.lit(None).cast("long")).withColumn("line_no", F.lit(None).cast("int"))
    return normalize_lines(ids, formats=formats, empty=empty).drop("file_id", "line_no")


def normalize_lines(
    flags: DataFrame,
    keep: tuple[str, ...] = (),
    formats: tuple[str, ...] = (),
    empty: Callable[[Column], Column] = blank,
) -> DataFrame:
    """Canonical sales columns of validated data lines, with defaults and coercions applied.

    ``keep`` names extra input columns to pass through; ``formats`` adds date
    patterns to the ISO default; ``empty`` tells which texts take a default.
    """
    sku = F.when(~empty(F.col("cell_sku_id")), F.col("cell_sku_id"))
    store = F.when(~empty(F.col("cell_store_id")), F.col("cell_store_id")).otherwise(F.lit(DEFAULT_STORE))
    name = F.when(~empty(F.col("cell_sku_name")), F.col("cell_sku_name")).otherwise(sku)
    category = F.when(~empty(F.col("cell_category")), F.col("cell_category")).otherwise(F.lit(DEFAULT_CATEGORY))
    price = F.coalesce(_number(F.col("cell_unit_price")), F.lit(DEFAULT_PRICE))
    units = _number(F.col("cell_units_sold"))
    revenue = round_half_even(F.coalesce(_number(F.col("cell_revenue")), units * price), 2)
    promo = F.coalesce(_number(F.col("cell_promo_flag")).try_cast("int"), F.lit(0))
    return flags.select(
        "file_id",
        F.col("line_no").cast("int").alias("line_no"),
        parse_date(F.col("cell_date"), formats).alias("date"),
        store.alias("store_id"),
        sku.alias("sku_id"),
        name.alias("sku_name"),
        category.alias("category"),
        price.alias("unit_price"),
        units.alias("units_sold"),
        revenue.alias("revenue"),
        promo.alias("promo_flag"),
        *keep,
    )


def normalized_rows(files: DataFrame, split: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Canonical rows of every accepted file, one per data line (repeated lines stay)."""
    accepted = verdicts.where(F.col("accepted")).select("file_id")
    lines = data_lines(split.join(accepted, "file_id", "left_semi"), headers(split))
    return normalize_lines(line_flags(lines))


def quarantine_short_history(
    files: DataFrame, split: DataFrame, verdicts: DataFrame, min_rows: int = 30
) -> tuple[DataFrame, DataFrame]:
    """(kept, quarantined) rows of files that fail only the history gate, or pass it.

    A row is set aside when its SKU text occurs on fewer than ``min_rows``
    data lines of its file; rows without a SKU are kept.  The quarantined
    rows carry ``reason`` and the SKU's line count.
    """
    eligible = verdicts.where(F.col("accepted") | (F.col("reason") == "short_history")).select("file_id")
    lines = line_flags(data_lines(split.join(eligible, "file_id", "left_semi"), headers(split)))
    counts = sku_line_counts(lines)
    rows = normalize_lines(lines.join(counts, ["file_id", "sku_text"], "left"), keep=("sku_lines",))
    short = F.col("sku_id").isNotNull() & (F.col("sku_lines") < min_rows)
    kept = rows.where(~F.coalesce(short, F.lit(False))).drop("sku_lines")
    quarantined = rows.where(F.coalesce(short, F.lit(False))).select(
        *[c for c in rows.columns if c != "sku_lines"],
        F.lit("short_history").alias("reason"),
        F.col("sku_lines").cast("long").alias("sku_lines"),
    )
    return kept, quarantined


def ingest_profile(rows: DataFrame) -> DataFrame:
    """Per accepted file: rows, distinct non-null SKU texts and the date range."""
    return rows.groupBy("file_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.countDistinct("sku_id").cast("long").alias("n_skus"),
        F.min("date").alias("date_min"),
        F.max("date").alias("date_max"),
    )


def version_profiles(rows: DataFrame) -> DataFrame:
    """Per dataset version: rows, date range and sketches of its SKU and store texts, which can be merged."""
    return rows.groupBy("version").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_agg("sku_id", SKETCH_BITS).alias("skus"),
        F.hll_sketch_agg("store_id", SKETCH_BITS).alias("stores"),
        F.min("date").alias("date_min"),
        F.max("date").alias("date_max"),
    )


def span_profiles(profiles: DataFrame) -> DataFrame:
    """What the versions of every span of months brought, from their profiles alone.

    ``profiles`` has a ``month`` for each version.  Each span extends the one that ends a month before,
    so a month's merged sketch is read once for every month in which a span can begin.
    """
    months = profiles.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.sum("n_rows").alias("n_rows"),
        F.hll_union_agg("skus").alias("skus"),
        F.hll_union_agg("stores").alias("stores"),
        F.min("date_min").alias("date_min"),
        F.max("date_max").alias("date_max"),
    )
    starts = months.agg(F.collect_list("month")).scalar()  # one date for each month
    spans = months.withColumn("from_month", F.explode(starts)).where("from_month <= month")
    upto = Window.partitionBy("from_month").orderBy("month")
    return spans.select(
        "from_month",
        F.col("month").alias("to_month"),
        F.sum("n_versions").over(upto).alias("n_versions"),
        F.sum("n_rows").over(upto).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("skus").over(upto)).cast("double").alias("approx_skus"),
        F.hll_sketch_estimate(F.hll_union_agg("stores").over(upto)).cast("double").alias("approx_stores"),
        F.min("date_min").over(upto).alias("date_min"),
        F.max("date_max").over(upto).alias("date_max"),
    )


def content_digests(lines: DataFrame) -> DataFrame:
    """Per file: line count and a digest of its (line_no, line) pairs.

    The digest is two sums of 31-bit line hashes, so it is an ordinary
    partial aggregate: no file's lines are ever gathered in one place.
    Identical files get identical digests; different files collide with
    negligible probability.
    """
    modulus = F.lit(2147483647)
    h1 = F.pmod(F.xxhash64(F.lit(17), "line_no", "line"), modulus)
    h2 = F.pmod(F.xxhash64(F.lit(91), "line_no", "line"), modulus)
    return lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(h1).alias("_d1"), F.sum(h2).alias("_d2")
    )


def reuploads(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Each file with the earliest-arrived file of identical content (itself when it is the first).

    ``is_reupload`` is true for every later copy, whatever its name.
    Arrival order is (arrived_at, file_id).
    """
    digests = files.select("file_id", "file_name", "arrived_at").join(content_digests(lines), "file_id", "left")
    key = [F.coalesce("n_lines", F.lit(0)).alias("_n"), F.coalesce("_d1", F.lit(0)).alias("_a"),
           F.coalesce("_d2", F.lit(0)).alias("_b")]
    keyed = digests.select("file_id", "file_name", "arrived_at", "n_lines", *key)
    first = keyed.groupBy("_n", "_a", "_b").agg(
        F.min_by("file_id", F.struct("arrived_at", "file_id")).alias("original_file_id")
    )
    return keyed.join(first, ["_n", "_a", "_b"]).select(
        "file_id",
        "file_name",
        F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
        "original_file_id",
        (F.col("file_id") != F.col("original_file_id")).alias("is_reupload"),
    )
