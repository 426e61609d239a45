"""Uploaded CSV files, stored one file per row as text, parsed inside the JVM.

Each file row is split into lines and fields with array functions, so a file is
parsed by the task that reads its row: no shuffle, no Python. A file is
readable unless its content is blank, a quote is still open at the end, or a data
line has more fields than the header. Columns are matched by canonical header
name, never by position, so files with different column orders stack safely.

Format: commas; double-quoted fields with doubled quotes inside; LF or CRLF;
a leading byte-order mark is ignored; the last line end is optional; blank
lines are skipped. Quoted fields may hold line breaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogline.config import FEATURES
from smogline.functions.headers import canonical_header
from smogline.functions.numbers import parse_decimal, strip_space
from smogline.functions.timestamps import parse_timestamp

LANDING_FOLDER = "landing"
# One field after a leading comma: a quoted field, or anything up to the next comma.
# The possessive groups never backtrack, so that long fields need no deep stack.
_FIELD = r',("(?:[^"]|"")*+"|[^,]*+)'
# Stands for a line feed inside quotes while a text is cut into lines; the
# mark itself, where a text holds it, is written as the second pair meanwhile.
_MARK = "\ue000"
_BREAK, _MARK_ITSELF = _MARK + "1", _MARK + "0"
_KEYS = ["file_id", "line_number"]
DATE_TIME_SOURCES = ["datetime", "date", "time", "timestamp"]


def landed_csv(files: DataFrame) -> DataFrame:
    """Files in the landing folder (exactly) whose name ends in .csv, any case."""
    return files.where((F.col("folder") == LANDING_FOLDER) & F.lower(F.col("file_name")).endswith(".csv"))


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def _restore(field: Column) -> Column:
    return F.replace(F.replace(field, F.lit(_BREAK), F.lit("\n")), F.lit(_MARK_ITSELF), F.lit(_MARK))


def _fields(line: Column) -> Column:
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))
    return F.transform(raw, lambda field: _restore(_unquote(field)))


def _open_quote(line: Column) -> Column:
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    return (quotes % 2) == 1


def parse_files(files: DataFrame) -> DataFrame:
    """Per file: readable flag, raw and canonical header, and the data lines as field arrays."""
    text = F.replace(F.regexp_replace(F.col("content"), "^\ufeff", ""), F.lit(_MARK), F.lit(_MARK_ITSELF))
    quoted = F.transform(F.split(text, '"'), lambda part, i: F.when(i % 2 == 1, F.replace(part, F.lit("\n"), F.lit(_BREAK))).otherwise(part))
    lines = F.transform(F.split(F.array_join(quoted, '"'), "\n"), lambda l: F.regexp_replace(l, "\r$", ""))
    kept = F.filter(lines, lambda l: strip_space(l) != "")
    step = files.select("file_id", "file_name", kept.alias("_lines"))
    step = step.select(
        "file_id",
        "file_name",
        F.try_element_at("_lines", F.lit(1)).alias("_header_line"),
        F.slice("_lines", 2, F.greatest(F.size("_lines") - 1, F.lit(0))).alias("_data"),
    )
    step = step.select(
        "file_id",
        "file_name",
        "_header_line",
        "_data",
        _fields(F.col("_header_line")).alias("header_raw"),
        F.transform("_data", _fields).alias("rows"),
    )
    n_header = F.size("header_raw")
    readable = (
        F.col("_header_line").isNotNull()
        & ~_open_quote(F.col("_header_line"))
        & ~F.exists("_data", _open_quote)
        & ~F.exists("rows", lambda r: F.size(r) > n_header)
    )
    checked = step.select(
        "file_id",
        "file_name",
        F.coalesce(readable, F.lit(False)).alias("readable"),
        "header_raw",
        F.transform("header_raw", canonical_header).alias("header"),
        "rows",
    )
    # Unreadable files keep their header for the load report but contribute no lines.
    return checked.withColumn("rows", F.when(F.col("readable"), F.col("rows")).otherwise(F.array().cast("array<array<string>>")))


def _if_readable(name: str) -> Column:
    """The array column for readable files, NULL otherwise.

    Exploding NULL yields no rows. Unlike a filter, this cannot be pushed below
    the parsing projection, so each file is parsed exactly once.
    """
    return F.when(F.col("readable"), F.col(name)).alias(name)


def load_report(parsed: DataFrame) -> DataFrame:
    """Per landed CSV file: loaded, data lines read and header fields."""
    return parsed.select(
        "file_id",
        "file_name",
        F.col("readable").alias("loaded"),
        F.size("rows").cast("bigint").alias("row_count"),
        F.when(F.col("readable"), F.size("header")).cast("int").alias("column_count"),
    )


def raw_rows(parsed: DataFrame, names: list[str], keep: list[str] | None = None) -> DataFrame:
    """One row per data line of readable files with the raw text of the named columns.

    A column the file lacks, or a missing trailing field, is NULL. When a header
    repeats a canonical name, the first occurrence is used. ``keep`` names per-file
    columns carried onto every line. A column named like one of the keys file_id and
    line_number gets the suffix ``_in_file``.
    """
    keep = keep or []
    positions = {n: F.array_position("header", n).cast("int") for n in names}
    def is_name(name: str):
        return lambda h: h == name

    repeated = {n: F.size(F.filter("header", is_name(n))) > 1 for n in names}
    per_file = parsed.select(
        "file_id",
        "header",
        "rows",
        *keep,
        *[p.alias(f"_p_{i}") for i, p in enumerate(positions.values())],
        *[d.alias(f"_d_{i}") for i, d in enumerate(repeated.values())],
    )

    def pick(r, k: int, name: str):
        # A name the header repeats takes the first non-empty field among its columns.
        candidates = F.zip_with("header", r, lambda h, v: F.when((h == name) & (F.trim(v) != ""), v))
        first_filled = F.element_at(F.filter(candidates, lambda x: x.isNotNull()), 1)
        return F.when(F.col(f"_d_{k}"), first_filled).otherwise(F.get(r, F.col(f"_p_{k}") - 1))

    # Pick the named fields inside the array function, then explode small structs.
    lines = F.transform(
        "rows",
        lambda r, i: F.struct(
            (i + 1).cast("int").alias("line_number"),
            *[pick(r, k, n).alias(f"_c_{k}") for k, n in enumerate(names)],
        ),
    )
    return per_file.select("file_id", *keep, F.inline(lines)).select(
        "file_id", "line_number", *keep, *[F.col(f"_c_{k}").alias(f"{n}_in_file" if n in _KEYS else n) for k, n in enumerate(names)]
    )


def scan(parsed: DataFrame, extra: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """Canonical reading columns: features as numbers, location text, plus raw extra columns."""
    extra, keep = extra or [], keep or []
    rows = raw_rows(parsed, [*FEATURES, "location", *extra], keep)
    return rows.select(
        "file_id",
        "line_number",
        *[parse_decimal(F.col(f)).alias(f) for f in FEATURES],
        F.when(F.col("location") != "", F.col("location")).alias("location"),
        *extra,
        *keep,
    )


def header_names(parsed: DataFrame) -> DataFrame:
    """Distinct raw header fields of readable files with their canonical names."""
    return (
        parsed.select(F.explode(_if_readable("header_raw")).alias("raw_header"))
        .distinct()
        .select("raw_header", canonical_header(F.col("raw_header")).alias("canonical"))
    )


def column_names(parsed: DataFrame, pattern: str = "") -> list[str]:
    """Distinct canonical column names across readable files that match a pattern."""
    rows = parsed.select(F.explode(F.array_distinct(_if_readable("header"))).alias("n")).where(F.col("n").rlike(pattern)).distinct().collect()
    return sorted(r["n"] for r in rows)


def _blank_to_null(c: Column) -> Column:
    return F.when(F.trim(c) != "", c)


def date_time_profile(parsed: DataFrame) -> DataFrame:
    """Per canonical column whose name has 'date' or 'time': values, unparseable values, verdict.

    The candidate names (a short list from the headers of readable files) are
    fixed first; one global aggregate over the data lines then counts, per
    name, the non-empty values and those that do not parse.
    """
    names = column_names(parsed, "date|time")
    spark = parsed.sparkSession
    schema = "column_name string, value_count bigint, bad_count bigint, parsed boolean"
    if not names:
        return spark.createDataFrame([], schema)
    rows = raw_rows(parsed, names)
    values = {n: _blank_to_null(rows[f"`{n.replace('`', '``')}`"]) for n in names}
    counts = rows.agg(
        *[F.count(v).alias(f"n_{i}") for i, v in enumerate(values.values())],
        *[F.count_if(v.isNotNull() & parse_timestamp(v).isNull()).alias(f"b_{i}") for i, v in enumerate(values.values())],
    )
    entries = [
        F.struct(F.lit(n).alias("column_name"), F.col(f"n_{i}").alias("value_count"), F.col(f"b_{i}").alias("bad_count"))
        for i, n in enumerate(names)
    ]
    return counts.select(F.inline(F.array(*entries))).withColumn("parsed", F.col("bad_count") == 0)


def timestamp_source(names: list[str]) -> Column | None:
    """The expression giving each row's timestamp text, chosen once for the union of files."""
    if "datetime" in names:
        return F.col("datetime")
    if "date" in names and "time" in names:
        return F.concat(F.col("date"), F.lit(" "), F.col("time"))
    if "date" in names:
        return F.col("date")
    if "timestamp" in names:
        return F.col("timestamp")
    return None


def with_timestamp(rows: DataFrame, names: list[str]) -> DataFrame:
    """Parse the chosen source into ``timestamp`` and drop the raw date/time columns."""
    source = timestamp_source(names)
    ts = parse_timestamp(_blank_to_null(source)) if source is not None else F.lit(None).cast("timestamp_ntz")
    present = [c for c in DATE_TIME_SOURCES if c in rows.columns]
    return rows.withColumn("_ts", ts).drop(*present).withColumnRenamed("_ts", "timestamp")


def readings_with_timestamp(parsed: DataFrame) -> DataFrame:
    """csv_scan rows plus the unified timestamp."""
    names = column_names(parsed, f"^({'|'.join(DATE_TIME_SOURCES)})$")
    sources = [c for c in DATE_TIME_SOURCES if c in names]
    return with_timestamp(scan(parsed, sources), names)


def readings_with_file_timestamp(parsed: DataFrame) -> DataFrame:
    """csv_scan rows plus a timestamp whose source is chosen from each file's own columns.

    For streams, where later files are unknown: datetime, else date + time, else
    date, else timestamp.
    """
    flags = {f"_has_{n}": F.array_contains("header", n) for n in DATE_TIME_SOURCES}
    rows = scan(parsed.withColumns(flags), DATE_TIME_SOURCES, list(flags))
    source = (
        F.when(F.col("_has_datetime"), F.col("datetime"))
        .when(F.col("_has_date") & F.col("_has_time"), F.concat(F.col("date"), F.lit(" "), F.col("time")))
        .when(F.col("_has_date"), F.col("date"))
        .when(F.col("_has_timestamp"), F.col("timestamp"))
    )
    stamped = rows.withColumn("_ts", parse_timestamp(_blank_to_null(source)))
    return stamped.drop(*DATE_TIME_SOURCES, *flags).withColumnRenamed("_ts", "timestamp")
