"""Aggregate reports over labelled readings: profile, counts, trends, distributions, dashboard.

Each report is a single-level or global aggregate, so Spark runs it as a partial
(map-side) aggregate followed by a small final one; hot locations or classes
are combined inside each task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from smogline.functions.indices import AQI_CATEGORIES, aqi, aqi_category, label_code, risk_level
from smogline.functions.numbers import nan_to_null

LEVELS = ["Low", "Moderate", "High"]


def data_profile(df: DataFrame) -> DataFrame:
    """One row per column: stored rows, column count, nulls (NaN included), total nulls.

    Empty input is an error.
    """
    if df.isEmpty():
        raise ValueError("data_profile: input has no rows")
    cols = df.columns
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}

    def missing(c: str):
        col = F.col(f"`{c}`")
        return (col.isNull() | F.isnan(col)) if c in floating else col.isNull()

    agg = df.agg(F.count(F.lit(1)).alias("row_count"), *[F.count_if(missing(c)).alias(f"n_{i}") for i, c in enumerate(cols)])
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"n_{i}").alias("null_count")) for i, c in enumerate(cols)]
    total = sum((F.col(f"n_{i}") for i in range(len(cols))), F.lit(0).cast("bigint"))
    checked = agg.select(
        "row_count",
        total.alias("total_null_count"),
        F.array(*entries).alias("entries"),
    )
    return checked.select(
        F.inline("entries"), "row_count", "total_null_count"
    ).select(
        "column_name",
        "row_count",
        F.lit(len(cols)).cast("int").alias("column_count"),
        "null_count",
        "total_null_count",
    )


def with_labels(df: DataFrame, pm25: str = "pm25") -> DataFrame:
    """Add risk_level and the unrounded aqi of pm25 (NaN treated as NULL)."""
    p = nan_to_null(F.col(pm25))
    return df.withColumns({"risk_level": risk_level(p), "aqi": aqi(p)})


def risk_counts(labelled: DataFrame) -> DataFrame:
    return (
        labelled.where(F.col("risk_level").isNotNull())
        .groupBy("risk_level")
        .agg(F.count(F.lit(1)).alias("count"))
        .select("risk_level", label_code(F.col("risk_level")).alias("label"), "count")
        .orderBy(F.desc("count"), F.asc("risk_level"))
    )


def aqi_stats(labelled: DataFrame) -> DataFrame:
    a = F.col("aqi")
    return labelled.agg(
        F.min(a).alias("min_aqi"),
        F.max(a).alias("max_aqi"),
        F.avg(a).alias("mean_aqi"),
        F.count(a).alias("value_count"),
    )


def monthly_trends(df: DataFrame) -> DataFrame:
    """Mean pm25 per (year, month); rows without a month are left out."""
    return (
        df.where(F.col("year").isNotNull() & F.col("month").isNotNull())
        .groupBy("year", "month")
        .agg(F.avg(nan_to_null(F.col("pm25"))).alias("avg_pm25"))
        .select(
            "year",
            "month",
            F.format_string("%04d-%02d", F.col("year"), F.col("month")).alias("period"),
            "avg_pm25",
        )
        .orderBy("year", "month")
    )


def _percent_of(df: DataFrame, key: str) -> DataFrame:
    grouped = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return grouped.select(key, (F.lit(100.0) * F.col("n") / total).alias("percent"))


def risk_distribution(labelled: DataFrame) -> DataFrame:
    return _percent_of(labelled, "risk_level")


def aqi_distribution(labelled: DataFrame) -> DataFrame:
    return _percent_of(labelled.withColumn("aqi_category", aqi_category(F.col("aqi"))), "aqi_category")


def location_stats(df: DataFrame) -> DataFrame:
    """Mean, max and count of pm25 per exact location text; NULL locations left out."""
    p = nan_to_null(F.col("pm25"))
    return (
        df.where(F.col("location").isNotNull())
        .groupBy("location")
        .agg(F.avg(p).alias("avg_pm25"), F.max(p).alias("max_pm25"), F.count(p).alias("count_pm25"))
        .orderBy("location")
    )


def summary(labelled: DataFrame, model_accuracy: float = 0.0) -> DataFrame:
    p = nan_to_null(F.col("pm25"))
    return labelled.agg(
        F.count(F.lit(1)).alias("total_samples"),
        F.avg(p).alias("avg_pm25"),
        F.max(p).alias("max_pm25"),
        F.min(p).alias("min_pm25"),
        F.count_if(F.col("risk_level") == "High").alias("high_risk_days"),
        F.lit(float(model_accuracy)).alias("model_accuracy"),
    )


def _shares(counts: dict[str, F.Column], total: F.Column) -> F.Column:
    """Map of name to percent of total, leaving out names with no rows."""
    entries = F.array(*[F.struct(F.lit(k).alias("k"), v.alias("n")) for k, v in counts.items()])
    present = F.filter(entries, lambda e: e["n"] > 0)
    return F.map_from_entries(F.transform(present, lambda e: F.struct(e["k"], F.lit(100.0) * e["n"] / total)))


def dashboard(labelled: DataFrame, model_accuracy: float = 0.0) -> DataFrame:
    """Monthly trends, distributions, location statistics and summary as one row.

    Three scans: one grouped by month, one grouped by location, and one global
    aggregate that yields the risk shares, the AQI-band shares and the summary
    together. Only aggregated rows are gathered into the document.
    """
    return dashboard_row(monthly_trends(labelled), location_stats(labelled), labelled.agg(F.avg(nan_to_null(F.col("pm25"))).alias("avg_pm25"), *totals()), model_accuracy)


def totals() -> list[F.Column]:
    """Aggregates of labelled readings that the dashboard needs besides the mean; all of them can be merged."""
    p = nan_to_null(F.col("pm25"))
    band = aqi_category(F.col("aqi"))
    return [
        F.count(F.lit(1)).alias("total_samples"),
        F.count(p).alias("_n"),
        F.max(p).alias("max_pm25"),
        F.min(p).alias("min_pm25"),
        *[F.count_if(F.col("risk_level") == lv).alias(f"_r_{lv}") for lv in LEVELS],
        *[F.count_if(band == c).alias(f"_a_{i}") for i, c in enumerate(AQI_CATEGORIES)],
    ]


def distributions() -> list[F.Column]:
    """Shares of the risk levels and AQI bands from the counts in ``totals``."""
    return [
        _shares({lv: F.col(f"_r_{lv}") for lv in LEVELS}, F.col("_n")).alias("risk_distribution"),
        _shares({c: F.col(f"_a_{i}") for i, c in enumerate(AQI_CATEGORIES)}, F.col("_n")).alias("aqi_distribution"),
    ]


def dashboard_row(months: DataFrame, places: DataFrame, whole: DataFrame, model_accuracy: float = 0.0) -> DataFrame:
    """The dashboard from its aggregated parts: monthly trends, location statistics and one row of totals."""
    month_rows = months.select(F.struct("year", "month", "period", "avg_pm25").alias("m"))
    place_rows = places.select(F.struct("location", "avg_pm25", "max_pm25", "count_pm25").alias("l"))
    head_rows = whole.select(
        F.struct(
            *distributions(),
            F.struct(
                "total_samples",
                "avg_pm25",
                "max_pm25",
                "min_pm25",
                F.col("_r_High").alias("high_risk_days"),
                F.lit(float(model_accuracy)).alias("model_accuracy"),
            ).alias("summary"),
        ).alias("h")
    )
    # Stack the three parts as rows (each part in its own column) and fold them
    # into one row with a single global aggregate; no join is needed.
    m_type = month_rows.schema["m"].dataType
    l_type = place_rows.schema["l"].dataType
    h_type = head_rows.schema["h"].dataType
    stacked = (
        month_rows.select("m", F.lit(None).cast(l_type).alias("l"), F.lit(None).cast(h_type).alias("h"))
        .unionByName(place_rows.select(F.lit(None).cast(m_type).alias("m"), "l", F.lit(None).cast(h_type).alias("h")))
        .unionByName(head_rows.select(F.lit(None).cast(m_type).alias("m"), F.lit(None).cast(l_type).alias("l"), "h"))
    )
    folded = stacked.agg(
        F.sort_array(F.collect_list("m")).alias("monthly_trends"),
        F.sort_array(F.collect_list("l")).alias("location_stats"),
        F.first("h", ignorenulls=True).alias("h"),
    )
    return folded.select(
        "monthly_trends",
        F.col("h.risk_distribution").alias("risk_distribution"),
        "location_stats",
        F.col("h.aqi_distribution").alias("aqi_distribution"),
        F.col("h.summary").alias("summary"),
    )


def smallest_keys(df: DataFrame, key: str, n: int) -> list:
    """The n smallest distinct key values.

    Each pass takes the n smallest rows above the keys found so far, so that no pass
    shuffles all keys; more than one is needed only when copies are among these rows.
    """
    keys = df.select(key).where(F.col(key).isNotNull())
    found: list = []
    while len(found) < n:
        rest = keys.where(F.col(key) > F.lit(found[-1])) if found else keys
        rows = rest.orderBy(key).limit(n).distinct().orderBy(key).collect()
        if not rows:
            break
        found += [r[0] for r in rows]
    return found[:n]


def preview(df: DataFrame, key: str = "reading_id", n: int = 5) -> DataFrame:
    """The rows of the n smallest distinct keys, one row each, ordered by key."""
    keys = smallest_keys(df, key, n)
    return df.where(F.col(key).isin(keys)).dropDuplicates([key]).orderBy(key)


def daily_station_summary(df: DataFrame) -> DataFrame:
    """Per exact location text and calendar day of observation: pm25 mean, max, count and High rows."""
    p = nan_to_null(F.col("pm25"))
    return (
        df.where(F.col("location").isNotNull() & F.col("observed_at").isNotNull())
        .groupBy("location", F.to_date("observed_at").alias("day"))
        .agg(
            F.avg(p).alias("avg_pm25"),
            F.max(p).alias("max_pm25"),
            F.count(p).alias("count_pm25"),
            F.count_if(p > 35.4).alias("high_rows"),
        )
    )


def high_risk_days(df: DataFrame) -> DataFrame:
    """Per location: distinct calendar days with at least one High reading, and days observed.

    Built on the daily summary, so each (location, day) is aggregated once and
    partially inside each task before any shuffle.
    """
    daily = daily_station_summary(df)
    return daily.groupBy("location").agg(
        F.count(F.lit(1)).alias("days_observed"),
        F.count_if(F.col("high_rows") > 0).alias("high_risk_days"),
    )


def high_risk_streaks(df: DataFrame) -> DataFrame:
    """Per station, its longest run of consecutive days with a High reading, and the run's first day.

    Station codes are folded to lower case without surrounding spaces. Of equally
    long runs the earliest counts; a station without a High day has 0 and NULL.
    Readings are reduced to one row per station and day before any sorting.
    """
    high = F.coalesce(risk_level(nan_to_null(F.col("pm25"))) == "High", F.lit(False)) & F.col("observed_at").isNotNull()
    days = (
        df.where(F.col("location").isNotNull())
        .groupBy(F.lower(F.trim(F.col("location"))).alias("station"), F.to_date("observed_at").alias("day"))
        .agg(F.max(high).alias("high"))
    )
    # Consecutive days less their rank give one date for the whole run.
    rank = F.row_number().over(Window.partitionBy("station", "high").orderBy("day"))
    runs = days.withColumn("run", F.date_sub("day", rank)).groupBy("station", "high", "run")
    runs = runs.agg(F.count_if("high").cast("int").alias("n"), F.min(F.when(F.col("high"), F.col("day"))).alias("first"))
    best = F.max_by(F.struct("n", "first"), F.struct("n", -F.unix_date("first")))
    return runs.groupBy("station").agg(best.alias("best")).select(
        "station", F.col("best.n").alias("longest_days"), F.col("best.first").alias("started_on")
    )


def station_stats(df: DataFrame) -> DataFrame:
    """Mean, max and count of pm25 per station code with case and surrounding spaces folded.

    Rows whose location is NULL or blank are left out; ``spellings`` counts the
    distinct raw texts folded into each station.
    """
    p = nan_to_null(F.col("pm25"))
    station = F.lower(F.trim(F.col("location")))
    return (
        df.where(F.col("location").isNotNull())
        .withColumn("station", station)
        .where(F.col("station") != "")
        .groupBy("station")
        .agg(
            F.avg(p).alias("avg_pm25"),
            F.max(p).alias("max_pm25"),
            F.count(p).alias("count_pm25"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("location").alias("spellings"),
        )
        .orderBy("station")
    )


def late_arrivals(df: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per exact location and observation day: records, late records and the largest delay.

    A record is late when it was ingested more than ``late_after_seconds`` after
    its observation time; rows without a location or observation time are left out.
    """
    # Wall-clock difference, with no time-zone conversion.
    delay = F.timestamp_diff("SECOND", F.col("observed_at"), F.col("ingested_at"))
    rows = df.where(F.col("location").isNotNull() & F.col("observed_at").isNotNull()).withColumn("_delay", delay)
    return rows.groupBy("location", F.to_date("observed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("_delay") > late_after_seconds).alias("late_records"),
        F.max("_delay").alias("max_delay_seconds"),
    )


def label_reports(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """risk_counts and aqi_stats of a labelled table from one scan.

    One global aggregate yields the three class counts and the AQI statistics;
    its single row is enough to build both small report tables.
    """
    levels = ["High", "Low", "Moderate"]
    a = F.col("aqi")
    row = labelled.agg(
        *[F.count_if(F.col("risk_level") == lv).alias(f"_r_{lv}") for lv in levels],
        F.min(a).alias("min_aqi"),
        F.max(a).alias("max_aqi"),
        F.avg(a).alias("mean_aqi"),
        F.count(a).alias("value_count"),
    ).first()
    spark = labelled.sparkSession
    present = sorted(((lv, row[f"_r_{lv}"]) for lv in levels if row[f"_r_{lv}"] > 0), key=lambda x: (-x[1], x[0]))
    counts = spark.createDataFrame(
        [(lv, float(levels.index(lv)), n) for lv, n in present], "risk_level string, label double, count bigint"
    )
    stats = spark.createDataFrame(
        [(row["min_aqi"], row["max_aqi"], row["mean_aqi"], row["value_count"])],
        "min_aqi double, max_aqi double, mean_aqi double, value_count bigint",
    )
    return counts, stats
