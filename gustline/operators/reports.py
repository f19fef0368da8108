"""Reports over the warehouse: the report view, its filters, and every dashboard
and analysis query that reads it.

All reports take the (filtered) view as a DataFrame and return a DataFrame, so a
report is one lazy plan: filters reach the Parquet scan, aggregates run partial
then final, and top-k becomes TakeOrderedAndProject.  Nothing is collected.

Sums and means that feed a ranking are taken over decimals so the result does
not depend on how rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline import config as C
from gustline.functions.bands import risk_band, weather_label

VIEW_COLUMNS = (
    "city",
    "region",
    "lat",
    "lng",
    "forecast_date",
    "temperature_2m_max",
    "temperature_2m_min",
    "precipitation_sum",
    "wind_speed_10m_max",
    "temp_category",
    "rain_category",
    "wind_category",
    "risk_score",
)

#: Wide enough for every digit of a metric, interpolated ones too.
EXACT = "decimal(38,18)"


def exact_sum(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c.cast(EXACT)).cast("double")


def exact_mean(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.avg(c.cast(EXACT)).cast("double")


def city_dimension(cities: DataFrame, regions: DataFrame) -> DataFrame:
    """city joined to its region name.  The planner picks the join by the
    tables' sizes."""
    r = regions.select(F.col("id").alias("admin_id"), F.col("name").alias("region"))
    return cities.select(F.col("id").alias("city_id"), F.col("name").alias("city"), "lat", "lng", "admin_id").join(
        r, "admin_id", "inner"
    )


def report_view(facts: DataFrame, cities: DataFrame, regions: DataFrame, extra: tuple = ()) -> DataFrame:
    """Inner join fact -> city -> region; one row per fact row that finds both.

    extra: further fact columns to carry (e.g. weather_code, id).
    """
    dim = city_dimension(cities, regions)
    fact_cols = [c for c in VIEW_COLUMNS if c not in ("city", "region", "lat", "lng")]
    f = facts.select("city_id", *fact_cols, *extra)
    return f.join(dim, "city_id", "inner").select(*VIEW_COLUMNS, *extra)


def filter_view(view: DataFrame, region: str | None = None, min_risk: float = 0) -> DataFrame:
    """Optional exact region match, then risk_score >= min_risk (a NULL score drops out)."""
    if region is not None:
        view = view.where(F.col("region") == F.lit(region))
    return view.where(F.col("risk_score") >= F.lit(float(min_risk)))


def _ranked(df: DataFrame, order: list[Column], k: int, cols: list[str]) -> DataFrame:
    """Top k rows by `order`, numbered 1..k.  The limit runs first (a per-partition
    top-k, then a merge of k rows each), so the numbering window sees k rows."""
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *cols)


def list_regions(view: DataFrame) -> DataFrame:
    return view.select("region").where(F.col("region").isNotNull()).distinct().orderBy("region")


def list_cities(view: DataFrame) -> DataFrame:
    return view.select("city").distinct().orderBy("city")


def dashboard_kpis(view: DataFrame) -> DataFrame:
    return view.agg(
        F.count_distinct("city").alias("cities"),
        F.max("risk_score").alias("max_risk"),
        F.max("temperature_2m_max").alias("max_temperature"),
        F.max("precipitation_sum").alias("max_precipitation"),
    )


def map_points(view: DataFrame) -> DataFrame:
    return view.select("city", "lat", "lng").distinct()


def risk_alerts(view: DataFrame, threshold: float = C.ALERT_THRESHOLD) -> DataFrame:
    return (
        view.where(F.col("risk_score") > F.lit(float(threshold)))
        .select(
            "city", "region", "forecast_date", "risk_score", "temp_category", "wind_category", "rain_category",
            risk_band("risk_score").alias("band"),
        )
        .orderBy(F.col("risk_score").desc(), "city", "forecast_date")
    )


def _one_city(view: DataFrame, city: str | None) -> DataFrame:
    """Rows of one city; by default the first city name of the view.  The default
    is resolved with a one-row aggregate joined back, not a driver round trip."""
    if city is not None:
        return view.where(F.col("city") == F.lit(city))
    first = view.agg(F.min("city").alias("city"))
    return view.join(F.broadcast(first), "city", "left_semi")


def city_trend(view: DataFrame, city: str | None = None) -> DataFrame:
    return _one_city(view, city).select(
        "forecast_date", "temperature_2m_min", "temperature_2m_max", "precipitation_sum", "wind_speed_10m_max",
        "risk_score",
    ).orderBy("forecast_date")


FACTORS = {
    "temperature": ("temperature_2m_min", "temperature_2m_max"),
    "precipitation": ("precipitation_sum",),
    "wind": ("wind_speed_10m_max",),
    "risk": ("risk_score",),
}


def city_trend_long(view: DataFrame, city: str | None = None, factor: str = "temperature") -> DataFrame:
    cols = list(FACTORS[factor])
    rows = _one_city(view, city).select("forecast_date", *[F.col(c).cast("double") for c in cols])
    return rows.unpivot("forecast_date", cols, "metric", "value").orderBy("forecast_date", "metric")


def hottest_cities(view: DataFrame, k: int = 5) -> DataFrame:
    per_city = view.groupBy("city").agg(F.max("temperature_2m_max").alias("max_temperature"))
    return _ranked(per_city, [F.col("max_temperature").desc_nulls_last(), F.col("city")], k, ["city", "max_temperature"])


def rainiest_cities(view: DataFrame, k: int = 5) -> DataFrame:
    per_city = view.groupBy("city").agg(
        F.coalesce(exact_sum("precipitation_sum"), F.lit(0.0)).alias("total_precipitation")
    )
    return _ranked(per_city, [F.col("total_precipitation").desc(), F.col("city")], k, ["city", "total_precipitation"])


def riskiest_cities(view: DataFrame, k: int = 5) -> DataFrame:
    per_city = view.groupBy("city").agg(exact_mean("risk_score").alias("mean_risk")).where(
        F.col("mean_risk").isNotNull()
    )
    return _ranked(per_city, [F.col("mean_risk").desc(), F.col("city")], k, ["city", "mean_risk"])


def all_records(view: DataFrame) -> DataFrame:
    return view.select(*VIEW_COLUMNS).orderBy("forecast_date", "city")


def riskiest_dates(view: DataFrame, k: int = 5) -> DataFrame:
    per_date = view.groupBy("forecast_date").agg(
        F.max("risk_score").alias("max_risk"), F.count_distinct("city").alias("cities")
    )
    return _ranked(per_date, [F.col("max_risk").desc(), F.col("forecast_date")], k, ["forecast_date", "max_risk", "cities"])


def _epoch_day(c: str) -> Column:
    return F.datediff(F.col(c), F.lit("1970-01-01").cast("date"))


def peak_risk_per_city(view: DataFrame) -> DataFrame:
    """Each city's highest-risk row; ties to the earliest date, then the higher tmax.
    max_by is a declarative aggregate, so a hot city is reduced map-side."""
    order = F.struct(F.col("risk_score"), (-_epoch_day("forecast_date")).alias("d"), F.col("temperature_2m_max"))
    row = F.struct("region", "forecast_date", "risk_score", "temp_category", "rain_category", "wind_category")
    peak = view.groupBy("city").agg(F.max_by(row, order).alias("_p"))
    return peak.select("city", *[F.col("_p").getField(c).alias(c) for c in
                                 ("region", "forecast_date", "risk_score", "temp_category", "rain_category",
                                  "wind_category")])


def weekly_city_trend(view: DataFrame) -> DataFrame:
    return view.groupBy("city", F.trunc("forecast_date", "week").alias("week_start")).agg(
        F.count(F.lit(1)).alias("days"),
        F.min("temperature_2m_min").alias("temp_min"),
        F.max("temperature_2m_max").alias("temp_max"),
        F.coalesce(exact_sum("precipitation_sum"), F.lit(0.0)).alias("precipitation_total"),
        F.max("wind_speed_10m_max").alias("wind_max"),
        exact_mean("risk_score").alias("mean_risk"),
    )


def _risk_stats() -> list[Column]:
    s = F.col("risk_score")
    return [
        F.count(F.lit(1)).alias("rows"),
        exact_mean(s).alias("mean_risk"),
        F.max(s).alias("max_risk"),
        F.count_if(s > F.lit(C.RISK_MODERATE_ABOVE)).alias("alerts"),
        F.count_if(s > F.lit(C.RISK_EXTREME_ABOVE)).alias("extreme"),
    ]


def region_daily_risk(view: DataFrame) -> DataFrame:
    return view.groupBy("region", "forecast_date").agg(F.count_distinct("city").alias("cities"), *_risk_stats())


def region_summary(view: DataFrame) -> DataFrame:
    return view.groupBy("region").agg(
        F.count_distinct("city").alias("cities"),
        F.count_distinct("forecast_date").alias("days"),
        *_risk_stats(),
        F.min("forecast_date").alias("first_date"),
        F.max("forecast_date").alias("last_date"),
    )


def daily_alert_counts(view: DataFrame) -> DataFrame:
    return view.groupBy("forecast_date", risk_band("risk_score").alias("band")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("city").alias("cities")
    )


def city_risk_profile(view: DataFrame) -> DataFrame:
    s = F.col("risk_score")
    return view.groupBy("city", "region").agg(
        F.count_if(s <= F.lit(C.RISK_MODERATE_ABOVE)).alias("low_days"),
        F.count_if((s > F.lit(C.RISK_MODERATE_ABOVE)) & (s <= F.lit(C.RISK_EXTREME_ABOVE))).alias("moderate_days"),
        F.count_if(s > F.lit(C.RISK_EXTREME_ABOVE)).alias("extreme_days"),
        exact_mean(s).alias("mean_risk"),
        F.max(s).alias("max_risk"),
    )


def category_counts(view: DataFrame) -> DataFrame:
    kinds = F.array(
        F.struct(F.lit("temp").alias("kind"), F.col("temp_category").alias("category")),
        F.struct(F.lit("rain").alias("kind"), F.col("rain_category").alias("category")),
        F.struct(F.lit("wind").alias("kind"), F.col("wind_category").alias("category")),
    )
    long = view.select("region", F.inline(kinds))
    return long.groupBy("region", "kind", "category").agg(F.count(F.lit(1)).alias("rows"))


def hazard_days(view: DataFrame) -> DataFrame:
    conds = [
        F.col("temp_category") == F.lit(C.TEMP_TOP),
        F.col("temp_category") == F.lit(C.TEMP_BANDS[0][1]),
        F.col("rain_category") == F.lit(C.RAIN_TOP),
        F.col("wind_category") == F.lit(C.WIND_TOP),
    ]
    hazards = sum((F.coalesce(c, F.lit(False)).cast("int") for c in conds), F.lit(0))
    return (
        view.select("city", "region", "forecast_date", "risk_score", hazards.alias("hazards"))
        .where(F.col("hazards") > 0)
    )


def alert_streaks(view: DataFrame, threshold: float = C.ALERT_THRESHOLD) -> DataFrame:
    """Maximal runs of consecutive calendar alert dates per city (gaps and islands).

    Dates are first reduced to one row per (city, date), so the window per city
    holds at most one row per calendar day.
    """
    days = (
        view.where(F.col("risk_score") > F.lit(float(threshold)))
        .groupBy("city", "forecast_date")
        .agg(F.max("risk_score").alias("risk"))
    )
    w = Window.partitionBy("city").orderBy("forecast_date")
    islands = days.withColumn("_island", F.date_sub("forecast_date", F.row_number().over(w)))
    return islands.groupBy("city", "_island").agg(
        F.min("forecast_date").alias("start_date"),
        F.max("forecast_date").alias("end_date"),
        F.max("risk").alias("max_risk"),
    ).select(
        "city", "start_date", "end_date",
        (F.datediff("end_date", "start_date") + 1).cast("int").alias("days"),
        "max_risk",
    )


def daily_city_risk(view: DataFrame) -> DataFrame:
    """One value per (city, date): the mean score of its rows."""
    return view.groupBy("city", "forecast_date").agg(exact_mean("risk_score").alias("day_risk"))


def risk_moving_average(view: DataFrame) -> DataFrame:
    """Three-calendar-day trailing mean of each city's daily risk."""
    daily = daily_city_risk(view)
    w = Window.partitionBy("city").orderBy(_epoch_day("forecast_date")).rangeBetween(-2, 0)
    return daily.select(
        "city", "forecast_date", "day_risk",
        F.avg("day_risk").over(w).alias("ma3_risk"),
        F.count("day_risk").over(w).cast("int").alias("days_in_window"),
    )


def risk_day_over_day(view: DataFrame) -> DataFrame:
    daily = daily_city_risk(view)
    w = Window.partitionBy("city").orderBy("forecast_date")
    return daily.select(
        "city", "forecast_date", "day_risk",
        F.lag("forecast_date").over(w).alias("prev_date"),
        F.lag("day_risk").over(w).alias("prev_risk"),
    ).withColumn("change", F.col("day_risk") - F.col("prev_risk"))


def top_city_per_region(view: DataFrame) -> DataFrame:
    """Per (region, date): the city with the highest score (ties: smaller name), and how many cities there are.

    Both steps reduce before they shuffle, so no task sees all cities of a region."""
    per = view.groupBy("region", "forecast_date", "city").agg(F.max("risk_score").alias("risk_score"))
    worst_first = F.struct(F.col("risk_score").isNull(), -F.col("risk_score"), F.col("city"))
    top = per.groupBy("region", "forecast_date").agg(
        F.min_by(F.struct("city", "risk_score"), worst_first).alias("_top"), F.count(F.lit(1)).alias("cities"))
    return top.select("region", "forecast_date", "_top.city", "_top.risk_score", "cities")


def region_city_rank(view: DataFrame) -> DataFrame:
    """Each city's rank in its region by mean risk, highest first; equal means share a rank.

    Cities are ranked within a tenth of a point of risk, then moved down by the
    number of cities above it, so no task sorts a whole region."""
    per = view.groupBy("region", "city").agg(exact_mean("risk_score").alias("mean_risk"))
    per = per.withColumn("_step", F.coalesce(F.floor(F.col("mean_risk") * 10), F.lit(-1)))
    steps = per.groupBy("region", "_step").agg(F.count(F.lit(1)).alias("_held"))
    above = Window.partitionBy("region").orderBy(F.col("_step").desc()).rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.select(
        F.col("region").alias("_region"), F.col("_step").alias("_at"),
        F.coalesce(F.sum("_held").over(above), F.lit(0)).alias("_above"),
        F.sum("_held").over(Window.partitionBy("region")).alias("cities"),
    )
    inside = F.rank().over(Window.partitionBy("region", "_step").orderBy(F.col("mean_risk").desc()))
    ranked = per.withColumn("_inside", inside)
    return ranked.join(steps, F.col("region").eqNullSafe(F.col("_region")) & (F.col("_step") == F.col("_at"))).select(
        "region", "city", "mean_risk", (F.col("_above") + F.col("_inside")).cast("int").alias("rank"), "cities")


def risk_histogram(view: DataFrame, width: int = 10) -> DataFrame:
    top = 100 - width
    b = F.least(F.floor(F.col("risk_score") / F.lit(width)) * F.lit(width), F.lit(top)).cast("int")
    return view.groupBy(b.alias("bin_start")).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("city").alias("cities"))


def region_date_rollup(view: DataFrame) -> DataFrame:
    """Per (region, date), per region, and overall, in one result.

    The two grouped levels come from one rollup; the overall row is a global
    aggregate so it exists even when no row is left.
    """
    s = F.col("risk_score")
    stats = [F.count(F.lit(1)).alias("rows"), exact_mean(s).alias("mean_risk"), F.max(s).alias("max_risk")]
    grouped = (
        view.rollup("region", "forecast_date")
        .agg(*stats, F.grouping_id().alias("_g"))
        .where(F.col("_g") < 3)
        .select(
            F.when(F.col("_g") == 0, F.lit("region_date")).otherwise(F.lit("region")).alias("level"),
            "region", "forecast_date", "rows", "mean_risk", "max_risk",
        )
    )
    total = view.agg(*stats).select(
        F.lit("total").alias("level"),
        F.lit(None).cast("string").alias("region"),
        F.lit(None).cast("date").alias("forecast_date"),
        "rows", "mean_risk", "max_risk",
    )
    return grouped.unionByName(total)


def weather_condition_counts(view_with_code: DataFrame) -> DataFrame:
    return view_with_code.groupBy("region", weather_label("weather_code").alias("label")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("city").alias("cities"),
        exact_mean("risk_score").alias("mean_risk"),
    )


def approx_risk_quantiles(view: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per region: exact n and approximate p50/p90/p99 of risk_score (a
    mergeable sketch, relative rank error about 1/accuracy)."""
    q = F.percentile_approx("risk_score", [0.5, 0.9, 0.99], accuracy)
    return view.groupBy("region").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "region", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_distinct_cities(view: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per region: exact rows, HyperLogLog++ estimates of distinct cities and city-days."""
    key = F.xxhash64("city", "forecast_date")
    g = view.groupBy("region").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("city", rsd).alias("_c"),
        F.approx_count_distinct(key, rsd).alias("_cd"),
    )
    return g.select(
        "region", "rows",
        F.least("_c", "rows").alias("cities"),
        F.least("_cd", "rows").alias("city_days"),
    )


def weather_code_labels(facts: DataFrame) -> DataFrame:
    return facts.select("id", "weather_code", weather_label("weather_code").alias("label"))


def risk_bands(facts: DataFrame) -> DataFrame:
    return facts.select("id", "risk_score", risk_band("risk_score").alias("band"))


def stale_cities(facts: DataFrame, cities: DataFrame, regions: DataFrame, as_of=None, days: int = 3) -> DataFrame:
    """Cities whose newest fact lags as_of by more than `days`, or that have none.

    as_of defaults to the newest forecast_date of all facts, resolved as a
    one-row aggregate joined on a constant key (no driver round trip).
    """
    last = facts.groupBy("city_id").agg(F.max("forecast_date").alias("last_forecast_date"))
    r = regions.select(F.col("id").alias("admin_id"), F.col("name").alias("region"))
    base = (
        cities.select(F.col("id").alias("city_id"), F.col("name").alias("city"), "admin_id")
        .join(F.broadcast(r), "admin_id", "left")
        .join(last, "city_id", "left")
    )
    if as_of is None:
        ref = facts.agg(F.max("forecast_date").alias("_as_of")).withColumn("_k", F.lit(1))
        base = base.withColumn("_k", F.lit(1)).join(F.broadcast(ref), "_k", "inner").drop("_k")
    else:
        base = base.withColumn("_as_of", F.lit(as_of).cast("date"))
    lag = F.datediff(F.col("_as_of"), F.col("last_forecast_date"))
    return base.where(F.col("last_forecast_date").isNull() | (lag > F.lit(days))).select(
        "city_id", "city", "region", "last_forecast_date", lag.cast("int").alias("days_behind")
    )
