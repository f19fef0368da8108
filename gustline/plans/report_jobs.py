"""Named report jobs: each reads the warehouse tables under a folder and returns one report.

Most take the filter that all dashboard pages share: region, an exact region name
(None: all regions), and min_risk, the lowest risk score of a row.

Reference SQL for a job, where its result can be stated in SQL, sits beside
this module as <job>.sql (DuckDB dialect, tables as views under their names).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gustline import config as C
from gustline.operators import dashboard as D
from gustline.operators import events as E
from gustline.operators import reports as R
from gustline.session import cut_lineage, new_work_dir
from gustline.sources.tables import read_warehouse


def view(spark: SparkSession, folder: str, extra: tuple = ()) -> DataFrame:
    regions, cities, facts = read_warehouse(spark, folder)
    return R.report_view(facts, cities, regions, extra)


def filtered(spark: SparkSession, folder: str, region: str | None = None, min_risk: float = 0) -> DataFrame:
    return R.filter_view(view(spark, folder), region, min_risk)


def report_view(spark: SparkSession, folder: str) -> DataFrame:
    """Facts with their city and region, unfiltered."""
    return view(spark, folder)


def list_regions(spark: SparkSession, folder: str) -> DataFrame:
    """The region names to choose from."""
    return R.list_regions(view(spark, folder))


def dashboard_kpis(spark: SparkSession, folder: str, region: str | None = None, min_risk: float = 0) -> DataFrame:
    """The headline figures."""
    return R.dashboard_kpis(filtered(spark, folder, region, min_risk))


def map_points(spark: SparkSession, folder: str, region: str | None = None, min_risk: float = 0) -> DataFrame:
    """Where the cities lie."""
    return R.map_points(filtered(spark, folder, region, min_risk))


def risk_alerts(spark: SparkSession, folder: str, region: str | None = None, min_risk: float = 0,
                threshold: float = C.ALERT_THRESHOLD) -> DataFrame:
    """City-days scoring above the threshold, worst first."""
    return R.risk_alerts(filtered(spark, folder, region, min_risk), threshold)


def list_cities(spark: SparkSession, folder: str, region: str | None = None, min_risk: float = 0) -> DataFrame:
    """The city names to choose from."""
    return R.list_cities(filtered(spark, folder, region, min_risk))


def city_trend(spark: SparkSession, folder: str, region: str | None = None, min_risk: float = 0,
               city: str | None = None) -> DataFrame:
    """One city's weather and risk by date; by default the first city by name."""
    return R.city_trend(filtered(spark, folder, region, min_risk), city)


def city_trend_long(spark: SparkSession, folder: str, region: str | None = None, min_risk: float = 0,
                    city: str | None = None, factor: str = "temperature") -> DataFrame:
    """One city's temperature, precipitation, wind or risk as a row per date and metric."""
    return R.city_trend_long(filtered(spark, folder, region, min_risk), city, factor)


def hottest_cities(spark: SparkSession, folder: str, region: str | None = None, min_risk: float = 0, k: int = 5) -> DataFrame:
    """The k cities with the highest temperatures."""
    return R.hottest_cities(filtered(spark, folder, region, min_risk), k)


def rainiest_cities(spark: SparkSession, folder: str, region: str | None = None, min_risk: float = 0, k: int = 5) -> DataFrame:
    """The k cities with the most rain in total."""
    return R.rainiest_cities(filtered(spark, folder, region, min_risk), k)


def riskiest_cities(spark: SparkSession, folder: str, region: str | None = None, min_risk: float = 0, k: int = 5) -> DataFrame:
    """The k cities with the highest mean risk."""
    return R.riskiest_cities(filtered(spark, folder, region, min_risk), k)


def all_records(spark: SparkSession, folder: str, region: str | None = None, min_risk: float = 0) -> DataFrame:
    """Every row that passes the filter, oldest date first."""
    return R.all_records(filtered(spark, folder, region, min_risk))


def riskiest_dates(spark: SparkSession, folder: str, region: str | None = None, min_risk: float = 0, k: int = 5) -> DataFrame:
    """The k dates on which a city's risk peaked highest."""
    return R.riskiest_dates(filtered(spark, folder, region, min_risk), k)


def peak_risk_per_city(spark: SparkSession, folder: str, region: str | None = None, min_risk: float = 0) -> DataFrame:
    """Each city's worst day."""
    return R.peak_risk_per_city(filtered(spark, folder, region, min_risk))


def weekly_city_trend(spark: SparkSession, folder: str, region: str | None = None, min_risk: float = 0) -> DataFrame:
    """Each city's weather and risk by week."""
    return R.weekly_city_trend(filtered(spark, folder, region, min_risk))


def region_daily_risk(spark: SparkSession, folder: str, region: str | None = None, min_risk: float = 0) -> DataFrame:
    """Risk and alerts per region and date."""
    return R.region_daily_risk(filtered(spark, folder, region, min_risk))


def region_summary(spark: SparkSession, folder: str, region: str | None = None, min_risk: float = 0) -> DataFrame:
    """Risk and alerts per region over all dates."""
    return R.region_summary(filtered(spark, folder, region, min_risk))


def daily_alert_counts(spark: SparkSession, folder: str, region: str | None = None, min_risk: float = 0) -> DataFrame:
    """City-days per date and risk band, to plan deliveries ahead."""
    return R.daily_alert_counts(filtered(spark, folder, region, min_risk))


def city_risk_profile(spark: SparkSession, folder: str, region: str | None = None, min_risk: float = 0) -> DataFrame:
    """How many of each city's days fall in each risk band."""
    return R.city_risk_profile(filtered(spark, folder, region, min_risk))


def category_counts(spark: SparkSession, folder: str, region: str | None = None, min_risk: float = 0) -> DataFrame:
    """How often each temperature, rain and wind band occurs per region."""
    return R.category_counts(filtered(spark, folder, region, min_risk))


def hazard_days(spark: SparkSession, folder: str, region: str | None = None, min_risk: float = 0) -> DataFrame:
    """City-days with extreme temperature, rain or wind, whatever their score."""
    return R.hazard_days(filtered(spark, folder, region, min_risk))


def alert_streaks(spark: SparkSession, folder: str, region: str | None = None, min_risk: float = 0,
                  threshold: float = C.ALERT_THRESHOLD) -> DataFrame:
    """Runs of days on which a city scores above the threshold."""
    return R.alert_streaks(filtered(spark, folder, region, min_risk), threshold)


def risk_moving_average(spark: SparkSession, folder: str, region: str | None = None, min_risk: float = 0) -> DataFrame:
    """Each city's mean risk over three days."""
    return R.risk_moving_average(filtered(spark, folder, region, min_risk))


def risk_day_over_day(spark: SparkSession, folder: str, region: str | None = None, min_risk: float = 0) -> DataFrame:
    """How each city's risk changed since its previous day."""
    return R.risk_day_over_day(filtered(spark, folder, region, min_risk))


def top_city_per_region(spark: SparkSession, folder: str, region: str | None = None, min_risk: float = 0) -> DataFrame:
    """The riskiest city of each region and date."""
    return R.top_city_per_region(filtered(spark, folder, region, min_risk))


def region_city_rank(spark: SparkSession, folder: str, region: str | None = None, min_risk: float = 0) -> DataFrame:
    """Each city's rank in its region by mean risk."""
    return R.region_city_rank(filtered(spark, folder, region, min_risk))


def risk_histogram(spark: SparkSession, folder: str, region: str | None = None, min_risk: float = 0) -> DataFrame:
    """How risk scores are distributed, in bins of ten points."""
    return R.risk_histogram(filtered(spark, folder, region, min_risk))


def region_date_rollup(spark: SparkSession, folder: str, region: str | None = None, min_risk: float = 0) -> DataFrame:
    """Risk per region and date, per region, and overall."""
    return R.region_date_rollup(filtered(spark, folder, region, min_risk))


def weather_condition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each weather condition is forecast per region."""
    return R.weather_condition_counts(view(spark, folder, extra=("weather_code",)))


def approx_risk_quantiles(spark: SparkSession, folder: str, region: str | None = None, min_risk: float = 0) -> DataFrame:
    """Median, 90th and 99th percentile of risk per region, by a sketch."""
    return R.approx_risk_quantiles(filtered(spark, folder, region, min_risk))


def approx_distinct_cities(spark: SparkSession, folder: str, region: str | None = None, min_risk: float = 0) -> DataFrame:
    """Numbers of cities and city-days per region, by a sketch."""
    return R.approx_distinct_cities(filtered(spark, folder, region, min_risk))


def weather_code_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The name of each fact's weather code."""
    _, _, facts = read_warehouse(spark, folder)
    return R.weather_code_labels(facts)


def risk_bands(spark: SparkSession, folder: str) -> DataFrame:
    """The risk band of each fact."""
    _, _, facts = read_warehouse(spark, folder)
    return R.risk_bands(facts)


def stale_cities(spark: SparkSession, folder: str, as_of: date | None = None, days: int = 3) -> DataFrame:
    """Cities whose newest forecast lags as_of (by default the newest of all) by more than `days`."""
    regions, cities, facts = read_warehouse(spark, folder)
    return R.stale_cities(facts, cities, regions, as_of, days)


def dashboard_pages(spark: SparkSession, folder: str, min_risk: float = 0, k: int = 5, threshold: float = C.ALERT_THRESHOLD) -> DataFrame:
    """All dashboard pages from one state of the warehouse: returns their figures and writes the other parts, by page."""
    figures, _ = write_dashboard(spark, folder, new_work_dir(spark, "dashboard"), min_risk, k, threshold)
    return figures


def write_dashboard(spark: SparkSession, folder: str, out: str, min_risk: float = 0, k: int = 5,
                    threshold: float = C.ALERT_THRESHOLD) -> tuple[DataFrame, list[str]]:
    """Write every part of all pages under `out`, each partitioned by page; returns the figures and the parts' names."""
    whole = cut_lineage(view(spark, folder), "view")  # later loads change none of the pages
    rows = D.page_rows(whole, min_risk)
    parts = {"figures": D.page_figures(D.page_names(whole), rows, k), **D.page_parts(rows, threshold)}
    for name, part in parts.items():
        part.hint("rebalance", "page").write.partitionBy("page").parquet(f"{out}/{name}")
    figures = spark.read.schema(parts["figures"].schema).parquet(f"{out}/figures")
    return figures.select("page", "section", "position", "label", "value"), list(parts)


def weather_events(spark: SparkSession, folder: str, threshold: float = C.RISK_EXTREME_ABOVE, km: float = 50) -> DataFrame:
    """Extreme-risk days of cities at most km apart, as one row per event; writes which facts make up each event."""
    return write_events(spark, folder, new_work_dir(spark, "weather-events"), threshold, km)


def write_events(spark: SparkSession, folder: str, out: str, threshold: float = C.RISK_EXTREME_ABOVE, km: float = 50) -> DataFrame:
    """Write each event's facts to out/facts and return the events."""
    regions, cities, facts = read_warehouse(spark, folder)
    E.event_facts(facts, cities, regions, threshold, km).write.parquet(f"{out}/facts")
    return E.weather_events(spark.read.parquet(f"{out}/facts"))
