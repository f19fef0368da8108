"""Weather events: extreme-risk days of neighbouring cities joined into one incident.

The earth is cut into cubes so small that any two cities in one of them are
neighbours.  All facts of a cube and date are one node, so a storm over many cities
takes few links; only nodes of different cubes are compared by their positions.
Cubes know neither poles nor a date line.
"""

from __future__ import annotations

from math import pi, sin, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.operators.components import component_of
from gustline.session import cut_lineage

EARTH_KM = 6371.0
NODE = ("x", "y", "z", "forecast_date")
#: Cubes further apart than two steps in any direction hold no neighbours.
_STEPS = [(x, y, z) for x in range(-2, 3) for y in range(-2, 3) for z in range(-2, 3) if (x, y, z) > (0, 0, 0)]


def _position() -> Column:
    """Where lat and lng lie, in km from the centre of the earth; null if either is unknown."""
    lat, lng = (F.radians(F.nanvl(c, F.lit(None).cast("double"))) for c in ("lat", "lng"))
    x, y, z = F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat)
    return F.when((x + y + z).isNotNull(), F.struct(*[(c * EARTH_KM).alias(n) for c, n in ((x, "x"), (y, "y"), (z, "z"))]))


def event_facts(facts: DataFrame, cities: DataFrame, regions: DataFrame, threshold: float = 50, km: float = 50) -> DataFrame:
    """(event_id, id, city_id, admin_id, forecast_date, risk_score) of every fact above the threshold.

    Two facts belong together if their dates are at most a day and their cities at most
    km apart on the great circle, or if others connect them.  event_id is the smallest
    fact id of the event.  Facts without a score, a city or a region are left out; a city
    without a position is near itself only.
    """
    chord = 2 * EARTH_KM * sin(min(km / (2 * EARTH_KM), pi / 2))
    side = max(chord / sqrt(3) * (1 - 1e-9), 1e-6)
    extreme = facts.select("id", "city_id", "forecast_date", "risk_score").where((F.col("risk_score") > threshold) & ~F.isnan("risk_score"))
    known = cities.join(regions.select(F.col("id").alias("admin_id")), "admin_id", "left_semi")
    placed = extreme.join(known.select(F.col("id").alias("city_id"), "admin_id", _position().alias("position")), "city_id")
    cube = [F.coalesce(F.floor(F.col(f"position.{c}") / side), F.col("city_id") if c == "x" else F.lit(1 << 40)).cast("long").alias(c) for c in "xyz"]
    placed = cut_lineage(placed.select("id", "city_id", "admin_id", "forecast_date", "risk_score", "position", *cube), "extreme-facts")

    nodes = cut_lineage(placed.groupBy(*NODE).agg(F.min("id").alias("node"), F.collect_set("position").alias("positions")), "event-nodes")
    next_day = nodes.select("x", "y", "z", F.date_add("forecast_date", 1).alias("forecast_date"), F.col("node").alias("a")).join(
        nodes.select(*NODE, F.col("node").alias("b")), list(NODE)).select("a", "b")

    cubes = nodes.select("x", "y", "z").distinct()
    step = F.explode(F.array(*[F.struct(*[F.lit(v).alias(c) for v, c in zip(s, "xyz")]) for s in _STEPS]))
    beside = cubes.select(*[F.col(c).alias(f"from_{c}") for c in "xyz"], step.alias("step")).select(
        "from_x", "from_y", "from_z", *[(F.col(f"from_{c}") + F.col(f"step.{c}")).alias(c) for c in "xyz"]).join(cubes, ["x", "y", "z"])
    days = F.explode(F.sequence(F.date_sub("forecast_date", 1), F.date_add("forecast_date", 1)))
    left = nodes.select(*[F.col(c).alias(f"from_{c}") for c in "xyz"], F.col("node").alias("a"), F.col("positions").alias("here"), days.alias("forecast_date"))
    met = left.join(beside, ["from_x", "from_y", "from_z"]).join(nodes.select(*NODE, F.col("node").alias("b"), F.col("positions").alias("there")), list(NODE))
    apart = lambda p, q: sum((p[c] - q[c]) * (p[c] - q[c]) for c in "xyz")
    near = met.where(F.exists("here", lambda p: F.exists("there", lambda q: apart(p, q) <= chord * chord))).select("a", "b")

    events = component_of(next_day.unionByName(near)).withColumnRenamed("component", "event_id")
    named = nodes.select(*NODE, "node").join(events, "node", "left").select(*NODE, F.coalesce("event_id", "node").alias("event_id"))
    return placed.join(named, list(NODE)).select("event_id", "id", "city_id", "admin_id", "forecast_date", "risk_score")


def weather_events(facts: DataFrame) -> DataFrame:
    """One row per event of event_facts(): its dates, how many cities, regions and city-days it met, and its greatest score."""
    city_days = facts.groupBy("event_id", "city_id", "forecast_date").agg(F.min("admin_id").alias("admin_id"), F.max("risk_score").alias("risk_score"))
    by_city = city_days.groupBy("event_id", "city_id").agg(
        F.min("admin_id").alias("admin_id"), F.min("forecast_date").alias("start_date"), F.max("forecast_date").alias("end_date"),
        F.count("*").alias("city_days"), F.max("risk_score").alias("max_risk"))
    by_region = by_city.groupBy("event_id", "admin_id").agg(
        F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"), F.count("*").alias("cities"),
        F.sum("city_days").alias("city_days"), F.max("max_risk").alias("max_risk"))
    return by_region.groupBy("event_id").agg(
        F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"), F.sum("cities").alias("cities"),
        F.count("*").alias("regions"), F.sum("city_days").alias("city_days"), F.max("max_risk").alias("max_risk"))
