"""Bronze -> silver: date repair, keep-first deduplication and gap interpolation.

A series is the rows of one (run, city) in arrival order (src_seq, then list
position).  The steps run in this order:

1. Date repair.  A missing date becomes the series' last earlier valid date plus
   the number of rows since it; a missing date with no earlier valid date takes
   the first later valid date unchanged.
2. Keep the first row per (run, city, date).
3. Interpolate each metric linearly by row position between the nearest known
   values; edges take the one known neighbour; an all-missing series stays
   missing.  Known values never change.

Plan shape, chosen for skew (one hub city can hold a large share of rows):

* Step 1 runs at payload grain.  Positions inside a payload are resolved with
  array functions (no shuffle).  Only a carry of a few numbers per payload (rows,
  last and first valid date) crosses payloads, only in series that miss a date, and
  only payloads that miss one are joined with it.  A series is cut
  into ranges of src_seq: each range is walked on its own, one row per range then
  carries dates between ranges, so no task holds a whole hot city.
* Step 2 is a grouped min over a struct led by (src_seq, pos): a declarative
  aggregate, so each map task collapses its share of a hot city to at most one
  row per date before the shuffle.
* Step 3 windows over the deduplicated series, whose size is bounded by the
  number of distinct dates, not by how often a city was fetched.
* A series of one payload with all its dates, as most are, needs none of this: its
  gaps are filled inside the payload's lists, without a shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.config import METRICS
from gustline.functions.payload import to_number
from gustline.operators.payloads import DATES, LEN, OK, PARSED, positions

SERIES = ("run_date", "city")
LOCATION_COLS = ("admin_name", "lat", "lng")
CARRY_RANGE = 1_000_000


def _date_at(arr, i):
    return F.try_element_at(arr, i + 1)


def carry_dates(summary: DataFrame, series=SERIES, range_size: int = CARRY_RANGE) -> DataFrame:
    """What each payload needs to know of the others of its series.

    summary: series keys, src_seq, n (rows), last (i, d: place and date of the last
    valid date) and first (the first valid date).  Adds _offset, the rows before the
    payload; _prev, the last valid date before it with its place in the series; and
    _next, the first valid date after it.
    """
    keys = [*series, "_range"]
    ranged = summary.withColumn("_range", F.floor(F.col("src_seq") / range_size))

    def walk(rows: DataFrame, by: list, order: str) -> DataFrame:
        before = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        after = Window.partitionBy(*by).orderBy(order).rowsBetween(1, Window.unboundedFollowing)
        placed = rows.withColumn("_o", F.coalesce(F.sum("n").over(before), F.lit(0)))
        at = F.when(F.col("last").isNotNull(), F.struct((F.col("_o") + F.col("last.i")).alias("i"), F.col("last.d").alias("d")))
        return placed.withColumn("_at", at).withColumns(
            {"_p": F.last("_at", True).over(before), "_n": F.first("first", True).over(after)})

    inside = walk(ranged, keys, "src_seq")
    ranges = inside.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.max_by("_at", F.when(F.col("_at").isNotNull(), F.col("src_seq"))).alias("last"),
        F.min_by("first", F.when(F.col("first").isNotNull(), F.col("src_seq"))).alias("first"))
    between = walk(ranges, list(series), "_range").select(
        *[F.col(k).alias(f"_r{i}") for i, k in enumerate(keys)], F.col("_o").alias("_ro"), F.col("_p").alias("_rp"), F.col("_n").alias("_rn"))
    same = reduce(lambda x, y: x & y, [F.col(k).eqNullSafe(F.col(f"_r{i}")) for i, k in enumerate(keys)])
    own = F.when(F.col("_p").isNotNull(), F.struct((F.col("_ro") + F.col("_p.i")).alias("i"), F.col("_p.d").alias("d")))
    return inside.join(between, same).select(
        *series, "src_seq", (F.col("_ro") + F.col("_o")).alias("_offset"),
        F.coalesce(own, "_rp").alias("_prev"), F.coalesce("_n", "_rn").alias("_next"))


def repair_dates(parsed: DataFrame, series=SERIES, carry=("fetched_at",) + LOCATION_COLS,
                 metrics=METRICS) -> DataFrame:
    """Well-formed parsed payloads -> exploded rows with repaired forecast dates.

    Output: series keys, src_seq, pos, carried columns, forecast_date and the
    metrics as doubles (not yet interpolated).
    """
    p = F.col(PARSED)
    n = F.col(LEN)
    ok = parsed.where(F.col(OK))
    idx = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    per_payload = ok.select(*series, "src_seq", *carry, PARSED, LEN, F.col(DATES).alias("_d")).withColumn(
        "_valid", F.filter(idx, lambda i: _date_at(F.col("_d"), i).isNotNull())
    )
    last, first = F.array_max("_valid"), F.array_min("_valid")
    summary = per_payload.select(
        *series, "src_seq", F.greatest(n, F.lit(1)).alias("n"),  # an empty payload is one row without a date
        F.when(last.isNotNull(), F.struct(last.cast("long").alias("i"), _date_at(F.col("_d"), last).alias("d"))).alias("last"),
        F.when(first.isNotNull(), _date_at(F.col("_d"), first)).alias("first"),
    )
    complete = (n > 0) & F.forall("_d", lambda d: d.isNotNull())
    missing = per_payload.where(~complete).select(*[F.col(k).alias(f"_m{i}") for i, k in enumerate(series)]).distinct()
    concerned = reduce(lambda x, y: x & y, [F.col(k).eqNullSafe(F.col(f"_m{i}")) for i, k in enumerate(series)])
    known = carry_dates(summary.join(missing, concerned, "left_semi"), series).select("run_date", "src_seq", "_offset", "_prev", "_next")
    carried = per_payload.where(~complete).join(known, ["run_date", "src_seq"]).unionByName(
        per_payload.where(complete), allowMissingColumns=True)

    rows = carried.select("*", F.explode(positions(n)).alias("pos"))
    pos = F.col("pos")
    d = F.col("_d")
    own = _date_at(d, pos)
    local_prev = F.array_max(F.filter("_valid", lambda j: j < pos))
    local_next = F.array_min(F.filter("_valid", lambda j: j > pos))
    repaired = F.coalesce(
        own,
        F.when(local_prev.isNotNull(), F.date_add(_date_at(d, local_prev), (pos - local_prev).cast("int"))),
        F.when(
            F.col("_prev").isNotNull(),
            F.date_add(F.col("_prev.d"), (F.col("_offset") + pos - F.col("_prev.i")).cast("int")),
        ),
        F.when(local_next.isNotNull(), _date_at(d, local_next)),
        F.col("_next"),
    )
    return rows.select(
        *series,
        "src_seq",
        pos.cast("int").alias("pos"),
        *carry,
        repaired.alias("forecast_date"),
        *[to_number(F.try_element_at(p.getField(m), pos + 1)).alias(m) for m in metrics],
    )


def keep_first(rows: DataFrame, keys=SERIES + ("forecast_date",), order=("src_seq", "pos")) -> DataFrame:
    """The first row per key in `order`, as a partially aggregated grouped min."""
    rest = [c for c in rows.columns if c not in keys and c not in order]
    first = F.min(F.struct(*order, *rest)).alias("_first")
    return rows.groupBy(*keys).agg(first).select(*keys, *[F.col("_first").getField(c).alias(c) for c in (*order, *rest)])


def interpolate(rows: DataFrame, metrics=METRICS, series=SERIES, order=("src_seq", "pos")) -> DataFrame:
    """Linear interpolation by row position within each series, with edge fill."""
    w = Window.partitionBy(*series).orderBy(*order)
    numbered = rows.withColumn("_i", F.row_number().over(w))
    fwd = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rev = Window.partitionBy(*series).orderBy(*[F.col(c).desc() for c in order]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    known = {m: F.when(F.col(m).isNotNull(), F.struct(F.col("_i").alias("i"), F.col(m).alias("v"))) for m in metrics}
    with_prev = numbered.withColumns({f"_p_{m}": F.last(k, True).over(fwd) for m, k in known.items()})
    with_next = with_prev.withColumns({f"_n_{m}": F.last(k, True).over(rev) for m, k in known.items()})
    filled = {}
    for m in metrics:
        p, nx = F.col(f"_p_{m}"), F.col(f"_n_{m}")
        pi, pv, ni, nv = p.getField("i"), p.getField("v"), nx.getField("i"), nx.getField("v")
        between = F.when(
            pv.isNotNull() & nv.isNotNull() & (ni > pi),
            (nv - pv) / (ni - pi).cast("double") * (F.col("_i") - pi).cast("double") + pv,
        )
        filled[m] = F.coalesce(F.col(m), between, pv, nv)
    out = with_next.withColumns(filled)
    return out.drop("_i", *[f"_p_{m}" for m in metrics], *[f"_n_{m}" for m in metrics])


def whole_series(payloads: DataFrame, metrics=METRICS) -> DataFrame:
    """Silver rows of payloads that are a series each, with every date present once: gaps are filled inside their lists."""
    places = F.sequence(F.lit(0), F.col(LEN) - 1)
    values = {m: F.coalesce(F.transform(F.col(PARSED).getField(m), to_number), F.array_repeat(F.lit(None).cast("double"), F.col(LEN))) for m in metrics}
    typed = payloads.withColumns({**values, "_places": places})

    def filled(m: str):
        def at(x, i):
            known = lambda near: F.filter("_places", lambda j: near(j) & F.get(m, j).isNotNull())
            pi, ni = F.array_max(known(lambda j: j < i)), F.array_min(known(lambda j: j > i))
            pv, nv = F.get(m, pi), F.get(m, ni)
            return F.coalesce(x, (nv - pv) / (ni - pi).cast("double") * (i - pi).cast("double") + pv, pv, nv)
        return F.transform(m, at)

    carry = ("src_seq", "fetched_at", *LOCATION_COLS)
    lists = typed.select(*SERIES, *carry, "_places", DATES, *[filled(m).alias(m) for m in metrics])
    rows = lists.select(*SERIES, *carry, F.inline(F.arrays_zip("_places", DATES, *metrics)))
    return rows.withColumnsRenamed({"_places": "pos", DATES: "forecast_date"})


def silver_rows(parsed: DataFrame, metrics=METRICS) -> DataFrame:
    """Pre-gate silver of every run: one row per (run_date, city, forecast_date).

    Keeps src_seq and pos of the kept row (its place in arrival order) and the
    fetch time, which later steps use to pick first appearances.  Only series of several
    payloads, or with missing or repeated dates, are put together across rows.
    """
    whole = (F.col(LEN) > 0) & F.forall(DATES, lambda d: d.isNotNull()) & (F.size(F.array_distinct(DATES)) == F.col(LEN))
    series = parsed.where(F.col(OK)).groupBy(*SERIES).agg(F.count(F.lit(1)).alias("n"), F.bool_and(whole).alias("whole"))
    mixed = series.where("n > 1 OR NOT whole").select(*[F.col(k).alias(f"_s{i}") for i, k in enumerate(SERIES)])
    same = reduce(lambda x, y: x & y, [F.col(k).eqNullSafe(F.col(f"_s{i}")) for i, k in enumerate(SERIES)])
    repaired = repair_dates(parsed.where(F.col(OK)).join(mixed, same, "left_semi"), metrics=metrics)
    rows = interpolate(keep_first(repaired), metrics=metrics)
    return rows.unionByName(whole_series(parsed.where(F.col(OK)).join(mixed, same, "left_anti"), metrics))


SILVER_COLUMNS = ("run_date", "city", "admin_name", "lat", "lng", "forecast_date", *METRICS)


def clean_rows(rows: DataFrame, series=("city",), order=None, metrics=METRICS) -> DataFrame:
    """The same repair, keep-first and interpolation for rows that arrive already
    exploded (one row per series entry), ordered within each series by `order`
    (Columns or names).

    Rows are numbered once in that order; every later window orders by the
    number, and all of them share one exchange on the series keys.
    """
    order = list(order) if order else ["src_seq"]
    w = Window.partitionBy(*series).orderBy(*order)
    numbered = rows.withColumn("_ord", F.row_number().over(w))
    w = Window.partitionBy(*series).orderBy("_ord")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*series).orderBy(F.col("_ord").desc()).rowsBetween(Window.unboundedPreceding, -1)
    known = F.when(F.col("forecast_date").isNotNull(), F.struct(F.col("_ord").alias("i"), F.col("forecast_date").alias("d")))
    marked = numbered.withColumn("_prev", F.last(known, True).over(before)).withColumn(
        "_next", F.last("forecast_date", True).over(after)
    )
    repaired = marked.withColumn(
        "forecast_date",
        F.coalesce(
            F.col("forecast_date"),
            F.date_add(F.col("_prev.d"), (F.col("_ord") - F.col("_prev.i")).cast("int")),
            F.col("_next"),
        ),
    ).drop("_prev", "_next")
    first = Window.partitionBy(*series, "forecast_date").orderBy("_ord")
    kept = repaired.withColumn("_r", F.row_number().over(first)).where(F.col("_r") == 1).drop("_r")
    return interpolate(kept, metrics=metrics, series=tuple(series), order=("_ord",)).drop("_ord")
