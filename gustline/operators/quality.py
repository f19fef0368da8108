"""Data-quality rules, per-run report, gate and quarantine list.

Rules, in the order the gate names them:
  payload             a successful fetch whose text can't be parsed or whose lists differ in length
  temperature_2m_max  outside [-20, 60] (both ends pass)
  precipitation_sum   below 0
  wind_speed_10m_max  below 0
  forecast_date       missing
A missing value fails its rule.  Runs are judged independently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline import config as C
from gustline.operators.payloads import OK


def row_rule_passes() -> dict[str, Column]:
    """rule -> a predicate that is true only when the row passes (NULL counts as failing)."""
    return {
        "temperature_2m_max": F.coalesce(
            F.col("temperature_2m_max").between(C.TEMP_MAX_LOW, C.TEMP_MAX_HIGH), F.lit(False)
        ),
        "precipitation_sum": F.coalesce(F.col("precipitation_sum") >= 0, F.lit(False)),
        "wind_speed_10m_max": F.coalesce(F.col("wind_speed_10m_max") >= 0, F.lit(False)),
        "forecast_date": F.col("forecast_date").isNotNull(),
    }


def _long_counts(wide: DataFrame, key: str) -> DataFrame:
    return wide.unpivot(key, list(C.RULES), "rule", "failures")


def quality_report(runs: DataFrame, parsed: DataFrame, silver_pre: DataFrame) -> DataFrame:
    """Five rows per run: (run_date, rule, failures), zero counts included.

    runs: one row per run_date to report on; parsed: parsed bronze (each src_seq
    once); silver_pre: pre-gate silver rows.  Each side is aggregated to one row
    per run before the (small) joins.
    """
    payload = parsed.groupBy("run_date").agg(F.count_if(~F.col(OK)).alias(C.RULE_PAYLOAD))
    passes = row_rule_passes()
    rows = silver_pre.groupBy("run_date").agg(*[F.count_if(~p).alias(r) for r, p in passes.items()])
    wide = runs.join(payload, "run_date", "left").join(rows, "run_date", "left")
    wide = wide.select("run_date", *[F.coalesce(F.col(r), F.lit(0)).cast("long").alias(r) for r in C.RULES])
    return _long_counts(wide, "run_date")


def quality_gate(report: DataFrame) -> DataFrame:
    """Per run: accepted or refused, the first failing rule, and the total failures."""
    order = {r: i for i, r in enumerate(C.RULES)}
    rank = F.create_map(*[x for r, i in order.items() for x in (F.lit(r), F.lit(i))])
    first = F.min(F.when(F.col("failures") > 0, F.struct(rank[F.col("rule")].alias("o"), F.col("rule").alias("r"))))
    g = report.groupBy("run_date").agg(first.alias("_first"), F.sum("failures").cast("long").alias("failures"))
    return g.select(
        "run_date",
        F.when(F.col("failures") > 0, F.lit("refused")).otherwise(F.lit("accepted")).alias("status"),
        F.col("_first").getField("r").alias("failed_rule"),
        "failures",
    )


def quality_violations(parsed: DataFrame, silver_pre: DataFrame) -> DataFrame:
    """Quarantine list: one row per failing (pre-gate silver row, rule), and one per
    malformed payload with rule 'payload'."""
    bad_payloads = parsed.where(~F.col(OK)).select(
        "run_date",
        F.lit(C.RULE_PAYLOAD).alias("rule"),
        F.col("src_seq").cast("long").alias("src_seq"),
        "city",
        F.lit(None).cast("date").alias("forecast_date"),
        F.lit(None).cast("double").alias("value"),
    )
    # One pass over the rows: collect the failing rules of each row, then explode.
    failing = F.filter(
        F.array(
            *[
                F.when(
                    ~ok,
                    F.struct(
                        F.lit(rule).alias("rule"),
                        (F.lit(None).cast("double") if rule == "forecast_date" else F.col(rule).cast("double")).alias("value"),
                    ),
                )
                for rule, ok in row_rule_passes().items()
            ]
        ),
        lambda x: x.isNotNull(),
    )
    bad_rows = silver_pre.select("run_date", "city", "forecast_date", F.explode(failing).alias("_f")).select(
        "run_date",
        F.col("_f.rule").alias("rule"),
        F.lit(None).cast("long").alias("src_seq"),
        "city",
        "forecast_date",
        F.col("_f.value").alias("value"),
    )
    return bad_payloads.unionByName(bad_rows)


class QualityGateError(RuntimeError):
    """A run's batch broke a data-quality rule and was refused."""

    def __init__(self, run_date, rule, failures):
        super().__init__(f"run {run_date} refused: rule '{rule}' failed ({failures} violations in total)")
        self.run_date = run_date
        self.rule = rule
        self.failures = failures
