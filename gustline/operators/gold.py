"""Silver -> gold: hazard bands and the 0-100 risk score on every row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.bands import rain_category, risk_score, temp_category, wind_category


def to_gold(silver: DataFrame, extracted_at: Column | None = None) -> DataFrame:
    """Keep every silver column; add temp/rain/wind categories, risk_score and
    extracted_at (one timestamp per run).

    extracted_at defaults to the latest fetch time of the run (a column named
    run_extracted_at when present, else the session's local timestamp), so
    re-running a run reproduces the same gold rows.
    """
    if extracted_at is None:
        extracted_at = (
            F.col("run_extracted_at") if "run_extracted_at" in silver.columns else F.localtimestamp()
        )
    out = silver.withColumns(
        {
            "temp_category": temp_category("temperature_2m_max"),
            "rain_category": rain_category("precipitation_sum"),
            "wind_category": wind_category("wind_speed_10m_max"),
            "risk_score": risk_score("precipitation_sum", "wind_speed_10m_max", "temperature_2m_max", "temperature_2m_min"),
            "extracted_at": extracted_at.cast("timestamp_ntz"),
        }
    )
    return out.drop("run_extracted_at") if "run_extracted_at" in silver.columns else out
