"""The medallion layers of a set of runs, as one lazily planned DataFrame graph.

fetches -> bronze (successful fetches, once per src_seq)
        -> parsed payloads -> pre-gate silver -> quality report -> gate
        -> silver (accepted runs only) -> gold

The parsed payloads and the pre-gate silver each feed several consumers (the
gate, the quarantine list and the accepted rows), so they are materialised once
with a reliable checkpoint in the cluster's shared folder: later stages read the
stored rows instead of re-parsing, and a lost executor costs a re-read, not a
recompute from the source.

Per-run side tables (gate verdicts, run timestamps) hold one row per run date,
so their size is bounded by the number of days covered, never by data volume;
they are broadcast to the row-level tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.config import METRICS
from gustline.operators.fetches import extract_bronze
from gustline.operators.gold import to_gold
from gustline.operators.payloads import parse_payloads
from gustline.operators.quality import quality_gate, quality_report, quality_violations
from gustline.operators.silver import SILVER_COLUMNS, silver_rows
from gustline.session import cut_lineage


@dataclass
class Layers:
    """All layers derived from a forecast_fetches DataFrame (any number of runs)."""

    fetches: DataFrame
    metrics: tuple = METRICS
    materialise: bool = True

    def _stored(self, df: DataFrame) -> DataFrame:
        return cut_lineage(df) if self.materialise else df

    @cached_property
    def runs(self) -> DataFrame:
        return self.fetches.select("run_date").distinct()

    @cached_property
    def bronze(self) -> DataFrame:
        return extract_bronze(self.fetches)

    @cached_property
    def parsed(self) -> DataFrame:
        return self._stored(parse_payloads(self.bronze, self.metrics).drop("daily"))

    @cached_property
    def silver_pre(self) -> DataFrame:
        """Pre-gate silver with src_seq/pos of each kept row (arrival order)."""
        return self._stored(silver_rows(self.parsed, self.metrics))

    @cached_property
    def report(self) -> DataFrame:
        return quality_report(self.runs, self.parsed, self.silver_pre)

    @cached_property
    def gate(self) -> DataFrame:
        return quality_gate(self.report)

    @cached_property
    def violations(self) -> DataFrame:
        return quality_violations(self.parsed, self.silver_pre)

    @cached_property
    def accepted_runs(self) -> DataFrame:
        """Accepted run dates with the run's extraction time (its latest fetch)."""
        stamps = self.parsed.groupBy("run_date").agg(F.max("fetched_at").alias("run_extracted_at"))
        accepted = self.gate.where(F.col("status") == "accepted").select("run_date")
        return accepted.join(stamps, "run_date", "left")

    @cached_property
    def silver_ordered(self) -> DataFrame:
        """Accepted silver plus src_seq, pos and run_extracted_at."""
        return self.silver_pre.join(F.broadcast(self.accepted_runs), "run_date", "inner")

    @cached_property
    def silver(self) -> DataFrame:
        return self.silver_ordered.select(*SILVER_COLUMNS)

    @cached_property
    def gold_ordered(self) -> DataFrame:
        """Gold plus src_seq and pos of each row's kept payload entry."""
        return to_gold(self.silver_ordered.select(*SILVER_COLUMNS, "src_seq", "pos", "run_extracted_at"))

    @cached_property
    def gold(self) -> DataFrame:
        return self.gold_ordered.drop("src_seq", "pos")
