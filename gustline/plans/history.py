"""The stored history of forecasts, kept beside a warehouse.

Closed rows are only ever added.  The open rows of a date are replaced when a run
changes that date, so a further run reads the open rows of its own dates and none of
the earlier runs' facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gustline import schemas
from gustline.operators.history import VALUES, as_of, versions
from gustline.operators.reports import report_view
from gustline.operators.warehouse import to_facts
from gustline.plans.loads import LoadLog, new_load, read_loads, write_load
from gustline.plans.store import WarehouseStore
from gustline.session import cut_lineage

VERSION = StructType([schemas.WEATHER_DETAIL[c] for c in ("city_id", "forecast_date")]).add("valid_from", "date").add("valid_to", "date")
for _value in VALUES:
    VERSION.add(schemas.WEATHER_DETAIL[_value])


class ForecastHistory:
    """Every forecast that the warehouse `store` has held; the tables lie under root."""

    def __init__(self, store: WarehouseStore, root: str):
        self.store, self.spark, self.root = store, store.spark, root.rstrip("/")
        self.log = LoadLog(self.spark, self.root)

    def _open(self, state: dict) -> DataFrame:
        return read_loads(self.spark, f"{self.root}/open", VERSION, "forecast_date", state.get("open", {}))

    def rows(self) -> DataFrame:
        """(city_id, forecast_date, valid_from, valid_to, values) of every forecast ever held."""
        state = self.log.read()[1]
        closed = [f"{self.root}/closed/{load}" for load in state.get("closed", [])]
        return self._open(state).unionByName(self.spark.read.schema(VERSION).parquet(*closed)) if closed else self._open(state)

    def update(self) -> None:
        """Add what the warehouse has loaded since the last update.

        Later runs are added to what is stored.  When an earlier run has changed, or the
        facts from before all runs were repaired, the history is written anew.
        """
        version, state = self.log.read()
        runs = {r: i["load"] for r, i in self.store.runs().items() if i["load"]}
        known, start = state.get("runs", {}), self.store.state.get("repaired")
        new = {r: load for r, load in runs.items() if known.get(r) != load}
        if version and not new and known.keys() <= runs.keys() and state["start"] == start:
            return
        if not version or not known.keys() <= runs.keys() or (known and min(new, default="") <= max(known)) or state["start"] != start:
            state, new = {}, runs
            before = self.store.opening_facts().withColumn("valid_from", F.lit(None).cast("date"))
        else:
            before = self._open(state)
        facts = self.store.history({r: self.store.runs()[r] for r in new})
        if state:
            # Cities that could not be stored before have facts of earlier runs, which load now in their turn.
            former = WarehouseStore(self.spark, self.store.root).reload(state["warehouse"]).cities()
            late = self.store.cities().join(former.select("id"), "id", "left_anti").select(F.col("name").alias("city"))
            facts = facts.unionByName(self.store.history({r: self.store.runs()[r] for r in known}).join(late, "city", "left_semi").select(*facts.columns))
        facts = cut_lineage(to_facts(facts, self.store.cities())[0], "run-facts")
        if state:
            dates = [r.forecast_date for r in facts.select("forecast_date").distinct().collect()]
            before = before.where(F.col("forecast_date").isin(dates))
        made, load = cut_lineage(versions(before, facts), "versions"), new_load()
        made.where("valid_to IS NOT NULL").write.parquet(f"{self.root}/closed/{load}")
        filled = write_load(self.log, made.where("valid_to IS NULL"), f"{self.root}/open", load, "forecast_date")
        self.log.append(version, {"runs": runs, "start": start, "warehouse": self.store.version, "closed": [*state.get("closed", []), load],
                                  "open": {**state.get("open", {}), **dict.fromkeys(filled, load)}})

    def view(self, run_date: str) -> DataFrame:
        """The report view as it stood after the run of run_date."""
        return report_view(as_of(self.rows(), run_date), self.store.cities(), self.store.regions())
