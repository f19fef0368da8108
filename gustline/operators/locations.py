"""City-list checks: namesakes and spelling variants of the same place name."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """Trim, collapse inner white space to one space, Unicode NFC, lower case.

    Spark SQL has no Unicode normalisation, so this one step runs as an
    Arrow-batched pandas UDF over a single string column.
    """
    def fold(s):
        if s is None:
            return None
        return unicodedata.normalize("NFC", " ".join(s.split())).lower()

    return names.map(fold)


def namesake_cities(locations: DataFrame) -> DataFrame:
    """Folded names that stand for several (spelling, region, coordinates) variants.

    One aggregation keyed by the folded name; distinct counts treat NULL as a
    value by counting structs.
    """
    folded = locations.select("city", "admin_name", "lat", "lng").withColumn("folded_name", fold_name("city"))
    g = folded.groupBy("folded_name").agg(
        F.count_distinct(F.struct("city", "admin_name", "lat", "lng")).alias("_variants"),
        F.count_distinct("city").alias("spellings"),
        F.count_distinct(F.struct("admin_name", "lat", "lng")).alias("places"),
        F.count(F.lit(1)).alias("rows"),
    )
    return g.where(F.col("_variants") > 1).select("folded_name", "spellings", "places", "rows")
