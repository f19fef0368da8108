"""A mix of documents in which each source gets its share of the words.

A source's share is taken by hash: all documents below a threshold.  Histograms of
words by hash bucket find the bucket in which the threshold falls, and only that
bucket is looked into again, so no documents are sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.llm.words import WORD_PATTERN
from gustline.session import cut_lineage

WEIGHTS = (5.0, 2.0, 1.0)
LEVELS, LEVEL_BITS = 4, 15


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], total_share: float, most_copies: float) -> DataFrame:
    """sources (source, source_size) with target, the words each source is to give.

    Sources in code-point order, null last, weigh weights[0], weights[1], ... over and
    over, and share total_share times all words by weight.  None gives more than
    most_copies times its own words; what it would have above that is shared by the others.
    With r = most words / weight, sources of small r are full; the rest get weight x level.
    """
    # One row per source: these windows see names and totals, never documents.
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    place = (F.row_number().over(by_name) - 1) % len(weights) + 1
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place)).withColumn("most", F.lit(most_copies) * F.col("source_size"))
    fullest = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    before, everything = fullest.rowsBetween(Window.unboundedPreceding, -1), fullest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.lit(total_share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = weighed.withColumn("level", left / weight_left)
    reached = F.first(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level")), ignorenulls=True).over(everything)
    return level.withColumn("reached", reached).select(
        "source", "source_size", F.coalesce(F.least("most", F.col("reached") * F.col("weight")), "most").alias("target"))


def _thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """(source_key, passes, threshold, part): each document is taken `passes` times, once more below the threshold, and `part` of it at the threshold."""
    goal = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(goal / F.col("source_size"))).otherwise(0).cast("long")
    state = targets.select("source_key", passes.alias("passes"), F.lit(0).cast("long").alias("threshold"), (goal - passes * F.col("source_size")).alias("words"))
    for level in range(1, LEVELS + 1):
        low = (LEVELS - level) * LEVEL_BITS
        path = F.shiftrightunsigned("place", low)
        inside = sized.join(state, "source_key").filter(F.shiftrightunsigned("place", low + LEVEL_BITS) == F.col("threshold"))
        buckets = inside.groupBy("source_key", "passes", "words", path.alias("bucket")).agg(F.sum("size").alias("held"))
        upto = F.sum("held").over(Window.partitionBy("source_key").orderBy("bucket"))
        cut = buckets.withColumn("upto", upto).filter("upto > words").groupBy("source_key", "passes", "words").agg(
            F.min(F.struct("bucket", "upto", "held")).alias("at"))
        state = cut.select("source_key", "passes", F.col("at.bucket").alias("threshold"), (F.col("words") - F.col("at.upto") + F.col("at.held")).alias("words"), F.col("at.held").alias("held"))
    return state.select("source_key", "passes", "threshold", (F.col("words") / F.col("held")).alias("part"))


def mix_sources(documents: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = 1.5, most_copies: float = 2.0) -> DataFrame:
    """Every row of documents (doc_id, text, source, ...) with size, source_size, target and taken.

    size is the text's number of words (a null text has none), taken the number of
    words the mix takes of it, repeats counted: whole passes over the source first,
    then the documents of lowest hash, of which the last gives only its first words.
    Each source gives its target, rounded to a word.  Choices depend on doc_id and
    text alone, so reruns agree; rows that repeat whole share one hash and, at the
    threshold, give equal parts.  A null source is a source.  All other columns pass
    through; earlier columns of these four names are replaced.
    """
    made = ("size", "source_size", "target", "taken")
    key = F.xxhash64(F.col("source").isNull(), "source").alias("source_key")
    place = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - LEVELS * LEVEL_BITS).alias("place")
    sized = cut_lineage(documents.select("source", key, word_count(F.col("text")).alias("size"), place), "sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, total_share, most_copies).withColumn("source_key", key)
    plan = cut_lineage(targets.select("source_key", "source_size", "target").join(_thresholds(sized, targets), "source_key", "left"), "mix-plan")
    rows = documents.select(F.struct("*").alias("row"), F.xxhash64(F.col("source").isNull(), "source").alias("source_key"), place, word_count(F.col("text")).alias("size"))
    more = F.when(F.col("place") < F.col("threshold"), F.col("size")).when(
        F.col("place") == F.col("threshold"), F.round(F.col("size") * F.col("part"))).otherwise(0)
    taken = F.coalesce(F.col("size") * F.col("passes") + more, F.lit(0)).cast("long")
    return rows.join(plan, "source_key").select(
        *[F.col(f"row.`{c}`").alias(c) for c in documents.columns if c not in made], "size", "source_size", "target", taken.alias("taken"))
