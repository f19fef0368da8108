"""Fingerprints under which texts of small edit distance agree in most places.

All texts are walked by the same random choices: at each step the character under
the walk decides whether it moves on.  After an edit, the walks of two texts soon meet
again, so edits become a few differing steps.  A fingerprint keeps 128 sampled steps,
a byte for the characters found there; the sampled steps of a longer text agree
with those of a shorter one as far as both go.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType, DoubleType, StringType, StructField, StructType

from gustline.operators.components import component_of
from gustline.llm.words import scramble, slices
from gustline.session import cut_lineage

SAMPLES = 128
BANDS = 32
QUANTILES = 200
LEAST_LIKENESS = 0.8
_PERIOD = 1 << 12
_NEAR = 6
_BATCH_BYTES = 4 << 20
#: Whether the walk moves on, by step (over and over) and class of character; class 0 is the end of a text.
_MOVES = np.random.default_rng(71).integers(0, 2, (_PERIOD, 256), dtype=np.int64)
_MOVES[:, 0] = 0


@lru_cache(maxsize=4)
def _sampled_steps(steps: int) -> tuple[np.ndarray, np.ndarray]:
    """The steps at which a sample is taken anew, ascending, and which sample.

    Sample k of a text is taken at the step of lowest k-th hash among all its steps.
    """
    at, which = [], []
    block = 1 << 16
    least = np.full(SAMPLES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, steps, block):
        number = np.arange(start, min(start + block, steps), dtype=np.uint64)
        for k in range(SAMPLES):
            order = scramble(number * np.uint64(SAMPLES) + np.uint64(k + 1))
            lowest = np.minimum.accumulate(np.append(least[k], order))
            new = np.flatnonzero(lowest[1:] < lowest[:-1])
            at.append(new + start)
            which.append(np.full(len(new), k))
            least[k] = lowest[-1]
    at, which = np.concatenate(at), np.concatenate(which)
    order = np.argsort(at, kind="stable")
    return at[order], which[order]


def fingerprints(texts: list[str | None]) -> list[str]:
    """The fingerprint of each text, as hex; null counts as empty."""
    points = [np.frombuffer((t or "").encode("utf-32-le", "surrogatepass"), np.uint32) for t in texts]
    sizes = np.array([len(p) for p in points], np.int64)
    order = np.argsort(-sizes, kind="stable")
    gap = np.zeros(_NEAR, np.uint32)
    joined = np.concatenate([x for i in order for x in (points[i] + np.uint32(1), gap)] or [gap])
    starts = np.cumsum(sizes[order] + _NEAR) - sizes[order] - _NEAR
    kinds = (joined * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8)
    kinds = np.where(joined == 0, 0, np.maximum(kinds, 1)).astype(np.uint8)
    around = np.zeros(len(joined), np.uint32)
    for k in range(_NEAR):
        around[:len(joined) - k] = around[:len(joined) - k] * np.uint32(0x01000193) + joined[k:] * np.uint32(0x85EBCA77)
    around = (around * np.uint32(0xC2B2AE3D) >> np.uint32(24)).astype(np.uint8)
    prints = np.zeros((len(texts), SAMPLES), np.uint8)
    lengths = 2 * sizes[order]
    at, which = _sampled_steps(1 << int(lengths[0]).bit_length() if len(lengths) else 1)
    place, live, event = starts.copy(), len(texts), 0
    for step in range(int(lengths[0]) if len(lengths) else 0):
        while lengths[live - 1] <= step:
            live -= 1
        now = place[:live]
        while event < len(at) and at[event] == step:
            prints[:live, which[event]] = around[now]
            event += 1
        now += _MOVES[step % _PERIOD].take(kinds.take(now))
    out = np.empty_like(prints)
    out[order] = prints
    return [row.tobytes().hex() for row in out]


def _fingerprint(batches: Iterator[pa.RecordBatch], columns: Mapping[str, str]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, next(iter(columns)), _BATCH_BYTES):
            made = fingerprints([text for c in columns for text in batch.column(c).to_pylist()])
            made = [pa.array(made[k * batch.num_rows:(k + 1) * batch.num_rows], pa.string()) for k in range(len(columns))]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *made], ["row", *columns.values()])


def add_fingerprints(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """rows with each text column named in `columns` replaced by its fingerprint, under the name given.

    Equal texts have equal fingerprints; null and empty texts share one.  The whole
    text counts.  Other columns pass through.
    """
    kept = rows.drop(*columns, *columns.values())
    packed = rows.select(F.struct(*[F.col(f"`{c}`") for c in kept.columns]).alias("row"), *columns)
    schema = StructType([StructField("row", kept.schema), *[StructField(c, StringType()) for c in columns.values()]])
    return packed.mapInArrow(partial(_fingerprint, columns=dict(columns)), schema).select("row.*", *columns.values())


@pandas_udf(BinaryType())
def pack(text: pd.Series) -> pd.Series:
    """A text in about half its bytes, for a shuffle; null stays null."""
    packer = zstandard.ZstdCompressor(level=3)
    return text.map(lambda t: packer.compress(t.encode()), na_action="ignore")


def unpack(packed: bytes | None) -> str:
    """The text of a value made by pack(); null gives ''."""
    return zstandard.ZstdDecompressor().decompress(packed).decode() if packed is not None else ""


@pandas_udf(StringType())
def unpacked(packed: pd.Series) -> pd.Series:
    """The column of texts that pack() made; null stays null."""
    return packed.map(unpack, na_action="ignore")


@pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """The share of samples in which two fingerprints agree; null if either is null."""
    known = a.notna() & b.notna()
    out = pd.Series(np.nan, index=a.index)
    if known.any():
        x, y = (np.frombuffer(bytes.fromhex("".join(s[known])), np.uint8).reshape(-1, SAMPLES) for s in (a, b))
        out[known] = (x == y).mean(axis=1)
    return out


def near_copies(prints: DataFrame, least: float = LEAST_LIKENESS) -> DataFrame:
    """(doc_id, copy_of) for prints (doc_id, fingerprint): the smallest doc_id that near fingerprints lead to.

    Bands of four samples bring fingerprints together; each is compared with the
    lowest and the highest of its bands, never with all, and links where the
    likeness is at least `least`.  Equal fingerprints are compared once.  A null
    fingerprint or one like no other stands alone.
    """
    named = prints.select("doc_id", "fingerprint", F.xxhash64("fingerprint").alias("node"))
    nodes = cut_lineage(named.filter("fingerprint is not null").select("node", "fingerprint").distinct(), "fingerprints")
    width = 2 * SAMPLES // BANDS
    bands = F.explode(F.array(*[F.xxhash64(F.lit(b), F.substring("fingerprint", b * width + 1, width)) for b in range(BANDS)]))
    banded = nodes.select("node", bands.alias("band"))
    ends = banded.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low <> high")
    pairs = banded.join(ends, "band").select("node", F.explode(F.array("low", "high")).alias("other")).filter("node <> other").distinct()
    compared = pairs.join(nodes, "node").join(nodes.select(F.col("node").alias("other"), F.col("fingerprint").alias("print")), "other")
    links = compared.filter(likeness("fingerprint", "print") >= least).select(F.col("node").alias("a"), F.col("other").alias("b"))
    grouped = named.join(component_of(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = grouped.filter("fingerprint is not null").groupBy("component").agg(F.min("doc_id").alias("first"))
    return grouped.join(first, "component", "left").select("doc_id", F.coalesce("first", "doc_id").alias("copy_of"))


def with_next(rows: DataFrame, column: str, into: str, tie: Column, per_range: int = 2000) -> DataFrame:
    """rows with `into`, the `column` of the row that follows by doc_id and then `tie`; the first follows the last.

    Ranges of doc_id are put in order on their own; each range's first row is also
    given to the range before it, so no order over all rows is needed.  A null doc_id comes first.
    Approximate quantiles keep an outlying doc_id from widening the ranges of all others.
    """
    quantiles = F.percentile_approx("doc_id", [i / QUANTILES for i in range(1, QUANTILES)], 10 * QUANTILES)
    span = rows.agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("rows"), quantiles.alias("quantiles")).first()
    low, high, ranges = (span.low or 0) - 1, span.high or 0, max(1, span.rows // per_range)
    every = max(1, QUANTILES // ranges)
    cuts = sorted({low, *(span.quantiles or [])[every - 1::every]})
    width = [(after - cut) * len(cuts) // ranges + 1 for cut, after in zip(cuts, [*cuts[1:], high + 1])]
    wide = lambda value: F.lit(str(value)).cast("decimal(20,0)")  # ids may span more than a long holds
    number = F.coalesce(F.col("doc_id").cast("decimal(20,0)"), wide(low))
    segment = F.size(F.filter(F.array(*map(wide, cuts)), lambda cut: cut <= number))
    within = F.floor((number - F.element_at(F.array(*map(wide, cuts)), segment)) / F.element_at(F.array(*map(wide, width)), segment))
    ranged = rows.select(F.struct("*").alias("row"), number.alias("number"), F.struct(segment.alias("segment"), within.cast("long").alias("part")).alias("range"), tie.alias("tie"), F.lit(0).alias("lap"))
    firsts = ranged.groupBy("range").agg(F.min("number").alias("number"))
    places = firsts.agg(F.sort_array(F.collect_list(F.struct("range", "number"))).alias("all"))  # one entry for each range
    before = places.select(F.posexplode("all").alias("at", "first"), F.size("all").alias("n"), "all").select(
        F.col("first.number").alias("number"), F.element_at("all", F.when(F.col("at") == 0, F.col("n")).otherwise(F.col("at"))).alias("previous"), F.when(F.col("at") == 0, 1).otherwise(0).alias("next_lap"))
    lent = ranged.join(before, "number").select("row", "number", F.col("previous.range").alias("range"), "tie", F.col("next_lap").alias("lap"), F.lit(True).alias("lent"))
    in_order = Window.partitionBy("range").orderBy("lap", "number", "tie", "lent")
    following = F.lead(F.col(f"row.{column}")).over(in_order)
    return ranged.withColumn("lent", F.lit(False)).unionByName(lent).withColumn("following", following).filter("not lent").select("row.*", F.col("following").alias(into))
