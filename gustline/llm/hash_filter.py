"""A filter of fixed size that tells which hashes cannot be in a table, to spare a join most of its rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 26


def filter_of(hashes: DataFrame) -> np.ndarray:
    """The filter for hashes (hash long): 8 MB whatever the table's size; a fuller one lets more pass, never fewer."""
    bit = F.shiftrightunsigned("hash", 64 - BITS)
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(F.lit(31)).cast("int"))
    rows = hashes.groupBy(F.shiftright(bit, 5).cast("int").alias("at")).agg(F.bit_or(mask).alias("mask")).toArrow()
    held = np.zeros(1 << (BITS - 5), np.uint32)
    held[rows["at"].to_numpy()] = rows["mask"].to_numpy().astype(np.uint32)
    return held


def may_hold(held: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each hash, False if it is surely not in the table that the filter was made from."""
    bit = hashes.view(np.uint64) >> np.uint64(64 - BITS)
    return (held[(bit >> np.uint64(5)).astype(np.int64)] >> (bit & np.uint64(31)).astype(np.uint32) & np.uint32(1)).astype(bool)
