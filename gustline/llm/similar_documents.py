"""Documents whose sets of word shingles are similar, and the groups they form.

The join works on the Jaccard distance.  Unrelated documents all lie at distance
one from each other and from any pivot, so pivots alone cannot tell them apart;
min-hash bands first bring together what may be near.  What hangs together by
bands is a region, each region is joined exactly in one task, and regions too
large for a task are split again by single bands and then into pairs of parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.operators.components import component_of
from gustline.llm.words import in_small_batches, scramble, shingles_of, slices, words_of
from gustline.session import cut_lineage

BANDS, ROWS = 32, 4
REGION_SHINGLES = 2_000_000
_FACTORS = np.random.default_rng(31).integers(0, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SEATS = np.random.default_rng(32).integers(0, 2**63, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _bands(shingles: np.ndarray) -> np.ndarray:
    least = np.full(BANDS * ROWS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 2048):
        np.minimum(least, (shingles[start:start + 2048, None] * _FACTORS).min(axis=0), out=least)
    return scramble((scramble(least).reshape(BANDS, ROWS) * _SEATS).sum(axis=1, dtype=np.uint64)).view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole):
            hashes, _, offsets = shingles_of(words_of(batch.column("text")), size)
            counts, sets, bands = [], [], []
            for start, end in zip(offsets[:-1], offsets[1:]):
                distinct = np.unique(hashes[start:end])
                counts.append(len(distinct))
                sets.append(int(scramble(np.atleast_1d((distinct * distinct).sum(dtype=np.uint64) ^ distinct.sum(dtype=np.uint64))).view(np.int64)[0]) if len(distinct) else None)
                bands.append(_bands(distinct) if len(distinct) else np.empty(0, np.int64))
            lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum([len(b) for b in bands])]).astype(np.int32), pa.array(np.concatenate(bands)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(counts, pa.int64()), pa.array(sets, pa.int64()), lists],
                ["doc_id", "text_hash", "n_shingles", "set_id", "bands"])


def _join_region(table: pa.Table, size: int, percent: int) -> pa.Table:
    """Link each set of a region to one it is connected with by similar sets; all pairs are compared by counting shared shingles."""
    keep = np.unique(table.column("set_id").to_numpy(), return_index=True)[1]
    table = table.take(pa.array(keep)).combine_chunks()
    sets = []
    for batch in table.to_batches():
        for part in slices(batch):
            hashes, _, offsets = shingles_of(words_of(part.column("text")), size)
            sets += [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, ids, shared = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = shared[ids] > 1
    ids, owner = ids[several], owner[several]
    held = np.argsort(ids, kind="stable")
    holders = owner[held]
    first = np.searchsorted(ids[held], np.arange(len(shared)))
    starts = np.searchsorted(owner, np.arange(len(sets) + 1))
    group = np.arange(len(sets))
    for i in range(len(sets)):
        own = ids[starts[i]:starts[i + 1]]
        if not len(own):
            continue
        lengths = shared[own]
        at = np.arange(lengths.sum()) + np.repeat(first[own] - (np.cumsum(lengths) - lengths), lengths)
        common = np.bincount(holders[at], minlength=i + 1)[:i]
        near = np.flatnonzero(100 * common >= percent * (sizes[i] + sizes[:i] - common))
        for other in np.unique(group[near]):
            group[group == group[i]] = other
            group[i] = other
    node = table.column("set_id").to_numpy()
    return pa.table({"a": node, "b": node[group]})


def _regions(sets: DataFrame, near: DataFrame, size_limit: int) -> DataFrame:
    """(region, set_id): every two sets that share a band meet in one region, and no region holds much over size_limit shingles.

    sets: (set_id, n_shingles, ...); near: (band, set_id, hub), the bands that several sets share.
    """
    parts = component_of(near.select(F.col("set_id").alias("a"), F.col("hub").alias("b")))
    placed = cut_lineage(sets.join(parts.withColumnRenamed("node", "set_id"), "set_id"), "placed")
    total = placed.groupBy("component").agg(F.sum("n_shingles").alias("weight"))
    weight = total.agg(F.sum("weight")).first()[0] or 0
    bundles = max(1, round(weight / size_limit * 2))
    large = total.filter(F.col("weight") > size_limit).select("component")
    whole = placed.join(large, "component", "left_anti").select(
        F.xxhash64(F.lit("whole"), F.pmod(F.xxhash64("component"), F.lit(bundles))).alias("region"), "set_id")
    by_band = near.select("band", "set_id").distinct().join(placed.join(large, "component", "left_semi"), "set_id")
    parts_of = by_band.groupBy("band").agg(F.ceil(F.sum("n_shingles") * 2 / size_limit).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("set_id", F.lit("part")), F.col("parts")).cast("int")
    split = by_band.join(parts_of, "band").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return whole.unionByName(split.select(
        F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other")).alias("region"), "set_id"))


def _labelled(documents: DataFrame, size: int, percent: int, region_shingles: int) -> DataFrame:
    """(doc_id, text_hash, n_shingles, component) for every row; equal components are linked, null has no shingles."""
    texts = in_small_batches(documents).select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    signed = cut_lineage(texts.mapInArrow(partial(_sign, size=size), "doc_id long, text_hash long, n_shingles long, set_id long, bands array<long>"), "signed")
    bands = signed.select("set_id", F.explode("bands").alias("band"))
    hubs = bands.groupBy("band").agg(F.min("set_id").alias("hub"), F.max("set_id").alias("last")).filter("hub <> last").drop("last")
    near = cut_lineage(bands.join(hubs, "band").distinct(), "near")
    sets = signed.filter("n_shingles > 0").groupBy("set_id").agg(F.min("n_shingles").alias("n_shingles"), F.min("text_hash").alias("text_hash"))
    regions = cut_lineage(_regions(sets, near, region_shingles).distinct().join(sets.select("set_id", "text_hash"), "set_id"), "regions")
    one_of_copies = signed.join(regions.select("text_hash").distinct(), "text_hash", "left_semi").groupBy(
        F.col("text_hash").alias("hash")).agg(F.min("doc_id").alias("id"))
    wanted = texts.join(one_of_copies, (F.col("text_hash") == F.col("hash")) & F.col("doc_id").eqNullSafe(F.col("id"))).select("text_hash", "text")
    links = regions.join(wanted, "text_hash").select("region", "set_id", "text").groupBy("region").applyInArrow(
        lambda table: _join_region(table, size, percent), "a long, b long")
    components = component_of(links).withColumnRenamed("node", "set_id")
    return signed.drop("bands").join(components, "set_id", "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("component", "set_id").alias("component"))


def similar_documents(documents: DataFrame, size: int = 5, percent: int = 80, region_shingles: int = REGION_SHINGLES) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of documents (doc_id, text).

    Two documents link when their sets of `size`-word shingles share at least
    `percent` hundredths of their union; component_id is the smallest doc_id that
    links lead to.  Equal sets are joined once.  A link at exactly 80 % escapes all
    bands once in twenty million; nearer ones far more rarely.  A text that is null
    or has no words has no shingles and stands alone; a null doc_id stays null but
    its text takes part.  Repeated rows come back repeated; other columns are ignored.
    """
    labelled = cut_lineage(_labelled(documents, size, percent, region_shingles), "labelled")
    least = labelled.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("least"))
    return labelled.join(least, "component", "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def one_of_each(documents: DataFrame, size: int = 5, percent: int = 80, region_shingles: int = REGION_SHINGLES) -> DataFrame:
    """The rows of documents with one left of each group of similar ones: that of the smallest doc_id (null is largest).

    Rows that repeat whole become one.  Texts without words are like nothing and stay.
    """
    number = F.coalesce("doc_id", F.lit(2**63 - 1))
    labelled = cut_lineage(_labelled(documents, size, percent, region_shingles).withColumn("number", number), "labelled")
    first = labelled.filter("component is not null").groupBy("component").agg(F.min(F.struct("number", "text_hash")).alias("first"))
    gone = labelled.join(first, "component").filter(F.struct("number", "text_hash") != F.col("first")).select("number", "text_hash").distinct()
    rows = documents.select(F.struct("*").alias("row"), number.alias("number"), F.xxhash64("text").alias("text_hash"))
    return rows.join(gone, ["number", "text_hash"], "left_anti").dropDuplicates(["number", "text_hash"]).select("row.*")
