"""Passages of training documents that copy, edit or paraphrase benchmark items.

Three-word runs of the items are looked up in all documents.  An edited copy that still
reaches the least score keeps more runs than one, so each item can spare its commonest
ones: phrases that half the corpus uses don't pair every document with every item.  The
others point to places in documents, and Smith-Waterman alignment of the words there
scores how much of the item is present.  Places that lack too many of the item's words
to reach the least score are not aligned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.llm.hash_filter import filter_of, may_hold
from gustline.llm.words import in_small_batches, shingles_of, slices, words_of
from gustline.session import cut_lineage

SEED_WORDS = 3
LEAST_SCORE = 0.5
PLACE_WORDS = 64


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each item's seeds with their places, and its hashed words."""
    for whole in batches:
        for batch in slices(whole):
            words = words_of(batch.column("text"))
            hashes, places, offsets = shingles_of(words, SEED_WORDS)
            for i, item in enumerate(batch.column("item_id").to_pylist()):
                start, end = words.offsets[i:i + 2]
                if end - start < SEED_WORDS:
                    continue
                seeds = hashes[offsets[i]:offsets[i + 1]]
                own = pa.array([words.hashes[start:end].view(np.int64)], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([item], pa.int64()), own, pa.array([seeds.view(np.int64)], pa.list_(pa.int64()))], ["item_id", "words", "seeds"])


def _hits(batches: Iterator[pa.RecordBatch], known: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The places in documents whose seed may be an item's."""
    for whole in batches:
        for batch in slices(whole):
            words = words_of(batch.column("text"))
            hashes, places, offsets = shingles_of(words, SEED_WORDS)
            hit = np.flatnonzero(may_hold(known, hashes))
            row = np.searchsorted(offsets, hit, "right") - 1
            at = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(at), batch.column("text_hash").take(at), pa.array(hashes[hit].view(np.int64)), pa.array(places[hit] - words.offsets[row])],
                ["doc_id", "text_hash", "seed", "doc_place"])


def _align(item: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best local alignment of an item with each passage (a row of words): score, first and last word.

    A word matched counts 1; one changed, added or left out counts -1.
    """
    count, length = passages.shape
    columns = np.arange(1, length + 1)
    above, begun = np.zeros((count, length + 1), np.int32), np.tile(np.arange(length + 1), (count, 1))
    best, first, last = np.zeros(count, np.int32), np.zeros(count, np.int64), np.zeros(count, np.int64)
    for word in item:
        slant = above[:, :-1] + np.where(passages == word, 1, -1)
        drop = above[:, 1:] - 1
        cell = np.maximum(np.maximum(slant, drop), 0)
        start = np.where(cell == 0, columns, np.where(slant >= drop, begun[:, :-1], begun[:, 1:]))
        # Words left out of the item: the best cell to the left, one less for each step.
        raised = cell + columns
        reach = np.maximum.accumulate(raised, axis=1)
        source = np.maximum.accumulate(np.where(raised == reach, columns - 1, 0), axis=1)
        start = np.where(reach > raised, np.take_along_axis(start, source, axis=1), start)
        above[:, 1:], begun[:, 1:] = np.maximum(reach - columns, 0), start
        end = above[:, 1:].argmax(axis=1)
        score = above[np.arange(count), end + 1]
        better = score > best
        best = np.where(better, score, best)
        first, last = np.where(better, start[np.arange(count), end], first), np.where(better, end + 1, last)
    return best, first, last


def _score(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Align each document with the items its seeds point to, at the places they point to."""
    for whole in batches:
        for batch in slices(whole):
            words = words_of(batch.column("text"))
            rows = []
            for i, (doc, found) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("places").to_pylist())):
                text = words.hashes[words.offsets[i]:words.offsets[i + 1]]
                for place in found:
                    item = np.array(place["words"], np.int64).view(np.uint64)
                    added = int((1 - least) * len(item) + 1e-6)  # a copy with more words put in scores too little
                    start = max(place["place"] * PLACE_WORDS - added, 0)
                    passage = text[start:(place["place"] + 1) * PLACE_WORDS + len(item) + added]
                    if np.isin(item, passage).sum() < least * len(item):  # no alignment matches more words than these
                        continue
                    (best,), (first,), (last,) = _align(item, passage[None])
                    if best >= least * len(item):
                        rows.append((doc, batch.column("text_hash")[i].as_py(), place["item_id"], float(best) / len(item), start + int(first), start + int(last)))
            columns = list(zip(*rows)) or [[]] * 6
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "text_hash", "item_id", "score", "first_word", "end_word"])


def _spared(n_words: Column, least: float) -> Column:
    """How many of an item's seeds may be left out, so that a copy with words changed or missing that reaches the least score keeps one.

    Each such edit costs two words of the score and at most three seeds.
    """
    edits = F.floor(n_words * ((1 - least) / 2) + 1e-6)
    return n_words - SEED_WORDS - SEED_WORDS * edits


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """(doc_id, text_hash, item_id, score, first_word, end_word): the best passage of each document for each benchmark item it holds.

    score is the alignment's matched words less the edited ones, as a share of the
    item's words: 1 for an exact copy.  Passages scoring under least_score are left
    out.  Copies with words changed or left out are all found; one with so many words put in
    that only common runs are left may be missed.  Items of fewer than three words cannot be told from chance and match nothing,
    as do null texts.  Items with one item_id and several texts count as one item, scored by the text that fits best.  Documents are told apart by doc_id and text_hash (xxhash64 of
    the text), so a doc_id that repeats with other text is another document, and rows
    that repeat whole count once.  Other columns are ignored.
    """
    items = benchmark.select("item_id", "text").mapInArrow(_seeds, "item_id long, words array<long>, seeds array<long>")
    items = cut_lineage(items.withColumn("item", F.xxhash64("item_id", "words")).dropDuplicates(["item"]), "items")
    seeds = items.select("item", F.size("words").alias("n_words"), F.posexplode("seeds").alias("item_place", "seed"))
    known = filter_of(seeds.select(F.col("seed").alias("hash")))
    texts = in_small_batches(documents).select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    hits = cut_lineage(texts.mapInArrow(partial(_hits, known=known), "doc_id long, text_hash long, seed long, doc_place long").join(
        seeds.select("seed").distinct(), "seed", "left_semi"), "seed-hits")
    commonest = Window.partitionBy("item").orderBy(F.desc("held"), "item_place")
    rare = seeds.join(hits.groupBy("seed").agg(F.count("*").alias("held")), "seed").withColumn("rank", F.row_number().over(commonest))
    rare = rare.filter(F.col("rank") > _spared(F.col("n_words"), least_score)).select("item", "item_place", "seed")
    place = F.floor(F.greatest(F.col("doc_place") - F.col("item_place"), F.lit(0)) / PLACE_WORDS).alias("place")
    places = hits.join(rare, "seed").select("doc_id", "text_hash", "item", place).distinct().join(items.select("item", "item_id", "words"), "item")
    places = places.groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).agg(F.collect_list(F.struct("item_id", "place", "words")).alias("places"))
    found = texts.join(places, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))).select("doc_id", "text_hash", "text", "places")
    scored = found.mapInArrow(partial(_score, least=least_score), "doc_id long, text_hash long, item_id long, score double, first_word long, end_word long")
    best = scored.groupBy("doc_id", "text_hash", "item_id").agg(F.max(F.struct("score", (-F.col("first_word")).alias("early"), "end_word")).alias("best"))
    return best.select("doc_id", "text_hash", "item_id", "best.score", (-F.col("best.early")).alias("first_word"), "best.end_word")
