"""Lines that repeat an earlier line, word for word or with one word changed, added or left out.

Two lines are within one word edit exactly when leaving out one word of one, or
one word at the same place of both, makes them equal.  So every line emits its
variants without one word as hashed keys, and equal keys meet in aggregates that
keep only the earliest line: no pairs within a group are ever formed.  A line goes
only for one that stays, so where each of many lines edits the one before, none is
lost without a like one left.  Lines that
share neither their first nor their last half with another line cannot have such
a neighbour and emit no variants.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.llm.edit_fingerprint import pack, unpacked
from gustline.llm.hash_filter import filter_of, may_hold
from gustline.llm.words import in_small_batches, scramble, slices, words_of
from gustline.session import cut_lineage

EDITABLE_WORDS = 8
_BASE = np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_LENGTH = np.uint64(0xA0761D6478BD642F)
_HALVES = ("head", "tail", "next_head", "next_tail")


class _Spans:
    """Hashes of any span of words in a batch of lines, in constant time each."""

    def __init__(self, lines: pa.Array) -> None:
        words = words_of(lines)
        n = len(words.hashes)
        self.starts, self.ends = words.offsets[:-1], words.offsets[1:]
        self.powers = np.concatenate([[np.uint64(1)], np.cumprod(np.full(n, _BASE, np.uint64))])
        self.inverse = np.concatenate([[np.uint64(1)], np.cumprod(np.full(n, _INVERSE, np.uint64))])
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(words.hashes * self.powers[:-1], dtype=np.uint64)])

    def raw(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.inverse[start]

    def hash(self, start: np.ndarray, end: np.ndarray, salt: int = 0) -> np.ndarray:
        return finished(self.raw(start, end), end - start, salt)


def finished(raw: np.ndarray, length: np.ndarray, salt: int | np.ndarray = 0) -> np.ndarray:
    return scramble(raw + length.astype(np.uint64) * _LENGTH + np.uint64(salt)).view(np.int64)


def _line_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each line that has words, and hashes of its halves as lines of its length and of one word more split them."""
    for whole in batches:
        for batch in slices(whole, "line"):
            spans = _Spans(batch.column("line"))
            a, b = spans.starts, spans.ends
            n = b - a
            columns = [spans.hash(a, b), n]
            for length in (n, n + 1):
                head = length // 2
                tail = np.maximum(length - 1 - head, 0)
                columns.append(scramble(spans.hash(a, a + np.minimum(head, n), 1).view(np.uint64) + length.astype(np.uint64)).view(np.int64))
                columns.append(scramble(spans.hash(b - tail, b, 2).view(np.uint64) + length.astype(np.uint64)).view(np.int64))
            made = pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("doc", "text_hash", "line_no")] + [pa.array(c, pa.int64()) for c in columns],
                ["doc", "text_hash", "line_no", "line_hash", "n_words", *_HALVES])
            yield made.filter(pa.array(n > 0))


def _texts_of(batches: Iterator[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The lines whose hash may be wanted, with it."""
    for whole in batches:
        for batch in slices(whole, "line"):
            spans = _Spans(batch.column("line"))
            hashes = spans.hash(spans.starts, spans.ends)
            yield batch.append_column("line_hash", pa.array(hashes)).filter(pa.array(may_hold(wanted, hashes)))


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each line without one of its words: the variant's hash as a line of its own, and the place left out."""
    for whole in batches:
        for batch in slices(whole, "line", 1 << 18):
            spans = _Spans(batch.column("line"))
            n = spans.ends - spans.starts
            row = np.repeat(np.arange(len(n)), n)
            place = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            a, b = spans.starts[row], spans.ends[row]
            out = a + place
            raw = spans.raw(a, out) + spans.raw(out + 1, b) * spans.powers[place]
            yield pa.RecordBatch.from_arrays(
                [batch.column("line_hash").take(pa.array(row)), pa.array(finished(raw, b - a - 1)), pa.array(place, pa.int64())],
                ["line_hash", "variant", "place"])


def _within_one_edit(a: Column, b: Column) -> Column:
    """Whether two arrays of words are equal but for one word changed, added or left out."""
    def alike(x: Column, y: Column) -> Column:
        differs = F.array_position(F.zip_with(x, y, lambda p, q: p.eqNullSafe(q)), F.lit(False))
        return F.when(differs == 0, F.size(x)).otherwise(differs - 1)

    return alike(a, b) + alike(F.reverse(a), F.reverse(b)) >= F.greatest(F.size(a), F.size(b)) - 1


def _lines(documents: DataFrame) -> DataFrame:
    return documents.select(
        F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc"), F.xxhash64("text").alias("text_hash"),
        F.posexplode(F.split("text", "\n")).alias("line_no", "line"))


def _earlier(variants: DataFrame, others: DataFrame) -> DataFrame:
    """(line_hash, near): lines with an earlier one among the others' that shares a variant, and the earliest such."""
    whole, shortened = variants.filter("place < 0"), variants.filter("place >= 0")
    earliest = F.min(F.struct("at", F.col("line_hash").alias("near"))).alias("best")
    changed = shortened.join(others.filter("place >= 0").groupBy("variant", "place").agg(earliest), ["variant", "place"])
    longer = shortened.join(others.filter("place < 0").groupBy("variant").agg(earliest), "variant")
    shorter = whole.join(others.filter("place >= 0").groupBy("variant").agg(earliest), "variant")
    found = [part.filter("best.at < at").select("line_hash", "best.near") for part in (changed, longer, shorter)]
    return found[0].unionByName(found[1]).unionByName(found[2]).distinct()


def _near_kept(variants: DataFrame) -> DataFrame:
    """(line_hash, near): lines that share a variant with an earlier line that stays.

    Each pass keeps the lines that no open line comes before and lets go those near
    them.  The rest, near only to lines that went, are open for the next.
    """
    gone = None
    while True:
        waiting = cut_lineage(_earlier(variants, variants).select("line_hash").distinct(), "waiting-lines")
        near = cut_lineage(_earlier(variants, variants.join(waiting, "line_hash", "left_anti")), "lines-near-kept")
        gone = near if gone is None else gone.unionByName(near)
        still = waiting.join(near, "line_hash", "left_anti")
        if still.isEmpty():
            return gone
        variants = cut_lineage(variants.join(still, "line_hash", "left_semi"), "open-variants")


def _edited(lines: DataFrame, first: DataFrame) -> DataFrame:
    """(line_hash): lines within one word edit of an earlier line that stays."""
    able = first.filter(F.col("n_words") >= EDITABLE_WORDS)
    halves = able.select("line_hash", F.explode(F.array(*_HALVES)).alias("half"))
    shared = halves.groupBy("half").agg(F.min("line_hash").alias("low"), F.max("line_hash").alias("high")).filter("low <> high")
    able = cut_lineage(able.join(halves.join(shared, "half", "left_semi").select("line_hash").distinct(), "line_hash", "left_semi").select("line_hash", "at"), "near-hashes")
    wanted = filter_of(able.select(F.col("line_hash").alias("hash")))
    texts = lines.mapInArrow(partial(_texts_of, wanted=wanted), "doc long, text_hash long, line_no int, line string, line_hash long").join(
        able, "line_hash").filter(F.struct("doc", "text_hash", "line_no") == F.col("at"))
    texts = cut_lineage(texts.dropDuplicates(["line_hash"]).select("line_hash", "at", "line"), "near-lines")
    kept = texts.select("line_hash", "at")
    variants = texts.select("line_hash", "line").mapInArrow(_variants, "line_hash long, variant long, place long")
    variants = cut_lineage(variants.unionByName(kept.select("line_hash", F.col("line_hash").alias("variant"), F.lit(-1).cast("long").alias("place"))), "variants")
    # Few variants are met twice: only their lines are looked at in order.
    met = variants.groupBy("variant").agg(F.min("line_hash").alias("low"), F.max("line_hash").alias("high")).filter("low <> high").select("variant")
    near = cut_lineage(variants.join(met, "variant").join(kept, "line_hash"), "near-variants")
    found = _near_kept(near)
    words = F.split(F.trim(F.regexp_replace(F.translate("line", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), r"[\x20\x09-\x0D]+", " ")), " ")
    return found.join(texts.select("line_hash", words.alias("a")), "line_hash").join(
        texts.select(F.col("line_hash").alias("near"), words.alias("b")), "near").filter(_within_one_edit(F.col("a"), F.col("b"))).select("line_hash").distinct()


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """documents (doc_id, text, ...) with each line kept only where it stands first, and n_lines, n_dropped.

    Lines end at line feeds and are compared by their words, A-Z lowered.  A line goes
    when an earlier line has the same words or, from eight words on, when one that stays
    is within one word edit; earlier means a smaller doc_id (null comes last), then an earlier place.  Blank
    lines are layout and stay.  A null text stays null with no lines.  Rows repeated
    whole count as one document, so each keeps its first lines.  All other columns
    pass through, but for n_lines and n_dropped, which are made anew.
    """
    lines = _lines(in_small_batches(documents))
    keyed = cut_lineage(lines.mapInArrow(_line_keys, "doc long, text_hash long, line_no int, line_hash long, n_words long, " + ", ".join(f"{h} long" for h in _HALVES)), "lines")
    first = cut_lineage(keyed.groupBy("line_hash").agg(
        F.min(F.struct("doc", "text_hash", "line_no")).alias("at"), F.min("n_words").alias("n_words"), *[F.min(h).alias(h) for h in _HALVES]), "first-lines")
    verdict = first.select("line_hash", "at").join(_edited(lines, first).withColumn("edited", F.lit(True)), "line_hash", "left")
    dropped = keyed.select("doc", "text_hash", "line_no", "line_hash").join(verdict, "line_hash").filter(
        F.col("edited").isNotNull() | (F.struct("doc", "text_hash", "line_no") != F.col("at")))
    dropped = dropped.groupBy("doc", "text_hash").agg(F.collect_set("line_no").alias("dropped"))
    rest = [c for c in documents.columns if c not in ("text", "n_lines", "n_dropped")]
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in rest]).alias("row"), pack("text").alias("packed"), F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc"), F.xxhash64("text").alias("text_hash"))
    split = F.split("whole", "\n")
    places = F.array_except(F.sequence(F.lit(0), F.size("split") - 1), "dropped")
    kept = rows.join(dropped, ["doc", "text_hash"], "left").withColumn("whole", unpacked("packed")).withColumn("split", split).withColumn(
        "kept", F.when(F.col("dropped").isNull(), F.col("whole")).otherwise(
            F.array_join(F.transform(places, lambda i: F.element_at("split", i + 1)), "\n")))
    return kept.select(
        *[F.col("kept").alias(c) if c == "text" else F.col(f"row.`{c}`").alias(c) for c in documents.columns if c not in ("n_lines", "n_dropped")],
        F.coalesce(F.when(F.col("split").isNotNull(), F.size("split")), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.when(F.col("dropped").isNotNull(), F.size("dropped")), F.lit(0)).cast("long").alias("n_dropped"))
