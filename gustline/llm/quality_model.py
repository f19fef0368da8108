"""A text classifier of learned subword embeddings.

A text is the average of the learned vectors of its words, neighbouring words and
character n-grams, each hashed to a row of one table; a softmax layer gives the
class.  Training is stochastic gradient descent in numpy over a bounded sample of
labelled documents.  As the output layer is linear, scoring needs one number per row.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gustline.llm.words import in_small_batches, slices, words_of

BITS = 16
SAMPLE_ROWS = 4000
_GRAMS = (3, 5)
_COUNTED = pa.schema([("label", pa.int32()), ("rows", pa.binary()), ("shares", pa.binary())])
_FACTORS = np.random.default_rng(51).integers(0, 2**63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class QualityModel(NamedTuple):
    """The log odds of class 1 that each hashed feature adds, and those of a text without features."""

    values: np.ndarray
    bias: float


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each kind of feature, all texts' feature rows and the texts' offsets."""
    words = words_of(texts)
    drop = np.uint64(64 - BITS)
    yield (words.hashes * _FACTORS[0] >> drop).astype(np.uint16), words.offsets
    # Neighbouring words by the difference of their hashes, so that any word said twice is one feature.
    pairs = np.diff(words.hashes, append=np.uint64(0))
    pairs[words.offsets[1:][np.diff(words.offsets) > 0] - 1] = 1
    yield (pairs * _FACTORS[1] + _FACTORS[2] >> drop).astype(np.uint16), words.offsets
    data = words.data.astype(np.uint64)
    for kind, n in enumerate(_GRAMS):
        code = np.zeros(max(len(data) - n + 1, 0), np.uint64)
        for k in range(n):
            code = (code << np.uint64(8)) | data[k:k + len(code)]
        starts, ends = words.text_starts[:-1], np.maximum(words.text_starts[1:] - n + 1, words.text_starts[:-1])
        inside = np.zeros(len(code) + 1, np.int64)
        np.add.at(inside, np.minimum(starts, len(code)), 1)
        np.add.at(inside, np.minimum(ends, len(code)), -1)
        keep = np.cumsum(inside[:-1]) > 0
        yield ((code[keep] + np.uint64(1)) * _FACTORS[3 + kind] >> drop).astype(np.uint16), np.concatenate([[0], np.cumsum(ends - starts)])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each labelled text as its distinct feature rows and their shares of the text's features."""
    for whole in batches:
        for batch in slices(whole):
            kinds = list(_features(batch.column("text")))
            rows, shares = [], []
            for i in range(batch.num_rows):
                counts = np.bincount(np.concatenate([f[o[i]:o[i + 1]] for f, o in kinds]), minlength=1 << BITS)
                rows.append(np.flatnonzero(counts).astype(np.uint16).tobytes())
                held = counts[counts > 0]
                shares.append((held / max(held.sum(), 1)).astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.binary()), pa.array(shares, pa.binary())], ["label", "rows", "shares"])


def _fit(batches: Iterator[pa.RecordBatch], width: int, epochs: int, rate: float) -> Iterator[pa.RecordBatch]:
    """The model that all counted texts together give, as one row."""
    rows = pa.Table.from_batches(list(batches), _COUNTED)
    order = pc.sort_indices(rows, [("rows", "ascending"), ("shares", "ascending"), ("label", "ascending")]).to_pylist()
    found = [(rows["rows"][i].as_buffer(), rows["shares"][i].as_buffer(), rows["label"][i].as_py()) for i in order]
    examples = [(np.frombuffer(r, np.uint16), np.frombuffer(s, np.float32), y) for r, s, y in found if r.size]
    ones = sum(y for _, _, y in examples)
    prior = float(np.log((ones + 0.5) / (len(examples) - ones + 0.5)))
    random = np.random.default_rng(5)
    table = random.uniform(-1 / width, 1 / width, (1 << BITS, width)).astype(np.float32)
    output, bias = np.zeros((width, 2), np.float32), np.array([0, prior], np.float32)
    steps = epochs * len(examples)
    for step in range(steps if 0 < ones < len(examples) else 0):
        if step % len(examples) == 0:
            order = random.permutation(len(examples))
        row, share, label = examples[order[step % len(examples)]]
        now = rate * (1 - step / steps)
        vectors = table[row]
        hidden = share @ vectors
        odds = np.exp((z := hidden @ output + bias) - z.max())
        error = odds / odds.sum()
        error[label] -= 1
        table[row] = vectors - np.outer(share * (now * len(row) ** 0.5), output @ error)
        output -= now * 0.1 * np.outer(hidden, error)
        bias -= now * 0.01 * error
    values = (table @ (output[:, 1] - output[:, 0])).astype(np.float32)
    yield pa.RecordBatch.from_pydict({"values": [values.tobytes()], "bias": [float(bias[1] - bias[0])]})


def train(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, width: int = 8, epochs: int = 8, rate: float = 4.0) -> QualityModel:
    """Learn labels (doc_id, label 0 or 1) from documents (doc_id, text).

    At most sample_rows labelled documents, those whose doc_id hashes lowest, are
    learned from, in one task; only the finished model reaches the Spark driver.
    Rows without a label are left out.  Without any, or with one class alone, the
    model gives every text that class's share.
    """
    wanted = labels.filter("label is not null and doc_id is not null").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    wanted = wanted.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    counted = in_small_batches(documents).select("doc_id", "text").join(F.broadcast(wanted), "doc_id").select("label", "text").mapInArrow(
        _count, "label int, rows binary, shares binary")
    fitted = counted.repartition(1).mapInArrow(partial(_fit, width=width, epochs=epochs, rate=rate), "values binary, bias double").first()
    if fitted is None:
        return QualityModel(np.zeros(1 << BITS, np.float32), 0.0)
    return QualityModel(np.frombuffer(fitted["values"], np.float32), fitted["bias"])


def _score(batches: Iterator[pa.RecordBatch], model: QualityModel) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole):
            total, count = np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            for rows, offsets in _features(batch.column("text")):
                spans = np.stack([offsets[:-1], offsets[1:]], axis=1).ravel()
                sums = np.add.reduceat(np.append(model.values[rows], 0), spans, dtype=np.float64)[::2]
                held = np.diff(offsets)
                total += np.where(held > 0, sums, 0)
                count += held
            score = 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + model.bias, -500, 500)))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(score)], [*batch.schema.names[1:], "score"])


def score(documents: DataFrame, model: QualityModel) -> DataFrame:
    """documents (doc_id, text, ...) with score, the chance of class 1 by the whole text and nothing else.

    A null or empty text has no features and gets the model's bias alone.  All other
    columns pass through, but for an earlier score, which is replaced.
    """
    kept = in_small_batches(documents).drop("score")
    rows = kept.select(F.col("text"), F.struct("*").alias("row"))
    return rows.mapInArrow(partial(_score, model=model), StructType().add("row", kept.schema).add("score", "double")).select("row.*", "score")
