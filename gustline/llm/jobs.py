"""Named jobs: each reads the tables in a folder and applies one operator to all their rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.benchmark_overlap import benchmark_passages
from gustline.llm.edit_fingerprint import fingerprints, likeness, pack, unpack, with_next
from gustline.llm.license_notices import license_notices
from gustline.llm.page_text import extract_text
from gustline.llm.quality_model import score, train
from gustline.llm.repeated_lines import drop_repeated_lines
from gustline.llm.repeated_passages import repeated_passages
from gustline.llm.similar_documents import similar_documents
from gustline.llm.source_mix import mix_sources
from gustline.llm.warc_archive import read_archives, write_archives
from gustline.llm.words import slices
from gustline.session import cut_lineage, new_work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _overwritten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints of each text, and of it with its last quarter overwritten by the beginning of the next."""
    for whole in batches:
        for batch in slices(whole, "packed", 2 << 20):
            texts = [unpack(p) for p in batch.column("packed").to_pylist()]
            following = [unpack(p) for p in batch.column("next_packed").to_pylist()]
            edited = [t[:len(t) - len(t) // 4] + n[:len(t) // 4] for t, n in zip(texts, following)]
            del following
            columns = {
                "doc_id": batch.column("doc_id"), "tie": batch.column("tie"), "n_chars": pa.array(map(len, texts), pa.int64()),
                "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                "fingerprint": pa.array(fingerprints(texts), pa.string()), "edited_fingerprint": pa.array(fingerprints(edited), pa.string())}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How steady fingerprints are: each document's against that of its text with the last quarter overwritten by the next document's beginning, and against the next document's."""
    packed = _table(spark, folder, "documents").select("doc_id", pack("text").alias("packed"), F.xxhash64("text").alias("tie"))
    rows = with_next(packed, "packed", "next_packed", F.col("tie")).select("doc_id", "tie", "packed", "next_packed")
    prints = cut_lineage(rows.mapInArrow(
        _overwritten, "doc_id long, tie long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string"), "fingerprints")
    return with_next(prints, "fingerprint", "next_fingerprint", F.col("tie")).select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"), likeness("fingerprint", "next_fingerprint").alias("near_next"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of one and a half times all words takes of each document, with sources weighing 5, 2 and 1 in turn."""
    return mix_sources(_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return similar_documents(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(_table(spark, folder, "pages"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score; a third of the ids, by checksum, is held out from training."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = train(documents, labels.filter(~held_out).select("doc_id", F.col("quality").alias("label")))
    return score(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents."""
    return license_notices(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, copied or edited, and where."""
    return benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark")).drop("text_hash")


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Long passages that stand in several documents."""
    return repeated_passages(_table(spark, folder, "documents")).drop("text_hash")


def archive_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder and read their records back."""
    archives = new_work_dir(spark, "archives")
    write_archives(_table(spark, folder, "pages"), archives)
    return read_archives(spark, archives)


def first_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that an earlier document or line has already."""
    return drop_repeated_lines(_table(spark, folder, "documents")).select("doc_id", "n_lines", "n_dropped", "text")
