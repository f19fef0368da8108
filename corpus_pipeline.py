"""From raw documents to a training mix: five stages, each over all that the one before kept.

A stage takes the session, the documents so far and the folder of the other tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.benchmark_overlap import benchmark_passages
from gustline.llm.quality_model import score, train
from gustline.llm.repeated_lines import drop_repeated_lines
from gustline.llm.similar_documents import one_of_each
from gustline.llm.source_mix import mix_sources
from gustline.session import cut_lineage


def _apart(docs: DataFrame, *used: str) -> DataFrame:
    """The columns that an operator uses, with all but the text beside them in `document`, where no name can clash."""
    return docs.select(*used, F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("document"))


def _together(docs: DataFrame, **changed: Column) -> list[Column]:
    """The columns of docs out of what _apart() made of them."""
    return [changed[c].alias(c) if c in changed else F.col("text") if c == "text" else F.col(f"document.`{c}`").alias(c) for c in docs.columns]


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a classifier trained on the labels takes for low quality.

    Null and empty texts get the score of a text without features.
    """
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = train(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return score(_apart(docs, "text"), model).filter("score >= 0.5").select(*_together(docs))


def keep_first_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop repeated lines, and documents of which no other line is left; n_chars follows the text.

    Null, empty and blank texts have no line to drop and stay; so do rows repeated whole.
    """
    left = drop_repeated_lines(_apart(docs, "doc_id", "text")).filter((F.col("n_dropped") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    changed = {}
    if "n_chars" in docs.columns:
        size = F.when(F.col("n_dropped") == 0, F.col("document.n_chars")).otherwise(F.char_length("text"))
        changed["n_chars"] = size.cast(docs.schema["n_chars"].dataType)
    return left.select(*_together(docs, **changed))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of similar ones; texts without words are like nothing else and stay."""
    return one_of_each(docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item; null and empty texts hold none."""
    leaks = benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    leaks = leaks.select(F.col("doc_id").alias("leak_id"), F.col("text_hash").alias("leak_hash")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_hash"))
    same = F.col("row.doc_id").eqNullSafe(F.col("leak_id")) & (F.col("text_hash") == F.col("leak_hash"))
    return rows.join(leaks, same, "left_anti").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of the mix, with `taken`, the words it takes of each, repeats counted.

    Texts without words give none and go.  An earlier column `taken` is replaced.
    """
    docs = docs.drop("taken")
    return mix_sources(_apart(docs, "doc_id", "text", "source")).filter("taken > 0").select(*_together(docs), "taken")


STAGES = [
    ("quality", keep_good),
    ("lines", keep_first_lines),
    ("similar documents", keep_one_of_similar),
    ("benchmark", keep_unleaked),
    ("mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the folder's documents through all stages, storing what each keeps for the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
