"""Prepare a training corpus from raw documents, stage by stage.

Poor texts go first, then repeated lines, near copies and test passages; the
rest is mixed into one training sequence.  Every stage's result is written
before the next one reads it, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsieve import runtime
from mailsieve.llm import decontamination, jobs, line_dedup, mixing, simhash


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier takes for poor."""
    model = jobs.fitted_quality(spark, sf_dir)
    return docs.filter(model.score(F.col("text")) >= jobs.CUT_OFF)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut line passages that occurred before; documents that held nothing else go."""
    kept = line_dedup.remove_repeated_lines(docs)
    emptied = (F.col("n_removed") > 0) & (F.trim("text") == "")
    return kept.filter(~emptied).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id."""
    return simhash.one_of_each_group(docs)


def drop_test_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages from documents of which they make a twentieth or more; those that held nothing else go."""
    benchmark = jobs.table(spark, sf_dir, "benchmark")
    found = docs.withColumn("__overlap", decontamination.overlap_with(spark, F.col("text"), benchmark))
    overlap = F.col("__overlap")
    over = decontamination.over_limit(overlap)
    rest = found.filter(~(over & (overlap["n_hit"] == overlap["n_words"])))
    cut = rest.withColumn("text", decontamination.cut_spans(F.col("text"), F.when(over, overlap)))
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training sequence: documents read once or more, in curriculum order."""
    return mixing.mixed_documents(docs, mixing.plan_mixture(docs))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_test_passages),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the training sequence."""
    docs = jobs.table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = runtime.scratch_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
