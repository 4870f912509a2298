"""The corpus operators applied to a folder of tables, with production settings.

Each job takes a session and the folder that holds ``documents``,
``embeddings``, ``pages``, ``benchmark``, ``labels`` and ``conversations``.
Jobs whose operator returns long texts report digests of them instead, so that
two runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsieve.llm import (
    chat,
    decontamination,
    html_content,
    languages,
    line_dedup,
    mixing,
    neighbours,
    quality,
    samples,
    simhash,
    substring_dedup,
    toxicity,
)

# Score from which a text counts as label 1.
CUT_OFF = 0.7


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """Repeatable fold of a document: CRC-32 of its id's digits, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one, by inner product."""
    return neighbours.nearest_by_inner_product(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its words lie in passages of benchmark items, and of which items."""
    overlap = decontamination.overlap_with(spark, F.col("text"), table(spark, tables_dir, "benchmark"))
    found = table(spark, tables_dir, "documents").select("doc_id", overlap.alias("o"))
    return found.select(
        "doc_id", "o.n_words", "o.n_hit",
        F.size("o.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("o.items", ","), 256).alias("items_sha256"),
        decontamination.over_limit(F.col("o")).alias("contaminated"),
    )


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without three-line passages that occurred before."""
    return line_dedup.remove_repeated_lines(table(spark, tables_dir, "documents").select("doc_id", "text"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    model = html_content.fit_content_model()
    pages = table(spark, tables_dir, "pages").select("page_id", "url", model.extract(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Every conversation as one training text, described by what is read back from it."""
    formatted = chat.format_conversations(chat.reply_chains(turns), branches=1)
    return formatted.select("conv_id", chat.read_back("formatted", "loss_spans").alias("r")).select("conv_id", "r.*")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(table(spark, tables_dir, "documents"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the training mix takes from each document, in the order of first reading."""
    plan = mixing.plan_mixture(table(spark, tables_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", F.try_element_at("draws", F.lit(1))["moment"].alias("first_read")
    ).orderBy(F.col("first_read").asc_nulls_last())


def deduplicated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the words left after removing passages that an earlier document holds."""
    kept = substring_dedup.remove_repeated_passages(table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def fitted_toxicity(spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel:
    labelled = samples.labelled_texts(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"), "toxic",
        fold(F.col("doc_id"), 3) != 1, toxicity.MAX_TEXTS, toxicity.MAX_CHARS,
    )
    return toxicity.fit_toxicity(labelled)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; a third of the labels is held out from learning."""
    model = fitted_toxicity(spark, tables_dir)
    return scored(table(spark, tables_dir, "documents"), model.score(F.col("text")), fold(F.col("doc_id"), 3) == 1)


def fitted_quality(spark: SparkSession, tables_dir: str) -> quality.QualityModel:
    labelled = samples.labelled_texts(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"), "quality",
        fold(F.col("doc_id"), 4) != 2, quality.MAX_TEXTS, quality.MAX_CHARS,
    )
    return quality.fit_quality(labelled)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out from learning."""
    model = fitted_quality(spark, tables_dir)
    return scored(table(spark, tables_dir, "documents"), model.score(F.col("text")), fold(F.col("doc_id"), 4) == 2)


def scored(docs: DataFrame, score: Column, held_out: Column) -> DataFrame:
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= CUT_OFF).cast("int")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main language of every document; a fifth of the documents is held out from learning."""
    docs = table(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = languages.fit_languages(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), model.predict(F.col("text")).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.language").alias("lang_pred"), "p.score", "p.shares")
