"""Stored naive Bayes models kept as text lines (``key<TAB>value``).

A model has five files: ``STATS`` (named counts and log priors),
``PROBSPAM`` / ``PROBHAM`` (per-position log shares) and ``MEAN`` /
``STDDEV`` (per-position moments, each position written three times, in the
order ham, spam, total, without saying which is which).  The table form read
here has one row per file line: ``entry_id, model, file, line``, where
``entry_id`` follows file order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mailsieve.functions.parsing import java_double

MODEL_LINES_SCHEMA = "entry_id bigint, model string, file string, line string"

# Keys of the STATS file, as the trainer writes them (the last three end in a space).
STATS_KEYS = (
    "hamEmails", "hamTokens", "spamEmails", "spamTokens", "totalEmails", "totalTokens",
    "P(spam)", "P(ham)",
    "Computed Spam Tokens: ", "Computed Ham Tokens: ", "Computed Total Tokens: ",
)

# Scope of the 1st, 2nd and 3rd line of a position in MEAN and STDDEV.
MOMENT_SCOPES = ("ham", "spam", "total")

WEIGHT_FILES = {"PROBSPAM": 1, "PROBHAM": 0}


def read_model_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MODEL_LINES_SCHEMA).parquet(path)


def _tab_key(line: Column) -> Column:
    return F.substring_index(line, "\t", 1)


def _tab_value(line: Column) -> Column:
    return F.regexp_extract(line, "\t(.*)$", 1)


def model_weights(model_lines: DataFrame) -> DataFrame:
    """``model, feature, label, log_weight``: NaN becomes NULL, -Infinity stays."""
    lines = model_lines.filter(F.col("file").isin(*WEIGHT_FILES))
    fields = F.split(F.trim(F.col("line")), r"\s+")
    return lines.select(
        "model",
        F.try_element_at(fields, F.lit(1)).try_cast("int").alias("feature"),
        F.when(F.col("file") == "PROBSPAM", F.lit(1)).otherwise(F.lit(0)).alias("label"),
        java_double(F.try_element_at(fields, F.lit(2))).alias("log_weight"),
    )


def model_stats(model_lines: DataFrame) -> DataFrame:
    """``model, label, n_docs, n_tokens, log_prior`` from each STATS file."""
    stats = model_lines.filter(F.col("file") == "STATS").select(
        "model",
        _tab_key(F.col("line")).alias("key"),
        F.trim(_tab_value(F.col("line"))).try_cast("double").alias("value"),
    )

    def pick(key: str) -> Column:
        return F.max(F.when(F.col("key") == key, F.col("value")))

    wide = stats.groupBy("model").agg(
        pick("spamEmails").alias("docs_spam"), pick("hamEmails").alias("docs_ham"),
        pick("spamTokens").alias("tokens_spam"), pick("hamTokens").alias("tokens_ham"),
        pick("P(spam)").alias("prior_spam"), pick("P(ham)").alias("prior_ham"),
    )
    return wide.select(
        "model",
        F.inline(F.array(
            F.struct(F.lit(1).alias("label"), F.col("docs_spam").cast("bigint").alias("n_docs"),
                     F.col("tokens_spam").cast("bigint").alias("n_tokens"),
                     F.col("prior_spam").alias("log_prior")),
            F.struct(F.lit(0).alias("label"), F.col("docs_ham").cast("bigint").alias("n_docs"),
                     F.col("tokens_ham").cast("bigint").alias("n_tokens"),
                     F.col("prior_ham").alias("log_prior")),
        )),
    )


def model_priors(model_lines: DataFrame) -> DataFrame:
    """``model, prior_spam, prior_ham``: the STATS file's P(spam) and P(ham)."""
    stats = model_lines.filter(F.col("file") == "STATS").select(
        "model", _tab_key(F.col("line")).alias("key"), java_double(_tab_value(F.col("line"))).alias("value"),
    )
    return stats.groupBy("model").agg(
        F.max(F.when(F.col("key") == "P(spam)", F.col("value"))).alias("prior_spam"),
        F.max(F.when(F.col("key") == "P(ham)", F.col("value"))).alias("prior_ham"),
    )


def model_moments(model_lines: DataFrame) -> DataFrame:
    """``model, scope, feature, mean, stddev``, restoring each line's scope.

    The n-th line of a position (in ``entry_id`` order) within a model's MEAN
    or STDDEV file belongs to the n-th scope of ham, spam, total.  The window
    is partitioned by (model, file, position), so each group holds three rows.
    """
    lines = model_lines.filter(F.col("file").isin("MEAN", "STDDEV")).select(
        "entry_id", "model", "file",
        F.trim(_tab_key(F.col("line"))).try_cast("int").alias("feature"),
        F.trim(_tab_value(F.col("line"))).try_cast("double").alias("value"),
    )
    order = Window.partitionBy("model", "file", "feature").orderBy("entry_id")
    scoped = lines.withColumn("_n", F.row_number().over(order)).withColumn(
        "scope", F.try_element_at(F.array(*[F.lit(s) for s in MOMENT_SCOPES]), F.col("_n").cast("int"))
    ).filter(F.col("_n") <= len(MOMENT_SCOPES))
    return scoped.groupBy("model", "scope", "feature").agg(
        F.max(F.when(F.col("file") == "MEAN", F.col("value"))).alias("mean"),
        F.max(F.when(F.col("file") == "STDDEV", F.col("value"))).alias("stddev"),
    )


def model_mean_thresholds(model_lines: DataFrame, model: str) -> DataFrame:
    """``feature, threshold``: a model's overall (third-listed) mean per position."""
    return (
        model_moments(model_lines.filter(F.col("model") == model))
        .filter((F.col("scope") == "total") & F.col("mean").isNotNull())
        .select("feature", F.col("mean").alias("threshold"))
    )


def scoring_weights(model_lines: DataFrame) -> DataFrame:
    """``model, feature, w_spam, w_ham``: one row per position of each model."""
    w = model_weights(model_lines)
    return w.groupBy("model", "feature").agg(
        F.max(F.when(F.col("label") == 1, F.col("log_weight"))).alias("w_spam"),
        F.max(F.when(F.col("label") == 0, F.col("log_weight"))).alias("w_ham"),
    ).filter(F.col("feature").isNotNull())
