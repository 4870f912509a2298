"""Jobs that score labelled count lines with a stored naive Bayes model.

The models live in ``model_lines.parquet`` (see
``mailsieve.sources.model_files``); the mail in ``count_lines.parquet``.
Scoring is map-only: the chosen model's weights are folded into one small
row of dense vectors and broadcast, so the rows are read once and never
shuffled; only the final counts are aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mailsieve import runtime
from mailsieve.functions.numeric import pct
from mailsieve.functions.parsing import java_double
from mailsieve.operators import bayes
from mailsieve.plans.count_stats import VALID_COUNT_ROWS_SQL
from mailsieve.sources.count_lines import count_rows, is_spam
from mailsieve.sources.model_files import (
    model_mean_thresholds,
    model_moments,
    model_priors,
    model_stats,
    model_weights,
    read_model_lines,
    scoring_weights,
)

DEFAULT_MODEL = "nb-2026-08"


def _model_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_model_lines(spark, f"{tables_dir.rstrip('/')}/model_lines.parquet")


def scored_rows(
    spark: SparkSession,
    tables_dir: str,
    model: str = DEFAULT_MODEL,
    with_priors: bool = True,
    weighting: str = "count",
) -> DataFrame:
    """Valid rows with ``score_spam``, ``score_ham`` and ``prediction``."""
    lines = _model_lines(spark, tables_dir).filter(F.col("model") == model)
    weights = scoring_weights(lines)
    priors = model_priors(lines) if with_priors else None
    rows = count_rows(spark, tables_dir).withColumn("model", F.lit(model))
    scored = bayes.score_counts(rows, weights, priors, ["model"], weighting=weighting)
    return scored.withColumn("prediction", bayes.predict())


def mail_feature_evidence(spark: SparkSession, tables_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Every nonzero count with the model's two weights for its position."""
    weights = runtime.pin(
        scoring_weights(_model_lines(spark, tables_dir).filter(F.col("model") == model))
        .filter(F.col("w_spam").isNotNull() & F.col("w_ham").isNotNull())
        .select("feature", "w_spam", "w_ham")
    )
    n = weights.count()
    cells = count_rows(spark, tables_dir).select(
        "line_id", F.posexplode("features").alias("feature", "value")
    ).filter(F.col("value") > 0)
    w = runtime.maybe_broadcast(weights, n, bayes.BROADCAST_ROW_LIMIT)
    return cells.join(w, "feature").select(
        "line_id", F.col("feature").cast("int"), F.col("value").cast("bigint"), "w_spam", "w_ham"
    )


def nb_scores_with_priors(spark: SparkSession, tables_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Per valid mail, the stored model's spam and ham log scores including priors."""
    return scored_rows(spark, tables_dir, model).select("line_id", "score_spam", "score_ham")


def nb_scores_without_priors(spark: SparkSession, tables_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Per valid mail, the stored model's evidence sums without priors."""
    return scored_rows(spark, tables_dir, model, with_priors=False).select(
        "line_id", "score_spam", "score_ham"
    )


def nb_predictions(spark: SparkSession, tables_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Per valid mail, actual class and the stored model's prediction (ties to spam)."""
    return scored_rows(spark, tables_dir, model).select(
        "line_id", is_spam("label").alias("actual"), "prediction"
    )


def nb_outcome_counts(spark: SparkSession, tables_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Right and wrong against the label as written (labels 2, -1 are always wrong)."""
    return bayes.outcome_counts(scored_rows(spark, tables_dir, model))


def nb_confusion_matrix(spark: SparkSession, tables_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Actual against predicted class for the stored model, all four cells."""
    scored = scored_rows(spark, tables_dir, model).withColumn("_actual", is_spam("label"))
    cells = [(a, p) for a in (0, 1) for p in (0, 1)]
    counts = scored.agg(*[
        F.count_if((F.col("_actual") == a) & (F.col("prediction") == p)).alias(f"n_{a}_{p}")
        for a, p in cells
    ])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(f"n_{a}_{p}").alias("n"))
        for a, p in cells
    ])))


def nb_accuracy_by_mailbox(spark: SparkSession, tables_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Per mailbox (partial aggregation absorbs a mailbox holding much of the mail)."""
    scored = scored_rows(spark, tables_dir, model)
    hit = F.col("prediction") == is_spam("label")
    return scored.groupBy("mailbox").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(hit).alias("correct")
    ).withColumn("accuracy_pct", pct(F.col("correct"), F.col("lines")))


def accuracy_report(predicted: DataFrame, actual_col: str = "label") -> DataFrame:
    """``correct, wrong, total, accuracy_pct, error_pct`` (rates NULL on no rows)."""
    counts = bayes.outcome_counts(predicted, label=actual_col)
    return counts.withColumn("accuracy_pct", pct(F.col("correct"), F.col("total"))).withColumn(
        "error_pct", pct(F.col("wrong"), F.col("total"))
    )


def presence_weighted_evaluation(spark: SparkSession, tables_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Accuracy when each present token counts once, whatever its count."""
    scored = scored_rows(spark, tables_dir, model, weighting="presence").withColumn(
        "_actual", is_spam("label")
    )
    return accuracy_report(scored, "_actual").select("correct", "wrong", "total", "accuracy_pct")


def evaluate_nb_with_priors(spark: SparkSession, tables_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Accuracy report of prior-based scoring, spam meaning label 1."""
    scored = scored_rows(spark, tables_dir, model).withColumn("_actual", is_spam("label"))
    return accuracy_report(scored, "_actual")


def evaluate_nb_without_priors(spark: SparkSession, tables_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Accuracy report of scoring with the stored weights alone, no priors."""
    scored = scored_rows(spark, tables_dir, model, with_priors=False).withColumn(
        "_actual", is_spam("label")
    )
    return accuracy_report(scored, "_actual")


def compare_stored_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored model evaluated on the same rows, side by side, in one pass over them."""
    lines = _model_lines(spark, tables_dir)
    scored = bayes.score_with_all(
        count_rows(spark, tables_dir), scoring_weights(lines), model_priors(lines), "model"
    ).withColumn("prediction", bayes.predict())
    actual = is_spam("label")
    return scored.groupBy("model").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("prediction") == actual).alias("correct"),
        F.count_if((actual == 0) & (F.col("prediction") == 1)).alias("false_spam"),
        F.count_if((actual == 1) & (F.col("prediction") == 0)).alias("false_ham"),
    ).withColumn("accuracy_pct", pct(F.col("correct"), F.col("total")))


def scan_model_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every model's PROBSPAM (label 1) and PROBHAM (label 0) lines, typed."""
    return model_weights(_model_lines(spark, tables_dir))


def scan_model_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored model's STATS file as per-class line and token counts and log priors."""
    return model_stats(_model_lines(spark, tables_dir))


def scan_model_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored model's MEAN and STDDEV files with the class scope restored."""
    return model_moments(_model_lines(spark, tables_dir)).select(
        "model", "scope", F.col("feature").cast("int"), "mean", "stddev"
    )


def evaluate_bernoulli_nb(spark: SparkSession, tables_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Above/not-above-mean contingency table per position and class.

    The threshold is the stored model's overall mean of the position; each
    cell's share is of all valid lines of its class.
    """
    from mailsieve.plans.count_stats import with_class_share, contingency_counts

    rows = count_rows(spark, tables_dir)
    thresholds = model_mean_thresholds(_model_lines(spark, tables_dir), model)
    counts = contingency_counts(rows, thresholds)
    shared = with_class_share(counts, rows)
    return shared.select(
        "feature",
        F.when(F.col("label") == 1, F.lit("spam")).otherwise(F.lit("ham")).alias("label"),
        "above", "n", "p",
    )


# ----------------------------------------------------------------- reference SQL (DuckDB)


_MODEL_SQL = r"""
, weight_lines AS (
  SELECT model, CASE WHEN file = 'PROBSPAM' THEN 1 ELSE 0 END AS label,
         regexp_split_to_array(trim(line), '\s+') AS f
  FROM model_lines WHERE file IN ('PROBSPAM', 'PROBHAM')
), weights_long AS (
  SELECT model, TRY_CAST(f[1] AS INTEGER) AS feature, label,
         CASE WHEN f[2] = 'NaN' THEN NULL ELSE CAST(f[2] AS DOUBLE) END AS log_weight
  FROM weight_lines
), weights AS (
  SELECT model, feature, max(CASE WHEN label = 1 THEN log_weight END) AS w_spam,
         max(CASE WHEN label = 0 THEN log_weight END) AS w_ham
  FROM weights_long GROUP BY model, feature
), priors AS (
  SELECT model,
         max(CASE WHEN split_part(line, chr(9), 1) = 'P(spam)' THEN CAST(split_part(line, chr(9), 2) AS DOUBLE) END) AS p_spam,
         max(CASE WHEN split_part(line, chr(9), 1) = 'P(ham)' THEN CAST(split_part(line, chr(9), 2) AS DOUBLE) END) AS p_ham
  FROM model_lines WHERE file = 'STATS' GROUP BY model
), evidence AS (
  SELECT w.model, c.line_id, sum(c.value * w.w_spam) AS e_spam, sum(c.value * w.w_ham) AS e_ham
  FROM cells c JOIN weights w ON w.feature = c.feature WHERE c.value > 0 GROUP BY 1, 2
), scored_all AS (
  SELECT p.model, r.line_id, r.label, r.cls,
         p.p_spam + coalesce(e.e_spam, 0) AS score_spam, p.p_ham + coalesce(e.e_ham, 0) AS score_ham
  FROM valid_rows r CROSS JOIN priors p
  LEFT JOIN evidence e ON e.line_id = r.line_id AND e.model = p.model
), scored AS (
  SELECT *, CASE WHEN score_ham > score_spam THEN 0 ELSE 1 END AS prediction
  FROM scored_all WHERE model = 'nb-2026-08'
)
"""

NB_SCORES_WITH_PRIORS_SQL = VALID_COUNT_ROWS_SQL + _MODEL_SQL + "SELECT line_id, score_spam, score_ham FROM scored"

NB_OUTCOME_COUNTS_SQL = VALID_COUNT_ROWS_SQL + _MODEL_SQL + """
SELECT count(*) FILTER (WHERE prediction = label) AS correct,
       count(*) FILTER (WHERE prediction <> label) AS wrong, count(*) AS total
FROM scored"""

NB_CONFUSION_MATRIX_SQL = VALID_COUNT_ROWS_SQL + _MODEL_SQL + """
SELECT g.actual, g.predicted, count(s.line_id) AS n
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) g(actual, predicted)
LEFT JOIN scored s ON s.cls = g.actual AND s.prediction = g.predicted
GROUP BY 1, 2"""

COMPARE_STORED_MODELS_SQL = VALID_COUNT_ROWS_SQL + _MODEL_SQL + """
, judged AS (SELECT *, CASE WHEN score_ham > score_spam THEN 0 ELSE 1 END AS prediction FROM scored_all)
SELECT model, count(*) AS total, count(*) FILTER (WHERE prediction = cls) AS correct,
       count(*) FILTER (WHERE cls = 0 AND prediction = 1) AS false_spam,
       count(*) FILTER (WHERE cls = 1 AND prediction = 0) AS false_ham,
       100.0 * count(*) FILTER (WHERE prediction = cls) / count(*) AS accuracy_pct
FROM judged GROUP BY model"""

SCAN_MODEL_WEIGHTS_SQL = r"""
WITH weight_lines AS (
  SELECT model, CASE WHEN file = 'PROBSPAM' THEN 1 ELSE 0 END AS label,
         regexp_split_to_array(trim(line), '\s+') AS f
  FROM model_lines WHERE file IN ('PROBSPAM', 'PROBHAM')
)
SELECT model, TRY_CAST(f[1] AS INTEGER) AS feature, label,
       CASE WHEN f[2] = 'NaN' THEN NULL ELSE CAST(f[2] AS DOUBLE) END AS log_weight
FROM weight_lines"""

NB_PREDICTIONS_SQL = VALID_COUNT_ROWS_SQL + _MODEL_SQL + "SELECT line_id, cls AS actual, prediction FROM scored"

NB_SCORES_WITHOUT_PRIORS_SQL = VALID_COUNT_ROWS_SQL + _MODEL_SQL + """
SELECT r.line_id, coalesce(e.e_spam, 0) AS score_spam, coalesce(e.e_ham, 0) AS score_ham
FROM valid_rows r LEFT JOIN evidence e ON e.line_id = r.line_id AND e.model = 'nb-2026-08'"""

EVALUATE_NB_WITH_PRIORS_SQL = VALID_COUNT_ROWS_SQL + _MODEL_SQL + """
SELECT count(*) FILTER (WHERE prediction = cls) AS correct, count(*) FILTER (WHERE prediction <> cls) AS wrong,
       count(*) AS total, 100.0 * count(*) FILTER (WHERE prediction = cls) / count(*) AS accuracy_pct,
       100.0 * count(*) FILTER (WHERE prediction <> cls) / count(*) AS error_pct
FROM scored"""

MAIL_FEATURE_EVIDENCE_SQL = VALID_COUNT_ROWS_SQL + _MODEL_SQL + """
SELECT c.line_id, c.feature, c.value, w.w_spam, w.w_ham
FROM cells c JOIN weights w ON w.feature = c.feature AND w.model = 'nb-2026-08'
WHERE c.value > 0 AND w.w_spam IS NOT NULL AND w.w_ham IS NOT NULL"""


def model_weight_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each position's weight moves from one stored model version to the next.

    Versions follow each other by name.  A token never seen, or a position not
    listed, has no weight and no change.  Two weights of negative infinity
    differ by 0.
    """
    lines = _model_lines(spark, tables_dir)
    weights = lines.filter(F.col("file").isin("PROBSPAM", "PROBHAM")).select(
        "model", "entry_id", F.when(F.col("file") == "PROBSPAM", 1).otherwise(0).alias("label"),
        F.split("line", "\t")[0].try_cast("int").alias("feature"), java_double(F.split("line", "\t")[1]).alias("weight"),
    ).groupBy("model", "label", "feature").agg(F.max_by("weight", "entry_id").alias("weight"))
    versions = lines.filter(F.col("file").isin("PROBSPAM", "PROBHAM")).select("model").distinct()
    pairs = versions.withColumn("previous_model", F.lag("model").over(Window.orderBy("model"))).filter("previous_model is not null")
    after = weights.join(F.broadcast(pairs), "model")
    before = weights.select(F.col("model").alias("previous_model"), "label", "feature", F.col("weight").alias("previous_weight"))
    before = before.join(F.broadcast(pairs), "previous_model")
    both = after.join(before, ["previous_model", "model", "label", "feature"], "full")
    change = F.when(F.col("weight") == F.col("previous_weight"), 0.0).otherwise(F.col("weight") - F.col("previous_weight"))
    return both.select("previous_model", "model", "feature", "label", "previous_weight", "weight", change.alias("change"))
