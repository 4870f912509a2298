"""Jobs over scored mail (``filter_scores.parquet``): ROC curves and areas per
scoring run and fold, accuracy at a cut-off, and calibrated probabilities.

Scored rows with a NULL or NaN score or no label yet are left out; a mail
delivered twice (same ``score_id``) counts once.  Dropping the copies is the
one shuffle of the rows; everything after it works on counts per distinct
score, which partial aggregation shrinks before any further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsieve.functions.numeric import pct
from mailsieve.operators import calibration, ranking

FILTER_SCORES_SCHEMA = (
    "score_id bigint, run string, fold int, score double, label int, scored_at timestamp"
)


def read_filter_scores(spark: SparkSession, path: str) -> DataFrame:
    """The scored-mail table with an explicit schema."""
    return spark.read.schema(FILTER_SCORES_SCHEMA).parquet(path)


def usable_scores(scores: DataFrame) -> DataFrame:
    """Scored and labelled rows, one per ``score_id``."""
    known = scores.filter(
        F.col("score").isNotNull() & ~F.isnan("score") & F.col("label").isNotNull()
    )
    return known.dropDuplicates(["score_id"])


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usable_scores(read_filter_scores(spark, f"{tables_dir.rstrip('/')}/filter_scores.parquet"))


def _positive() -> F.Column:
    return F.col("label") == 1


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC points per scoring run: counts and rates at every distinct score threshold."""
    return ranking.roc_curve(_scores(spark, tables_dir), ["run"], "score", _positive())


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC area per scoring run (ties count half)."""
    return ranking.roc_auc(_scores(spark, tables_dir), ["run"], "score", _positive())


def roc_auc_by_fold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC area per cross-validation run and fold."""
    scored = _scores(spark, tables_dir).filter(F.col("fold").isNotNull())
    return ranking.roc_auc(scored, ["run", "fold"], "score", _positive())


def approx_roc_auc_binned(spark: SparkSession, tables_dir: str, bins: int = 100_000) -> DataFrame:
    """ROC area per run from binned scores: work bounded by the bin count."""
    return ranking.binned_roc_auc(_scores(spark, tables_dir), ["run"], "score", _positive(), bins)


def score_run_accuracy(spark: SparkSession, tables_dir: str, cutoff: float = 0.5) -> DataFrame:
    """Confusion counts and accuracy per run, spam predicted when score >= cutoff."""
    s = _scores(spark, tables_dir)
    pred = F.col("score") >= F.lit(float(cutoff))
    positive = _positive()
    agg = s.groupBy("run").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(pred & positive).alias("tp"),
        F.count_if(pred & ~positive).alias("fp"),
        F.count_if(~pred & ~positive).alias("tn"),
        F.count_if(~pred & positive).alias("fn"),
    )
    return agg.withColumn("accuracy_pct", pct(F.col("tp") + F.col("tn"), F.col("n_rows")))


# ----------------------------------------------------------------- reference SQL (DuckDB)

USABLE_SCORES_SQL = """
WITH usable AS (
  SELECT DISTINCT ON (score_id) * FROM filter_scores
  WHERE score IS NOT NULL AND NOT isnan(score) AND label IS NOT NULL
)
"""

ROC_AUC_SQL = USABLE_SCORES_SQL + """
, per_score AS (
  SELECT run, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
  FROM usable GROUP BY run, score
), cum AS (
  SELECT *, sum(pos) OVER (PARTITION BY run ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS tp FROM per_score
)
SELECT run, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL
            ELSE sum(neg * (tp - pos / 2.0)) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS auc
FROM cum GROUP BY run"""

SCORE_RUN_ACCURACY_SQL = USABLE_SCORES_SQL + """
SELECT run, count(*) AS n_rows,
       count(*) FILTER (WHERE score >= 0.5 AND label = 1) AS tp,
       count(*) FILTER (WHERE score >= 0.5 AND label <> 1) AS fp,
       count(*) FILTER (WHERE score < 0.5 AND label <> 1) AS tn,
       count(*) FILTER (WHERE score < 0.5 AND label = 1) AS fn,
       100.0 * count(*) FILTER (WHERE (score >= 0.5) = (label = 1)) / count(*) AS accuracy_pct
FROM usable GROUP BY run"""

ROC_CURVE_SQL = USABLE_SCORES_SQL + """
, per_score AS (
  SELECT run, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
  FROM usable GROUP BY run, score
), cum AS (
  SELECT *, sum(pos) OVER (PARTITION BY run ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS tp,
         sum(neg) OVER (PARTITION BY run ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS fp,
         sum(pos) OVER (PARTITION BY run) AS p_all, sum(neg) OVER (PARTITION BY run) AS n_all
  FROM per_score
)
SELECT run, score AS threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       CAST(n_all - fp AS BIGINT) AS tn, CAST(p_all - tp AS BIGINT) AS fn,
       CASE WHEN p_all = 0 THEN NULL ELSE tp / CAST(p_all AS DOUBLE) END AS tpr,
       CASE WHEN n_all = 0 THEN NULL ELSE fp / CAST(n_all AS DOUBLE) END AS fpr
FROM cum"""


def choose_spam_cutoff(spark: SparkSession, tables_dir: str, max_fpr: float = 0.01) -> DataFrame:
    """Per run, the cut-off that blocks most spam and at most ``max_fpr`` of the good mail.

    Mail is blocked from the cut-off up.  Equal catches go to the higher
    cut-off; a run where every cut-off blocks too much good mail has none.
    """
    curve = roc_curve(spark, tables_dir)
    fine = F.coalesce(F.col("fp") <= max_fpr * (F.col("fp") + F.col("tn")), F.lit(False))
    best = F.max(F.when(fine, F.struct("tp", F.col("threshold").alias("cutoff"), "fp")))
    sizes = [F.max(F.col("tp") + F.col("fn")).alias("_spam"), F.max(F.col("fp") + F.col("tn")).alias("_ham")]
    chosen = curve.groupBy("run").agg(best.alias("b"), *sizes)
    tp, fp = (F.coalesce(F.col(f"b.{c}"), F.lit(0)).cast("bigint") for c in ("tp", "fp"))
    return chosen.select(
        "run", "b.cutoff", tp.alias("tp"), fp.alias("fp"),
        F.try_divide(tp.cast("double"), F.col("_spam")).alias("recall"), F.try_divide(fp.cast("double"), F.col("_ham")).alias("fpr"),
    )


def calibrate_spam_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, the spam probability of each range of scores, never falling as the score rises."""
    steps = calibration.isotonic_blocks(_scores(spark, tables_dir), "run", "score", _positive())
    return steps.withColumnRenamed("positives", "spam")
