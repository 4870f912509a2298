"""Train-and-test jobs over count lines: repeatable splits, hold-out and
cross-validated accuracy, smoothing sweeps, leakage and approximate profiles.

The split is a keyed draw (``mailsieve.functions.hashing``), so a line's side
depends only on its id.  Training is one aggregate per position; scoring
folds the trained weights into a broadcast dense vector (see
``mailsieve.operators.bayes``), so test rows are scored where they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsieve import runtime
from mailsieve.functions.hashing import is_test_row, split_side
from mailsieve.functions.numeric import log_odds, log_ratio, pct
from mailsieve.functions.parsing import is_blank
from mailsieve.functions.scalars import with_one_row
from mailsieve.operators import bayes, ranking
from mailsieve.operators.folds import leave_one_out, stratified_fold
from mailsieve.operators.features import position_class_stats, row_token_total
from mailsieve.plans.count_stats import VALID_COUNT_ROWS_SQL as _VALID
from mailsieve.sources.count_lines import count_rows, is_spam, load_count_tables, read_count_lines

SEED = 1
TEST_FRACTION = 0.1


def _count_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/count_lines.parquet"


def split_count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Side of every non-blank line, valid or not: 'train' or 'test'."""
    lines = read_count_lines(spark, _count_path(tables_dir)).filter(~is_blank(F.col("line")))
    return lines.select("line_id", split_side("line_id", TEST_FRACTION, SEED).alias("split"))


def _sided(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_test", is_test_row("line_id", TEST_FRACTION, SEED))


def train_and_score(train: DataFrame, test: DataFrame, alpha: float = 0.0) -> DataFrame:
    """Score ``test`` rows with the log-share model trained on ``train``."""
    stats = position_class_stats(train)
    weights = bayes.log_share_weights(stats, alpha).withColumn("model", F.lit("holdout"))
    priors = bayes.class_priors(train).withColumn("model", F.lit("holdout"))
    rows = test.withColumn("model", F.lit("holdout"))
    scored = bayes.score_counts(rows, weights, priors, ["model"])
    return scored.withColumn("prediction", bayes.predict()).drop("model")


def holdout_nb_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the repeatable 90% side, report accuracy on the 10% test side."""
    rows = _sided(count_rows(spark, tables_dir))
    train, test = rows.filter(~F.col("_test")), rows.filter(F.col("_test"))
    scored = train_and_score(train, test)
    report = scored.agg(
        F.count(F.lit(1)).alias("test_lines"),
        F.count_if(F.col("prediction") == is_spam("label")).alias("correct"),
    )
    n_train = train.agg(F.count(F.lit(1)).alias("train_lines"))
    return with_one_row(report, n_train).select(
        "train_lines", "test_lines", "correct", pct(F.col("correct"), F.col("test_lines")).alias("accuracy_pct")
    )


def holdout_nb_roc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out ROC area, test lines ranked by spam log-odds."""
    rows = _sided(count_rows(spark, tables_dir))
    scored = train_and_score(rows.filter(~F.col("_test")), rows.filter(F.col("_test")))
    odds = scored.withColumn("odds", log_odds(F.col("score_spam"), F.col("score_ham")))
    return ranking.roc_auc(odds, [], "odds", is_spam("label") == 1)


ALPHAS = (0.0, 0.5, 1.0, 2.0)


def alpha_sweep_accuracy(spark: SparkSession, tables_dir: str, alphas: tuple[float, ...] = ALPHAS) -> DataFrame:
    """Hold-out accuracy for several smoothing strengths, from one training pass."""
    rows = _sided(count_rows(spark, tables_dir))
    train, test = rows.filter(~F.col("_test")), rows.filter(F.col("_test"))
    stats = position_class_stats(train).select("feature", "total_spam", "total_ham")
    per_alpha = stats.select(
        "feature", "total_spam", "total_ham", F.explode(F.array(*[F.lit(float(a)) for a in alphas])).alias("alpha")
    )
    weights = bayes.log_share_weights(per_alpha, F.col("alpha"), by=["alpha"])
    priors = bayes.class_priors(train).select(
        F.explode(F.array(*[F.lit(float(a)) for a in alphas])).alias("alpha"), "prior_spam", "prior_ham"
    )
    test_rows = test.withColumn("alpha", F.explode(F.array(*[F.lit(float(a)) for a in alphas])))
    scored = bayes.score_counts(test_rows, weights, priors, ["alpha"]).withColumn("prediction", bayes.predict())
    return scored.groupBy("alpha").agg(
        F.count(F.lit(1)).alias("test_lines"),
        F.count_if(F.col("prediction") == is_spam("label")).alias("correct"),
    ).withColumn("accuracy_pct", pct(F.col("correct"), F.col("test_lines")))


def duplicate_lines_across_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test lines with a byte-identical copy among the train lines.

    Exact, in two steps so that full texts are shuffled only for likely
    copies: a 64-bit hash of each text finds candidate groups present on both
    sides (a shuffle of longs), then the candidates' texts are compared
    exactly.
    """
    tables = load_count_tables(spark, _count_path(tables_dir))
    rows = _sided(tables.rows).select("line_id", "text_hash", "_test")
    both = rows.groupBy("text_hash").agg(
        F.max(F.col("_test").cast("int")).alias("_t"), F.min(F.col("_test").cast("int")).alias("_r")
    ).filter((F.col("_t") == 1) & (F.col("_r") == 0)).select("text_hash")
    # Candidate ids are narrow (id, side); when few enough they are broadcast,
    # so the raw text is filtered where it is read and only candidates shuffle.
    candidates = runtime.pin(rows.join(both, "text_hash", "left_semi").select("line_id", "_test"))
    n_candidates = candidates.count()
    raw = read_count_lines(spark, _count_path(tables_dir)).select(
        "line_id", F.rtrim(F.col("line")).alias("text")
    )
    texts = raw.join(runtime.maybe_broadcast(candidates, n_candidates, bayes.BROADCAST_ROW_LIMIT), "line_id")
    per_text = texts.groupBy("text").agg(
        F.count_if(F.col("_test")).alias("_n_test"), F.count_if(~F.col("_test")).alias("_n_train")
    ).filter((F.col("_n_test") > 0) & (F.col("_n_train") > 0))
    shared = per_text.agg(
        F.coalesce(F.sum("_n_test"), F.lit(0)).cast("bigint").alias("copied"),
        F.count(F.lit(1)).alias("distinct_shared"),
    )
    n_test = rows.agg(F.count_if(F.col("_test")).alias("test_lines"))
    return with_one_row(n_test, shared).select("test_lines", "copied", "distinct_shared")


def bernoulli_table_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out accuracy of scoring from above/below-mean class shares."""
    rows = _sided(count_rows(spark, tables_dir))
    train, test = rows.filter(~F.col("_test")), rows.filter(F.col("_test"))
    spam = is_spam("label") == 1
    n_class = runtime.pin(train.agg(F.count_if(spam).alias("n1"), F.count_if(~spam).alias("n0")))
    nc = n_class.first()
    n1, n0 = int(nc["n1"]), int(nc["n0"])
    stats = position_class_stats(train).withColumn(
        "threshold",
        (F.col("total_spam") + F.col("total_ham")).cast("double")
        / (F.col("lines_spam") + F.col("lines_ham")).cast("double"),
    ).select("feature", "threshold")
    cells = train.select(
        spam.alias("_spam"), F.posexplode("features").alias("feature", "value")
    )
    thresholds = runtime.pin(stats)
    n_t = thresholds.count()
    tb = runtime.maybe_broadcast(thresholds, n_t, bayes.BROADCAST_ROW_LIMIT)
    above = F.col("value") > F.col("threshold")
    counts = cells.join(tb, "feature").groupBy("feature", "threshold").agg(
        F.count_if(F.col("_spam") & above).alias("a1"), F.count_if(F.col("_spam") & ~above).alias("b1"),
        F.count_if(~F.col("_spam") & above).alias("a0"), F.count_if(~F.col("_spam") & ~above).alias("b0"),
    )
    table = runtime.pin(counts.select(
        "feature", "threshold",
        log_ratio(F.col("a1"), F.lit(n1)).alias("la1"), log_ratio(F.col("b1"), F.lit(n1)).alias("lb1"),
        log_ratio(F.col("a0"), F.lit(n0)).alias("la0"), log_ratio(F.col("b0"), F.lit(n0)).alias("lb0"),
    ))
    n_table = table.count()
    test_cells = test.select("line_id", F.posexplode("features").alias("feature", "value"))
    t = runtime.maybe_broadcast(table, n_table, bayes.BROADCAST_ROW_LIMIT)
    up = F.col("value") > F.col("threshold")
    evidence = test_cells.join(t, "feature").groupBy("line_id").agg(
        F.sum(F.when(up, F.col("la1")).otherwise(F.col("lb1"))).alias("_e1"),
        F.sum(F.when(up, F.col("la0")).otherwise(F.col("lb0"))).alias("_e0"),
    )
    p1 = log_ratio(F.lit(n1), F.lit(n1 + n0))
    p0 = log_ratio(F.lit(n0), F.lit(n1 + n0))
    scored = test.join(evidence, "line_id", "left").select(
        "label",
        (p1 + F.coalesce("_e1", F.lit(0.0))).alias("score_spam"),
        (p0 + F.coalesce("_e0", F.lit(0.0))).alias("score_ham"),
    ).withColumn("prediction", bayes.predict())
    return scored.agg(
        F.count(F.lit(1)).alias("test_lines"),
        F.count_if(F.col("prediction") == is_spam("label")).alias("correct"),
    ).withColumn("accuracy_pct", pct(F.col("correct"), F.col("test_lines")))


# ----------------------------------------------------------------- cross-validation


def count_nb_cross_validation(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """k-fold stratified cross-validation of the log-share model, per fold.

    One aggregate gives per-fold position sums; each fold's training sums are
    the all-fold sums minus its own, so k models cost one data pass.
    """
    rows = count_rows(spark, tables_dir).withColumn("_class", is_spam("label"))
    folds = stratified_fold(rows.select("line_id", "_class"), "_class", "line_id", k).select("line_id", "fold")
    # Lines are read and given their fold anew for each use: storing them again with it would take far longer.
    # Folds that are too many for every task are hashed, so that the much wider lines need no sorting to meet them.
    folds = runtime.pin(folds)
    folds = F.broadcast(folds) if folds.count() <= bayes.BROADCAST_ROW_LIMIT else folds.hint("shuffle_hash")
    folded = rows.join(folds, "line_id").select("line_id", "label", "features", "fold")
    stats = position_class_stats(folded, by=["fold"]).select("fold", "feature", "total_spam", "total_ham")
    train_stats = leave_one_out(stats, ["feature"], ["total_spam", "total_ham"], k)
    weights = bayes.log_share_weights(train_stats, 0.0, by=["fold"])
    class_counts = folded.groupBy("fold").agg(
        F.count_if(is_spam("label") == 1).alias("n_spam"), F.count(F.lit(1)).alias("n_all")
    ).withColumn("_one", F.lit(1))
    train_counts = leave_one_out(class_counts, ["_one"], ["n_spam", "n_all"], k)
    priors = train_counts.select(
        "fold",
        log_ratio(F.col("n_spam"), F.col("n_all")).alias("prior_spam"),
        log_ratio(F.col("n_all") - F.col("n_spam"), F.col("n_all")).alias("prior_ham"),
    )
    scored = bayes.score_counts(folded, weights, priors, ["fold"]).withColumn("prediction", bayes.predict())
    return scored.groupBy("fold").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("prediction") == is_spam("label")).alias("correct"),
    ).withColumn("accuracy_pct", pct(F.col("correct"), F.col("lines")))


def monthly_forward_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC month of loading, accuracy of the model trained on all earlier months.

    Sums are aggregated once per month; a month's model adds those of the
    months before it, so the mail itself is read twice whatever their number.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    rows = count_rows(spark, tables_dir).withColumn("month", F.trunc(day, "month"))
    spam = is_spam("label") == 1
    lines = runtime.pin(rows.groupBy("month").agg(F.count_if(spam).alias("n_spam"), F.count(F.lit(1)).alias("n_all")))
    months = F.array(*[F.lit(r["month"]) for r in lines.select("month").orderBy("month").collect()]).cast("array<date>")

    def earlier(sums: DataFrame, by: list[str], values: list[str]) -> DataFrame:
        later = F.explode(F.filter(months, lambda m: m > F.col("month"))).alias("month")
        return sums.select(later, *by, *values).groupBy("month", *by).agg(*[F.sum(v).alias(v) for v in values])

    stats = position_class_stats(rows, by=["month"])
    weights = bayes.log_share_weights(earlier(stats, ["feature"], ["total_spam", "total_ham"]), 0.0, by=["month"])
    trained = runtime.pin(earlier(lines, [], ["n_spam", "n_all"]))
    priors = trained.select(
        "month",
        log_ratio(F.col("n_spam"), F.col("n_all")).alias("prior_spam"),
        log_ratio(F.col("n_all") - F.col("n_spam"), F.col("n_all")).alias("prior_ham"),
    )
    tested = rows.filter(F.col("month") > F.array_min(months)).select("line_id", "label", "features", "month")
    scored = bayes.score_counts(tested, weights, priors, ["month"]).withColumn("prediction", bayes.predict())
    report = scored.groupBy("month").agg(
        F.count(F.lit(1)).alias("test_lines"), F.count_if(F.col("prediction") == is_spam("label")).alias("correct")
    )
    return report.join(trained, "month").select(
        "month", F.col("n_all").alias("train_lines"), "test_lines", "correct",
        pct(F.col("correct"), F.col("test_lines")).alias("accuracy_pct"),
    )


# ----------------------------------------------------------------- approximate profiles


def approx_distinct_line_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct texts per mailbox and overall (HyperLogLog++, 1% error)."""
    tables = load_count_tables(spark, _count_path(tables_dir))
    lines = tables.rows.select("mailbox", "text_hash").unionByName(
        _quarantined_hashes(tables.quarantine)
    )
    agg = lines.rollup("mailbox").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("text_hash", 0.01).alias("distinct_texts"),
        F.grouping("mailbox").alias("_all"),
    )
    return agg.select(
        F.when(F.col("_all") == 1, F.lit("all")).otherwise(F.lit("mailbox")).alias("scope"),
        "mailbox", "lines", F.col("distinct_texts").cast("bigint").alias("distinct_texts"),
    )


def _quarantined_hashes(quarantine: DataFrame) -> DataFrame:
    return quarantine.select("mailbox", F.xxhash64(F.rtrim(F.col("line"))).alias("text_hash"))


QUANTILES = (0.5, 0.9, 0.99)


def approx_mail_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class, mail length at the 50th, 90th and 99th percentiles (rank error 1e-4)."""
    rows = count_rows(spark, tables_dir).select(
        is_spam("label").alias("label"), row_token_total().alias("n_tokens")
    )
    agg = rows.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("n_tokens", list(QUANTILES), 10000).alias("_values"),
    )
    return agg.select(
        "label",
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("_values").alias("value"))),
        "n",
    ).select("label", "q", "n", F.col("value").cast("bigint").alias("value"))


# ----------------------------------------------------------------- reference SQL (DuckDB)


_TEST_LINE = "CAST('0x' || substr(md5('1:' || CAST({id} AS VARCHAR)), 1, 8) AS BIGINT) < 0.1 * 4294967296"

SPLIT_COUNT_LINES_SQL = f"""
SELECT line_id, CASE WHEN {_TEST_LINE.format(id='line_id')} THEN 'test' ELSE 'train' END AS split
FROM count_lines WHERE rtrim(line, ' ') <> ''"""

HOLDOUT_NB_ACCURACY_SQL = _VALID + f"""
, sided AS (SELECT *, {_TEST_LINE.format(id='line_id')} AS is_test FROM valid_rows),
train_cells AS (SELECT c.* FROM cells c JOIN sided s USING (line_id) WHERE NOT s.is_test),
per AS (
  SELECT feature, CAST(sum(CASE WHEN cls = 1 THEN value ELSE 0 END) AS DOUBLE) AS s1,
         CAST(sum(CASE WHEN cls = 0 THEN value ELSE 0 END) AS DOUBLE) AS s0
  FROM train_cells GROUP BY feature
), w AS (
  SELECT feature,
         CASE WHEN s1 + s0 = 0 THEN NULL WHEN s1 = 0 THEN CAST('-inf' AS DOUBLE) ELSE ln(s1 / (s1 + s0)) END AS w1,
         CASE WHEN s1 + s0 = 0 THEN NULL WHEN s0 = 0 THEN CAST('-inf' AS DOUBLE) ELSE ln(s0 / (s1 + s0)) END AS w0
  FROM per
), pri AS (
  SELECT ln(count(*) FILTER (WHERE cls = 1) / CAST(count(*) AS DOUBLE)) AS p1,
         ln(count(*) FILTER (WHERE cls = 0) / CAST(count(*) AS DOUBLE)) AS p0,
         count(*) AS n_train
  FROM sided WHERE NOT is_test
), ev AS (
  SELECT c.line_id, sum(c.value * w.w1) AS e1, sum(c.value * w.w0) AS e0
  FROM cells c JOIN sided s USING (line_id) JOIN w USING (feature)
  WHERE s.is_test AND c.value > 0 GROUP BY c.line_id
), scored AS (
  SELECT s.cls, pri.p1 + coalesce(ev.e1, 0) AS s1, pri.p0 + coalesce(ev.e0, 0) AS s0
  FROM sided s CROSS JOIN pri LEFT JOIN ev USING (line_id) WHERE s.is_test
)
SELECT (SELECT n_train FROM pri) AS train_lines, count(*) AS test_lines,
       count(*) FILTER (WHERE (CASE WHEN s0 > s1 THEN 0 ELSE 1 END) = cls) AS correct,
       100.0 * count(*) FILTER (WHERE (CASE WHEN s0 > s1 THEN 0 ELSE 1 END) = cls) / count(*) AS accuracy_pct
FROM scored"""

DUPLICATE_LINES_ACROSS_SPLIT_SQL = _VALID + f"""
, sided AS (SELECT text, {_TEST_LINE.format(id='line_id')} AS is_test FROM valid_rows),
train_texts AS (SELECT DISTINCT text FROM sided WHERE NOT is_test)
SELECT count(*) FILTER (WHERE is_test) AS test_lines,
       count(*) FILTER (WHERE is_test AND text IN (SELECT text FROM train_texts)) AS copied,
       (SELECT count(DISTINCT s.text) FROM sided s
        WHERE s.is_test AND s.text IN (SELECT text FROM train_texts)) AS distinct_shared
FROM sided"""
