"""Jobs over labelled count lines: parsing, quarantine and training statistics.

Each public function takes ``(spark, tables_dir)`` where ``tables_dir`` holds
``count_lines.parquet`` and returns a DataFrame.  The typed rows are parsed
once per session (see ``mailsieve.sources.count_lines``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsieve import runtime
from mailsieve.functions.hashing import is_test_row
from mailsieve.functions.scalars import with_one_row
from mailsieve.operators import bayes, features
from mailsieve.sources.count_lines import count_quarantine, count_rows, count_rows_read_once, is_spam
from mailsieve.sources.model_files import model_mean_thresholds, read_model_lines

THRESHOLD_MODEL = "nb-2026-08"


def _model_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_model_lines(spark, f"{tables_dir.rstrip('/')}/model_lines.parquet")


def scan_count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed valid rows: line_id, label as written, features (array<int>)."""
    return count_rows(spark, tables_dir).select("line_id", "label", "features")


def quarantine_count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank lines that do not parse, with a short reason."""
    return count_quarantine(spark, tables_dir).select("line_id", "mailbox", "line", "reason")


def unpivot_feature_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per valid line and vocabulary position it holds, zeros included."""
    return features.unpivot_feature_cells(count_rows_read_once(spark, tables_dir)).select(
        "line_id", "label", F.col("feature").cast("int"), "value"
    )


def mail_token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid mail's width and length in tokens (the sum of its counts)."""
    return features.mail_token_totals(count_rows(spark, tables_dir))


def class_doc_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid mails per class and overall; an empty class still has its row."""
    return features.class_doc_counts(count_rows(spark, tables_dir))


def class_token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts summed per class and overall."""
    return features.class_token_totals(count_rows(spark, tables_dir))


def feature_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scope and position: count sum and the number of lines holding the position."""
    return features.feature_sums(count_rows(spark, tables_dir)).select(
        "scope", F.col("feature").cast("int"), "total", "lines"
    )


def feature_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scope and position: mean count over the lines holding it (zeros counted)."""
    return features.feature_means(count_rows(spark, tables_dir)).select(
        "scope", F.col("feature").cast("int"), "mean"
    )


def feature_stddevs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scope and position: population standard deviation of the count."""
    return features.feature_stddevs(count_rows(spark, tables_dir)).select(
        "scope", F.col("feature").cast("int"), "stddev"
    )


def class_log_priors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class present: lines, tokens and the unsmoothed natural-log prior."""
    return features.class_log_priors(count_rows(spark, tables_dir))


def feature_log_shares(spark: SparkSession, tables_dir: str, alpha: float = 0.0) -> DataFrame:
    """The count model's weights: ln of each class's (smoothed) share of a position's count."""
    if alpha < 0:
        raise ValueError("alpha must be >= 0")
    return bayes.feature_log_shares(count_rows(spark, tables_dir), alpha)


def multinomial_log_weights(spark: SparkSession, tables_dir: str, alpha: float = 1.0) -> DataFrame:
    """Textbook multinomial weights ln P(token | class) with additive smoothing."""
    if alpha <= 0:
        raise ValueError("alpha must be > 0")
    return bayes.multinomial_log_weights(count_rows(spark, tables_dir), alpha)


def token_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token totals per scope summed by row and re-added by position, and whether they agree."""
    return features.token_reconciliation(count_rows(spark, tables_dir))


def top_features_by_count(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """Top-k positions by count sum over the train side of the repeatable split."""
    rows = count_rows(spark, tables_dir).filter(~is_test_row("line_id"))
    return features.top_features_by_count(rows, k)


# ----------------------------------------------------------------- above / below a threshold


def _cells_against(rows: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Cells of the rows joined to per-position thresholds (size-checked broadcast)."""
    thresholds = runtime.pin(thresholds)
    n = thresholds.count()
    cells = features.position_cells(rows, "line_id", is_spam("label").alias("label"))
    t = runtime.maybe_broadcast(thresholds, n, bayes.BROADCAST_ROW_LIMIT)
    return cells.join(t, "feature").withColumn("above", F.col("value") > F.col("threshold"))


def binarize_counts_at_mean(
    spark: SparkSession, tables_dir: str, threshold: str | float = "mean", model: str = THRESHOLD_MODEL
) -> DataFrame:
    """Each count marked above (strictly) or not above its position's threshold."""
    rows = count_rows_read_once(spark, tables_dir)
    if threshold == "mean":
        t = model_mean_thresholds(_model_lines(spark, tables_dir), model)
        out = _cells_against(rows, t)
    else:
        value = float(threshold)
        out = features.position_cells(rows, "line_id").withColumn("above", F.col("value") > F.lit(value))
    return out.select(
        "line_id", F.col("feature").cast("int"), F.col("value").cast("bigint"), "above"
    )


def _overall_mean_thresholds(rows: DataFrame) -> DataFrame:
    stats = features.position_class_stats(rows)
    return stats.select(
        "feature",
        (
            (F.col("total_spam") + F.col("total_ham")).cast("double")
            / (F.col("lines_spam") + F.col("lines_ham")).cast("double")
        ).alias("threshold"),
    )


def contingency_counts(rows: DataFrame, thresholds: DataFrame) -> DataFrame:
    """``feature, label, above, n`` with all four cells of each position."""
    cells = _cells_against(rows, thresholds)
    grid = cells.groupBy("feature").agg(
        *[
            F.count_if((F.col("label") == lab) & (F.col("above") == ab)).alias(f"n_{lab}_{int(ab)}")
            for lab in (1, 0)
            for ab in (True, False)
        ]
    )
    return grid.select(
        F.col("feature").cast("int").alias("feature"),
        F.inline(F.array(*[
            F.struct(F.lit(lab).alias("label"), F.lit(ab).alias("above"), F.col(f"n_{lab}_{int(ab)}").alias("n"))
            for lab in (1, 0)
            for ab in (True, False)
        ])),
    )


def bernoulli_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per position and class, lines above and not above the position's overall mean (all four cells)."""
    rows = count_rows(spark, tables_dir)
    return contingency_counts(rows, _overall_mean_thresholds(rows))


def with_class_share(counts: DataFrame, rows: DataFrame) -> DataFrame:
    """Add ``p``: each cell's count over all valid lines of its class (NULL for an empty class)."""
    totals = rows.agg(
        F.count_if(is_spam("label") == 1).alias("_n1"), F.count_if(is_spam("label") == 0).alias("_n0")
    )
    joined = with_one_row(counts, totals)
    n_c = F.when(F.col("label") == 1, F.col("_n1")).otherwise(F.col("_n0"))
    return joined.withColumn("p", F.try_divide(F.col("n").cast("double"), n_c.cast("double"))).drop(
        "_n1", "_n0"
    )


def bernoulli_conditionals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bernoulli counts with each cell's share of its class."""
    rows = count_rows(spark, tables_dir)
    counts = contingency_counts(rows, _overall_mean_thresholds(rows))
    return with_class_share(counts, rows).select("feature", "label", "above", "n", "p")


# ----------------------------------------------------------------- reference SQL (DuckDB)
# Independent statements of what the jobs above return, over views named after
# the tables; the test suite runs them with DuckDB and compares.

VALID_COUNT_ROWS_SQL = r"""
WITH _trimmed AS (
  SELECT line_id, mailbox, received_at, loaded_at, rtrim(line, ' ') AS t FROM count_lines
), _shaped AS (
  SELECT *, list_transform(string_split(t, ' '), lambda x: TRY_CAST(x AS INTEGER)) AS ints
  FROM _trimmed WHERE t <> '' AND regexp_full_match(t, '[+-]?[0-9]+( [+-]?[0-9]+)*')
), valid_rows AS (
  SELECT line_id, mailbox, received_at, loaded_at, t AS text,
         ints[len(ints)] AS label, ints[1:len(ints) - 1] AS features,
         CASE WHEN ints[len(ints)] = 1 THEN 1 ELSE 0 END AS cls
  FROM _shaped WHERE list_bool_and(list_transform(ints, lambda v: v IS NOT NULL))
), cells AS (
  SELECT line_id, cls, CAST(unnest(range(len(features))) AS INTEGER) AS feature,
         CAST(unnest(features) AS BIGINT) AS value
  FROM valid_rows
), scoped_cells AS (
  SELECT CASE WHEN cls = 1 THEN 'spam' ELSE 'ham' END AS scope, feature, value FROM cells
  UNION ALL SELECT 'total', feature, value FROM cells
)
"""

SCAN_COUNT_LINES_SQL = VALID_COUNT_ROWS_SQL + "SELECT line_id, label, features FROM valid_rows"

MAIL_TOKEN_TOTALS_SQL = VALID_COUNT_ROWS_SQL + """
SELECT line_id, cls AS label, CAST(len(features) AS INTEGER) AS n_features,
       CAST(coalesce(list_sum(features), 0) AS BIGINT) AS n_tokens
FROM valid_rows"""

CLASS_DOC_COUNTS_SQL = VALID_COUNT_ROWS_SQL + """
SELECT s.scope, CAST(coalesce(c.n, 0) AS BIGINT) AS n_docs
FROM (VALUES ('spam'), ('ham'), ('total')) s(scope)
LEFT JOIN (
  SELECT CASE WHEN cls = 1 THEN 'spam' ELSE 'ham' END AS scope, count(*) AS n FROM valid_rows GROUP BY 1
  UNION ALL SELECT 'total', count(*) FROM valid_rows
) c USING (scope)"""

CLASS_TOKEN_TOTALS_SQL = VALID_COUNT_ROWS_SQL + """
SELECT s.scope, CAST(coalesce(c.n, 0) AS BIGINT) AS n_tokens
FROM (VALUES ('spam'), ('ham'), ('total')) s(scope)
LEFT JOIN (
  SELECT CASE WHEN cls = 1 THEN 'spam' ELSE 'ham' END AS scope, sum(coalesce(list_sum(features), 0)) AS n
  FROM valid_rows GROUP BY 1
  UNION ALL SELECT 'total', sum(coalesce(list_sum(features), 0)) FROM valid_rows
) c USING (scope)"""

FEATURE_SUMS_SQL = VALID_COUNT_ROWS_SQL + """
SELECT scope, feature, CAST(sum(value) AS BIGINT) AS total, count(*) AS lines
FROM scoped_cells GROUP BY scope, feature"""

FEATURE_MEANS_SQL = VALID_COUNT_ROWS_SQL + """
SELECT scope, feature, CAST(sum(value) AS DOUBLE) / count(*) AS mean
FROM scoped_cells GROUP BY scope, feature"""

FEATURE_STDDEVS_SQL = VALID_COUNT_ROWS_SQL + """
SELECT scope, feature, stddev_pop(value) AS stddev FROM scoped_cells GROUP BY scope, feature"""

CLASS_LOG_PRIORS_SQL = VALID_COUNT_ROWS_SQL + """
SELECT cls AS label, count(*) AS n_docs,
       CAST(sum(coalesce(list_sum(features), 0)) AS BIGINT) AS n_tokens,
       ln(count(*) / (SELECT CAST(count(*) AS DOUBLE) FROM valid_rows)) AS log_prior
FROM valid_rows GROUP BY cls"""

FEATURE_LOG_SHARES_SQL = VALID_COUNT_ROWS_SQL + """
, per AS (
  SELECT feature, CAST(sum(CASE WHEN cls = 1 THEN value ELSE 0 END) AS DOUBLE) AS s1,
         CAST(sum(CASE WHEN cls = 0 THEN value ELSE 0 END) AS DOUBLE) AS s0
  FROM cells GROUP BY feature
)
SELECT feature, 1 AS label,
       CASE WHEN s1 + s0 = 0 THEN NULL WHEN s1 = 0 THEN CAST('-inf' AS DOUBLE) ELSE ln(s1 / (s1 + s0)) END AS log_weight
FROM per
UNION ALL
SELECT feature, 0,
       CASE WHEN s1 + s0 = 0 THEN NULL WHEN s0 = 0 THEN CAST('-inf' AS DOUBLE) ELSE ln(s0 / (s1 + s0)) END
FROM per"""

TOKEN_RECONCILIATION_SQL = VALID_COUNT_ROWS_SQL + """
, by_row AS (
  SELECT CASE WHEN cls = 1 THEN 'spam' ELSE 'ham' END AS scope, sum(coalesce(list_sum(features), 0)) AS n
  FROM valid_rows GROUP BY 1
  UNION ALL SELECT 'total', sum(coalesce(list_sum(features), 0)) FROM valid_rows
), by_feature AS (
  SELECT scope, sum(value) AS n FROM scoped_cells GROUP BY scope
)
SELECT s.scope, CAST(coalesce(r.n, 0) AS BIGINT) AS by_row, CAST(coalesce(f.n, 0) AS BIGINT) AS by_feature,
       coalesce(r.n, 0) = coalesce(f.n, 0) AS ok
FROM (VALUES ('spam'), ('ham'), ('total')) s(scope)
LEFT JOIN by_row r USING (scope) LEFT JOIN by_feature f USING (scope)"""

TOP_FEATURES_BY_COUNT_SQL = VALID_COUNT_ROWS_SQL + """
, train_cells AS (
  SELECT c.* FROM cells c
  WHERE CAST('0x' || substr(md5('1:' || CAST(c.line_id AS VARCHAR)), 1, 8) AS BIGINT) >= 0.1 * 4294967296
), totals AS (
  SELECT feature, CAST(sum(value) AS BIGINT) AS total FROM train_cells GROUP BY feature
)
SELECT CAST(row_number() OVER (ORDER BY total DESC, feature) AS INTEGER) AS rank, feature, total
FROM totals ORDER BY total DESC, feature LIMIT 100"""

BERNOULLI_COUNTS_SQL = VALID_COUNT_ROWS_SQL + """
, thresholds AS (SELECT feature, avg(value) AS t FROM cells GROUP BY feature),
grid AS (
  SELECT feature, label, above FROM thresholds, (VALUES (1), (0)) l(label), (VALUES (true), (false)) a(above)
), counted AS (
  SELECT c.feature, c.cls AS label, c.value > t.t AS above, count(*) AS n
  FROM cells c JOIN thresholds t USING (feature) GROUP BY 1, 2, 3
)
SELECT g.feature, g.label, g.above, coalesce(n, 0) AS n
FROM grid g LEFT JOIN counted c ON c.feature = g.feature AND c.label = g.label AND c.above = g.above"""

MULTINOMIAL_LOG_WEIGHTS_SQL = VALID_COUNT_ROWS_SQL + """
, per AS (
  SELECT feature, CAST(sum(CASE WHEN cls = 1 THEN value ELSE 0 END) AS DOUBLE) AS s1,
         CAST(sum(CASE WHEN cls = 0 THEN value ELSE 0 END) AS DOUBLE) AS s0
  FROM cells GROUP BY feature
), tot AS (SELECT sum(s1) AS t1, sum(s0) AS t0, count(*) AS v FROM per)
SELECT feature, 1 AS label, ln((s1 + 1) / (t1 + v)) AS log_weight FROM per, tot
UNION ALL
SELECT feature, 0, ln((s0 + 1) / (t0 + v)) FROM per, tot"""

BERNOULLI_CONDITIONALS_SQL = BERNOULLI_COUNTS_SQL.replace(
    "SELECT g.feature, g.label, g.above, coalesce(n, 0) AS n\n",
    "SELECT g.feature, g.label, g.above, coalesce(n, 0) AS n,\n"
    "       coalesce(n, 0) / (SELECT CAST(count(*) AS DOUBLE) FROM valid_rows v WHERE v.cls = g.label) AS p\n",
)
