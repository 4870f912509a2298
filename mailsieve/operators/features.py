"""Per-class statistics of token-count rows.

Input ``rows``: ``line_id``, ``label`` (as written) and ``features``
(array<int>, counts at positions 0, 1, ...).  Scopes are 'spam' (label 1),
'ham' (any other label) and 'total'.

All per-position statistics come from one aggregate keyed by position: the
rows are exploded into nonzero cells, partially aggregated on each task (so a task
ships at most one record per position, however many rows it read), and the
class and total figures are conditional aggregates of the same pass.  The
result has one row per position, so its size is the vocabulary's, not the
data's.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mailsieve.sources.count_lines import is_spam

SCOPES = ("spam", "ham", "total")


def with_binary_label(rows: DataFrame) -> DataFrame:
    """Replace the label as written with 1 (spam) or 0 (ham)."""
    return rows.withColumn("label", is_spam("label"))


def position_cells(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """``columns..., feature, value``: one record per row and position it holds, zeros included.

    Rows without positions are dropped after the explode.  A plain explode has
    Spark look for them first, which computes ``features`` twice where they are not stored.
    """
    cells = rows.select(*columns, F.posexplode_outer("features").alias("feature", "value"))
    return cells.filter(F.col("feature").isNotNull())


def unpivot_feature_cells(rows: DataFrame) -> DataFrame:
    """One record per row and position it holds, zeros included."""
    cells = position_cells(rows, "line_id", is_spam("label").alias("label"))
    return cells.withColumn("value", F.col("value").cast("bigint"))


def row_token_total(features: Column | str = "features") -> Column:
    """Sum of a row's counts (0 for an empty row)."""
    c = F.col(features) if isinstance(features, str) else features
    return F.aggregate(c, F.lit(0).cast("bigint"), lambda acc, x: acc + x.cast("bigint"))


def mail_token_totals(rows: DataFrame) -> DataFrame:
    return rows.select(
        "line_id",
        is_spam("label").alias("label"),
        F.size("features").alias("n_features"),
        row_token_total().alias("n_tokens"),
    )


def class_totals(rows: DataFrame) -> DataFrame:
    """One row: lines and tokens per class."""
    spam = is_spam("label") == 1
    tokens = row_token_total()
    return rows.agg(
        F.count_if(spam).alias("docs_spam"),
        F.count_if(~spam).alias("docs_ham"),
        F.coalesce(F.sum(F.when(spam, tokens)), F.lit(0)).cast("bigint").alias("tokens_spam"),
        F.coalesce(F.sum(F.when(~spam, tokens)), F.lit(0)).cast("bigint").alias("tokens_ham"),
    )


def _stack_scopes(df: DataFrame, keep: Sequence[str], columns: dict[str, tuple[str, str, str]]) -> DataFrame:
    """Unpivot per-class columns into one row per scope.

    ``columns`` maps an output name to its (spam, ham, total) expressions.
    """
    names = list(columns)
    parts = []
    for i, scope in enumerate(SCOPES):
        exprs = [F.expr(columns[n][i]).alias(n) for n in names]
        parts.append(F.struct(F.lit(scope).alias("scope"), *exprs))
    return df.select(*keep, F.inline(F.array(*parts)))


def class_doc_counts(rows: DataFrame) -> DataFrame:
    """Rows per scope; every scope present, 0 when empty."""
    return _stack_scopes(
        class_totals(rows), [], {"n_docs": ("docs_spam", "docs_ham", "docs_spam + docs_ham")}
    )


def class_token_totals(rows: DataFrame) -> DataFrame:
    return _stack_scopes(
        class_totals(rows),
        [],
        {"n_tokens": ("tokens_spam", "tokens_ham", "tokens_spam + tokens_ham")},
    )


def class_log_priors(rows: DataFrame) -> DataFrame:
    """ln(N_c / N) for each class present, unsmoothed."""
    totals = class_totals(rows)
    stacked = totals.select(
        F.inline(
            F.array(
                F.struct(F.lit(1).alias("label"), F.col("docs_spam").alias("n_docs"),
                         F.col("tokens_spam").alias("n_tokens")),
                F.struct(F.lit(0).alias("label"), F.col("docs_ham").alias("n_docs"),
                         F.col("tokens_ham").alias("n_tokens")),
            )
        ),
        (F.col("docs_spam") + F.col("docs_ham")).alias("_all"),
    )
    return stacked.filter(F.col("n_docs") > 0).select(
        "label", "n_docs", "n_tokens",
        F.log(F.col("n_docs").cast("double") / F.col("_all").cast("double")).alias("log_prior"),
    )


def position_class_stats(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per position (and ``by`` keys): lines, count sums and variances per class.

    Columns: ``by...``, feature, lines_spam, lines_ham, total_spam,
    total_ham, var_spam, var_ham, var_total.  Only positions held by at least
    one row appear; a line holds a position when it is long enough.

    Most counts are zero, and zeros are not aggregated: each row contributes its
    other counts and a mark at its last position.  The marks tell how many rows
    reach each position, and so how many zeros it has.
    """
    spam, value, last = F.col("_spam") == 1, F.col("value").cast("bigint"), F.col("feature") == F.col("_last")
    cells = rows.select(
        *by, is_spam("label").alias("_spam"), (F.size("features") - 1).alias("_last"),
        F.posexplode("features").alias("feature", "value"),
    ).filter((F.col("value") != 0) | last)

    def moments(of: Column) -> list[Column]:
        counted = F.when(of & (F.col("value") != 0), value)
        return [F.count(counted).alias("n"), F.avg(counted).alias("mean"), F.var_pop(counted).alias("var")]

    scopes = {"spam": spam, "ham": ~spam, "total": F.lit(True)}
    stats = cells.groupBy(*by, "feature").agg(
        F.count_if(last & spam).alias("ends_spam"), F.count_if(last & ~spam).alias("ends_ham"),
        F.sum(F.when(spam, value)).alias("total_spam"), F.sum(F.when(~spam, value)).alias("total_ham"),
        *[column.alias(f"{name}_{c}") for c, of in scopes.items() for name, column in zip(("n", "mean", "var"), moments(of), strict=True)],
    )
    # From here on there is one record per position.  Those between two listed ones hold zeros only.
    order = Window.partitionBy(*by).orderBy("feature")
    onwards = order.rowsBetween(0, Window.unboundedFollowing)
    held = stats.withColumns({
        "lines_spam": F.sum("ends_spam").over(onwards), "lines_ham": F.sum("ends_ham").over(onwards),
        "_position": F.sequence(F.coalesce(F.lag("feature").over(order) + 1, F.lit(0)), F.col("feature")),
    }).withColumn("_position", F.explode("_position"))
    lines = {"spam": F.col("lines_spam"), "ham": F.col("lines_ham"), "total": F.col("lines_spam") + F.col("lines_ham")}

    def listed(column: str, otherwise: float = 0) -> Column:
        return F.coalesce(F.when(F.col("_position") == F.col("feature"), F.col(column)), F.lit(otherwise))

    def variance(c: str) -> Column:
        share, mean = listed(f"n_{c}") / lines[c], listed(f"mean_{c}", 0.0)
        # Zeros add to the spread as one more group, whose mean is 0.
        return F.when(lines[c] > 0, listed(f"var_{c}", 0.0) * share + mean * mean * share * (1 - share))

    return held.select(
        *by, F.col("_position").alias("feature"), "lines_spam", "lines_ham",
        listed("total_spam").alias("total_spam"), listed("total_ham").alias("total_ham"),
        *[variance(c).alias(f"var_{c}") for c in scopes],
    )


def scope_feature_stats(stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per scope and held position: lines, total, mean, stddev."""
    stacked = _stack_scopes(
        stats,
        [*by, "feature"],
        {
            "lines": ("lines_spam", "lines_ham", "lines_spam + lines_ham"),
            "total": ("total_spam", "total_ham", "total_spam + total_ham"),
            "variance": ("var_spam", "var_ham", "var_total"),
        },
    )
    return stacked.filter(F.col("lines") > 0).select(
        *by, "scope", "feature", "total", "lines",
        (F.col("total").cast("double") / F.col("lines").cast("double")).alias("mean"),
        F.sqrt(F.greatest(F.col("variance"), F.lit(0.0))).alias("stddev"),
    )


def feature_sums(rows: DataFrame) -> DataFrame:
    return scope_feature_stats(position_class_stats(rows)).select("scope", "feature", "total", "lines")


def feature_means(rows: DataFrame) -> DataFrame:
    return scope_feature_stats(position_class_stats(rows)).select("scope", "feature", "mean")


def feature_stddevs(rows: DataFrame) -> DataFrame:
    return scope_feature_stats(position_class_stats(rows)).select("scope", "feature", "stddev")


def token_reconciliation(rows: DataFrame) -> DataFrame:
    """Tokens per scope summed by row and re-added from per-position sums."""
    by_row = class_token_totals(rows).withColumnRenamed("n_tokens", "by_row")
    by_feature = (
        feature_sums(rows).groupBy("scope").agg(F.sum("total").cast("bigint").alias("by_feature"))
    )
    return (
        by_row.join(by_feature, "scope", "left")
        .select(
            "scope", "by_row",
            F.coalesce("by_feature", F.lit(0)).cast("bigint").alias("by_feature"),
        )
        .withColumn("ok", F.col("by_row") == F.col("by_feature"))
    )


def top_features_by_count(rows: DataFrame, k: int = 100) -> DataFrame:
    """The k positions with the largest count sums, ties to the lower position.

    The ranking runs on the per-position aggregate (one row per position), and
    ``orderBy(...).limit(k)`` plans as a per-task top-k followed by a merge of
    k rows per task, never a global sort of the data.
    """
    totals = position_class_stats(rows).select(
        "feature", (F.col("total_spam") + F.col("total_ham")).alias("total")
    )
    top = totals.orderBy(F.desc("total"), F.asc("feature")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("total"), F.asc("feature"))).cast("int").alias("rank"),
        F.col("feature").cast("int").alias("feature"),
        F.col("total").cast("bigint").alias("total"),
    )
