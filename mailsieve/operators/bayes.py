"""Count naive Bayes: training aggregates, scoring and decisions.

A model is two small tables keyed by ``keys`` (a model name, a fold, a
smoothing strength...): per-position weights ``feature, w_spam, w_ham`` and
class priors ``prior_spam, prior_ham``.  Scoring adds, per row,
``score_c = prior_c + sum over positions with count > 0 of count * w_c``;
a missing (NULL) weight is no evidence, a ``-inf`` weight rules the class out.

Scoring strategy.  When a model's width (largest position + 1) is proven
small, its weights are folded into one dense vector per class and model,
that table (one row per model) is broadcast, and each row is scored in place
with array functions: no explode and no shuffle of the rows at all.  Beyond
the width limit, rows are exploded into nonzero cells, joined to the weights
(broadcast only under a row-count limit, a shuffle join otherwise) and summed
back per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from mailsieve.functions.numeric import log_ratio
from mailsieve.functions.scalars import with_one_row
from mailsieve.runtime import maybe_broadcast, pin
from mailsieve.operators.features import position_class_stats
from mailsieve.sources.count_lines import is_spam

# Largest weight table broadcast to every task in the exploded path.
BROADCAST_ROW_LIMIT = 4_000_000


def class_priors(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``by..., prior_spam, prior_ham``: ln of each class's share of rows."""
    spam = is_spam("label") == 1
    counts = rows.groupBy(*by).agg(
        F.count_if(spam).alias("_spam"), F.count(F.lit(1)).alias("_all")
    )
    return counts.select(
        *by,
        log_ratio(F.col("_spam"), F.col("_all")).alias("prior_spam"),
        log_ratio(F.col("_all") - F.col("_spam"), F.col("_all")).alias("prior_ham"),
    )


def log_share_weights(stats: DataFrame, alpha: float | Column = 0.0, by: Sequence[str] = ()) -> DataFrame:
    """``by..., feature, w_spam, w_ham`` = ln((S_c + a) / (S_spam + S_ham + 2a)).

    ``stats`` is ``position_class_stats`` output (or anything with
    ``total_spam`` and ``total_ham`` per position).
    """
    a = alpha if isinstance(alpha, Column) else F.lit(float(alpha))
    s1 = F.col("total_spam").cast("double") + a
    s0 = F.col("total_ham").cast("double") + a
    den = F.col("total_spam").cast("double") + F.col("total_ham").cast("double") + a * 2
    return stats.select(
        *by, "feature", log_ratio(s1, den).alias("w_spam"), log_ratio(s0, den).alias("w_ham")
    )


def stack_class_weights(weights: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``by..., feature, label, log_weight``: one row per position and class."""
    return weights.select(
        *by, "feature",
        F.inline(F.array(
            F.struct(F.lit(1).alias("label"), F.col("w_spam").alias("log_weight")),
            F.struct(F.lit(0).alias("label"), F.col("w_ham").alias("log_weight")),
        )),
    )


def feature_log_shares(rows: DataFrame, alpha: float = 0.0) -> DataFrame:
    return stack_class_weights(log_share_weights(position_class_stats(rows), alpha)).select(
        F.col("feature").cast("int").alias("feature"), "label", "log_weight"
    )


def multinomial_log_weights(rows: DataFrame, alpha: float = 1.0) -> DataFrame:
    """ln((S_c(i) + a) / (sum_j S_c(j) + a |V|)) over the held positions V."""
    stats = position_class_stats(rows).select("feature", "total_spam", "total_ham")
    totals = stats.agg(
        F.sum("total_spam").alias("_sum_spam"), F.sum("total_ham").alias("_sum_ham"),
        F.count(F.lit(1)).alias("_v"),
    )
    a = F.lit(float(alpha))
    joined = with_one_row(stats, totals)
    w = joined.select(
        "feature",
        F.log((F.col("total_spam") + a) / (F.col("_sum_spam") + a * F.col("_v"))).alias("w_spam"),
        F.log((F.col("total_ham") + a) / (F.col("_sum_ham") + a * F.col("_v"))).alias("w_ham"),
    )
    return stack_class_weights(w).select(F.col("feature").cast("int").alias("feature"), "label", "log_weight")


# --------------------------------------------------------------------------- scoring


def dense_vectors(weights: DataFrame, keys: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """One row per model: for each value column, an array indexed by position.

    Unlisted positions are filled in before the one sort, so the cost follows
    the model's width.
    """
    listed = weights.filter(F.col("feature") >= 0)
    places = listed.groupBy(*keys).agg(F.max("feature").alias("_last")).select(
        *keys, F.explode(F.sequence(F.lit(0), F.col("_last"))).alias("feature")
    )
    full = places.join(listed, [*keys, "feature"], "left")
    per_model = full.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("feature", *value_cols))).alias("_all"))
    return per_model.select(*keys, *[F.col(f"_all.{c}").alias(f"{c}_vec") for c in value_cols])


def _evidence(rows: DataFrame, vec: Column, presence: bool) -> Column:
    """Sum over positions with count > 0 and a weight of count * w (or w)."""
    def term(x: Column, i: Column) -> Column:
        w = F.get(vec, i)
        return F.when((x > 0) & w.isNotNull(), w if presence else x.cast("double") * w)

    terms = F.zip_with("counts", "positions", term) if "counts" in rows.columns else F.transform("features", term)
    return F.aggregate(
        terms, F.lit(0.0), lambda acc, v: acc + F.coalesce(v, F.lit(0.0))
    )


def score_counts(
    rows: DataFrame,
    weights: DataFrame,
    priors: DataFrame | None,
    keys: Sequence[str],
    weighting: str = "count",
    method: str = "auto",
) -> DataFrame:
    """Add ``score_spam`` and ``score_ham`` to every row (``features`` is dropped).

    ``rows`` carries ``line_id``, ``features`` and the ``keys`` columns that
    pick its model; ``weights`` is ``keys..., feature, w_spam, w_ham``;
    ``priors`` is ``keys..., prior_spam, prior_ham`` or None for no priors.
    ``weighting`` is 'count' (count * weight) or 'presence' (weight once).

    ``method``: 'cells' explodes nonzero counts, joins them to the weights
    and sums per row -- all code-generated, the default for batch jobs;
    'dense' scores each row in place against a broadcast dense vector -- no
    aggregation at all, which streaming queries need; 'auto' picks 'cells'.
    For 'dense', rows may have only their listed ``counts`` and ``positions`` in place of ``features``.
    """
    if weighting not in ("count", "presence"):
        raise ValueError("weighting must be 'count' or 'presence'")
    presence = weighting == "presence"
    keys = list(keys)
    weights = pin(weights)
    if priors is None:
        priors = pin(weights.select(*keys).distinct().withColumn("prior_spam", F.lit(0.0)).withColumn("prior_ham", F.lit(0.0)))
    else:
        priors = pin(priors)
    carried = [f for f in rows.schema if f.name not in ("features", *keys, "line_id")]
    # Text among a row's other columns is grouped by: aggregating it would sort all cells.
    texts = [f.name for f in carried if isinstance(f.dataType, StringType)]
    others = [f.name for f in carried if f.name not in texts]
    if method == "dense":
        model = dense_vectors(weights, keys, ["w_spam", "w_ham"]).join(priors, keys, "left")
        scored = rows.join(F.broadcast(model), keys, "left")
        out = scored.withColumn(
            "score_spam",
            F.coalesce("prior_spam", F.lit(0.0))
            + F.coalesce(_evidence(rows, F.col("w_spam_vec"), presence), F.lit(0.0)),
        ).withColumn(
            "score_ham",
            F.coalesce("prior_ham", F.lit(0.0))
            + F.coalesce(_evidence(rows, F.col("w_ham_vec"), presence), F.lit(0.0)),
        )
        return out.drop("w_spam_vec", "w_ham_vec", "prior_spam", "prior_ham", "features", "positions", "counts")

    # Cells: nonzero counts plus one anchor cell per row, so a row without
    # evidence still comes out (scoring its priors).  The per-row sums are
    # combined inside each task before the shuffle (one record per row).
    cells = rows.select(*keys, "line_id", *texts, *others, F.posexplode_outer("features").alias("feature", "value")).filter(
        (F.col("value") > 0) | (F.col("feature") == 0) | F.col("feature").isNull()
    )
    w = weights.filter(F.col("w_spam").isNotNull() | F.col("w_ham").isNotNull())
    w = maybe_broadcast(w, w.count(), BROADCAST_ROW_LIMIT)
    x = F.when(F.col("value") > 0, F.lit(1.0) if presence else F.col("value").cast("double"))
    per_row = cells.join(w, [*keys, "feature"], "left").groupBy(*keys, "line_id", *texts).agg(
        *[F.first(c).alias(c) for c in others],
        F.sum(x * F.col("w_spam")).alias("_ev_spam"),
        F.sum(x * F.col("w_ham")).alias("_ev_ham"),
    )
    scored = _attach_priors(per_row, priors, keys)
    return scored.withColumn(
        "score_spam", F.coalesce("prior_spam", F.lit(0.0)) + F.coalesce("_ev_spam", F.lit(0.0))
    ).withColumn(
        "score_ham", F.coalesce("prior_ham", F.lit(0.0)) + F.coalesce("_ev_ham", F.lit(0.0))
    ).drop("_ev_spam", "_ev_ham", "prior_spam", "prior_ham")


# Models whose priors are written into the plan as constants; more are joined.
INLINE_PRIOR_LIMIT = 1024


def _attach_priors(df: DataFrame, priors: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``prior_spam`` and ``prior_ham`` for each row's model.

    Priors are two numbers per model, so up to ``INLINE_PRIOR_LIMIT`` models
    they become a CASE over the model keys (no join at all); beyond that they
    are joined.
    """
    head = priors.limit(INLINE_PRIOR_LIMIT + 1).collect()
    if len(head) > INLINE_PRIOR_LIMIT:
        return df.join(F.broadcast(priors), list(keys), "left")
    spam = F.lit(None).cast("double")
    ham = F.lit(None).cast("double")
    for r in head:
        match = F.lit(True)
        for k in keys:
            match = match & (F.col(k) == F.lit(r[k]))
        spam = F.when(match, F.lit(r["prior_spam"]).cast("double")).otherwise(spam)
        ham = F.when(match, F.lit(r["prior_ham"]).cast("double")).otherwise(ham)
    return df.withColumn("prior_spam", spam).withColumn("prior_ham", ham)


def predict(score_spam: Column | str = "score_spam", score_ham: Column | str = "score_ham") -> Column:
    """0 (ham) only when the ham score is strictly greater: ties go to spam."""
    s1 = F.col(score_spam) if isinstance(score_spam, str) else score_spam
    s0 = F.col(score_ham) if isinstance(score_ham, str) else score_ham
    return F.when(s0 > s1, F.lit(0)).otherwise(F.lit(1))


def outcome_counts(predicted: DataFrame, by: Sequence[str] = (), label: str = "label") -> DataFrame:
    """``by..., correct, wrong, total``: prediction compared with the label given."""
    hit = F.col("prediction") == F.col(label)
    return predicted.groupBy(*by).agg(
        F.count_if(hit).alias("correct"),
        F.count_if(~hit).alias("wrong"),
        F.count(F.lit(1)).alias("total"),
    )


def score_with_all(rows: DataFrame, weights: DataFrame, priors: DataFrame, key: str) -> DataFrame:
    """``<key>, line_id, label, score_spam, score_ham``: every row scored by every model.

    Each row's counts are exploded once and meet the weights of all models at
    their position.  A model's priors are the weights of an extra cell that
    every row has, so rows without any other evidence are scored too.
    """
    models = weights.select(key).distinct().join(priors, key, "left")
    table = pin(
        weights.filter("feature >= 0").select(key, "feature", "w_spam", "w_ham").union(
            models.select(key, F.lit(-1), F.col("prior_spam"), F.col("prior_ham"))
        )
    )
    cells = rows.select("line_id", "label", F.posexplode(F.concat(F.array(F.lit(1)), "features")).alias("at", "value"))
    cells = cells.filter("value > 0").select("line_id", "label", (F.col("at") - 1).alias("feature"), "value")
    evidence = [F.coalesce(F.sum(F.col("value") * F.col(f"w_{c}")), F.lit(0.0)).alias(f"score_{c}") for c in ("spam", "ham")]
    met = cells.join(maybe_broadcast(table, table.count(), BROADCAST_ROW_LIMIT), "feature")
    return met.groupBy(key, "line_id").agg(F.first("label").alias("label"), *evidence)
