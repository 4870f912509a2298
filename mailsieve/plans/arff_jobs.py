"""Jobs over ARFF attribute files (``arff_lines.parquet``, files
``train.arff`` and ``test.arff``): schemas, typed rows, stratified folds,
mixed naive Bayes fitting, scoring and cross-validation, and quantile cut
points for trees on large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsieve import runtime
from mailsieve.functions.numeric import pct
from mailsieve.functions.scalars import with_one_row
from mailsieve.operators import mixed_bayes as mnb
from mailsieve.operators import ranking
from mailsieve.operators.folds import stratified_fold
from mailsieve.sources import arff

TRAIN_FILE = "train.arff"
TEST_FILE = "test.arff"
K = 10
SEED = 1


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arff.read_arff_lines(spark, f"{tables_dir.rstrip('/')}/arff_lines.parquet")


def load(spark: SparkSession, tables_dir: str, file: str | None = None) -> arff.ArffTable:
    """Typed rows of one ARFF file (or all), parsed once per input and session."""
    lines = _lines(spark, tables_dir)
    if file is not None:
        lines = lines.filter(F.col("file") == file)
    table = arff.load_arff(lines)
    path = f"{tables_dir.rstrip('/')}/arff_lines.parquet"
    key = f"{runtime.source_fingerprint(spark, path)}-{(file or 'all').replace('.', '_')}"
    table.rows = runtime.materialize(spark, table.rows, "arff-rows", key)
    return table


def arff_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ARFF file's header as rows: position, name, numeric or nominal, declared domain, relation."""
    return arff.arff_schema(_lines(spark, tables_dir))


def scan_arff_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines of both ARFF files typed by their own headers (missing values as NULL)."""
    return load(spark, tables_dir).rows


def quarantine_arff_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines of the ARFF files and the uploaded ones that do not fit their header, with a reason."""
    uploads = arff.read_arff_lines(spark, f"{tables_dir.rstrip('/')}/arff_uploads.parquet")
    own = _lines(spark, tables_dir).select("line_id", "file", "line")
    return arff.misfit_lines(own).union(arff.misfit_lines(uploads.select("line_id", "file", "line")))


def _known(t: arff.ArffTable) -> DataFrame:
    return t.rows.filter(F.col(t.class_name).isNotNull())


def stratified_folds(spark: SparkSession, tables_dir: str, file: str = TRAIN_FILE, k: int = K, seed: int = SEED) -> DataFrame:
    """Ten repeatable folds of one ARFF file's rows, stratified by class (hash order within class)."""
    t = load(spark, tables_dir, file)
    rows = _known(t).select("line_id", F.col(t.class_name).alias("class"))
    return stratified_fold(rows, "class", "line_id", k, seed).select("line_id", "class", "fold")


def mixed_nb_fit(spark: SparkSession, tables_dir: str, file: str = TRAIN_FILE) -> DataFrame:
    """Priors, per-class Gaussians and smoothed nominal frequencies as rows."""
    t = load(spark, tables_dir, file)
    classes, numeric, nominal = mnb.sufficient_stats(t, t.rows)
    meta = _attribute_grid(spark, t)
    c_rows = meta["classes"].join(classes, "class", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    total = classes.agg(F.sum("n").alias("_all"))
    class_part = with_one_row(c_rows, total).select(
        "class", F.lit(None).cast("string").alias("attribute"), F.lit(None).cast("string").alias("value"),
        F.col("n").cast("bigint").alias("n"), F.lit(None).cast("double").alias("mean"),
        F.lit(None).cast("double").alias("variance"),
        F.try_divide(F.col("n").cast("double"), F.col("_all").cast("double")).alias("probability"),
    )
    num = meta["numeric"].join(numeric, ["class", "attribute"], "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    num_part = num.select(
        "class", "attribute", F.lit(None).cast("string").alias("value"), n.cast("bigint").alias("n"),
        "mean", F.when(n > 0, mnb.variance()).alias("variance"),
        F.lit(None).cast("double").alias("probability"),
    )
    known = nominal.groupBy("class", "attribute").agg(F.sum("n").alias("_known"))
    nom = (
        meta["nominal"].join(nominal, ["class", "attribute", "value"], "left")
        .join(known, ["class", "attribute"], "left")
    )
    cnt = F.coalesce(F.col("n"), F.lit(0))
    nom_part = nom.select(
        "class", "attribute", "value", cnt.cast("bigint").alias("n"),
        F.lit(None).cast("double").alias("mean"), F.lit(None).cast("double").alias("variance"),
        ((cnt + 1).cast("double") / (F.coalesce("_known", F.lit(0)) + F.col("_dom"))).alias("probability"),
    )
    return class_part.unionByName(num_part).unionByName(nom_part)


def _attribute_grid(spark: SparkSession, t: arff.ArffTable) -> dict[str, DataFrame]:
    """Class x attribute (x declared value) grids from the header metadata."""
    cs = list(t.classes)
    classes = spark.createDataFrame([(c,) for c in cs], "class string")
    numeric = spark.createDataFrame([(c, a) for c in cs for a in t.numeric], "class string, attribute string")
    nominal = spark.createDataFrame(
        [(c, a.name, v, len(a.domain or ())) for c in cs for a in t.nominal for v in (a.domain or ())],
        "class string, attribute string, value string, _dom int",
    )
    return {"classes": classes, "numeric": numeric, "nominal": nominal}


def _holdout_scored(spark: SparkSession, tables_dir: str) -> tuple[arff.ArffTable, DataFrame]:
    train = load(spark, tables_dir, TRAIN_FILE)
    test = load(spark, tables_dir, TEST_FILE)
    model = runtime.pin(mnb.model_row(train, *mnb.sufficient_stats(train, train.rows)))
    test_rows = test.rows.select("line_id", *[a.name for a in train.attributes])
    return train, mnb.score(train, test_rows, model)


def mixed_nb_posterior(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per test row and class: log joint and normalised probability."""
    t, scored = _holdout_scored(spark, tables_dir)
    return scored.select("line_id", F.inline(F.array(*[
        F.struct(F.lit(c).alias("class"), F.col(mnb.lj_col(t, c)).alias("log_joint"), mnb.posterior(t, c).alias("probability"))
        for c in t.classes
    ])))


def mixed_nb_holdout_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy on test.arff of mixed naive Bayes trained on train.arff."""
    t, scored = _holdout_scored(spark, tables_dir)
    known = scored.filter(F.col(t.class_name).isNotNull())
    return known.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(F.col("predicted") == F.col(t.class_name)).alias("correct"),
    ).withColumn("accuracy_pct", pct(F.col("correct"), F.col("test_rows")))


def cross_validated_scores(spark: SparkSession, tables_dir: str, file: str = TRAIN_FILE, k: int = K) -> tuple[arff.ArffTable, DataFrame]:
    """Rows of ``file`` scored by models of the other folds (one pass per stage)."""
    t = load(spark, tables_dir, file)
    rows = stratified_fold(_known(t), t.class_name, "line_id", k, SEED)
    rows = runtime.pin(rows)
    stats = mnb.other_folds_stats(*mnb.sufficient_stats(t, rows, by=["fold"]), k)
    models = runtime.pin(mnb.model_row(t, *stats, by=["fold"]))
    return t, mnb.score(t, rows, models, by=["fold"])


def cross_validate_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled 10-fold predictions for every train.arff row with a known class: fold, predicted class, P(spam)."""
    t, scored = cross_validated_scores(spark, tables_dir)
    p_spam = mnb.posterior(t, "spam") if "spam" in t.classes else F.lit(None).cast("double")
    return scored.select(
        "line_id", "fold", F.col(t.class_name).alias("actual"), "predicted", p_spam.alias("p_spam")
    )


def _spam_score(t: arff.ArffTable) -> F.Column:
    """ln P(spam) - ln P(ham): the normaliser cancels."""
    return F.col(mnb.lj_col(t, "spam")) - F.col(mnb.lj_col(t, "ham"))


def cross_validated_roc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled 10-fold ROC area for the spam class, rows ranked by ln P(spam) - ln P(ham)."""
    t, scored = cross_validated_scores(spark, tables_dir)
    s = scored.withColumn("score", _spam_score(t)).filter(~F.isnan("score"))
    return ranking.roc_auc(s, [], "score", F.col(t.class_name) == "spam").select("auc", "positives", "negatives")


def mixed_nb_roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled 10-fold ROC points of the same ranking, one per distinct score to six decimals."""
    t, scored = cross_validated_scores(spark, tables_dir)
    s = scored.withColumn("score", F.round(_spam_score(t), 6)).filter(~F.isnan("score"))
    return ranking.roc_curve(s, [], "score", F.col(t.class_name) == "spam")


QS = tuple(i / 32 for i in range(1, 32))


def approx_numeric_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """31 approximate quantiles per numeric attribute (rank error 1e-4)."""
    t = load(spark, tables_dir, TRAIN_FILE)
    cells = _known(t).select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in t.numeric
    ]))).filter(F.col("value").isNotNull())
    agg = cells.groupBy("attribute").agg(F.percentile_approx("value", list(QS), 10000).alias("_v"))
    return agg.select(
        "attribute",
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in QS]).alias("q"), F.col("_v").alias("value"))),
    )
