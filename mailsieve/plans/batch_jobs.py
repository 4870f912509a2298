"""Batch entry points: read input locations, write outputs, quarantine bad lines.

Every job writes into a new ``run-<time>-<id>`` folder under its output
location and marks it committed at the end (see ``mailsieve.runtime``).
A rerun after a stop therefore replaces the result instead of duplicating
it, and readers use ``runtime.latest_run(output_dir)``.

Inputs are tables of lines in Parquet (``line_id`` plus ``line`` and the
other columns of the table forms in ``mailsieve.sources``), read with
explicit schemas.  With ``text=True`` jobs take folders of plain text files instead:
count lines, CSV lines or ``.arff`` files.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mailsieve import runtime
from mailsieve.functions.hashing import split_side
from mailsieve.functions.numeric import pct
from mailsieve.functions.parsing import is_blank, java_double
from mailsieve.operators import bayes, linear, ranking
from mailsieve.plans.model_io import nb_model_rows, write_model_text
from mailsieve.plans.stored_model import accuracy_report
from mailsieve.sources import model_text
from mailsieve.sources.count_lines import classify_count_lines, is_spam, read_count_lines, read_count_text
from mailsieve.sources.point_lines import classify_point_lines, read_point_lines, read_point_text
from mailsieve.sources.text_lines import read_numbered_text

# Most lines that a text file of a split holds.
LINES_PER_FILE = 20_000


def _typed_counts(spark: SparkSession, input_path: str, run_dir: str, text: bool = False) -> DataFrame:
    """Parse count lines once: quarantine under the run, typed rows pinned."""
    parsed = classify_count_lines((read_count_text if text else read_count_lines)(spark, input_path))
    parsed.write.parquet(f"{run_dir}/_parsed")
    stored = spark.read.schema(parsed.schema).parquet(f"{run_dir}/_parsed")
    stored.filter(F.col("status") == "invalid").select(
        "line_id", "mailbox", "line", "reason"
    ).write.parquet(f"{run_dir}/quarantine")
    return stored.filter(F.col("status") == "valid").select(
        "line_id", "mailbox", "received_at", "loaded_at", "label", "features"
    )


def _write_report(spark: SparkSession, entries: Sequence[tuple[str, object]], path: str) -> None:
    """key<TAB>value lines, keys written as they are (trailing spaces kept)."""
    rows = [(k, None if v is None else float(v)) for k, v in entries]
    df = spark.createDataFrame(rows, "key string, value double")
    model_text.write_key_values(df, path)


def split_job(spark: SparkSession, input_path: str, output_dir: str) -> str:
    """Write non-blank rows, unchanged, to ``split=train`` and ``split=test`` folders that the other jobs read."""
    run = runtime.new_run_dir(output_dir)
    lines = read_count_lines(spark, input_path).filter(~is_blank(F.col("line")))
    lines.withColumn("split", split_side("line_id")).write.partitionBy("split").parquet(run)
    runtime.commit_run(spark, run)
    return run


def split_text_job(spark: SparkSession, input_path: str, output_dir: str, compression: str = "none") -> str:
    """Write the lines of text files, unchanged, as text under ``train`` and ``test``.

    A line's side follows from its text, so copies of a mail never fall on both sides.
    ``compression`` names a codec for the files, such as ``gzip``.  Count lines shrink to
    a small part, and the other jobs read them like plain files.
    """
    run = runtime.new_run_dir(output_dir)
    lines = read_count_text(spark, input_path).select("line")
    for side in ("train", "test"):
        # A compressed file is read by one task, so files are kept small.
        files = lines.filter(split_side("line") == side).write.option("maxRecordsPerFile", LINES_PER_FILE)
        files.text(f"{run}/{side}", compression=compression, lineSep="\n")
    runtime.commit_run(spark, run)
    return run


def train_nb_model_job(spark: SparkSession, input_path: str, output_dir: str, text: bool = False) -> str:
    """Train on all valid lines; write the model as Parquet and as five text files."""
    run = runtime.new_run_dir(output_dir)
    rows = _typed_counts(spark, input_path, run, text)
    model = nb_model_rows(rows)
    model.write.partitionBy("file").parquet(f"{run}/model")
    stored = spark.read.parquet(f"{run}/model")
    write_model_text(stored, f"{run}/text")
    runtime.commit_run(spark, run)
    return run


def _weights_from_text(spark: SparkSession, prob_spam: str, prob_ham: str) -> DataFrame:
    w = model_text.read_weight_file(spark, prob_spam, 1).unionByName(model_text.read_weight_file(spark, prob_ham, 0))
    return w.groupBy("feature").agg(
        F.max(F.when(F.col("label") == 1, F.col("log_weight"))).alias("w_spam"),
        F.max(F.when(F.col("label") == 0, F.col("log_weight"))).alias("w_ham"),
    ).withColumn("model", F.lit("stored"))


def evaluate_nb_job(
    spark: SparkSession, input_path: str, output_dir: str, prob_spam: str, prob_ham: str, stats: str | None = None,
    text: bool = False,
) -> str:
    """Score with stored weight files (and the STATS priors when given); write the report.

    Report keys: correct, wrong, total, 'Accuracy: ', 'Error Rate: '.
    """
    run = runtime.new_run_dir(output_dir)
    rows = _typed_counts(spark, input_path, run, text).withColumn("model", F.lit("stored"))
    weights = _weights_from_text(spark, prob_spam, prob_ham)
    priors = model_text.read_stats_priors(spark, stats).withColumn("model", F.lit("stored")) if stats else None
    scored = bayes.score_counts(rows, weights, priors, ["model"]).withColumn("prediction", bayes.predict())
    report = accuracy_report(scored.withColumn("_actual", is_spam("label")), "_actual").first()
    _write_report(spark, [
        ("correct", report["correct"]), ("wrong", report["wrong"]), ("total", report["total"]),
        ("Accuracy: ", report["accuracy_pct"]), ("Error Rate: ", report["error_pct"]),
    ], f"{run}/report")
    runtime.commit_run(spark, run)
    return run


def bernoulli_job(
    spark: SparkSession, input_path: str, output_dir: str, prob_spam: str, prob_ham: str, stats: str, mean: str,
    text: bool = False,
) -> str:
    """Accuracy of a stored model, and its contingency table against the stored overall means, as one text report.

    After the accuracy lines, ``report`` has ``bern_<position>_<cell>`` for every position
    that the means list: spam lines at most the mean (0) and above it (1), ham lines
    likewise (2, 3).  ``shares`` has each cell's share of its class under the same keys.
    """
    from mailsieve.plans.count_stats import contingency_counts, with_class_share

    run = runtime.new_run_dir(output_dir)
    rows = _typed_counts(spark, input_path, run, text)
    means = read_numbered_text(spark, mean).select(
        F.substring_index("line", "\t", 1).try_cast("int").alias("feature"),
        java_double(F.regexp_extract("line", "\t(.*)$", 1)).alias("threshold"), F.struct("file", "line_id").alias("_order"),
    )
    nth = F.row_number().over(Window.partitionBy("feature").orderBy("_order"))  # ham, spam, total
    thresholds = means.withColumn("_n", nth).filter("_n = 3 and threshold is not null").select("feature", "threshold")
    cells = with_class_share(contingency_counts(rows, thresholds), rows)
    cell = F.when(F.col("label") == 1, 0).otherwise(2) + F.col("above").cast("int")
    runtime.pin(cells).select(
        F.concat_ws("_", F.lit("bern"), "feature", cell).alias("key"), "feature", cell.alias("cell"), "n", "p"
    ).write.parquet(f"{run}/_cells")
    table = spark.read.parquet(f"{run}/_cells").orderBy("feature", "cell")
    weights = _weights_from_text(spark, prob_spam, prob_ham)
    priors = model_text.read_stats_priors(spark, stats).withColumn("model", F.lit("stored"))
    scored = bayes.score_counts(rows.withColumn("model", F.lit("stored")), weights, priors, ["model"]).withColumn(
        "prediction", bayes.predict()
    )
    report = accuracy_report(scored.withColumn("_actual", is_spam("label")), "_actual").first()
    accuracy = [
        ("correct", report["correct"]), ("wrong", report["wrong"]), ("total", report["total"]),
        ("Accuracy: ", report["accuracy_pct"]), ("Error Rate: ", report["error_pct"]),
    ]
    head = spark.createDataFrame([(k, None if v is None else float(v)) for k, v in accuracy], "key string, value double")
    model_text.write_key_values(head.union(table.select("key", F.col("n").cast("double"))), f"{run}/report")
    model_text.write_key_values(table.select("key", F.col("p").alias("value")), f"{run}/shares")
    runtime.commit_run(spark, run)
    return run


def holdout_job(spark: SparkSession, input_path: str, output_dir: str) -> str:
    """Split, train on the train side, write the model and the test-side report."""
    from mailsieve.functions.hashing import is_test_row
    from mailsieve.plans.holdout import train_and_score

    run = runtime.new_run_dir(output_dir)
    rows = _typed_counts(spark, input_path, run).withColumn("_test", is_test_row("line_id"))
    train, test = rows.filter(~F.col("_test")), rows.filter(F.col("_test"))
    nb_model_rows(train).write.partitionBy("file").parquet(f"{run}/model")
    write_model_text(spark.read.parquet(f"{run}/model"), f"{run}/text")
    scored = train_and_score(train, test)
    r = scored.agg(
        F.count(F.lit(1)).alias("test_lines"),
        F.count_if(F.col("prediction") == is_spam("label")).alias("correct"),
    ).withColumn("accuracy_pct", pct(F.col("correct"), F.col("test_lines"))).first()
    n_train = train.count()
    _write_report(spark, [
        ("train_lines", n_train), ("test_lines", r["test_lines"]), ("correct", r["correct"]),
        ("Accuracy: ", r["accuracy_pct"]),
    ], f"{run}/report")
    runtime.commit_run(spark, run)
    return run


def _typed_points(spark: SparkSession, input_path: str, run_dir: str, text: bool, max_fields: int) -> DataFrame:
    """Parse regression lines once: quarantine under the run, valid rows as stored."""
    parsed = classify_point_lines((read_point_text if text else read_point_lines)(spark, input_path), max_fields)
    parsed.write.parquet(f"{run_dir}/_parsed")
    stored = spark.read.parquet(f"{run_dir}/_parsed")
    stored.filter(F.col("reason").isNotNull()).select("point_id", "source_file", "line", "reason").write.parquet(
        f"{run_dir}/quarantine"
    )
    return stored.filter(F.col("reason").isNull())


def linear_predictions_job(
    spark: SparkSession, input_path: str, output_dir: str, theta: Sequence[float] = linear.DEFAULT_THETA, text: bool = False
) -> str:
    """One prediction per valid regression line; invalid lines quarantined."""
    run = runtime.new_run_dir(output_dir)
    valid = _typed_points(spark, input_path, run, text, len(theta))
    linear.with_prediction(valid, theta).select("source_file", "point_id", "y", "y_hat").write.parquet(f"{run}/predictions")
    runtime.commit_run(spark, run)
    return run


def fit_and_test_linear_job(spark: SparkSession, input_path: str, output_dir: str) -> str:
    """Fit the linear model on nine tenths of the lines of CSV text files and test it on the rest.

    Writes the coefficients (``theta``), the fitted model's prediction for every valid
    test line, and ``comparison``: the test error of the fitted and of the fixed model.
    A line's side follows from its text, so copies of a line never fall on both sides.
    """
    run = runtime.new_run_dir(output_dir)
    points = _typed_points(spark, input_path, run, True, len(linear.DEFAULT_THETA)).withColumn("_side", split_side("line"))
    train, test = points.filter("_side = 'train'"), points.filter("_side = 'test'")
    theta = linear.fit_linear(train)
    models = {"fixed": list(linear.DEFAULT_THETA)}
    if theta is not None:
        linear.write_theta(spark, theta, f"{run}/theta")
        models["fitted"] = linear.read_theta(spark, f"{run}/theta")
        linear.with_prediction(test, models["fitted"]).select("source_file", "point_id", "y", "y_hat").write.parquet(f"{run}/predictions")
    train_rows = F.lit(train.count()).cast("long")
    compared = [
        linear.prediction_summary(test, theta=coefficients).select(
            F.lit(name).alias("model"), train_rows.alias("train_rows"), F.col("n_rows").alias("test_rows"), "cost",
            F.sqrt(F.try_divide("cost", "n_rows")).alias("rmse"),
        )
        for name, coefficients in models.items()
    ]
    reduce(DataFrame.union, compared).write.parquet(f"{run}/comparison")
    runtime.commit_run(spark, run)
    return run


def fit_linear_job(spark: SparkSession, input_path: str, output_dir: str) -> str:
    """Fit the linear model, write it as one text line and predict every valid line with what was written."""
    run = runtime.new_run_dir(output_dir)
    points = classify_point_lines(read_point_lines(spark, input_path)).filter(F.col("reason").isNull())
    theta = linear.fit_linear(points)
    if theta is None:
        raise ValueError(f"no valid regression line in {input_path}")
    linear.write_theta(spark, theta, f"{run}/theta")
    written = linear.read_theta(spark, f"{run}/theta")
    linear.with_prediction(points, written).select("point_id", "y", "y_hat").write.parquet(f"{run}/predictions")
    runtime.commit_run(spark, run)
    return run


def tree_job(
    spark: SparkSession, arff_lines_path: str, output_dir: str, train: str = "train.arff", test: str = "test.arff",
    text: bool = False,
) -> str:
    """Grow and prune a decision tree on one ARFF file; write its nodes and the other file's predictions.

    ``listing`` has a line of text per row of the other file: number, actual
    class, predicted class, share of each class in the leaf.
    """
    from mailsieve.operators import tree as c45
    from mailsieve.plans import tree_jobs
    from mailsieve.sources import arff

    run = runtime.new_run_dir(output_dir)
    lines = (arff.read_arff_text if text else arff.read_arff_lines)(spark, arff_lines_path)
    t = arff.load_arff(lines.filter(F.col("file") == train))
    grown = c45.prune(c45.grow(spark, t.rows, t, tree_jobs.MIN_LEAF), tree_jobs.CONFIDENCE)
    c45.nodes_frame(grown).write.parquet(f"{run}/nodes")
    rows = arff.load_arff(lines.filter(F.col("file") == test)).rows
    routed = c45.route(rows.select("line_id", *[a.name for a in t.attributes]), grown, t)
    routed.select("line_id", F.col(t.class_name).alias("actual"), "predicted", "distribution").write.parquet(f"{run}/predictions")
    listed = tree_jobs.numbered_listing(spark.read.parquet(f"{run}/predictions")).orderBy("row_no")
    listed.select(
        F.concat_ws("\t", "row_no", F.coalesce("actual", F.lit("?")), "predicted", "distribution")
    ).write.text(f"{run}/listing")
    runtime.commit_run(spark, run)
    return run


def cross_validated_roc_job(
    spark: SparkSession, arff_lines_path: str, output_dir: str, file: str = "train.arff", text: bool = False
) -> str:
    """Ten-fold cross-validated mixed naive Bayes on one ARFF file.

    Writes pooled per-row predictions with their fold, the ROC curve (one
    point per distinct score, spam predicted when score >= threshold) and the
    area.
    """
    from mailsieve.operators import mixed_bayes as mnb
    from mailsieve.operators.folds import stratified_fold
    from mailsieve.sources import arff

    run = runtime.new_run_dir(output_dir)
    lines = (arff.read_arff_text if text else arff.read_arff_lines)(spark, arff_lines_path)
    t = arff.load_arff(lines.filter(F.col("file") == file))
    rows = runtime.pin(stratified_fold(t.rows.filter(F.col(t.class_name).isNotNull()), t.class_name, "line_id"))
    models = mnb.model_row(t, *mnb.other_folds_stats(*mnb.sufficient_stats(t, rows, by=["fold"]), 10), by=["fold"])
    scored = mnb.score(t, rows, runtime.pin(models), by=["fold"]).withColumn(
        "score", F.col(mnb.lj_col(t, "spam")) - F.col(mnb.lj_col(t, "ham"))
    )
    scored.select(
        "line_id", "fold", F.col(t.class_name).alias("actual"), "predicted",
        mnb.posterior(t, "spam").alias("p_spam"), "score",
    ).write.parquet(f"{run}/predictions")
    preds = spark.read.parquet(f"{run}/predictions").filter(~F.isnan("score"))
    positive = F.col("actual") == "spam"
    ranking.roc_curve(preds, [], "score", positive).write.parquet(f"{run}/curve")
    ranking.roc_auc(preds, [], "score", positive).write.parquet(f"{run}/auc")
    runtime.commit_run(spark, run)
    return run


def cross_site_job(spark: SparkSession, input_path: str, output_dir: str) -> str:
    """Test naive Bayes on each ``.arff`` file of a folder, trained on all the other files.

    Every file is read by its own header.  Writes ``accuracy``, one row per file, and ``quarantine``.
    """
    from mailsieve.operators.site_bayes import judge_each_file
    from mailsieve.sources import arff

    run = runtime.new_run_dir(output_dir)
    lines = arff.read_arff_text(spark, input_path)
    rows, invalid = arff.labelled_values(lines)
    invalid.write.parquet(f"{run}/quarantine")
    rows.write.parquet(f"{run}/_rows")
    judge_each_file(spark.read.parquet(f"{run}/_rows"), runtime.pin(arff.arff_schema(lines))).write.parquet(f"{run}/accuracy")
    runtime.commit_run(spark, run)
    return run
