"""Structured Streaming versions of the incremental jobs.

Each job reads arriving files (Parquet with the table's schema) from a
source folder, keeps its running aggregate in Spark's state store, and
checkpoints progress to ``checkpoint_dir``; a restart resumes from the
checkpoint without losing or recounting lines.

Output protocol.  Aggregates run in ``update`` mode; every micro-batch
appends the keys it changed, tagged with the batch id, under
``<out_dir>/updates``.  A replayed batch (after a stop) writes the same
values again, so readers take, per key, the row of the highest batch id and
duplicates are harmless.  Line routing (the split writer) uses Spark's file
sink, whose commit log makes it exactly-once.

Count lines are parsed once, by a first stream that writes typed rows and
quarantined lines together (``<out_dir>/typed``, with their status);
the aggregating stream reads the typed rows.  Regression lines are
quarantined under ``<out_dir>/quarantine``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mailsieve import runtime
from mailsieve.functions.hashing import split_side
from mailsieve.functions.numeric import log_ratio, pct
from mailsieve.functions.parsing import is_blank
from mailsieve.operators import bayes, linear
from mailsieve.operators.features import row_token_total
from mailsieve.plans.scores import FILTER_SCORES_SCHEMA
from mailsieve.sources.count_lines import COUNT_LINES_SCHEMA, classify_count_lines, is_spam
from mailsieve.sources.point_lines import POINT_LINES_SCHEMA, classify_point_lines

# Files taken per micro-batch; several, so that a batch spreads over the cores.
FILES_PER_BATCH = 8


def read_stream(spark: SparkSession, source_dir: str, schema: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Arriving Parquet files, oldest first, ``files_per_batch`` per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def _run_updates(agg: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(
            f"{out_dir}/updates"
        )

    q = (
        agg.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", f"{checkpoint_dir}/state")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if not runtime.path_exists(spark := agg.sparkSession, f"{out_dir}/updates"):  # nothing has arrived yet
        nothing = spark.createDataFrame([], agg.schema).withColumn("_batch", F.lit(0).cast("bigint"))
        nothing.write.parquet(f"{out_dir}/updates")


def _quarantine_stream(invalid: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    q = (
        invalid.writeStream.format("parquet")
        .option("path", f"{out_dir}/quarantine")
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def latest(spark: SparkSession, out_dir: str, keys: Sequence[str]) -> DataFrame:
    """Current value per key: the update of the highest batch id."""
    updates = spark.read.parquet(f"{out_dir}/updates")
    values = [c for c in updates.columns if c not in (*keys, "_batch")]
    picked = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("_batch")).alias("_v"))
    return picked.select(*keys, "_v.*")


# Typed files are compact, so the aggregating stream takes more of them at once.
TYPED_FILES_PER_BATCH = 4 * FILES_PER_BATCH

TYPED_COUNT_SCHEMA = (
    "line_id bigint, mailbox string, received_at timestamp, loaded_at timestamp, label int, "
    "n_features int, positions array<int>, counts array<int>, n_tokens bigint, text_hash bigint, line string, reason string, status string"
)


def parse_count_stream(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, lengths_only: bool = False
) -> str:
    """Parse arriving count lines once into a typed table; returns its folder.

    Valid rows and quarantined lines are written together, with their status,
    through the file sink (exactly-once through its commit log).  One folder for
    each status would have every task sort its rows first.
    Aggregating streams then read compact typed rows instead of raw text: of a
    line's counts, only those that are not zero and the last one.  With
    ``lengths_only``, rows have their number of tokens instead.
    """
    typed = f"{out_dir}/typed"
    parsed = classify_count_lines(read_stream(spark, source_dir, COUNT_LINES_SCHEMA), cells_only=True)
    if lengths_only:
        parsed = parsed.withColumn("n_tokens", row_token_total("counts")).drop("n_features", "positions", "counts")
    q = (
        parsed.writeStream.format("parquet")
        .option("path", typed)
        .option("checkpointLocation", f"{checkpoint_dir}/typed")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return typed


def _count_lines(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, lengths_only: bool = False
) -> DataFrame:
    """Valid typed rows as a stream; invalid lines land in ``<out_dir>/typed`` beside them."""
    typed = parse_count_stream(spark, source_dir, out_dir, checkpoint_dir, lengths_only)
    rows = (
        spark.readStream.schema(TYPED_COUNT_SCHEMA)
        .option("maxFilesPerTrigger", TYPED_FILES_PER_BATCH)
        .parquet(typed)
    )
    return rows.filter(F.col("status") == "valid")


def quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    """Invalid lines seen so far by a count-line stream."""
    return spark.read.parquet(f"{out_dir}/typed").filter(F.col("status") == "invalid").select(
        "line_id", "mailbox", "line", "reason"
    )


def class_statistics(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """Running lines and tokens per class; returns the current totals per scope."""
    rows = _count_lines(spark, source_dir, out_dir, checkpoint_dir, lengths_only=True)
    agg = rows.groupBy(is_spam("label").alias("label")).agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
    )
    _run_updates(agg, out_dir, checkpoint_dir)
    return class_statistics_result(spark, out_dir)


def class_statistics_result(spark: SparkSession, out_dir: str) -> DataFrame:
    cur = latest(spark, out_dir, ["label"])
    wide = cur.agg(
        F.coalesce(F.sum(F.when(F.col("label") == 1, F.col("n_docs"))), F.lit(0)).alias("d1"),
        F.coalesce(F.sum(F.when(F.col("label") == 0, F.col("n_docs"))), F.lit(0)).alias("d0"),
        F.coalesce(F.sum(F.when(F.col("label") == 1, F.col("n_tokens"))), F.lit(0)).alias("t1"),
        F.coalesce(F.sum(F.when(F.col("label") == 0, F.col("n_tokens"))), F.lit(0)).alias("t0"),
    )
    all_docs = F.col("d1") + F.col("d0")

    def prior(n: Column) -> Column:
        return F.when(n > 0, log_ratio(n, all_docs))

    return wide.select(F.inline(F.array(
        F.struct(F.lit("spam").alias("scope"), F.col("d1").cast("bigint").alias("n_docs"),
                 F.col("t1").cast("bigint").alias("n_tokens"), prior(F.col("d1")).alias("log_prior")),
        F.struct(F.lit("ham").alias("scope"), F.col("d0").cast("bigint").alias("n_docs"),
                 F.col("t0").cast("bigint").alias("n_tokens"), prior(F.col("d0")).alias("log_prior")),
        F.struct(F.lit("total").alias("scope"), all_docs.cast("bigint").alias("n_docs"),
                 (F.col("t1") + F.col("t0")).cast("bigint").alias("n_tokens"),
                 F.when(all_docs > 0, F.lit(0.0)).alias("log_prior")),
    )))


def _held_positions(listed: DataFrame) -> DataFrame:
    """``label, feature, total, lines`` of every position, from those that have counts or where lines end."""
    order = Window.partitionBy("label").orderBy("feature")  # one record per position
    held = listed.withColumns({
        "lines": F.sum("ends").over(order.rowsBetween(0, Window.unboundedFollowing)),
        "_position": F.sequence(F.coalesce(F.lag("feature").over(order) + 1, F.lit(0)), F.col("feature")),
    }).withColumn("_position", F.explode("_position"))
    total = F.when(F.col("_position") == F.col("feature"), F.col("total")).otherwise(F.lit(0))
    return held.select("label", F.col("_position").alias("feature"), total.alias("total"), "lines")


def feature_sums(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """Running count sums and line counts per class and position."""
    rows = _count_lines(spark, source_dir, out_dir, checkpoint_dir)
    cells = rows.select(
        is_spam("label").alias("label"), "n_features", F.inline(F.arrays_zip(F.col("positions").alias("feature"), F.col("counts").alias("value")))
    )
    agg = cells.groupBy("label", "feature").agg(
        F.sum(F.col("value").cast("bigint")).alias("total"), F.count_if(F.col("feature") == F.col("n_features") - 1).alias("ends")
    )
    _run_updates(agg, out_dir, checkpoint_dir)
    cur = _held_positions(latest(spark, out_dir, ["label", "feature"]))
    per_class = cur.select(
        F.when(F.col("label") == 1, F.lit("spam")).otherwise(F.lit("ham")).alias("scope"), "feature", "total", "lines"
    )
    total = cur.groupBy("feature").agg(F.sum("total").alias("total"), F.sum("lines").alias("lines")).select(
        F.lit("total").alias("scope"), "feature", "total", "lines"
    )
    return per_class.unionByName(total).select(
        "scope", F.col("feature").cast("int"), F.col("total").cast("bigint"), F.col("lines").cast("bigint"),
        (F.col("total").cast("double") / F.col("lines").cast("double")).alias("mean"),
    )


def nb_evaluation(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
    weights: DataFrame, priors: DataFrame,
) -> DataFrame:
    """Running accuracy of a stored model over arriving lines.

    ``weights`` (``feature, w_spam, w_ham``) and ``priors`` (one row) are
    folded once into a dense vector row and joined to the stream as a static
    broadcast side, so the model is loaded once per query.
    """
    rows = _count_lines(spark, source_dir, out_dir, checkpoint_dir).withColumn("model", F.lit("m"))
    w = weights.withColumn("model", F.lit("m"))
    p = priors.withColumn("model", F.lit("m"))
    scored = bayes.score_counts(rows, w, p, ["model"], method="dense").withColumn("prediction", bayes.predict())
    hit = F.col("prediction") == is_spam("label")
    agg = scored.groupBy().agg(
        F.count_if(hit).alias("correct"), F.count_if(~hit).alias("wrong"), F.count(F.lit(1)).alias("total")
    )
    _run_updates(agg, out_dir, checkpoint_dir)
    cur = latest(spark, out_dir, []).fillna(0)
    return cur.select("correct", "wrong", "total", pct(F.col("correct"), F.col("total")).alias("accuracy_pct"))


def split_writer(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """Route non-blank lines, unchanged, to ``out_dir/lines/split=train|test``."""
    lines = read_stream(spark, source_dir, COUNT_LINES_SCHEMA).filter(~is_blank(F.col("line")))
    routed = lines.select("line_id", "mailbox", "received_at", "loaded_at", "line", split_side("line_id").alias("split"))
    q = (
        routed.writeStream.format("parquet").partitionBy("split").option("compression", "zstd")
        .option("path", f"{out_dir}/lines")
        .option("checkpointLocation", f"{checkpoint_dir}/split")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(f"{out_dir}/lines").select("line_id", "split")


def linear_cost(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
    theta: Sequence[float] = linear.DEFAULT_THETA,
) -> DataFrame:
    parsed = classify_point_lines(read_stream(spark, source_dir, POINT_LINES_SCHEMA))
    _quarantine_stream(
        parsed.filter(F.col("reason").isNotNull()).select("point_id", "source_file", "line", "reason"),
        out_dir, checkpoint_dir,
    )
    valid = parsed.filter(F.col("reason").isNull()).withColumn("y_hat", linear.linear_predict(F.col("features"), theta))
    err = F.col("y_hat") - F.col("y")
    agg = valid.groupBy().agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("y_hat").alias("total"), F.sum(err * err).alias("cost")
    )
    _run_updates(agg, out_dir, checkpoint_dir)
    return latest(spark, out_dir, []).select(
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"), F.coalesce("total", F.lit(0.0)).alias("total"), F.coalesce("cost", F.lit(0.0)).alias("cost")
    )


def utc_day(moment: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86_400).cast("int"))


def daily_class_counts(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """Per receipt day and class: lines, tokens and late arrivals.

    A line counts for its day however late it comes, so no day is ever closed.
    State holds one row per day and class.
    """
    rows = _count_lines(spark, source_dir, out_dir, checkpoint_dir, lengths_only=True)
    rows = rows.filter(F.col("received_at").isNotNull())
    late = (F.col("loaded_at").cast("double") - F.col("received_at").cast("double")) > 24 * 3600
    agg = rows.groupBy(utc_day(F.col("received_at")).alias("day"), is_spam("label").alias("label")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("n_tokens").alias("tokens"), F.count_if(late).alias("late")
    )
    _run_updates(agg, out_dir, checkpoint_dir)
    return latest(spark, out_dir, ["day", "label"]).select(
        "day", "label", F.col("lines").cast("bigint"), F.col("tokens").cast("bigint"), F.col("late").cast("bigint")
    )


def roc_auc(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """Running ROC area per run; a redelivered score_id counts once.

    State holds the seen score ids (for deduplication) and the counts per
    run and distinct score; the area is computed from those counts.
    """
    from mailsieve.operators.ranking import ordered_running_sums

    scores = read_stream(spark, source_dir, FILTER_SCORES_SCHEMA).filter(
        F.col("score").isNotNull() & ~F.isnan("score") & F.col("label").isNotNull()
    )
    unique = scores.dropDuplicates(["score_id"])
    positive = F.col("label") == 1
    agg = unique.groupBy("run", "score").agg(
        F.count_if(positive).alias("pos"), F.count_if(~positive).alias("neg")
    )
    _run_updates(agg, out_dir, checkpoint_dir)
    counts = latest(spark, out_dir, ["run", "score"])
    cum = ordered_running_sums(counts, ["run"], "score", ["pos", "neg"], descending=True)
    credit = F.col("neg").cast("double") * (F.col("cum_pos").cast("double") - F.col("pos").cast("double") / 2)
    out = cum.groupBy("run").agg(
        F.sum("pos").cast("bigint").alias("positives"), F.sum("neg").cast("bigint").alias("negatives"),
        F.sum(credit).alias("_c"),
    )
    pairs = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return out.select("run", "positives", "negatives", F.try_divide(F.col("_c"), pairs).alias("auc"))
