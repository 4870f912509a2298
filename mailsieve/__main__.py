"""Command line for the batch jobs.

    python -m mailsieve split      --input count_lines.parquet --output out/split
    python -m mailsieve train      --input count_lines.parquet --output out/model
    python -m mailsieve evaluate   --input count_lines.parquet --output out/eval \\
                                   --prob-spam M/PROBSPAM --prob-ham M/PROBHAM [--stats M/STATS]
    python -m mailsieve bernoulli  --input ... --output ... --prob-spam ... --prob-ham ... --stats ... --mean ...
    python -m mailsieve holdout    --input count_lines.parquet --output out/holdout
    python -m mailsieve regression --input point_lines.parquet --output out/linear
    python -m mailsieve fit-linear --input point_lines.parquet --output out/linear
    python -m mailsieve cv-roc     --input arff_lines.parquet --output out/roc [--file train.arff]
    python -m mailsieve tree       --input arff_lines.parquet --output out/tree [--file train.arff] [--test-file test.arff]

    python -m mailsieve test-linear --input csv-folder --output out/linear
    python -m mailsieve cross-site --input arff-folder --output out/sites

With ``--text``, jobs read folders of plain text files instead of tables: count
lines, CSV lines or ``.arff`` files.  Split then writes text folders ``train`` and
``test`` that train and evaluate read.  The last two jobs always read text.

Each run writes a new committed run folder under ``--output`` and prints it.
The Spark session comes from the environment (``spark-submit`` settings);
``spark.checkpoint.dir`` must name a shared folder on a cluster.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from mailsieve.plans import batch_jobs


def main(argv: list[str] | None = None) -> str:
    p = argparse.ArgumentParser(prog="mailsieve")
    p.add_argument("job", choices=["split", "train", "evaluate", "bernoulli", "holdout", "regression", "fit-linear", "test-linear", "cv-roc", "tree", "cross-site"])
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--prob-spam")
    p.add_argument("--prob-ham")
    p.add_argument("--stats")
    p.add_argument("--mean")
    p.add_argument("--file", default="train.arff")
    p.add_argument("--test-file", default="test.arff")
    p.add_argument("--text", action="store_true")
    a = p.parse_args(argv)
    spark = SparkSession.builder.appName(f"mailsieve-{a.job}").getOrCreate()
    if a.job == "split":
        run = (batch_jobs.split_text_job if a.text else batch_jobs.split_job)(spark, a.input, a.output)
    elif a.job == "train":
        run = batch_jobs.train_nb_model_job(spark, a.input, a.output, a.text)
    elif a.job == "evaluate":
        run = batch_jobs.evaluate_nb_job(spark, a.input, a.output, a.prob_spam, a.prob_ham, a.stats, a.text)
    elif a.job == "bernoulli":
        run = batch_jobs.bernoulli_job(spark, a.input, a.output, a.prob_spam, a.prob_ham, a.stats, a.mean, a.text)
    elif a.job == "holdout":
        run = batch_jobs.holdout_job(spark, a.input, a.output)
    elif a.job == "regression":
        run = batch_jobs.linear_predictions_job(spark, a.input, a.output, text=a.text)
    elif a.job == "fit-linear":
        run = batch_jobs.fit_linear_job(spark, a.input, a.output)
    elif a.job == "test-linear":
        run = batch_jobs.fit_and_test_linear_job(spark, a.input, a.output)
    elif a.job == "tree":
        run = batch_jobs.tree_job(spark, a.input, a.output, a.file, a.test_file, a.text)
    elif a.job == "cross-site":
        run = batch_jobs.cross_site_job(spark, a.input, a.output)
    else:
        run = batch_jobs.cross_validated_roc_job(spark, a.input, a.output, a.file, a.text)
    print(run)
    return run


if __name__ == "__main__":
    main()
