"""mailsieve: spam-filter training and evaluation as Spark DataFrame jobs.

The package reads labelled mail in the raw text forms a filtering team keeps
(token-count lines, regression CSV lines, ARFF attribute files, stored model
files, scored mail), trains and scores naive Bayes models, evaluates linear
models, cross-validates, draws ROC curves and grows decision trees.  Every
job is a DataFrame plan: Catalyst decides the physical strategy, the models
are small aggregates, and no row-sized data passes through the driver.

Layout:

* ``sources``   -- readers that turn raw lines into typed rows plus a
  quarantine of lines that do not parse.
* ``functions`` -- column expressions shared by many jobs (hashing, parsing,
  guarded logarithms).
* ``operators`` -- DataFrame -> DataFrame building blocks (feature
  statistics, naive Bayes, ranking, trees, ...).
* ``plans``     -- end-to-end jobs over a folder of tables: each takes
  ``(spark, tables_dir)`` and returns a DataFrame, and the batch entry points
  that write their outputs.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
