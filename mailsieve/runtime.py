"""Where intermediate tables live, and how job outputs are committed.

Intermediate tables (typed rows parsed once from raw text, tree levels,
per-fold statistics) go under the session's ``spark.checkpoint.dir``, which on
a cluster must name a shared folder.  Only a local session without that
setting gets a private scratch folder.

Job outputs are committed run by run: each run writes into its own
``run-<time>-<id>`` folder under the output location and marks it complete at
the end.  Readers take the newest complete run, so a rerun after a stop
replaces the previous result without duplicating it and without deleting
anything it did not write itself.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

COMMIT_MARKER = "_COMMITTED"


def work_dir(spark: SparkSession) -> str:
    """Shared folder for intermediate tables: the session's checkpoint folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="mailsieve-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def listed_uri(spark: SparkSession, path: str) -> str:
    """An existing path the way file listings, and so Spark's file names, begin."""
    fs, hpath = _hadoop_path(spark, path)
    return fs.getFileStatus(hpath).getPath().toUri().toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hpath = _hadoop_path(spark, path)
    fs.create(hpath, True).close()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def source_fingerprint(spark: SparkSession, path: str) -> str:
    """Short digest of a file or folder's listing (names, sizes, times)."""
    fs, hpath = _hadoop_path(spark, path)
    digest = hashlib.sha1(path.encode())
    if fs.exists(hpath):
        it = fs.listFiles(hpath, True)
        entries = []
        while it.hasNext():
            st = it.next()
            entries.append(f"{st.getPath()}|{st.getLen()}|{st.getModificationTime()}")
        for e in sorted(entries):
            digest.update(e.encode())
    return digest.hexdigest()[:16]


def materialize(spark: SparkSession, df: DataFrame, name: str, key: str) -> DataFrame:
    """Write ``df`` once as Parquet under the work folder and read it back.

    A later call with the same ``name`` and ``key`` in the same session reuses
    the written table, so expensive parses run once per input.
    """
    path = f"{work_dir(spark).rstrip('/')}/{name}-{key}"
    if not path_exists(spark, f"{path}/{COMMIT_MARKER}"):
        df.write.mode("overwrite").parquet(path)
        touch(spark, f"{path}/{COMMIT_MARKER}")
    return spark.read.parquet(path)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the work folder, for one job's own tables."""
    return f"{work_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def new_run_dir(out_dir: str) -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{out_dir.rstrip('/')}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def commit_run(spark: SparkSession, run_dir: str) -> None:
    touch(spark, f"{run_dir}/{COMMIT_MARKER}")


def latest_run(spark: SparkSession, out_dir: str) -> str:
    """Newest committed run folder under ``out_dir``."""
    runs = sorted(
        d for d in list_dirs(spark, out_dir)
        if d.startswith("run-") and path_exists(spark, f"{out_dir.rstrip('/')}/{d}/{COMMIT_MARKER}")
    )
    if not runs:
        raise FileNotFoundError(f"no committed run under {out_dir}")
    return f"{out_dir.rstrip('/')}/{runs[-1]}"


def pin(df: DataFrame) -> DataFrame:
    """Compute a small aggregate once and cut its lineage (reliable checkpoint).

    Used for model-sized tables (weights, thresholds, per-fold statistics)
    that are both size-checked and joined, so the data pass behind them runs
    once.  The checkpoint lands in the shared work folder.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def maybe_broadcast(small: DataFrame, n_rows: int, limit: int) -> DataFrame:
    """Broadcast ``small`` only when its counted size is under ``limit`` rows."""
    from pyspark.sql import functions as F

    return F.broadcast(small) if n_rows <= limit else small
