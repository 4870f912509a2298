"""Lines of text files, numbered in file order even where a file is read in several pieces.

Spark cuts large files into blocks and reads them in any order.  A line's
number is its block's first byte plus its place in the block.  A block has no more
lines than bytes, so numbers rise through the file and never meet; they
leave gaps.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsieve import runtime

# How a path begins; some file systems write one slash after the colon, some three.
SCHEME = "^([a-z0-9]+:)/+"
# Largest table of file blocks (one row each) sent to every task.
BLOCKS_BROADCAST_LIMIT = 1_000_000


def read_numbered_text(spark: SparkSession, path: str) -> DataFrame:
    """``file, line_id, line`` of the text files below a folder; only a newline ends a line.

    ``file`` is the file's path below the folder, or its name if ``path`` is the file itself.
    Lines are stored once on the way, so that every later use sees the same numbers.
    """
    folder = re.sub(SCHEME, r"\1/", runtime.listed_uri(spark, path)) + "/"
    full = F.regexp_replace("_metadata.file_path", SCHEME, "$1/")
    name = F.when(full.startswith(folder), F.substr(full, F.lit(len(folder) + 1))).otherwise(F.substring_index(full, "/", -1))
    text = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))).alias("file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_at"), F.col("value").alias("line"),
    )
    lines = runtime.pin(text)
    blocks = runtime.pin(lines.groupBy("file", "_block").agg(F.min("_at").alias("_first")))
    blocks = runtime.maybe_broadcast(blocks, blocks.count(), BLOCKS_BROADCAST_LIMIT)
    # A line that begins right at a border belongs to the block before it.
    number = F.col("_block") + (F.col("_block") > 0).cast("long") + F.col("_at") - F.col("_first")
    return lines.join(blocks, ["file", "_block"]).select("file", number.alias("line_id"), "line")
