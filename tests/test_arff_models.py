"""ARFF parsing, mixed naive Bayes and tree split search on a small file.

The ARFF file below is made up for the tests.
"""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailsieve.operators import mixed_bayes as mnb
from mailsieve.sources import arff

ARFF = """% comment
@relation mail
@attribute links numeric
@attribute sender {a,b,c,d,e}
@attribute class {spam,ham}
@data
1,a,ham
2,a,ham
3, b ,ham
4,c,spam
% a comment among the data

5,'b',ham
6,c,spam
7,d,spam
8,d,spam
9,e,spam
x,a,ham
3,z,spam
4,a
?,a,?""".split("\n")


@pytest.fixture(scope="module")
def table(spark):
    rows = [(i, "t.arff", line) for i, line in enumerate(ARFF)]
    lines = spark.createDataFrame(rows, "line_id bigint, file string, line string")
    return arff.load_arff(lines), lines


def test_schema_and_quarantine(table):
    t, lines = table
    schema = arff.arff_schema(lines).orderBy("position").collect()
    assert [(r["name"], r["kind"]) for r in schema] == [("links", "numeric"), ("sender", "nominal"), ("class", "nominal")]
    assert schema[1]["domain"] == ["a", "b", "c", "d", "e"] and schema[0]["relation"] == "mail"
    assert t.rows.count() == 10
    assert {r["line"] for r in t.invalid.collect()} == {"x,a,ham", "3,z,spam", "4,a"}
    missing = t.rows.filter(F.col("class").isNull()).first()
    assert missing["links"] is None and missing["sender"] == "a"


def test_mixed_naive_bayes(spark, table):
    t, _ = table
    known = t.rows.filter(F.col("class").isNotNull())
    model = mnb.model_row(t, *mnb.sufficient_stats(t, known))
    probe = spark.createDataFrame([(100, 5.0, "c"), (101, None, "c")], "line_id bigint, links double, sender string")
    scored = {r["line_id"]: r for r in mnb.score(t, probe.withColumn("class", F.lit(None).cast("string")), model)
              .select("line_id", mnb.posterior(t, "spam").alias("p")).collect()}
    assert scored[100]["p"] == pytest.approx(0.842245, abs=1e-6)
    assert scored[101]["p"] == pytest.approx(0.771429, abs=1e-6)
