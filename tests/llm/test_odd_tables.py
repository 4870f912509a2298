"""Every operator on tables with nulls, repeated rows, no rows, and extra columns named like its own."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mailsieve.llm import chat, decontamination, html_content, jobs, line_dedup, mixing, neighbours, simhash, substring_dedup

# Names that the operators use for columns of their own.
CLASHING = (
    "id", "code", "at", "lines", "window", "size", "draws", "words", "taken", "target", "range", "offset", "print", "bucket",
    "fingerprint", "component_id", "n_words", "n_removed", "spans", "score", "rank", "list", "asks", "vector", "o", "c", "m", "key",
)


def odd_documents(spark, schema: str = "doc_id long, text string, lang string, source string, n_chars long"):
    long = "word " * 50_000
    rows = [
        (None, None, None, None, None), (None, "a b c", None, None, 5), (1, "", "en", "s", 0), (1, "", "en", "s", 0),
        (2, "a b c", "en", "s", None), (3, long, "en", None, len(long)), (4, long, None, "s", 1), (5, " \n\n\n\n ", "en", "t", 6),
    ]
    return spark.createDataFrame(rows, schema)


def with_clashes(table):
    return table.select("*", *[F.lit("other").alias(name) for name in CLASHING if name not in table.columns])


OPERATORS = {
    "lines": lambda spark, docs: line_dedup.remove_repeated_lines(docs),
    "near copies": lambda spark, docs: simhash.near_duplicate_groups(docs),
    "mixture": lambda spark, docs: mixing.plan_mixture(docs),
    "passages": lambda spark, docs: substring_dedup.remove_repeated_passages(docs),
    "test items": lambda spark, docs: docs.select(
        "doc_id", decontamination.overlap_with(spark, F.col("text"), docs.filter("length(text) < 99"), "doc_id").alias("found")
    ),
    "pages": lambda spark, docs: docs.select("doc_id", html_content.fit_content_model([]).extract(F.col("text")).alias("main")),
}


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=list(OPERATORS))
def test_each_row_has_one_result(spark, operator):
    plain = odd_documents(spark)
    clashing = with_clashes(plain)
    own = operator(spark, plain)
    shown = [c for c in own.columns if c not in plain.columns or c == "doc_id"]
    want = sorted(map(str, own.select(shown).collect()))
    assert len(want) == plain.count()
    assert sorted(map(str, operator(spark, clashing).select(shown).collect())) == want
    assert operator(spark, clashing.limit(0)).count() == 0


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES], ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stages_carry_clashing_columns_along(spark, sf001, stage):
    docs = with_clashes(odd_documents(spark))
    kept = stage(spark, docs, sf001)
    assert kept.columns[:len(docs.columns)] == docs.columns
    assert all(row[name] == "other" for row in kept.collect() for name in CLASHING if name != "n_removed")
    assert stage(spark, docs.limit(0), sf001).count() == 0


def test_repeated_rows_are_read_as_planned(spark):
    rows = [(1, "a b c", "s"), (1, "a b c", "s"), (None, "d e", "s"), (None, "d e", "s"), (2, None, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.plan_mixture(docs, total_share=1.0, schedule=[(1.0, 1.0)])
    assert sorted(r["text"] for r in mixing.mixed_documents(docs, plan).collect()) == ["a b c", "a b c", "d e", "d e"]


def test_neighbours_with_clashing_columns_and_repeated_ids(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [2.0, 0.0]), (None, [9.0, 9.0]), (4, []), (5, None)]
    table = with_clashes(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = neighbours.nearest_by_inner_product(table, F.col("vec_id") == 1).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(1, 1, 2, 2.0), (1, 2, 3, 2.0)]


def test_conversations_with_nulls_repeats_and_no_rows(spark):
    rows = [(1, 0, "user", None), (1, 1, "assistant", "yes"), (1, 1, "assistant", "yes"), (None, None, None, None), (2, None, "assistant", "")]
    turns = with_clashes(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    formatted = chat.format_conversations(chat.reply_chains(turns), branches=1)
    got = {r["conv_id"]: chat.read_turns(r["formatted"]) for r in formatted.collect()}
    assert got == {1: [("user", ""), ("assistant", "yes"), ("assistant", "yes")], None: [("", "")], 2: [("assistant", "")]}
    assert chat.format_conversations(chat.reply_chains(turns.limit(0))).count() == 0


def test_classifiers_learn_from_tables_with_nulls(spark, tmp_path):
    docs = with_clashes(odd_documents(spark))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(None, None, None), (1, 1, 0), (2, None, 1), (2, 0, 0), (9, 1, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for job in (jobs.document_quality, jobs.toxic_documents):
        scored = job(spark, str(tmp_path))
        assert scored.filter("score between 0 and 1").count() == docs.count()
