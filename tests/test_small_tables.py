"""Jobs over a small folder of made-up tables, against plain Python."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import random

import pytest

from mailsieve.operators.linear import DEFAULT_THETA
from mailsieve.plans import count_stats, holdout, regression, scores, stored_model
from mailsieve.plans.scores import FILTER_SCORES_SCHEMA
from mailsieve.sources.count_lines import COUNT_LINES_SCHEMA
from mailsieve.sources.model_files import MODEL_LINES_SCHEMA
from mailsieve.sources.point_lines import POINT_LINES_SCHEMA

MODEL = stored_model.DEFAULT_MODEL
RNG = random.Random(12)
MAILS = []
for number in range(300):
    label = RNG.choice([0, 1, 1])
    MAILS.append((number, RNG.choice(["a", "b", None]), [RNG.choice([0, 0, 1, 2 + 3 * label]), RNG.choice([0, 1, 4 - 3 * label]), RNG.choice([0, 1])], label))
WEIGHTS = {0: (-0.3, -1.4), 1: (-1.5, -0.2), 2: (None, -math.inf)}  # spam, ham
MEANS = {0: (1.0, 2.0, 1.5), 1: (0.5, 0.25, 0.375)}  # ham, spam, total
POINTS = [(k, "ab"[k % 2], f"{k},{k % 5},1") for k in range(40)] + [(40, "a", "n/a"), (41, "b", "")]
SCORES = [(k, "cv10-x", k % 3, round(RNG.random(), 1), k % 2) for k in range(90)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    path, now = tmp_path_factory.mktemp("tables"), dt.datetime(2026, 5, 1)
    model = [("STATS", f"{k}\t{v}") for k, v in {
        "spamEmails": "6.0", "hamEmails": "4.0", "spamTokens": "60.0", "hamTokens": "20.0", "P(spam)": "-0.5", "P(ham)": "-0.9"}.items()]
    for at, file in enumerate(("PROBSPAM", "PROBHAM")):
        shown = {None: "NaN", -math.inf: "-Infinity"}
        model += [(file, f"{k}\t{shown.get(w[at], w[at])}") for k, w in WEIGHTS.items()]
    for file in ("MEAN", "STDDEV"):
        model += [(file, f"{k}\t{MEANS[k][scope]}") for scope in range(3) for k in MEANS]
    made = {
        "count_lines": ([(n, box, now, now, " ".join(map(str, [*counts, label]))) for n, box, counts, label in MAILS], COUNT_LINES_SCHEMA),
        "model_lines": ([(n, MODEL, file, line) for n, (file, line) in enumerate(model)], MODEL_LINES_SCHEMA),
        "point_lines": (POINTS, POINT_LINES_SCHEMA),
        "filter_scores": ([(*row, now) for row in SCORES], FILTER_SCORES_SCHEMA),
    }
    for name, (rows, schema) in made.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_accuracy_by_mailbox(spark, tables):
    want = {}
    for _, box, counts, label in MAILS:
        score = [prior + sum(c * WEIGHTS[k][at] for k, c in enumerate(counts) if c and WEIGHTS[k][at] is not None) for at, prior in enumerate((-0.5, -0.9))]
        lines, correct = want.get(box, (0, 0))
        want[box] = (lines + 1, correct + (label == (0 if score[1] > score[0] else 1)))
    got = {r["mailbox"]: (r["lines"], r["correct"]) for r in stored_model.nb_accuracy_by_mailbox(spark, tables).collect()}
    assert got == want


def test_stored_statistics_and_moments(spark, tables):
    stats = {r["label"]: tuple(r)[2:] for r in stored_model.scan_model_stats(spark, tables).collect()}
    assert stats == {1: (6, 60, -0.5), 0: (4, 20, -0.9)}
    moments = {(r["scope"], r["feature"]): (r["mean"], r["stddev"]) for r in stored_model.scan_model_moments(spark, tables).collect()}
    assert moments == {(scope, k): (m[at], m[at]) for k, m in MEANS.items() for at, scope in enumerate(("ham", "spam", "total"))}


def test_counts_above_the_stored_mean(spark, tables):
    got = {tuple(r) for r in count_stats.binarize_counts_at_mean(spark, tables).collect()}
    assert got == {(n, k, counts[k], counts[k] > MEANS[k][2]) for n, _, counts, _ in MAILS for k in MEANS}


def test_accuracy_for_several_smoothing_strengths(spark, tables):
    def is_test(number: int) -> bool:
        return int(hashlib.md5(f"1:{number}".encode()).hexdigest()[:8], 16) < 0.1 * 2**32

    train, test = ([m for m in MAILS if is_test(m[0]) == side] for side in (False, True))
    got = {r["alpha"]: r["correct"] for r in holdout.alpha_sweep_accuracy(spark, tables, (0.5, 100.0)).collect()}
    for alpha, correct in got.items():
        sums = [[sum(m[2][k] for m in train if m[3] == label) + alpha for k in range(3)] for label in (1, 0)]
        hits = 0
        for _, _, counts, label in test:
            score = [
                math.log(sum(m[3] == c for m in train) / len(train))
                + sum(n * math.log(sums[at][k] / (sums[0][k] + sums[1][k])) for k, n in enumerate(counts))
                for at, c in enumerate((1, 0))
            ]
            hits += label == (0 if score[1] > score[0] else 1)
        assert correct == hits
    assert len(got) == 2 and len(test) > 10


def test_approximate_queries_are_exact_on_small_tables(spark, tables):
    texts = {(r["scope"], r["mailbox"]): (r["lines"], r["distinct_texts"]) for r in holdout.approx_distinct_line_texts(spark, tables).collect()}
    for box in ("a", "b", None):
        own = [tuple([*m[2], m[3]]) for m in MAILS if m[1] == box]
        assert texts["mailbox", box] == (len(own), pytest.approx(len(set(own)), abs=1))
    for r in holdout.approx_mail_length_quantiles(spark, tables).collect():
        lengths = sorted(sum(m[2]) for m in MAILS if m[3] == r["label"])
        assert (r["n"], r["value"]) == (len(lengths), lengths[math.ceil(r["q"] * len(lengths)) - 1])


def test_linear_error_by_file(spark, tables):
    got = {r["source_file"]: tuple(r)[1:] for r in regression.linear_error_by_file(spark, tables).collect()}
    for file in "ab":
        rows = [list(map(float, line.split(","))) for k, f, line in POINTS if f == file and k < 40]
        errors = [(DEFAULT_THETA[0] + DEFAULT_THETA[1] * x + DEFAULT_THETA[2] * z, y) for y, x, z in rows]
        assert got[file] == (20, int(file == "a"), pytest.approx(sum(p for p, _ in errors)), pytest.approx(sum((p - y) ** 2 for p, y in errors)))


def test_area_by_fold(spark, tables):
    got = {r["fold"]: r["auc"] for r in scores.roc_auc_by_fold(spark, tables).collect()}
    for fold in range(3):
        spam, ham = ([s for _, _, f, s, y in SCORES if f == fold and y == label] for label in (1, 0))
        assert got[fold] == pytest.approx(sum((a > b) + (a == b) / 2 for a in spam for b in ham) / len(spam) / len(ham))
