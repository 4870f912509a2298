"""Each job against its reference SQL (DuckDB) on the sf0.01 tables."""

from __future__ import annotations

import pytest

from mailsieve.plans import count_stats, holdout, regression, scores, stored_model
from tests.compare import assert_same_rows

CASES = [
    (count_stats.scan_count_lines, count_stats.SCAN_COUNT_LINES_SQL),
    (count_stats.mail_token_totals, count_stats.MAIL_TOKEN_TOTALS_SQL),
    (count_stats.class_doc_counts, count_stats.CLASS_DOC_COUNTS_SQL),
    (count_stats.class_token_totals, count_stats.CLASS_TOKEN_TOTALS_SQL),
    (count_stats.feature_sums, count_stats.FEATURE_SUMS_SQL),
    (count_stats.feature_means, count_stats.FEATURE_MEANS_SQL),
    (count_stats.feature_stddevs, count_stats.FEATURE_STDDEVS_SQL),
    (count_stats.class_log_priors, count_stats.CLASS_LOG_PRIORS_SQL),
    (count_stats.feature_log_shares, count_stats.FEATURE_LOG_SHARES_SQL),
    (count_stats.token_reconciliation, count_stats.TOKEN_RECONCILIATION_SQL),
    (count_stats.top_features_by_count, count_stats.TOP_FEATURES_BY_COUNT_SQL),
    (count_stats.bernoulli_counts, count_stats.BERNOULLI_COUNTS_SQL),
    (stored_model.nb_scores_with_priors, stored_model.NB_SCORES_WITH_PRIORS_SQL),
    (stored_model.nb_outcome_counts, stored_model.NB_OUTCOME_COUNTS_SQL),
    (stored_model.nb_confusion_matrix, stored_model.NB_CONFUSION_MATRIX_SQL),
    (stored_model.compare_stored_models, stored_model.COMPARE_STORED_MODELS_SQL),
    (stored_model.scan_model_weights, stored_model.SCAN_MODEL_WEIGHTS_SQL),
    (holdout.split_count_lines, holdout.SPLIT_COUNT_LINES_SQL),
    (holdout.holdout_nb_accuracy, holdout.HOLDOUT_NB_ACCURACY_SQL),
    (regression.linear_model_predictions, regression.LINEAR_MODEL_PREDICTIONS_SQL),
    (regression.linear_prediction_sum, regression.LINEAR_PREDICTION_SUM_SQL),
    (regression.linear_squared_error, regression.LINEAR_SQUARED_ERROR_SQL),
    (scores.roc_auc, scores.ROC_AUC_SQL),
    (scores.score_run_accuracy, scores.SCORE_RUN_ACCURACY_SQL),
    (scores.roc_curve, scores.ROC_CURVE_SQL),
    (stored_model.nb_predictions, stored_model.NB_PREDICTIONS_SQL),
    (stored_model.nb_scores_without_priors, stored_model.NB_SCORES_WITHOUT_PRIORS_SQL),
    (stored_model.evaluate_nb_with_priors, stored_model.EVALUATE_NB_WITH_PRIORS_SQL),
    (stored_model.mail_feature_evidence, stored_model.MAIL_FEATURE_EVIDENCE_SQL),
    (count_stats.multinomial_log_weights, count_stats.MULTINOMIAL_LOG_WEIGHTS_SQL),
    (count_stats.bernoulli_conditionals, count_stats.BERNOULLI_CONDITIONALS_SQL),
    (regression.scan_point_lines, regression.SCAN_POINT_LINES_SQL),
    (holdout.duplicate_lines_across_split, holdout.DUPLICATE_LINES_ACROSS_SPLIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck, sf001, job, sql):
    df = job(spark, sf001)
    got = df.collect()
    expected = duck.execute(sql).fetchall()
    assert_same_rows(got, expected, df.columns, rel=1e-9, abs_=1e-7)
