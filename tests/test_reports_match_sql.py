"""Check that every report expressible in SQL returns the same columns and rows as its DuckDB reference query."""

import pytest

from paysieve.plans import (
    daily,
    exploration,
    exploration_sql,
    ledgers,
    ledgers_sql,
    quality,
    quality_sql,
    review,
    review_sql,
    scoring,
    scoring_sql,
    service,
    service_sql,
)
from paysieve.streaming import metrics, metrics_sql
from tests.helpers import assert_same_rows

REFERENCE_SQL = {
    exploration.table_shapes: exploration_sql.TABLE_SHAPES,
    exploration.class_balance: exploration_sql.CLASS_BALANCE,
    exploration.describe_numeric: exploration_sql.DESCRIBE_NUMERIC,
    exploration.null_profile: exploration_sql.NULL_PROFILE,
    exploration.null_filter: exploration_sql.NULL_FILTER,
    exploration.key_integrity: exploration_sql.KEY_INTEGRITY,
    exploration.column_cardinality: exploration_sql.COLUMN_CARDINALITY,
    exploration.fraud_rate_by_category: exploration_sql.FRAUD_RATE_BY_CATEGORY,
    exploration.card_fraud_profile: exploration_sql.CARD_FRAUD_PROFILE,
    exploration.card_velocity: exploration_sql.CARD_VELOCITY,
    exploration.unseen_categories: exploration_sql.UNSEEN_CATEGORIES,
    exploration.numeric_drift: exploration_sql.NUMERIC_DRIFT,
    scoring.score_table: scoring_sql.PREDICTIONS,
    scoring.predict: scoring_sql.TRAINING_SCORES,
    daily.score_days_incrementally: scoring_sql.PREDICTIONS_BY_DAY,
    quality.roc_auc: quality_sql.ROC_AUC,
    quality.roc_curve: quality_sql.ROC_CURVE,
    quality.weighted_f1: quality_sql.WEIGHTED_F1,
    quality.threshold_sweep: quality_sql.THRESHOLD_SWEEP,
    quality.score_calibration: quality_sql.SCORE_CALIBRATION,
    quality.segment_quality: quality_sql.SEGMENT_QUALITY,
    quality.weekly_quality: quality_sql.WEEKLY_QUALITY,
    quality.label_delay: quality_sql.LABEL_DELAY,
    quality.score_drift: quality_sql.SCORE_DRIFT,
    quality.boosting_round_curve: quality_sql.BOOSTING_CURVE,
    quality.retired_versus_deployed: quality_sql.RETIRED_VERSUS_DEPLOYED,
    review.review_queue: review_sql.REVIEW_QUEUE,
    review.review_cutoffs: review_sql.REVIEW_CUTOFFS,
    review.flag_reasons: review_sql.FLAG_REASONS,
    review.card_risk_summary: review_sql.CARD_RISK_SUMMARY,
    service.request_counts: service_sql.REQUEST_COUNTS,
    service.latency_histogram: service_sql.LATENCY_HISTOGRAM,
    service.metric_scrapes: service_sql.METRIC_SCRAPES,
    service.score_histogram: service_sql.SCORE_HISTOGRAM,
    service.parse_service_log: service_sql.LOG_ENTRIES,
    service.log_error_digest: service_sql.LOG_ERROR_DIGEST,
    service.scoring_failure_rate: service_sql.SCORING_FAILURE_RATE,
    ledgers.upsert_labels: ledgers_sql.LABEL_TABLE,
    metrics.running_metrics: metrics_sql.RUNNING_METRICS,
    metrics.hourly_traffic_stream: metrics_sql.HOURLY_TRAFFIC,
}


@pytest.mark.parametrize("report", REFERENCE_SQL, ids=lambda report: report.__name__)
def test_report_matches_sql(spark, duck, tables, report):
    expected = duck.sql(REFERENCE_SQL[report])
    actual = report(spark, tables)
    assert actual.columns == expected.columns
    assert_same_rows(actual, expected.fetchall())
