"""DuckDB SQL equivalents of the ``quality`` reports."""

from paysieve.plans.inputs_sql import (
    AUC,
    CURRENT_LABELS,
    N_FLAGGED,
    N_FRAUD,
    N_HONEST,
    TEST,
    TRAIN,
    count_where,
    scoring_ctes,
    with_ranks,
)
from paysieve.plans.ledgers_sql import LABEL_TABLE
from paysieve.plans.service_sql import LOG_ENTRIES

_BANDS = "(SELECT unnest([1, 2, 3, 4, 5, 6]) AS band, unnest([0.1, 0.25, 0.5, 0.75, 0.9, 1]::DOUBLE[]) AS upper_bound)"
_BAND = f"(SELECT min(band) FROM {_BANDS} WHERE p <= upper_bound)"

ROC_AUC = f"""{scoring_ctes(TRAIN)}
SELECT {N_FRAUD} AS n_fraud, {N_HONEST} AS n_honest, {AUC} AS auc FROM {with_ranks("scored")}
"""

ROC_CURVE = f"""{scoring_ctes(TRAIN)},
ranked AS (
    SELECT p AS cutoff, row_number() OVER falling AS place, count(*) OVER () AS n_rows,
        {N_FRAUD} OVER falling / nullif({N_FRAUD} OVER (), 0) AS tpr,
        {N_HONEST} OVER falling / nullif({N_HONEST} OVER (), 0) AS fpr
    FROM scored WINDOW falling AS (ORDER BY p DESC)
)
SELECT point_no::INT AS point_no, n_rows, cutoff, tpr, fpr
FROM range(1, 1001) points(point_no) JOIN ranked ON place = (n_rows * point_no + 999) // 1000
"""

WEIGHTED_F1 = f"""{scoring_ctes(TRAIN)},
classes AS (
    SELECT label, {count_where("isFraud = label")} AS n_actual, {count_where("(p > 0.5)::INT = label")} AS n_predicted,
        {count_where("isFraud = label AND (p > 0.5)::INT = label")} AS n_correct,
        coalesce(2 * n_correct / nullif(n_actual + n_predicted, 0), 0) AS class_f1
    FROM (SELECT isFraud, p, unnest([0, 1]) AS label FROM scored) GROUP BY label
)
SELECT *, sum(n_actual * class_f1) OVER () / sum(n_actual) OVER () AS weighted_f1 FROM classes
"""

THRESHOLD_SWEEP = f"""{scoring_ctes(TRAIN)},
cut AS (
    SELECT isFraud, p, nullif(TransactionAmt, 'nan') AS amount, unnest(range(1, 100))::INT AS cutoff_pct FROM scored
)
SELECT cutoff_pct, {count_where("flagged AND isFraud = 1")} AS tp, {count_where("flagged AND isFraud = 0")} AS fp,
    {N_FRAUD} - tp AS fn, {N_HONEST} - fp AS tn,
    tp / nullif(tp + fp, 0) AS fraud_precision, tp / nullif(tp + fn, 0) AS fraud_recall,
    coalesce(sum(amount) FILTER (flagged AND isFraud = 1), 0) AS caught_amount,
    coalesce(sum(amount) FILTER (flagged AND isFraud = 0), 0) AS blocked_amount
FROM (SELECT *, p > cutoff_pct / 100 AS flagged FROM cut) GROUP BY cutoff_pct
"""

SCORE_CALIBRATION = f"""{scoring_ctes(TRAIN)}
SELECT band, upper_bound, count(p) AS n_rows, {N_FRAUD} AS n_fraud, avg(p) AS mean_probability,
    avg(isFraud) AS fraud_rate, avg((p - isFraud) ** 2) AS brier
FROM {_BANDS} LEFT JOIN (SELECT p, isFraud, {_BAND} AS band FROM scored) USING (band) GROUP BY ALL
"""

_F1_TERMS = " + ".join(
    f"""coalesce({count_where(f"isFraud = {label}")} * 2 * {count_where(f"isFraud = {label} AND (p > 0.5)::INT = {label}")}
        / nullif({count_where(f"isFraud = {label}")} + {count_where(f"(p > 0.5)::INT = {label}")}, 0), 0)"""
    for label in (0, 1)
)

SEGMENT_QUALITY = f"""{scoring_ctes(TRAIN)},
segments AS (
    FROM (SELECT isFraud, p, ProductCD, card4, card6, DeviceType FROM scored)
    UNPIVOT INCLUDE NULLS (category FOR column_name IN (ProductCD, card4, card6, DeviceType))
)
SELECT column_name, category, count(*) AS n_rows, {N_FRAUD} AS n_fraud, {N_FLAGGED} AS n_flagged, {AUC} AS auc,
    ({_F1_TERMS}) / count(*) AS f1
FROM {with_ranks("segments", "column_name, category")} GROUP BY ALL
"""

WEEKLY_QUALITY = f"""{scoring_ctes(TEST)},
weeks AS (
    SELECT floor(TransactionDT / 604800)::BIGINT AS week_no, p, isFraud
    FROM scored LEFT JOIN {CURRENT_LABELS} USING (TransactionID)
)
SELECT week_no, count(*) AS n_rows, count(isFraud) AS n_labelled, {N_FRAUD} AS n_fraud,
    {count_where("p > 0.5 AND isFraud = 1")} AS tp, {count_where("p > 0.5 AND isFraud = 0")} AS fp, {AUC} AS auc
FROM {with_ranks("weeks", "week_no")} GROUP BY week_no
"""

LABEL_DELAY = f"""
SELECT floor(TransactionDT / 604800)::BIGINT AS week_no, count(*) AS n_transactions, count(isFraud) AS n_labelled,
    {count_where("overturned")} AS n_overturned,
    list(wait ORDER BY wait NULLS LAST)[(count(wait) + 1) // 2] AS median_wait_hours,
    list(wait ORDER BY wait NULLS LAST)[(9 * count(wait) + 9) // 10] AS p90_wait_hours
FROM (
    SELECT *, floor((epoch(first_reported_at - TIMESTAMP '2025-01-06') - TransactionDT) / 3600)::BIGINT AS wait
    FROM test_transaction LEFT JOIN ({LABEL_TABLE}) USING (TransactionID)
) GROUP BY week_no
"""

SCORE_DRIFT = f"""{scoring_ctes(f"(FROM {TRAIN} UNION ALL BY NAME FROM {TEST})")},
banded AS (
    SELECT floor(TransactionDT / 604800)::BIGINT AS week_no, isFraud IS NULL AS in_test, p, {_BAND} AS own_band,
        unnest(range(1, 7)) AS band
    FROM scored
), baseline AS (
    SELECT band, ({count_where("band = own_band")} + 1) / (count(*) + 6) AS b FROM banded WHERE NOT in_test GROUP BY band
), weeks AS (
    SELECT week_no, band, count(*) AS n_rows, avg(p) AS mean_p, avg((p > 0.5)::INT) AS flagged,
        ({count_where("band = own_band")} + 1) / (count(*) + 6) AS a
    FROM banded WHERE in_test GROUP BY week_no, band
)
SELECT week_no, n_rows, max(mean_p) AS mean_probability, max(flagged) AS flagged_share, sum((a - b) * ln(a / b)) AS psi
FROM weeks JOIN baseline USING (band) GROUP BY week_no, n_rows
"""

BOOSTING_CURVE = f"""{scoring_ctes(TRAIN)},
partial_margins AS (
    SELECT (tree_no + 1)::INT AS n_trees, isFraud,
        sum(tree_weight * node_value) OVER (PARTITION BY row_no ORDER BY tree_no) AS m
    FROM walk JOIN numbered USING (row_no) WHERE left_child < 0
)
SELECT n_trees, avg(-ln(if(isFraud = 1, p, 1 - p))) AS log_loss, {N_FLAGGED} AS n_flagged,
    {count_where("p > 0.5 AND isFraud = 1")} AS n_caught
FROM (SELECT *, 1 / (1 + exp(-2 * m)) AS p FROM partial_margins) GROUP BY n_trees
"""

RETIRED_VERSUS_DEPLOYED = f"""{scoring_ctes(TRAIN)},
served AS (
    SELECT isFraud, p, fraud_probability AS logged, fraud FROM scored JOIN (
        FROM ({LOG_ENTRIES}) WHERE kind = 'single' AND TransactionID != 0
        QUALIFY row_number() OVER (PARTITION BY TransactionID ORDER BY logged_at DESC, file_id DESC, line_no DESC) = 1
    ) USING (TransactionID)
), models AS (
    SELECT 'retired' AS model, isFraud, logged AS p, fraud AS own, served.p > 0.5 AS other FROM served
    UNION ALL SELECT 'deployed', isFraud, p, p > 0.5, fraud FROM served
)
SELECT model, count(*) AS n_rows, {N_FRAUD} AS n_fraud, {count_where("own")} AS n_flagged,
    {count_where("own AND isFraud = 1")} AS n_caught, {count_where("own AND NOT other AND isFraud = 1")} AS n_caught_alone,
    {AUC} AS auc
FROM {with_ranks("models", "model")} GROUP BY model
"""
