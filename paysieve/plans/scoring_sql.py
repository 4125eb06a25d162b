"""DuckDB SQL for batch predictions and their daily aggregates."""

from paysieve.plans.inputs_sql import N_FLAGGED, TEST, TRAIN, scoring_ctes

PREDICTIONS = f"""{scoring_ctes(TEST)}
SELECT TransactionID, p AS fraud_probability, (p > 0.5)::DOUBLE AS prediction FROM scored
"""

TRAINING_SCORES = f"""{scoring_ctes(TRAIN)}
SELECT TransactionID, margin AS raw_score, p AS fraud_probability, (p > 0.5)::DOUBLE AS prediction, p > 0.5 AS fraud
FROM scored
"""

PREDICTIONS_BY_DAY = f"""{scoring_ctes(TEST)}
SELECT floor(TransactionDT / 86400)::BIGINT AS day_no, count(*) AS n_rows,
    count(DISTINCT TransactionID) AS n_transactions, {N_FLAGGED} AS n_flagged,
    min(p) AS min_probability, avg(p) AS mean_probability, max(p) AS max_probability
FROM scored GROUP BY day_no
"""
