"""DuckDB SQL equivalents of the ``review`` reports."""

from paysieve.plans.inputs_sql import N_FLAGGED, TEST, scoring_ctes

_PAYMENTS = f"""{scoring_ctes(TEST)},
payments AS (
    SELECT TransactionID, TransactionDT, TransactionAmt, ProductCD, card1, max(p) AS p FROM scored GROUP BY ALL
)
"""

REVIEW_QUEUE = f"""{_PAYMENTS}
SELECT floor(TransactionDT / 86400)::BIGINT AS day_no,
    (row_number() OVER (PARTITION BY day_no ORDER BY p DESC, TransactionID))::INT AS queue_rank,
    TransactionID, card1, TransactionAmt, p AS fraud_probability
FROM payments QUALIFY queue_rank <= 20
"""

REVIEW_CUTOFFS = f"""{_PAYMENTS},
ranked AS (
    SELECT ProductCD, count(*) OVER (PARTITION BY ProductCD) AS n_transactions, p AS cutoff,
        row_number() OVER falling AS place, rank() OVER falling - 1 AS n_above
    FROM payments WINDOW falling AS (PARTITION BY ProductCD ORDER BY p DESC)
)
SELECT ProductCD, budget_pct, n_transactions, cutoff, n_above
FROM ranked JOIN (SELECT unnest([1, 2, 5, 10]) AS budget_pct) ON place = (n_transactions * budget_pct + 99) // 100
"""

FLAG_REASONS = f"""{scoring_ctes(TEST)}
SELECT TransactionID, p AS fraud_probability,
    (row_number() OVER (PARTITION BY row_no ORDER BY sum(credit) DESC, tested))::INT AS reason_rank,
    tested AS column_name, sum(credit) AS contribution
FROM scored JOIN walk USING (row_no) WHERE p > 0.5
GROUP BY row_no, TransactionID, p, tested HAVING sum(credit) > 0 QUALIFY reason_rank <= 3
"""

CARD_RISK_SUMMARY = f"""{_PAYMENTS}
SELECT card1, count(*) AS n_transactions, {N_FLAGGED} AS n_flagged,
    coalesce(sum(nullif(TransactionAmt, 'nan')) FILTER (p > 0.5), 0) AS flagged_amount, max(p) AS max_probability,
    first(TransactionID ORDER BY p DESC, TransactionID) AS riskiest_id, max(flags_in_a_day) AS peak_flags_24h
FROM (
    SELECT *, {N_FLAGGED} OVER (PARTITION BY card1 ORDER BY TransactionDT RANGE 86399 PRECEDING) AS flags_in_a_day
    FROM payments WHERE card1 IS NOT NULL
) GROUP BY card1
"""
