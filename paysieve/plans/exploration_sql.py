"""DuckDB SQL equivalents of the ``exploration`` reports."""

from paysieve.plans.inputs_sql import (
    DENSE_COLUMNS,
    IN_TRAIN_SPLIT,
    N_FRAUD,
    TEST,
    TRAIN,
    unpivot_cells,
    count_where,
)


def _shape_query(stage: str, relation: str, n_columns: str | None = None) -> str:
    n_columns = (
        n_columns or f"(SELECT count(*) FROM (DESCRIBE SELECT * FROM {relation}))"
    )
    return f"SELECT '{stage}' AS stage, count(*) AS n_rows, ({n_columns})::INT AS n_columns FROM {relation}"


_N_DENSE = f"(SELECT count(*) FROM {DENSE_COLUMNS})"

TABLE_SHAPES = " UNION ALL ".join(
    [
        *(
            _shape_query(name, name)
            for name in (
                "train_transaction",
                "train_identity",
                "test_transaction",
                "test_identity",
            )
        ),
        _shape_query("train_joined", TRAIN),
        _shape_query("test_joined", TEST),
        _shape_query("train_clean", TRAIN, f"{_N_DENSE} - 1"),
        _shape_query("test_clean", TEST, f"{_N_DENSE} - 1"),
        _shape_query("train_split", f"{TRAIN} WHERE {IN_TRAIN_SPLIT}", _N_DENSE),
        _shape_query("valid_split", f"{TRAIN} WHERE NOT {IN_TRAIN_SPLIT}", _N_DENSE),
    ]
)

CLASS_BALANCE = f"""
SELECT isFraud, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS row_share FROM {TRAIN} GROUP BY isFraud
"""

DESCRIBE_NUMERIC = f"""
SELECT column_name, count(number) AS n_values, avg(number) AS mean_value, stddev_samp(number) AS std_value,
    min(number) AS min_value, max(number) AS max_value
FROM {unpivot_cells(TRAIN)} WHERE NOT is_text AND column_name NOT IN ('TransactionID', 'isFraud') GROUP BY ALL
"""

_BOTH_SIDES = f"(SELECT 'train' AS side, * FROM {unpivot_cells(TRAIN)} UNION ALL SELECT 'test', * FROM {unpivot_cells(TEST)})"

NULL_PROFILE = f"""
SELECT side, column_name, count(*) AS n_rows, count(*) - count(cell) AS n_null,
    {count_where("NOT is_text AND cell IS NOT NULL AND number IS NULL")} AS n_nan, n_null / n_rows AS null_share
FROM {_BOTH_SIDES} GROUP BY side, column_name
"""

NULL_FILTER = f"SELECT TransactionID, isFraud, TransactionAmt, ProductCD, DeviceType FROM {TRAIN} WHERE dist1 IS NULL"

KEY_INTEGRITY = " UNION ALL ".join(f"""
    SELECT '{side}' AS side,
        (SELECT count(*) FROM {side}_transaction) AS n_transactions,
        (SELECT count(*) FROM {side}_identity) AS n_identity_rows,
        (SELECT count(*) FROM {side}_transaction SEMI JOIN {side}_identity USING (TransactionID)) AS n_matched,
        (SELECT count(*) FROM (SELECT 1 FROM {side}_identity GROUP BY TransactionID HAVING count(*) > 1))
            AS n_repeated_keys,
        (SELECT count(*) FROM (
            SELECT 1 FROM (SELECT DISTINCT * FROM {side}_identity) GROUP BY TransactionID HAVING count(*) > 1
        )) AS n_conflicting_keys,
        (SELECT count(*) FROM {side}_identity ANTI JOIN {side}_transaction USING (TransactionID)) AS n_orphan_rows,
        (SELECT count(*) FROM {relation}) - (SELECT count(*) FROM {side}_transaction) AS n_extra_rows,
        (SELECT count(*) FROM train_transaction JOIN test_transaction USING (TransactionID)) AS n_in_both_sides
    """ for side, relation in (("train", TRAIN), ("test", TEST)))

COLUMN_CARDINALITY = f"""
SELECT column_name, if(is_text, 'text', 'numeric') AS kind, if(is_text, count(cell), count(number)) AS n_values,
    if(is_text, count(DISTINCT cell), count(DISTINCT number)) AS n_distinct, n_distinct <= 1 AS is_constant
FROM {unpivot_cells(TRAIN)} GROUP BY column_name, is_text
"""

FRAUD_RATE_BY_CATEGORY = f"""
SELECT column_name, cell AS category, count(*) AS n_rows, {count_where("carried = 1")} AS n_fraud,
    avg(carried) AS fraud_rate, avg(carried) / (SELECT nullif(avg(isFraud), 0) FROM {TRAIN}) AS lift
FROM {unpivot_cells(TRAIN, "isFraud")} WHERE is_text GROUP BY column_name, cell
"""

CARD_FRAUD_PROFILE = f"""
SELECT card1, count(*) AS n_transactions, {N_FRAUD} AS n_fraud, avg(amount) AS mean_amount,
    list(amount ORDER BY amount NULLS LAST)[(count(amount) + 1) // 2] AS median_amount,
    coalesce(sum(amount) FILTER (isFraud = 1), 0) AS fraud_amount, first_fraud_dt,
    {count_where("TransactionDT > first_fraud_dt")} AS n_after_first_fraud
FROM (
    SELECT *, nullif(TransactionAmt, 'nan') AS amount,
        min(TransactionDT) FILTER (isFraud = 1) OVER (PARTITION BY card1) AS first_fraud_dt
    FROM train_transaction WHERE card1 IS NOT NULL
) GROUP BY card1, first_fraud_dt
"""

CARD_VELOCITY = """
SELECT TransactionID, card1, TransactionDT, isFraud,
    count(*) OVER (PARTITION BY card1 ORDER BY TransactionDT RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING) AS n_recent
FROM train_transaction WHERE card1 IS NOT NULL
"""

UNSEEN_CATEGORIES = f"""
SELECT column_name, cell AS category, count(*) AS n_rows, count(*) / (SELECT count(*) FROM {TEST}) AS row_share,
    min(carried) AS first_dt
FROM {unpivot_cells(TEST, "TransactionDT")} ANTI JOIN {unpivot_cells(TRAIN)} USING (column_name, cell)
WHERE is_text AND cell IS NOT NULL AND column_name IN {DENSE_COLUMNS} GROUP BY column_name, cell
"""

NUMERIC_DRIFT = f"""
WITH numbers AS MATERIALIZED (FROM {_BOTH_SIDES} WHERE NOT is_text AND column_name NOT IN ('TransactionID', 'isFraud')),
shares AS (
    SELECT column_name,
        count(number) FILTER (side = 'train') OVER up_to
            / nullif(count(number) FILTER (side = 'train') OVER whole, 0) AS train_share,
        count(number) FILTER (side = 'test') OVER up_to
            / nullif(count(number) FILTER (side = 'test') OVER whole, 0) AS test_share,
        side, number
    FROM numbers WINDOW whole AS (PARTITION BY column_name), up_to AS (PARTITION BY column_name ORDER BY number)
)
SELECT column_name,
    avg((number IS NULL)::INT) FILTER (side = 'train') AS train_missing,
    avg((number IS NULL)::INT) FILTER (side = 'test') AS test_missing,
    avg(number) FILTER (side = 'train') AS train_mean, avg(number) FILTER (side = 'test') AS test_mean,
    max(abs(train_share - test_share)) AS ks_distance
FROM shares GROUP BY column_name
"""
