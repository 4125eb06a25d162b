"""DuckDB SQL equivalents of the ``preparation`` reports."""

from paysieve.plans.inputs_sql import (
    CURRENT_LABELS,
    DENSE_COLUMNS,
    IN_TRAIN_SPLIT,
    TEST,
    TRAIN,
    unpivot_cells,
    slot_values,
)

STAGED_TOTALS = " UNION ALL ".join(f"""
    SELECT '{side}' AS side, column_name,
        (row_number() OVER (ORDER BY column_name = 'isFraud', column_name) - 1)::INT AS ordinal,
        if(is_text, 'text', 'numeric') AS kind, count(*) AS n_rows, count(*) - count(cell) AS n_null,
        coalesce(sum(if(is_text, length(cell), number)), 0) AS total
    FROM {unpivot_cells(relation)} GROUP BY column_name, is_text
    """ for side, relation in (("train", TRAIN), ("test", TEST)))

ENRICH_IDENTITY = " UNION ALL ".join(f"""
    SELECT '{side}' AS side, t.TransactionID, TransactionAmt, ProductCD, card1,
        i.TransactionID IS NOT NULL AS has_identity, id_01, id_12, DeviceType, DeviceInfo
    FROM {side}_transaction t LEFT JOIN {side}_identity i ON t.TransactionID = i.TransactionID
    """ for side in ("train", "test"))

ALIGN_SCHEMAS = f"""
WITH train AS (
    SELECT column_name AS train_name, replace(trim(column_name), '-', '_') AS cleaned FROM (DESCRIBE FROM {TRAIN})
), test AS (
    SELECT column_name AS test_name, replace(trim(column_name), '-', '_') AS cleaned FROM (DESCRIBE FROM {TEST})
), names AS (
    SELECT cleaned AS column_name, train_name, test_name, train_name IS NOT NULL AND test_name IS NOT NULL AS kept
    FROM train FULL JOIN test USING (cleaned)
)
SELECT *, CASE WHEN kept THEN (row_number() OVER (PARTITION BY kept ORDER BY column_name) - 1)::INT END AS ordinal
FROM names
"""

DROP_SPARSE_COLUMNS = f"""
SELECT *, (row_number() OVER (PARTITION BY column_role ORDER BY column_name) - 1)::INT AS ordinal
FROM (
    SELECT column_name, (count(*) - count(cell)) / count(*) AS null_share,
        CASE WHEN column_name = 'TransactionID' THEN 'key' WHEN 10 * count(cell) < count(*) THEN 'dropped'
            WHEN is_text THEN 'categorical' ELSE 'numeric' END AS column_role
    FROM {unpivot_cells(TRAIN)} WHERE column_name != 'isFraud' GROUP BY column_name, is_text
)
"""

TRAIN_VALID_SPLIT = f"""
SELECT TransactionID, isFraud, if({IN_TRAIN_SPLIT}, 'train', 'valid') AS split_name FROM train_transaction
"""

ATTACH_LABELS = f"""
SELECT TransactionID, TransactionAmt, DeviceType, isFraud, reported_at
FROM {TEST} LEFT JOIN {CURRENT_LABELS} USING (TransactionID)
"""

_MEDIANS = f"""(
    SELECT column_name, count(number) AS n_values,
        coalesce(list(number ORDER BY number NULLS LAST)[(count(number) + 1) // 2], 0) AS median_value,
        count(*) - count(number) AS train_filled
    FROM {unpivot_cells(TRAIN)}
    WHERE NOT is_text AND column_name NOT IN ('TransactionID', 'isFraud') AND column_name IN {DENSE_COLUMNS}
    GROUP BY column_name
)"""

IMPUTE_MEDIAN = f"""
SELECT column_name, n_values, median_value, train_filled, count(*) - count(number) AS test_filled,
    avg(coalesce(number, median_value)) AS test_mean
FROM {_MEDIANS} JOIN {unpivot_cells(TEST)} USING (column_name) GROUP BY ALL
"""

INDEX_CATEGORIES = f"""
SELECT column_name, cell AS category, count(*) AS n_rows,
    (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, cell) - 1)::INT AS category_index,
    (count(*) OVER (PARTITION BY column_name))::INT AS block_width
FROM {unpivot_cells(TRAIN)} WHERE is_text AND cell IS NOT NULL AND column_name IN {DENSE_COLUMNS} GROUP BY column_name, cell
"""

PREPROCESS = f"""
WITH medians AS MATERIALIZED {_MEDIANS},
text_slots AS MATERIALIZED (
    SELECT column_name, category AS cell,
        (row_number() OVER (ORDER BY column_name, category_index) - 1 + (SELECT count(*) FROM medians))::INT AS slot
    FROM ({INDEX_CATEGORIES})
),
numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM (FROM {TRAIN} UNION ALL BY NAME FROM {TEST})),
vectors AS (
    SELECT carried AS row_no, (count(median_value) FILTER (number IS NULL))::INT AS n_imputed,
        list(coalesce(number, median_value) ORDER BY column_name) FILTER (median_value IS NOT NULL) AS numbers,
        coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS hot_slots
    FROM {unpivot_cells("numbered", "row_no")}
    LEFT JOIN medians USING (column_name) LEFT JOIN text_slots USING (column_name, cell)
    GROUP BY carried
)
SELECT if(isFraud IS NULL, 'test', 'train') AS side, TransactionID, isFraud,
    ((SELECT count(*) FROM medians) + (SELECT count(*) FROM text_slots))::INT AS n_features,
    n_imputed, numbers, hot_slots
FROM numbered JOIN vectors USING (row_no)
"""

_SPARSE_VECTOR = """count(*)::INT AS n_features,
    coalesce(list(slot::INT ORDER BY slot) FILTER (x != 0), []) AS slots,
    coalesce(list(x ORDER BY slot) FILTER (x != 0), []) AS slot_values"""

ASSEMBLE_FEATURES = f"""
WITH {slot_values(TEST)}
SELECT TransactionID, {_SPARSE_VECTOR} FROM numbered JOIN slot_values USING (row_no) GROUP BY row_no, TransactionID
"""

ONE_HOT = f"""
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM {TEST}),
vocabulary AS (SELECT column_name, category AS cell, slot::INT AS slot FROM model_features WHERE kind = 'category')
SELECT TransactionID, coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS hot_slots,
    (count(cell) - count(slot))::INT AS n_unseen
FROM {unpivot_cells("numbered", "row_no")} JOIN numbered ON carried = row_no LEFT JOIN vocabulary USING (column_name, cell)
WHERE column_name IN (SELECT column_name FROM vocabulary) GROUP BY row_no, TransactionID
"""

PREVIEW = f"""
WITH {slot_values(f"(FROM {TRAIN} QUALIFY dense_rank() OVER (ORDER BY TransactionID) <= 3)")}
SELECT TransactionID, isFraud, {_SPARSE_VECTOR}
FROM numbered JOIN slot_values USING (row_no) GROUP BY row_no, TransactionID, isFraud
"""
