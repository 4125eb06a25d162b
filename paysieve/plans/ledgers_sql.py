"""DuckDB SQL equivalent of the label table after all label reports have been upserted."""

from paysieve.plans.inputs_sql import CURRENT_LABELS

LABEL_TABLE = f"""
SELECT TransactionID, isFraud, report_id, reported_at, first_reported_at, overturned
FROM {CURRENT_LABELS} JOIN (
    SELECT TransactionID, min(reported_at) AS first_reported_at, count(DISTINCT isFraud) = 2 AS overturned
    FROM label_reports WHERE isFraud IS NOT NULL GROUP BY TransactionID
) USING (TransactionID)
"""
