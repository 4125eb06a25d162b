"""DuckDB SQL fragments shared by reports: joined rows, unpivoted cells, labels, scores and AUC."""

from paysieve.fields import TEXT_FIELDS, TEXT_ID_FIELDS

TRAIN = (
    "(SELECT * FROM train_transaction LEFT JOIN train_identity USING (TransactionID))"
)
TEST = "(SELECT * FROM test_transaction LEFT JOIN test_identity USING (TransactionID))"

CURRENT_LABELS = """(
    SELECT * FROM label_reports WHERE isFraud IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY TransactionID ORDER BY reported_at DESC, report_id DESC) = 1
)"""

IN_TRAIN_SPLIT = "md5('42:' || TransactionID)[:8] < 'cccccccc'"


def unpivot_cells(relation: str, passthrough_expr: str = "NULL") -> str:
    """Return a subquery that unpivots ``relation`` to one row per cell.

    Its columns are ``column_name``, ``is_text``, ``cell`` (as text), ``number`` (null for NaN) and
    ``carried`` (the value of ``passthrough_expr``).
    """
    return f"""(
        SELECT *, column_name IN {TEXT_FIELDS + TEXT_ID_FIELDS} AS is_text,
            CASE WHEN NOT is_text AND NOT isnan(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END AS number
        FROM (SELECT {passthrough_expr} AS carried, COLUMNS(*)::VARCHAR FROM {relation})
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (carried))))
    )"""


DENSE_COLUMNS = f"(SELECT column_name FROM {unpivot_cells(TRAIN)} GROUP BY ALL HAVING 10 * count(cell) >= count(*))"


def slot_values(relation: str, features: str = "model_features") -> str:
    """Return the CTEs ``numbered`` (rows with ``row_no``) and ``slot_values`` (feature ``x`` per row and slot)."""
    return f"""
    numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM {relation}),
    slot_values AS MATERIALIZED (
        SELECT carried AS row_no, slot, column_name,
            CASE kind WHEN 'numeric' THEN coalesce(number, fill_value)
                ELSE (cell IS NOT DISTINCT FROM category)::INT END AS x
        FROM {unpivot_cells("numbered", "row_no")} JOIN {features} USING (column_name)
    )"""


def scoring_ctes(relation: str) -> str:
    """Return a WITH clause that scores ``relation`` with the deployed trees.

    ``walk`` holds every tree traversal step of every row, and ``scored`` holds the rows with probability ``p``.
    """
    return f"""
    WITH RECURSIVE {slot_values(relation, "(FROM model_features WHERE slot IN (SELECT slot FROM model_nodes))")},
    walk AS (
        SELECT row_no, model_nodes.*, NULL::VARCHAR AS tested, 0::DOUBLE AS credit
        FROM numbered JOIN model_nodes ON node_no = 0
        UNION ALL
        SELECT walk.row_no, child.*, column_name, child.tree_weight * (child.node_value - walk.node_value)
        FROM walk JOIN slot_values USING (row_no, slot)
        JOIN model_nodes child ON child.tree_no = walk.tree_no
            AND child.node_no = CASE WHEN x <= walk.threshold THEN walk.left_child ELSE walk.right_child END
    ),
    margins AS (
        SELECT row_no, list_reduce(list(tree_weight * node_value ORDER BY tree_no), lambda a, b: a + b) AS margin
        FROM walk WHERE left_child < 0 GROUP BY row_no
    ),
    scored AS MATERIALIZED (SELECT *, 1 / (1 + exp(-2 * margin)) AS p FROM numbered JOIN margins USING (row_no))
    """


def with_ranks(relation: str, by: str = "NULL") -> str:
    """Return a subquery that adds the ``mid_rank`` of ``p`` among each group's labelled rows, for ``AUC``."""
    partition_clause = f"PARTITION BY {by}, isFraud IS NULL"
    mid_rank = f"rank() OVER ({partition_clause} ORDER BY p) + (count(*) OVER ({partition_clause}, p) - 1) / 2"
    return f"(SELECT *, {mid_rank} AS mid_rank FROM {relation})"


def count_where(condition: str) -> str:
    """Return an aggregate expression that counts the rows matching ``condition``."""
    return f"count(*) FILTER ({condition})"


N_FRAUD = count_where("isFraud = 1")
N_HONEST = count_where("isFraud = 0")
N_FLAGGED = count_where("p > 0.5")
AUC = f"(sum(mid_rank * isFraud) - {N_FRAUD} * ({N_FRAUD} + 1) / 2) / nullif({N_FRAUD} * {N_HONEST}, 0)"
