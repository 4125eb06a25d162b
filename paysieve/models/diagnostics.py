"""Model diagnostics: feature contributions for flagged rows, metrics by tree count, and feature ablation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_if,
    desc,
    exp,
    explode,
    greatest,
    lit,
    log1p,
    monotonically_increasing_id,
    posexplode_outer,
)

from paysieve.fields import KEY, LABEL, PROBABILITY, RECORD_FIELDS
from paysieve.functions.scores import FRAUD_THRESHOLD, is_flagged
from paysieve.functions.sql import isin_sql, literal, quoted
from paysieve.models.store import Model
from paysieve.models.trees import BoostedTrees, margin_to_probability
from paysieve.operators.columns import text_columns
from paysieve.operators.evaluation import evaluate
from paysieve.operators.rows import top_n_per_group, fill_missing_keys
from paysieve.sources.scratch import materialize


def explain_flags(df: DataFrame, model: BoostedTrees, n_reasons: int) -> DataFrame:
    """For each flagged row, return up to ``n_reasons`` columns with the largest positive margin contributions."""
    flagged_df = (
        model.trace(df, [KEY]).where(is_flagged()).select(KEY, PROBABILITY, "leaves")
    )
    # Transaction ids are not unique, so add a surrogate row id and checkpoint to keep it stable.
    indexed_df = materialize(
        flagged_df.withColumn("row_no", monotonically_increasing_id())
    )
    leaves_df = indexed_df.withColumn("leaf", explode("leaves"))
    # Safe to broadcast: at most one row per leaf and tree level, and the model size has been validated.
    leaf_contributions_df = leaves_df.join(broadcast(model.leaf_credits()), "leaf")
    contributions_df = leaf_contributions_df.groupBy(
        "row_no", KEY, PROBABILITY, "column_name"
    ).agg(F.sum("credit").alias("contribution"))
    order_by = [desc("contribution"), "column_name"]
    reasons_df = top_n_per_group(
        contributions_df.where("contribution > 0"),
        "row_no",
        order_by,
        n_reasons,
        "reason_rank",
    )
    return reasons_df.select(
        KEY, PROBABILITY, "reason_rank", "column_name", "contribution"
    )


def evaluate_by_tree_count(labelled_df: DataFrame, model: BoostedTrees) -> DataFrame:
    """Compute log loss, flagged count and true positives after each boosting iteration, in a single pass."""
    n_trees = len(model.roots)
    margins_sql = f"slice(aggregate(outputs, array(0D), (m, x) -> array_append(m, element_at(m, -1) + x)), 2, {n_trees})"
    outputs_df = model.tree_outputs(labelled_df, [LABEL])
    margins_df = outputs_df.selectExpr(LABEL, f"{margins_sql} AS margins").select(
        LABEL, posexplode_outer("margins").alias("tree_no", "margin")
    )
    wrong_class_logit = col("margin") * (2 - 4 * col(LABEL))
    loss = greatest(wrong_class_logit, lit(0.0)) + log1p(exp(-F.abs(wrong_class_logit)))
    flagged = margin_to_probability("margin") > FRAUD_THRESHOLD
    metrics_df = margins_df.groupBy((col("tree_no") + 1).alias("n_trees")).agg(
        avg(loss).alias("log_loss"),
        count_if(flagged).alias("n_flagged"),
        count_if(flagged & (col(LABEL) == 1)).alias("n_caught"),
    )
    return fill_missing_keys(
        metrics_df, "n_trees", range(1, n_trees + 1), ["n_flagged", "n_caught"]
    )


def evaluate_feature_ablation(
    labelled_df: DataFrame, model: Model, families: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Evaluate the model once per feature family, treating that family's fields as missing from every record.

    ``n_flipped`` counts the rows whose flag differs from the unmasked baseline. Each row is exploded into one
    copy per family and scored within its partition, so no join is needed.
    """
    baseline_df = model.score(labelled_df, [LABEL, *model.inputs])
    variants_df = baseline_df.withColumn("_flagged", is_flagged()).select(
        "*", explode(lit(list(range(len(families))))).alias("_family")
    )
    text_cols = set(text_columns(labelled_df))

    def build_mask_sql(name: str) -> str:
        family_ids = [i for i, fields in enumerate(families.values()) if name in fields]
        if not family_ids:
            return quoted(name)
        # For a numeric record field stored in a string column, the default matches no category, so use null.
        default = (
            None
            if name in text_cols and RECORD_FIELDS[name].type != "string"
            else RECORD_FIELDS[name].default
        )
        return f"IF({isin_sql('_family', family_ids)}, {literal(default)}, {quoted(name)}) AS {quoted(name)}"

    keep = [LABEL, "_family", "_flagged"]
    scored_df = model.score(
        variants_df.selectExpr(*keep, *map(build_mask_sql, model.inputs)), keep
    )
    metrics_df = evaluate(
        scored_df, ["_family"], n_flipped=is_flagged() != col("_flagged")
    )
    family_col = lit(list(families))[col("_family")].alias("family")
    report_df = metrics_df.select(
        family_col, "mean_probability", "n_flagged", "n_flipped", "auc"
    )
    return fill_missing_keys(report_df, "family", families, ["n_flagged", "n_flipped"])
