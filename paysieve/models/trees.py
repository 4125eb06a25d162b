"""Boosted trees, stored as a table of nodes and applied as one SQL expression.

From each root a row goes left if the tested slot's value is at most ``threshold``, else right. Its
margin is the sum of ``tree_weight * node_value`` over the leaves that it reaches, and its fraud
probability is ``1 / (1 + exp(-2 * margin))``.

The tests are made on the input columns, with imputation and one-hot encoding folded into them. Scoring
therefore builds no vector, reads only the columns that some tree tests, and needs neither a shuffle nor
Python, whether the input is a table or a stream.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, exp, expr

from paysieve.fields import PROBABILITY
from paysieve.functions.sql import array_sql, isin_sql, literal, quoted
from paysieve.models.preprocessing import Preprocessing
from paysieve.operators.columns import require_columns, with_optimizer_barrier
from paysieve.sources.tables import create_small_df

NODES_SCHEMA = (
    "tree_no bigint, node_no bigint, left_child bigint, right_child bigint, "
    "slot bigint, threshold double, node_value double, tree_weight double"
)
# A model's size is set by its training parameters, not by the data: 50 trees of depth 7 have under 13,000 nodes.
MAX_NODES = 100_000
_TERMS_PER_SUM = 50
# Whole-stage code generation would put all trees into one method, too large for the JVM to compile. It
# passes over a step that holds a lambda, whose code is then split into small methods; this one adds nothing.
_CODEGEN_BARRIER = " + aggregate(array(0), 0, (a, b) -> a + b)"


@dataclass(frozen=True)
class Node:
    """A node with its weighted ``output``. ``number`` is unique within the model; a leaf has no ``slot``."""

    number: int
    output: float
    slot: Row | None = None
    threshold: float = 0.0
    left: Node | None = None
    right: Node | None = None


def margin_to_probability(margin: str) -> Column:
    """The fraud probability that a margin stands for."""
    return 1 / (1 + exp(-2 * col(margin)))


def _tree_to_sql(
    node: Node, types: dict[str, str], at_leaf: Callable[[Node], str]
) -> str:
    """SQL that follows a row from ``node`` to a leaf."""
    if node.slot is None:
        return at_leaf(node)
    left = _tree_to_sql(node.left, types, at_leaf)
    right = _tree_to_sql(node.right, types, at_leaf)
    column = quoted(node.slot.column_name)
    column_type = types[node.slot.column_name]
    if node.slot.kind == "category":
        on_match, otherwise = (
            left if slot_value <= node.threshold else right for slot_value in (1, 0)
        )
        if column_type != "string":
            return otherwise
        return f"IF({column} = {literal(node.slot.category)}, {on_match}, {otherwise})"
    # Null and NaN fail both tests below, so the branch that the fill value takes is made the second one.
    value = column if column_type == "double" else f"double({column})"
    if node.slot.fill_value <= node.threshold:
        return f"IF(-{value} < {literal(-node.threshold)}, {right}, {left})"
    return f"IF({value} <= {literal(node.threshold)}, {left}, {right})"


def _sum_sql(terms: Sequence[str]) -> str:
    """SQL for a sum, bracketed so that a long one does not nest deeper than the analyzer can follow."""
    starts = range(0, len(terms), _TERMS_PER_SUM)
    return " + ".join(
        f"({' + '.join(terms[start : start + _TERMS_PER_SUM])})" for start in starts
    )


def _iter_leaf_paths(
    node: Node, steps: tuple[tuple[Node, Node], ...] = ()
) -> Iterator[tuple[Node, tuple]]:
    """Every leaf below ``node``, with the (parent, child) steps that lead to it."""
    if node.slot is None:
        yield node, steps
    else:
        for child in (node.left, node.right):
            yield from _iter_leaf_paths(child, (*steps, (node, child)))


def _select_expression(
    table: DataFrame, keep: Sequence[str], name: str, expression: str
) -> DataFrame:
    return with_optimizer_barrier(
        table.selectExpr(*map(quoted, keep), f"{expression} AS {name}"), name
    )


@dataclass(frozen=True)
class BoostedTrees:
    """A model made of fitted preprocessing and ``nodes``, a table with the columns of ``NODES_SCHEMA``."""

    preprocessing: Preprocessing
    nodes: DataFrame

    @cached_property
    def node_rows(self) -> list[Row]:
        """The node table, after a check of its size."""
        rows = self.nodes.limit(MAX_NODES + 1).collect()
        if not 0 < len(rows) <= MAX_NODES:
            raise ValueError(
                f"a boosted model must have between 1 and {MAX_NODES} nodes"
            )
        return rows

    @cached_property
    def roots(self) -> list[Node]:
        """The trees in boosting order."""
        rows = self.node_rows
        tested = self.preprocessing.slots.where(
            isin_sql("slot", {row.slot for row in rows})
        )
        slots = {slot.slot: slot for slot in tested.collect()}
        numbered = {
            (row.tree_no, row.node_no): (number, row) for number, row in enumerate(rows)
        }

        def build(tree_no: int, node_no: int) -> Node:
            number, row = numbered[tree_no, node_no]
            output = row.tree_weight * row.node_value
            if row.left_child < 0:
                return Node(number, output)
            children = build(tree_no, row.left_child), build(tree_no, row.right_child)
            return Node(number, output, slots[row.slot], row.threshold, *children)

        return [build(tree_no, 0) for tree_no in sorted({row.tree_no for row in rows})]

    @cached_property
    def inputs(self) -> list[str]:
        """The columns that a score depends on."""
        paths = (steps for root in self.roots for _, steps in _iter_leaf_paths(root))
        return sorted(
            {parent.slot.column_name for steps in paths for parent, _ in steps}
        )

    def _per_tree(self, table: DataFrame, at_leaf: Callable[[Node], str]) -> list[str]:
        require_columns(table.columns, self.inputs)
        types = dict(table.dtypes)
        first, *rest = (_tree_to_sql(root, types, at_leaf) for root in self.roots)
        return [first + _CODEGEN_BARRIER, *rest]

    def score(self, table: DataFrame, keep: Sequence[str]) -> DataFrame:
        """``keep``, then the margin as ``raw_score``, and ``fraud_probability``."""
        margin = _sum_sql(self._per_tree(table, lambda leaf: literal(leaf.output)))
        scored = _select_expression(table, keep, "raw_score", margin)
        return scored.withColumn(PROBABILITY, margin_to_probability("raw_score"))

    def tree_outputs(self, table: DataFrame, keep: Sequence[str]) -> DataFrame:
        """``keep``, then ``outputs``: each tree's term of the margin."""
        outputs = self._per_tree(table, lambda leaf: literal(leaf.output))
        return _select_expression(table, keep, "outputs", array_sql(outputs, "double"))

    def trace(self, table: DataFrame, keep: Sequence[str]) -> DataFrame:
        """As ``score``, plus ``leaves``: the number of the leaf reached in each tree."""
        leaves = self._per_tree(table, lambda leaf: str(leaf.number))
        reached = _select_expression(table, keep, "leaves", array_sql(leaves, "int"))
        by_number = {
            leaf.number: leaf.output
            for root in self.roots
            for leaf, _ in _iter_leaf_paths(root)
        }
        outputs = array_sql(
            (
                literal(by_number.get(number, 0.0))
                for number in range(max(by_number) + 1)
            ),
            "double",
        )
        margin = expr(
            f"aggregate(leaves, 0D, (margin, leaf) -> margin + {outputs}[leaf])"
        )
        return reached.withColumn("raw_score", margin).withColumn(
            PROBABILITY, margin_to_probability("raw_score")
        )

    def leaf_credits(self) -> DataFrame:
        """Per ``leaf`` and ``column_name``: by how much the column's tests on the way there moved the output."""
        moves = defaultdict(list)
        for root in self.roots:
            for leaf, steps in _iter_leaf_paths(root):
                for parent, child in steps:
                    moves[leaf.number, parent.slot.column_name] += [
                        child.output,
                        -parent.output,
                    ]
        rows = [
            (leaf, column, math.fsum(terms)) for (leaf, column), terms in moves.items()
        ]
        return create_small_df(
            self.nodes.sparkSession, rows, "leaf int, column_name string, credit double"
        )
