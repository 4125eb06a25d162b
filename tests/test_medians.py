"""Tests for histogram-based medians against a sort-based reference."""

import math
import random
import re
from statistics import median_low

import pytest

from paysieve.operators import medians
from paysieve.operators.packing import pack
from paysieve.sources.sinks import write_parquet
from paysieve.sources.tables import create_small_df
from tests.helpers import NAN, assert_same_rows, physical_plan

N_ROWS = 400


def edge_case_columns():
    rng = random.Random(5)
    generators = {
        "code": lambda: float(rng.randrange(5)),
        "amount": lambda: round(rng.lognormvariate(4, 0.1), 2),
        "negative": lambda: rng.uniform(-1.001, -1),
        "around_zero": lambda: rng.choice([-1e-300, -0.0, 0.0, 5e-324]),
        "time": lambda: 1.7e9 + rng.randrange(10**6),
        "any_magnitude": lambda: rng.choice([-1, 1, 1]) * 10 ** rng.uniform(-320, 308),
        "neighbouring_doubles": lambda: 1
        + rng.choice([rng.randrange(9), 2 ** rng.randrange(46)]) * 2**-52,
        "subnormal": lambda: rng.randrange(1000, 1020) * 5e-324,
        "huge": lambda: rng.uniform(1.79e308, 1.797e308),
        "infinite": lambda: rng.choice([-math.inf, 1.0, math.inf, math.inf, math.inf]),
        "with_gaps": lambda: rng.choice([None, NAN, rng.uniform(1, 1.01)]),
        "no_values": lambda: rng.choice([None, NAN]),
    }
    return {
        name: [generate() for _ in range(N_ROWS)]
        for name, generate in generators.items()
    }


@pytest.mark.parametrize("checkpointed", [False, True])
def test_medians_are_exact_within_four_passes(
    spark, many_partitions, monkeypatch, checkpointed
):
    columns = edge_case_columns()
    expected = []
    pending_by_pass = []
    original_refine = medians._finer_brackets
    monkeypatch.setattr(
        medians,
        "_finer_brackets",
        lambda rows, pending: pending_by_pass.append(pending)
        or original_refine(rows, pending),
    )
    for name, values in columns.items():
        valid_values = [x for x in values if x is not None and not math.isnan(x)]
        expected.append(
            (name, N_ROWS, len(valid_values), median_low(valid_values or [0.0]))
        )
    df = create_small_df(
        spark, zip(*columns.values()), ", ".join(f"{name} double" for name in columns)
    )
    packed = pack(df, list(columns))
    assert_same_rows(
        medians.medians(packed.materialized() if checkpointed else packed),
        expected,
        tolerance=0,
    )
    assert (
        len(pending_by_pass) == 3
        and "code" not in pending_by_pass[0]
        and list(pending_by_pass[-1]) == ["neighbouring_doubles"]
    )


def test_excludes_only_columns_above_null_ratio_threshold(spark):
    df = spark.range(20).selectExpr(
        "IF(id < 2, id + 5, NULL) AS edge", "IF(id < 1, id, NULL) AS sparse"
    )
    assert_same_rows(medians.medians(pack(df, df.columns)), [("edge", 20, 2, 5.0)])
    assert medians.medians(pack(df)).isEmpty()


def test_refinement_passes_prune_unused_columns(spark, tmp_path):
    df = write_parquet(
        spark.range(9).selectExpr("id AS a", "id AS b", "id AS c"),
        str(tmp_path / "table"),
    )
    plan = physical_plan(pack(df, df.columns).cells_of(["c", "a"]))
    assert re.findall("ReadSchema: struct<(.*)>", plan) == ["a:bigint,c:bigint"]
