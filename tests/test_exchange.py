"""Tests that models imported from or exported to MLlib format score the same as the MLlib stages."""

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import (
    Imputer,
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)

from paysieve.functions.vectors import fraud_entry
from paysieve.models.answers import predict_records
from paysieve.models.preprocessing import SLOTS_SCHEMA, Preprocessing
from paysieve.models.stock import MLlibModel
from paysieve.models.store import load_model, save_model
from paysieve.models.trees import NODES_SCHEMA, BoostedTrees
from paysieve.plans import exchange, scoring_sql
from paysieve.sources.sinks import write_parquet
from paysieve.sources.tables import create_small_df
from tests.helpers import NAN, assert_same_rows, read_stored_rows

SCHEMA = "TransactionID bigint, card1 bigint, C1 double, ProductCD string, M1 string"
EDGE_CASE_ROWS = [
    (1, card, count, product, match)
    for card in (None, 2, 3)
    for count in (None, NAN, 0.0, 9.0)
    for product in (None, "", "unseen", "W", "C")
    for match in (None, "T", "F")
]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Return paths to a fitted MLlib pipeline (one indexer and encoder per string column) and GBT classifier."""
    rows = [
        (i, i % 7, float(i % 11) if i % 9 else None, "WWCH"[i % 4], "TTF"[i % 3])
        for i in range(600)
    ]
    train_df = create_small_df(spark, rows, SCHEMA).selectExpr(
        "*", "int(ProductCD = 'C' OR M1 = 'T' AND C1 <=> 9) AS label"
    )
    categorical_cols = ("ProductCD", "M1")
    stages = [
        Imputer(
            strategy="median",
            inputCols=["card1", "C1"],
            outputCols=["card1_imputed", "C1_imputed"],
        ),
        *(
            StringIndexer(inputCol=name, outputCol=f"{name}_idx", handleInvalid="keep")
            for name in categorical_cols
        ),
        *(
            OneHotEncoder(inputCol=f"{name}_idx", outputCol=f"{name}_ohe")
            for name in categorical_cols
        ),
        VectorAssembler(
            inputCols=["card1_imputed", "C1_imputed", "ProductCD_ohe", "M1_ohe"],
            outputCol="features",
        ),
    ]
    preprocessing = Pipeline(stages=stages).fit(train_df)
    root = tmp_path_factory.mktemp("stock")
    preprocessing.save(f"{root}/preprocessing")
    GBTClassifier(maxIter=4, seed=1).fit(preprocessing.transform(train_df)).save(
        f"{root}/classifier"
    )
    return f"{root}/preprocessing", f"{root}/classifier"


def test_imported_model_matches_mllib_scores(spark, folders, tmp_path):
    df = write_parquet(
        create_small_df(spark, EDGE_CASE_ROWS, SCHEMA), f"{tmp_path}/table"
    )
    scored_df = exchange.score_with_imported_model(
        spark, f"{tmp_path}/table", *folders, f"{tmp_path}/out"
    )
    rows = scored_df.collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and {row.prediction for row in rows} == {
        0.0,
        1.0,
    }
    assert all(
        row.fraud_probability == pytest.approx(row.source_probability, abs=1e-12)
        for row in rows
    )
    assert_same_rows(
        spark.read.csv(
            f"{tmp_path}/out/predictions.csv", scored_df.schema, header=True
        ),
        rows,
    )

    write_parquet(df.drop("M1"), f"{tmp_path}/narrow")
    with pytest.raises(ValueError, match="M1"):
        exchange.score_with_imported_model(
            spark, f"{tmp_path}/narrow", *folders, f"{tmp_path}/out"
        )


def test_imported_model_serves_predictions(spark, folders, tmp_path):
    assert exchange.import_model(spark, *folders, str(tmp_path)).count() == 2 + 3 + 2
    requests_df = create_small_df(
        spark,
        [(1, '{"ProductCD": "C"}'), (2, '{"ProductCD": "W"}')],
        "id int, body string",
    )
    responses_df = predict_records(requests_df, load_model(spark, str(tmp_path)))
    assert_same_rows(responses_df.select("id", "fraud"), [(1, True), (2, False)])


def test_rejects_unsupported_pipeline_stage(spark, folders):
    mllib_model = MLlibModel.load(*folders)
    stages = [
        SQLTransformer(statement="SELECT *, C1 * 2 AS doubled FROM __THIS__"),
        *mllib_model.preprocessing.stages,
    ]
    with pytest.raises(ValueError, match="SQLTransformer"):
        mllib_model._replace(preprocessing=PipelineModel(stages)).as_trees(spark)


def test_round_trip_preserves_interleaved_slots_empty_category_and_fractional_fill_value(
    spark, tmp_path
):
    slots = [
        (0, "ProductCD", "category", "", 0.0),
        (1, "card1", "numeric", "", 2.5),
        (2, "M1", "category", "T", 0.0),
        (3, "ProductCD", "category", "C", 0.0),
        (4, "C1", "numeric", "", 9.0),
    ]
    nodes = []
    for slot, threshold in enumerate((0.5, 2.0, 0.0, 0.5, 0.0)):
        nodes.append((slot, 0, 2, 1, slot, threshold, 0.0, 0.5))
        nodes += [
            (slot, node, -1, -1, -1, 0.0, value, 0.5)
            for node, value in ((1, 2.0**-slot), (2, 0.0))
        ]
    preprocessing = Preprocessing(create_small_df(spark, slots, SLOTS_SCHEMA))
    model = BoostedTrees(preprocessing, create_small_df(spark, nodes, NODES_SCHEMA))
    save_model(model, f"{tmp_path}/model")
    export_paths = exchange.export_model(
        spark, f"{tmp_path}/model", f"{tmp_path}/export"
    ).first()

    df = create_small_df(spark, EDGE_CASE_ROWS, SCHEMA)
    features_df = PipelineModel.load(export_paths.preprocessing_folder).transform(df)
    mllib_scored_df = GBTClassificationModel.load(
        export_paths.classifier_folder
    ).transform(features_df)
    expected_df = model.score(df, df.columns)
    assert_same_rows(
        mllib_scored_df.select(
            *df.columns, *map(fraud_entry, ("rawPrediction", "probability"))
        ),
        expected_df,
    )
    assert_same_rows(
        MLlibModel.load(*export_paths).as_trees(spark).score(df, df.columns),
        expected_df,
    )
    vectors_df = preprocessing.vectors(preprocessing.pack(df, []))
    assert vectors_df.collect() == features_df.select("features").collect()


def test_exported_model_matches_deployed_model_scores(spark, duck, tables, tmp_path):
    scored_rows = exchange.export_deployed_model(spark, tables, str(tmp_path)).collect()
    assert {row.n_features for row in scored_rows} == {
        len(read_stored_rows(tables, "model_features"))
    }
    assert_same_rows(
        [(row[0], *row[3:]) for row in scored_rows],
        duck.sql(scoring_sql.PREDICTIONS).fetchall(),
    )
