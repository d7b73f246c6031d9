"""Model quality on held-out codes, and the laws of the nutrient clusters."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from snapcat.operators import learning as ml
from snapcat.plans import inputs
from tests.conftest import data_dir

TRAIN_DIGITS = list("01234567")


def split(df):
    last = F.substring("code", -1, 1)
    return df.filter(last.isin(*TRAIN_DIGITS)), df.filter(last.isin("8", "9"))


def test_ecoscore_mean_absolute_error_on_held_out_codes(spark):
    features = ml.eco_features(inputs.raw_dump(spark, data_dir("sf0.01")))
    train, test = split(features.filter(F.col("label").isNotNull()))
    scored = ml.predict_ecoscore(ml.fit_ecoscore(train), test).join(test.select("code", "label"), "code")
    mae = scored.agg(F.avg(F.abs(F.col("predicted_ecoscore") - F.col("label")))).first()[0]
    assert mae <= 9


def test_name_classifier_accuracy_on_held_out_codes(spark):
    names = ml.name_features(inputs.raw_dump(spark, data_dir("sf0.01")))
    train, test = split(names.filter(F.col("label").isNotNull()))
    scored = ml.classify_names(ml.fit_name_classifier(train), test).join(
        test.select("code", "product_name", "label"), ["code", "product_name"])
    acc = scored.agg(F.avg((F.col("is_chocolate") == (F.col("label") == 1.0)).cast("double"))).first()[0]
    assert acc >= 0.9


def test_fewer_distinct_points_than_clusters(spark):
    from snapcat.spec import CATALOG_COLUMNS, CATALOG_DDL

    rows = []
    for i, e in enumerate([100.0, 100.0, 200.0, 300.0, 300.0]):
        r = dict.fromkeys(CATALOG_COLUMNS)
        r.update(code=str(i), energy_kcal_100g=e, fat_100g=1.0, saturated_fat_100g=1.0, carbohydrates_100g=1.0,
                 sugars_100g=1.0, proteins_100g=1.0)
        rows.append(tuple(r[c] for c in CATALOG_COLUMNS))
    df = spark.createDataFrame(rows, CATALOG_DDL)
    out = {r.code: (r.cluster, r.c_energy) for r in ml.nutrient_clusters(df).collect()}
    assert {c for c, _ in out.values()} == {0, 1, 2}
    assert out["0"] == out["1"] and out["3"] == out["4"] and out["2"][1] == 200.0
    assert ml.nutrient_clusters(df.limit(0)).count() == 0


def test_clusters_that_do_not_settle_are_an_error(spark):
    with pytest.raises(RuntimeError, match="still move"):
        ml.nutrient_clusters(inputs.current(spark, data_dir("sf0.01")), max_rounds=0)
