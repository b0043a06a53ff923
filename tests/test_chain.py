"""Chained models with checks: literal rows, a filtered model, views and tables."""

from tidemark.plans.chain import Model, run_checks, run_models


def starter_models():
    return [
        Model(
            "first_model",
            "WITH source_data AS (SELECT 1 AS id UNION ALL SELECT NULL AS id) SELECT * FROM source_data",
            materialized="table",
            schema="examples",
            checks={"id": ["unique", "not_null"]},
        ),
        Model("second_model", "SELECT * FROM examples.first_model WHERE id = 1", checks={"id": ["unique", "not_null"]}),
    ]


def test_starter_models_and_checks(spark, tmp_path):
    models = starter_models()
    built = run_models(spark, models, str(tmp_path))
    assert sorted((r.id is None, r.id) for r in built["first_model"].collect()) == [(False, 1), (True, None)]
    assert [r.id for r in built["second_model"].collect()] == [1]
    results = {(r.model, r.check): r.failures for r in run_checks(built, models).collect()}
    assert results == {
        ("first_model", "unique"): 0,
        ("first_model", "not_null"): 1,
        ("second_model", "unique"): 0,
        ("second_model", "not_null"): 0,
    }
    # a rerun replaces the stored table rather than adding to it
    again = run_models(spark, models, str(tmp_path))
    assert again["first_model"].count() == 2


def test_union_takes_the_other_sides_type(spark):
    df = spark.sql("SELECT 1 AS id UNION ALL SELECT NULL AS id")
    assert dict(df.dtypes)["id"] == "int"
