"""Chained SQL models: each model is a query that may read earlier ones by name.

A model is stored as a view (the default) or as a table in a named schema
(full refresh), and can declare ``unique`` / ``not_null`` checks on its
columns.  Models run in the order given; a later model reads an earlier one
through the catalog, so Spark plans the whole chain and inlines views.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.quality import check_counts
from tidemark.sinks.tables import materialize_view, write_replace


@dataclass
class Model:
    """A named model: its query, how it is stored, and the checks on its columns."""
    name: str
    query: str | Callable[[SparkSession], DataFrame]
    materialized: str = "view"
    schema: str | None = None
    checks: dict[str, list[str]] = field(default_factory=dict)


def build(spark: SparkSession, model: Model) -> DataFrame:
    """The model's DataFrame: its SQL run, or its function called."""
    return spark.sql(model.query) if isinstance(model.query, str) else model.query(spark)


def run_models(spark: SparkSession, models: list[Model], root: str) -> dict[str, DataFrame]:
    """Build every model in order; tables are written below ``root``."""
    built: dict[str, DataFrame] = {}
    for model in models:
        df = build(spark, model)
        if model.materialized == "table":
            write_replace(df, f"{root}/{model.name}", name=model.name, schema=model.schema)
            qualified = f"`{model.schema}`.`{model.name}`" if model.schema else f"`{model.name}`"
            built[model.name] = spark.table(qualified)
        elif model.materialized == "view":
            built[model.name] = materialize_view(df, model.name)
        else:
            raise ValueError(f"unknown materialization {model.materialized!r}")
    return built


def run_checks(built: dict[str, DataFrame], models: list[Model]) -> DataFrame | None:
    """Failure counts of every declared check: ``model, column, check, failures``."""
    out = None
    for model in models:
        for column, checks in model.checks.items():
            counts = check_counts(built[model.name], model.name, column).where(F.col("check").isin(checks))
            counts = counts.select(
                F.col("table_name").alias("model"), F.lit(column).alias("column"), "check", "failures"
            )
            out = counts if out is None else out.unionByName(counts)
    return out
