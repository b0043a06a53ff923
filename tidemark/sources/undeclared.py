"""Tables from JSON records whose fields nobody declared.

One pass turns each record into a map from key to kind and text.  The kinds of
all records then give every column one type, and the table is read from the maps.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sinks.tables import write_replace

#: Kinds of values; a column's type follows from all that it holds.
BOOLEAN, INTEGER, NUMBER, TEXT = "boolean", "bigint", "double", "string"
_FIELD = pa.struct([("kind", pa.string()), ("text", pa.string())])


def _field(value: object) -> dict:
    """A value's kind and text; lists and objects are compact JSON text."""
    if isinstance(value, str):
        return {"kind": TEXT, "text": value}
    text = json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    if isinstance(value, bool):
        return {"kind": BOOLEAN, "text": text}
    if isinstance(value, int):
        return {"kind": INTEGER if -(2**63) <= value < 2**63 else NUMBER, "text": text}
    return {"kind": NUMBER if isinstance(value, float) else TEXT, "text": text}


def _fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for record in batch.column(0).to_pylist():
            found = json.loads(record) if record is not None else {}
            # a key whose value is null makes a column, though it fills none
            rows.append([(key, None if value is None else _field(value)) for key, value in found.items()])
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.map_(pa.string(), _FIELD))], ["fields"])


def columns_of(fields: DataFrame) -> list[tuple[str, str]]:
    """Every distinct key with the one type that suits all of its values, by name."""
    entries = fields.select(F.explode("fields").alias("name", "value"))
    kinds = entries.groupBy("name").agg(F.collect_set("value.kind").alias("kinds")).orderBy("name").collect()
    types = []
    for name, found in kinds:
        numeric = set(found) <= {INTEGER, NUMBER}
        types.append((name, found[0] if len(found) == 1 else NUMBER if found and numeric else TEXT))
    return types


def load_undeclared(records: DataFrame, column: str, path: str) -> DataFrame:
    """Replace the table at ``path`` by one with a column for each distinct key of the JSON objects in ``column``.

    Absent keys and JSON null give null.  A column is ``boolean``, ``bigint`` or
    ``double`` if all its values are true or false, whole numbers of 64 bits, or
    numbers; else ``string``, where strings stay as they are and other values become
    compact JSON text.  A column without values is ``string``.  Rows equal in every
    column are kept once.  Records without any key give no columns and no stored
    table.  Text that is no JSON object fails the job.  Keys that
    differ only in case can't be told apart by the storage and fail the write.
    """
    fields = write_replace(records.select(column).mapInArrow(_fields, "fields map<string, struct<kind: string, text: string>>"), f"{path}-fields")
    typed = [F.col("fields")[name]["text"].cast(kind).alias(name) for name, kind in columns_of(fields)]
    # Parquet can't hold a table without columns
    return write_replace(fields.select(*typed).dropDuplicates(), path) if typed else fields.select()


def describe_columns(table: DataFrame, name: str) -> DataFrame:
    """One row per column of a table: its type, and how many of its values are filled and distinct."""
    columns = table.columns
    if not columns:
        described = "table_name string, column_name string, type string, filled bigint, distinct_values bigint"
        return table.sparkSession.createDataFrame([], described)
    texts = table.select(*[F.col(f"`{c}`").cast("string").alias(f"c{k}") for k, c in enumerate(columns)])
    values = texts.unpivot([], texts.columns, "column", "value")
    filled = values.where("value is not null").groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    counts = filled.groupBy("column").agg(F.sum("n").alias("filled"), F.count(F.lit(1)).alias("distinct_values"))
    known = table.sparkSession.createDataFrame(
        [(f"c{k}", f.name, f.dataType.simpleString()) for k, f in enumerate(table.schema)], "column string, column_name string, type string"
    )
    return known.join(counts, "column", "left").select(
        F.lit(name).alias("table_name"),
        "column_name",
        "type",
        F.coalesce("filled", F.lit(0)).cast("long").alias("filled"),
        F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
    )
