"""Parse a document store export: one JSON object per location and hour, with schema drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions.parsing import parse_timestamp_sql, parse_json_object_sql
from hazecast.operators.dedup import normalize_nulls
from hazecast.schema import MEASURE_COLUMNS


def _parse_documents(documents: DataFrame, measure_columns: Sequence[str]) -> DataFrame:
    """Add the parsed ``fields`` struct (null for a malformed body) and its UTC ``datetime``."""
    measures_ddl = "".join(f", {name}: double" for name in measure_columns)
    fields = F.expr(
        parse_json_object_sql("body", f"struct<datetime: string{measures_ddl}>")
    )
    # The generator blocks predicate pushdown, which would repeat the JSON parsing in each filter.
    parsed_df = documents.withColumn("fields", F.explode(F.array(fields)))
    return parsed_df.withColumn(
        "datetime", F.expr(parse_timestamp_sql("fields.datetime"))
    )


def parse_document_hours(documents: DataFrame) -> DataFrame:
    """Return the documents with a valid timestamp as typed rows. Missing fields are null."""
    valid_df = _parse_documents(documents, MEASURE_COLUMNS).where(
        "datetime IS NOT NULL"
    )
    measure_exprs = [f"fields.{name}" for name in MEASURE_COLUMNS]
    return normalize_nulls(
        valid_df.selectExpr("doc_id", "location", "datetime", *measure_exprs)
    )


def describe_documents(documents: DataFrame) -> DataFrame:
    """Return the document count, distinct field count and time range per location."""
    field_names = F.when(F.col("fields").isNotNull(), F.json_object_keys("body"))
    # Documents share a few schemas, so explode the field names per schema, not per document.
    schema_stats_df = (
        _parse_documents(documents, ())
        .groupBy("location", field_names.alias("names"))
        .agg(
            F.count("*").alias("documents"),
            F.min("datetime").alias("oldest"),
            F.max("datetime").alias("newest"),
        )
    )
    return (
        schema_stats_df.selectExpr("*", "posexplode_outer(names) AS (position, name)")
        .groupBy("location")
        .agg(
            F.expr("sum(if(position > 0, 0, documents))").alias("documents"),
            F.count_distinct("name").alias("field_count"),
            F.min("oldest").alias("oldest"),
            F.max("newest").alias("newest"),
        )
    )
