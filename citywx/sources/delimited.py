"""Staging of relations as headerless comma-separated text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType


# Text keeps its surrounding spaces, quotes and line breaks.
AS_IS = {"header": False, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}


def write_delimited(df: DataFrame, path: str) -> None:
    """Store a relation as headerless comma text, columns in their order."""
    df.write.mode("errorifexists").options(**AS_IS).csv(path)


def _holds_text(schema: StructType) -> bool:
    """Whether a field can hold a line break; without one, large files can be split."""
    return any(isinstance(field.dataType, StringType) for field in schema)


def read_delimited(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Load headerless comma text by position under a typed schema."""
    return spark.read.schema(schema).options(**AS_IS, multiLine=_holds_text(schema), mode="FAILFAST").csv(path)
