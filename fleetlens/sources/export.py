"""JSON Lines export for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.parsing import finite

AVERAGES = T.StructType([T.StructField("route_number", T.StringType()),
                         T.StructField("average_speed", T.DoubleType())])


def export_json(result: DataFrame, path: str) -> None:
    """Write one JSON object per row as JSON Lines files, replacing the folder's contents.

    Non-finite doubles are written as JSON null (JSON has no NaN), null
    members are kept rather than dropped, and text is written as UTF-8 with
    non-ASCII characters as they are.
    """
    cols = []
    for field in result.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(finite(c), c)
        cols.append(c.alias(field.name))
    (result.select(*cols).write.mode("overwrite").option("ignoreNullFields", "false")
     .option("encoding", "UTF-8").json(path))


def read_json(spark: SparkSession, path: str, schema: T.StructType = AVERAGES) -> DataFrame:
    """Read JSON Lines files written by :func:`export_json` with a fixed schema."""
    return spark.read.schema(schema).json(path)
