"""Reading the text tables, keeping intermediate results, and sending this package to the executors."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import DataFrame, SparkSession

from fleetlens.config import work_dir

_PACKAGE = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
_sent: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Let Python workers import this package wherever they run, and feed them in small batches.

    Long texts make default batches large, and each is held several times over
    on its way between Spark and Python.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))
    if spark.sparkContext.applicationId not in _sent:
        archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="fleetlens-package-"), "fleetlens"), "zip",
                                      os.path.dirname(_PACKAGE), os.path.basename(_PACKAGE))
        spark.sparkContext.addPyFile(archive)
        _sent.add(spark.sparkContext.applicationId)


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    send_package(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder and read back.

    What several later steps read is computed once, and a lost executor costs
    no recomputation, because the files do not live on it.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
