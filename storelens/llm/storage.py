"""Tables that one run writes to the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.session import checkpoint_dir


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name for one run, in the folder all machines share."""
    return f"{checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df``, written as Parquet to the shared folder and read back.

    Later steps reuse the stored rows instead of computing them again, also
    after executors were lost.
    """
    spark = df.sparkSession
    folder = run_folder(spark, purpose)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def located(docs: DataFrame) -> tuple[DataFrame, Column]:
    """``docs`` and a column (file, row) that says where each row is stored.

    Rows that don't come straight from files are first written to the shared
    folder, so that every document has a lasting location.
    """
    try:
        place = docs.metadataColumn("_metadata")
        docs.select(place["row_index"])
    except AnalysisException:
        docs = saved(docs, "documents")
        place = docs.metadataColumn("_metadata")
    return docs, F.struct(place["file_path"].alias("file"), place["row_index"].alias("row"))
