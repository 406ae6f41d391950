"""Cutting lineage: results written once to the folder that the cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``; a session that names none gets one under its warehouse."""
    named = spark.conf.get("spark.checkpoint.dir", None)
    return (named or spark.conf.get("spark.sql.warehouse.dir") + "/_staged").rstrip("/")


def staged(df: DataFrame) -> DataFrame:
    """``df`` computed once, as a Parquet table in the shared folder.

    A lost executor then costs its own tasks only, and what reads the table knows its size. The
    tables stay until the cluster's own clean-up of that folder.
    """
    path = f"{shared_folder(df.sparkSession)}/tardy-staged/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
