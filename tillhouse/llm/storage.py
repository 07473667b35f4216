"""Materialize intermediate DataFrames and access shared storage from Spark tasks."""

import re

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from tillhouse.sources.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_to_scratch(df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to scratch storage, clean up its shuffle files, and return the materialized copy."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, purpose)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a URI produced by `files.qualify_path`."""
    return FileSystem.from_uri(re.sub(r"^s3a:", "s3:", re.sub(r"^file:/+", "/", uri)))
