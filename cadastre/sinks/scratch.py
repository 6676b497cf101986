"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A written table cuts lineage, outlives any executor and gives Catalyst its true size. Scratch
tables can hold unredacted text, so the folder needs the same protection as the snapshot.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cadastre.sinks import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_temporary_roots: list[str] = []


@cache
def _get_process_folder(shared_folder: str | None) -> str:
    """Return this process's directory under ``shared_folder``, falling back to a local temporary directory."""
    if shared_folder is None:
        return Path(tempfile.mkdtemp(prefix="cadastre-")).as_uri()
    return filesystem.join(shared_folder, f"cadastre-{uuid.uuid4().hex}")


def _get_scratch_root(spark: SparkSession) -> str:
    if _temporary_roots:
        return _temporary_roots[-1]
    shared_folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_folder is None and not re.fullmatch(
        r"local(\[.*\])?", spark.sparkContext.master
    ):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _get_process_folder(shared_folder)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused scratch path."""
    return filesystem.join(_get_scratch_root(spark), f"{prefix}-{uuid.uuid4().hex}")


@contextmanager
def temporary(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all scratch tables that this process created within the block.

    DataFrames are lazy and may depend on those tables, so results must be written before the block exits.
    """
    with filesystem.own_path(spark, _get_scratch_root(spark), "run") as temp_dir:
        _temporary_roots.append(temp_dir)
        try:
            yield
        finally:
            _temporary_roots.pop()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write the rows to a scratch table and return a DataFrame that reads from it."""
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_counting(rows: DataFrame, condition: Column | None = None) -> tuple[str, int]:
    """Write a scratch table and return its path and the count of rows matching ``condition``, in a single pass."""
    path = new_scratch_path(rows.sparkSession, "table")
    observation = Observation()
    count_expr = F.count("*") if condition is None else F.count_if(condition)
    rows.observe(observation, count_expr.alias("rows")).write.parquet(path)
    return path, observation.get["rows"]


def materialize_and_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the count of rows matching ``condition``."""
    path, row_count = write_counting(rows, condition)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), row_count
