"""Restartable pipeline stages."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from citeloom.sources import files, sinks

log = logging.getLogger(__name__)


class StageRunner:
    """Writes named stage outputs under ``folder``, skipping stages already completed with the same ``inputs``."""

    def __init__(self, spark: SparkSession, folder: str, *inputs: object):
        self.spark = spark
        self.folder = folder
        self.inputs = inputs

    def given(self, *parameters: object) -> StageRunner:
        """Return a runner whose stages also depend on ``parameters``. Earlier stages are reused for any values."""
        return StageRunner(self.spark, self.folder, *self.inputs, *parameters)

    def run(self, name: str, write: Callable[[str], None]) -> str:
        """Call ``write`` with the stage's output path unless the stage is already complete, and return the path."""
        path = f"{self.folder}/{name}"
        marker_path = f"{self.folder}/_stages/{name}"
        signature = repr(self.inputs)
        saved_signature = files.read_note(self.spark, marker_path)
        if saved_signature == signature and files.exists(self.spark, path):
            log.info("stage %s is already finished", name)
            return path
        if saved_signature:
            files.write_note(self.spark, marker_path)
        write(path)
        files.write_note(self.spark, marker_path, signature)
        return path

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Run a stage that writes a Parquet table, and return the table for downstream stages."""
        return self.spark.read.parquet(
            self.run(name, lambda path: sinks.write_table(build(), path))
        )
