"""The metric file loader on a folder of tables. What it stores goes below ``spark.checkpoint.dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberwatch.session import new_scratch_path
from emberwatch.sources.tables import read_table
