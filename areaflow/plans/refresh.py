"""The weekly refresh: check inputs, then publish the panel, mobility and locality tables.

Every table is published atomically (see :mod:`areaflow.sources.publish`).  A run carries
a run id recorded with each commit; starting the refresh again with the same run id skips
the tables that run already committed, commits one that it had written whole and redoes the
rest, so a stop at any point neither loses nor doubles rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from areaflow.plans import inputs, locality, mobility
from areaflow.sources.publish import commit_written, commits, new_version, publish, read_version
from areaflow.sources.tables import missing_tables

LOG = logging.getLogger(__name__)

INPUT_TABLES = (
    "areas", "area_codes", "area_census", "case_reports", "trips",
    "locality_cases", "locality_census", "locality_shapes",
)

OUTPUTS = (("area_panel", "area_panel"), ("mobility", "mobility"), ("localities", "localities"))

RESULT_SCHEMA = StructType([StructField("output", StringType(), False), StructField("rows", LongType(), False)])


def check_inputs(spark: SparkSession, data_dir: str, tables=INPUT_TABLES) -> None:
    """Stop before writing anything when inputs are missing, naming every one of them."""
    missing = missing_tables(spark, data_dir, tables)
    if missing:
        raise FileNotFoundError(f"missing inputs under {data_dir}: {', '.join(missing)}")


def _committed(spark: SparkSession, root: str, name: str, run_id: str) -> Row | None:
    """The commit record that this run left for table ``name``."""
    log = commits(spark, root, name)
    if log is None:
        return None
    return log.where(F.col("note") == F.lit(f"run={run_id}")).orderBy(F.col("version").desc()).first()


def refresh_outputs(spark: SparkSession, data_dir: str, root: str | None = None, run_id: str | None = None,
                    hook=None, log: logging.Logger = LOG) -> DataFrame:
    """Check inputs, publish the three tables, log coverage and return their row counts.

    The mobility table is built from the panel that this run committed, whatever other runs
    publish meanwhile, so the panel is computed once.  ``hook`` is passed to :func:`publish` and may stop the run.
    """
    check_inputs(spark, data_dir)
    root = inputs.publish_root(spark, root)
    run_id = run_id or new_version()
    note = f"run={run_id}"
    counts = {}

    def step(name: str, build) -> DataFrame:
        if _committed(spark, root, name, run_id) is None and commit_written(spark, root, name, note, hook) is None:
            publish(build(), root, name, note=note, hook=hook)
        done = _committed(spark, root, name, run_id)
        counts[name] = done["rows"]
        return read_version(spark, root, name, done["version"])

    trips = inputs.table(spark, data_dir, "trips")
    panel = step("area_panel", lambda: inputs.panel(spark, data_dir))
    pairs = step("mobility", lambda: mobility.mobility_long_from(panel, trips))
    step("localities", lambda: locality.locality_table(spark, data_dir))
    # The written table holds every matrix row, so the trips aren't paired again to find them.
    mobility.log_coverage(mobility.coverage_from(pairs, materialize=True), log)
    rows = [Row(output=name, rows=int(counts[name])) for name, _ in OUTPUTS]
    return spark.createDataFrame(rows, RESULT_SCHEMA)
