"""Helpers for writing job outputs and logging summary reports."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from wakeline.runtime import run_concurrently
from wakeline.sources.table import Table

log = logging.getLogger(__name__)

_MAX_LOGGED_ROWS = 100


def store_tables(output: str, tables: Mapping[str, DataFrame]) -> dict[str, Table]:
    """Overwrite the named tables in the output folder concurrently."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(Table(spark, f"{output}/{name}").replace, df)
        for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *writes)))


def publish_reports(output: str, reports: Mapping[str, DataFrame]) -> None:
    """Write summary reports under `reports/` in the output folder and log them."""
    for name, table in store_tables(f"{output}/reports", reports).items():
        if log.isEnabledFor(logging.INFO):
            df = table.read()
            log.info(
                "%s:\n%s",
                name,
                df.orderBy(df.columns)
                .limit(_MAX_LOGGED_ROWS)
                .toPandas()
                .to_string(index=False),
            )
