"""Helpers shared by operators: materialization and checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from isotherm.session import ensure_checkpoint_dir

# Rows a side may hold to be broadcast to every task.  Samples, grids and
# scales are small next to readings, but their size depends on the data, so
# it is always checked before a broadcast is planned.
DEFAULT_BROADCAST_ROWS = 2_000_000
BROADCAST_ROWS_CONF = "isotherm.broadcast.maxRows"


def broadcast_row_limit(df: DataFrame) -> int:
    value = df.sparkSession.conf.get(BROADCAST_ROWS_CONF, None)
    return int(value) if value else DEFAULT_BROADCAST_ROWS


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Later plans read the stored rows, so a lost executor costs a re-read, not
    a recomputation from raw readings, and the row count becomes cheap.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def checked_small(df: DataFrame, max_rows: int | None = None) -> tuple[DataFrame, bool]:
    """Materialize ``df`` and report whether it has at most ``max_rows`` rows."""
    limit = broadcast_row_limit(df) if max_rows is None else max_rows
    stored = materialize(df)
    return stored, stored.limit(limit + 1).count() <= limit
