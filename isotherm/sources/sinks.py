"""Writers: partitioned tables and the PNG file tree.

Tables are written as Parquet partitioned by their natural keys, with
dynamic partition overwrite, so a rerun replaces exactly the partitions it
writes.  Files of the tile tree are written by the executors that hold the
bytes: each goes to a temporary name in its final folder and is then
renamed into place, so a reader or a retried task never sees a partial file.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Write ``df`` as Parquet, replacing only the partitions present in ``df``."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def replace_years(df: DataFrame, path: str, years: DataFrame) -> None:
    """Replace every year of ``years`` in the table at ``path`` by its rows in ``df``, also by none."""
    write_partitioned(df, path, ["year"])
    clear_years(df, path, years.select("year").distinct().join(df.select("year").distinct(), "year", "left_anti"))


def clear_years(like: DataFrame, path: str, years: DataFrame) -> None:
    """Leave no rows for ``years`` in the table at ``path``, which has the columns of ``like``."""
    for row in years.toLocalIterator():
        like.drop("year").limit(0).write.mode("overwrite").parquet(f"{path}/year={row['year']}")


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None where nothing is stored; any other trouble is raised."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(place):
        return None
    names = [f.getPath().getName() for f in files.listStatus(place)]
    return spark.read.parquet(path) if any(not n.startswith(("_", ".")) for n in names) else None


def _local_path(path: str) -> str:
    return re.sub("^file:(//)?", "", path)


def write_file_atomically(path: str, data: bytes) -> None:
    """Write ``data`` to ``path`` via a unique temporary name and a rename."""
    folder = os.path.dirname(path)
    os.makedirs(folder, exist_ok=True)
    tmp = os.path.join(folder, f".{os.path.basename(path)}.{uuid.uuid4().hex}.tmp")
    with open(tmp, "wb") as fh:
        fh.write(data)
        fh.flush()
        os.fsync(fh.fileno())
    os.replace(tmp, path)


def file_writer(root: str) -> Callable[[str, bytes], None]:
    """A function that writes bytes to a path below ``root``, which may be an address of shared storage.

    Object stores show a file only once it is complete.  An address that no
    installed file system serves raises an error.
    """
    if "://" not in root or root.startswith("file:"):
        base = _local_path(root)
        return lambda path, data: write_file_atomically(os.path.join(base, path), data)
    files, base = FileSystem.from_uri(root)

    def write(path: str, data: bytes) -> None:
        target = f"{base.rstrip('/')}/{path}"
        files.create_dir(os.path.dirname(target), recursive=True)
        with files.open_output_stream(target) as out:
            out.write(data)

    return write


def write_binary_files(df: DataFrame, root: str, path_col: str = "path", data_col: str = "png") -> DataFrame:
    """Write each row's bytes to ``root/<path>`` from the executors; returns the rows without bytes.

    Writing is a ``mapInPandas`` over the rows, so files are produced where
    the bytes already are, in parallel, with nothing collected to the driver.
    ``root`` must be a folder or address that every executor can reach.
    """
    file_writer(root)
    out_cols = [c for c in df.columns if c != data_col]
    out_schema = df.select(*out_cols).schema

    def write_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        write = file_writer(root)
        for batch in batches:
            for rel, data in zip(batch[path_col], batch[data_col]):
                write(rel, bytes(data))
            yield batch[out_cols]

    return df.mapInPandas(write_batches, out_schema)


def tile_path(layer, year, zoom, x, y):
    """``target/<layer>/<year>/<zoom>/<x>-<y>.png`` in plain decimal."""
    return F.format_string("target/%s/%d/%d/%d-%d.png", layer, year, zoom, x, y)
