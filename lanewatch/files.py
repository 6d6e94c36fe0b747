"""Steps on shared storage that either happen as a whole or not at all.

Jobs that may be stopped anywhere, or run beside each other, agree through
these: a number is claimed by creating its file, and a folder of data appears
under its name only once it is complete.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _at(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    fs, place = _at(spark, path)
    return fs.exists(place)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create ``path``, so that a stream reading it can start before anything is written there."""
    fs, place = _at(spark, path)
    fs.mkdirs(place)


def names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``, sorted; none if it does not exist."""
    fs, place = _at(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(place)) if fs.exists(place) else []


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a UTF-8 text file, without a byte order mark; only its beginning is read."""
    fs, place = _at(spark, path)
    stream = fs.open(place)
    try:
        return (spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine() or "").removeprefix("\ufeff")
    finally:
        stream.close()


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder. Only for folders that the caller has made itself, in this run."""
    fs, place = _at(spark, path)
    fs.delete(place, True)


def numbers(spark: SparkSession, path: str, prefix: str = "") -> list[int]:
    """The numbers N of all entries ``<prefix>N`` in ``path``, ascending."""
    rest = [n[len(prefix):] for n in names(spark, path) if n.startswith(prefix)]
    return sorted(int(n) for n in rest if n.isdigit())


def write_marker(spark: SparkSession, path: str) -> bool:
    """Create the empty file ``path``; false if it was there already."""
    fs, place = _at(spark, path)
    return fs.createNewFile(place)


def claim_next(spark: SparkSession, path: str) -> int:
    """Claim the number after the highest one claimed in folder ``path``, starting at 1."""
    number = max(numbers(spark, path), default=0) + 1
    while not write_marker(spark, f"{path}/{number:06d}"):
        number += 1
    return number


def run_number(spark: SparkSession, checkpoint: str, registry: str) -> int:
    """The number of the streaming job with this checkpoint among those listed in folder ``registry``.

    A new checkpoint gets the next number and keeps it, so a restarted job has
    its old number, and one that lost its checkpoint a new, higher one.
    """
    known = numbers(spark, f"{checkpoint}/run")
    if not known:
        known = [claim_next(spark, registry)]
        write_marker(spark, f"{checkpoint}/run/{known[0]:06d}")
    return known[0]


def stage(rows: DataFrame, folder: str) -> str:
    """Write ``rows`` into ``folder`` under a name that readers skip, and return that path."""
    staged = f"{folder}/_staged-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(staged)
    return staged


def reveal(spark: SparkSession, staged: str, path: str) -> bool:
    """Give a staged folder its name, in one step; false if the name is taken.

    The file system must rename folders in one step, as HDFS and local disks do.
    """
    fs, place = _at(spark, staged)
    # Renaming onto a folder that exists would put this one inside it.
    return not exists(spark, path) and fs.rename(place, _at(spark, path)[1])


def write_once(rows: DataFrame, path: str) -> bool:
    """Write ``rows`` as the folder ``path``, which appears in one step; false if it was there already."""
    return not exists(rows.sparkSession, path) and reveal(rows.sparkSession, stage(rows, path.rpartition("/")[0]), path)
