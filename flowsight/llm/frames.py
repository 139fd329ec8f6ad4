"""Helpers shared by the operators: tables, hidden columns, and bounded groups in Python tasks."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.session import scratch_path, ship_package


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written as Parquet under the shared checkpoint folder and read again.

    Cuts the lineage as ``checkpoint()`` does, at a fraction of its size on disk.
    """
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def hidden(name: str) -> str:
    """A column name that no input table can hold already."""
    return f"__{name}_{uuid.uuid4().hex[:12]}"


def held_out(doc_id: Column, folds: int = 4, fold: int = 2) -> Column:
    """Whether a document is set aside for testing: one fold of the CRC of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def map_groups(frame: DataFrame, keys: list[str], work: Callable[[pd.DataFrame], pd.DataFrame | None],
               schema: str) -> DataFrame:
    """Apply ``work`` to every group of equal ``keys``.

    Made for millions of small groups: rows arrive sorted by key, so a task cuts
    the groups out of whole Arrow batches and pays no Spark overhead for each.
    A task holds one group and one batch; callers bound the size of a group.
    """
    ship_package(frame.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []

        def finished(pieces: list[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            rows = pd.concat(pieces, ignore_index=True) if len(pieces) > 1 else pieces[0]
            starts = _starts(rows, keys)
            results = [r for a, b in zip(starts, [*starts[1:], len(rows)])
                       if (r := work(rows.iloc[a:b])) is not None and len(r)]
            if results:
                yield pd.concat(results, ignore_index=True)

        for batch in batches:
            if not len(batch):
                continue
            if waiting and not all(waiting[-1][k].iloc[-1] == batch[k].iloc[0] for k in keys):
                yield from finished(waiting)
                waiting = []
            last = _starts(batch, keys)[-1]
            if last:
                yield from finished([*waiting, batch.iloc[:last]])
                waiting = []
            waiting.append(batch.iloc[last:])
        if waiting:
            yield from finished(waiting)

    return frame.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(run, schema)


def _starts(rows: pd.DataFrame, keys: list[str]) -> list[int]:
    """Positions at which a new group begins in rows sorted by key."""
    new = np.zeros(len(rows), dtype=bool)
    new[0] = True
    for key in keys:
        values = rows[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new).tolist()


def tile_pairs(frame: DataFrame, group: str, member: str, tile_rows: int, once: bool = False) -> DataFrame:
    """Cut every group into tiles and deal out each pair of its tiles as a group of its own.

    Adds ``tile``, ``left_tile`` and ``right_tile``.  Two members of a group meet
    in exactly one (group, left_tile, right_tile), which holds about two times
    ``tile_rows`` rows at most, however large the group is.  Groups of one
    member are left out.  With ``once``, groups that have the same members,
    by their number and 128 bits of hashes, are dealt out as one.
    """
    sizes = (frame.groupBy(group)
             .agg(F.count(F.lit(1)).alias("group_rows"),
                  *([F.bit_xor(F.xxhash64(member)).alias("first_hash"),
                     F.bit_xor(F.xxhash64(F.lit(1), member)).alias("second_hash")] if once else []))
             .filter("group_rows > 1"))
    if once:
        sizes = sizes.groupBy("group_rows", "first_hash", "second_hash").agg(F.min(group).alias(group))
    sizes = sizes.select(group, F.ceil(F.col("group_rows") / tile_rows).cast("int").alias("tiles"))
    return (frame.join(sizes, group)
            .withColumn("tile", F.pmod(F.xxhash64(member), F.col("tiles")).cast("int"))
            .withColumn("other_tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
            .withColumn("left_tile", F.least("tile", "other_tile"))
            .withColumn("right_tile", F.greatest("tile", "other_tile"))
            .drop("tiles", "other_tile"))
