"""Near-duplicate vectors by quantised tile products with exact error bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.llm.components import connected_components, spanning_links
from flowsight.llm.frames import map_groups, table, tile_pairs
from flowsight.session import reliable


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers, scales and lengths of the rounding errors of unit vectors."""
    scale = np.abs(unit).max(axis=1) / 127
    whole = np.rint(unit / scale[:, None]).astype(np.int8)
    return whole, scale, np.linalg.norm(unit - scale[:, None] * whole, axis=1)


def linked_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of ``left`` and ``right`` have a cosine of at least ``threshold`` in double precision.

    The product of the quantised vectors misses the cosine by at most what their
    rounding errors can add.  Only pairs that this leaves open are computed anew.
    """
    size = np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
    (a, scale_a, error_a), (b, scale_b, error_b) = quantise(left / size[0][:, None]), quantise(right / size[1][:, None])
    exact = np.float32 if left.shape[1] * 127**2 < 2**24 else np.float64  # sums of whole numbers without rounding
    near = (a.astype(exact) @ b.astype(exact).T).astype(np.float64) * scale_a[:, None] * scale_b
    bound = error_a[:, None] + (1 + error_a)[:, None] * error_b + 1e-9
    linked = near - bound >= threshold
    rows, columns = np.nonzero((near + bound >= threshold) & ~linked)
    for at in range(0, len(rows), 65536):
        i, j = rows[at:at + 65536], columns[at:at + 65536]
        linked[i, j] = np.einsum("nd,nd->n", left[i], right[j]) / (size[0][i] * size[1][j]) >= threshold
    return linked


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, tile_rows: int = 1024) -> DataFrame:
    """Group vectors of ``vectors`` (vec_id, embedding, label) whose cosine is at least ``threshold``.

    Only vectors with the same label and length are compared.  Returns one row
    for each input row: vec_id, n_links (other rows linked directly),
    component_id (smallest vec_id that links lead to) and kept (vec_id is that
    one).  Rows without a label, and vectors that are null, empty, zero or hold
    a null or non-finite value, link with nothing and are kept.  Repeated rows
    link with each other.

    Equal vectors are one node with a count.  A label's nodes are cut into tiles
    and every pair of tiles is one small task: all of them are compared, as only
    exact counts will do, but no list of pairs leaves a tile.
    """
    values = F.transform("embedding", lambda x: x.cast("double"))
    usable = (F.col("label").isNotNull() & (F.size("embedding") > 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("embedding", lambda x: x != 0))
    rows = vectors.select("vec_id", F.when(F.coalesce(usable, F.lit(False)), F.concat_ws(":", "label", F.size("embedding")))
                          .alias("kind"), values.alias("embedding"))
    nodes = reliable(rows.filter("kind is not null").groupBy("kind", "embedding")
                     .agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first"))
                     .withColumn("node", F.monotonically_increasing_id()))

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("node")  # so that tiles choose the same centres
        ids, copies = tile["node"].to_numpy(), tile["copies"].to_numpy()
        points = np.array(tile["embedding"].tolist(), dtype=np.float64)
        first = tile["tile"].to_numpy() == tile["left_tile"].iloc[0]
        linked = np.zeros((len(tile), len(tile)), dtype=bool)
        if tile["left_tile"].iloc[0] == tile["right_tile"].iloc[0]:
            linked[:] = linked_pairs(points, points, threshold)
        elif first.any() and not first.all():
            across = linked_pairs(points[first], points[~first], threshold)
            linked[np.ix_(first, ~first)], linked[np.ix_(~first, first)] = across, across.T
        np.fill_diagonal(linked, False)
        links = spanning_links(linked)
        counts = linked @ copies
        some = np.flatnonzero(counts)
        return pd.DataFrame({"a": np.r_[ids[some], [ids[x] for x, _ in links]].astype(np.int64),
                             "b": np.r_[np.full(len(some), -1), [ids[y] for _, y in links]].astype(np.int64),
                             "links": np.r_[counts[some], np.zeros(len(links))].astype(np.int64)})

    found = reliable(map_groups(tile_pairs(nodes, "kind", "node", tile_rows), ["kind", "left_tile", "right_tile"],
                                compare, "a long, b long, links long"))
    groups = connected_components(found.filter("b >= 0"))
    counts = found.filter("b < 0").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    placed = (nodes.join(groups, "node", "left").join(counts, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    lowest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    known = (placed.join(lowest, "component")
             .select("kind", "embedding", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (rows.join(known, ["kind", "embedding"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.when(F.col("kind").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def group_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all vectors of the embedding table, within each label."""
    return near_duplicate_vectors(table(spark, folder, "embeddings"))
