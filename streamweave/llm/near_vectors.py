"""Link vectors whose cosine reaches a threshold, by comparing tiles in PCA order.

Vectors are rotated so that the leading coordinates vary most. Unit vectors that are close
are close in every coordinate, so those are compared only within neighbouring cells of the
two leading ones, a tile of bounded size against another. A comparison adds up leading
coordinates first; what the rest can add is at most the product of the vectors' remaining
lengths, so most pairs are given up early.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamweave.llm.batches import whole_groups
from streamweave.llm.storage import stored
from streamweave.llm.vectors import matrix, usable_vectors
from streamweave.operators.components import edge_components

TILE = 1024
_LEADING = 16


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each length of vector, the axes of its unit vectors by falling variance, as columns.

    Every task sums its products; only those matrices reach the driver.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            lists = batch.column(0)
            sizes = lists.value_lengths().to_numpy()
            for size in np.unique(sizes).tolist():
                x = matrix(lists.filter(pa.array(sizes == size)))
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                sums[size] = sums.get(size, 0) + np.column_stack([x, np.ones(len(x))]).T @ np.column_stack([x, np.ones(len(x))])
        for size, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([size]), pa.array([total.tobytes()])], ["size", "sums"])

    totals: dict[int, np.ndarray] = {}
    for row in vectors.select("vector").mapInArrow(read, "size long, sums binary").toLocalIterator():
        totals[row["size"]] = totals.get(row["size"], 0) + np.frombuffer(row.sums).reshape(row["size"] + 1, -1)
    axes = {}
    for size, total in totals.items():
        mean = total[-1, :-1] / total[-1, -1]
        axes[size] = np.linalg.eigh(total[:-1, :-1] / total[-1, -1] - np.outer(mean, mean))[1][:, ::-1]
    return axes


def _close_pairs(x: np.ndarray, y: np.ndarray, axes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the pairs of unit vectors x[i], y[j] with a product of at least `threshold`."""
    a, b = x @ axes, y @ axes
    part = a[:, :_LEADING] @ b[:, :_LEADING].T
    rest = [np.sqrt(np.maximum(0, (v[:, _LEADING:] ** 2).sum(axis=1))) for v in (a, b)]
    i, j = np.nonzero(part + np.outer(*rest) >= threshold - 1e-9)
    part = part[i, j]
    for at in range(_LEADING, a.shape[1], _LEADING):
        part += (a[i, at : at + _LEADING] * b[j, at : at + _LEADING]).sum(axis=1)
        rest = [np.sqrt((v[:, at + _LEADING :] ** 2).sum(axis=1)) for v in (a, b)]
        open_ = part + rest[0][i] * rest[1][j] >= threshold - 1e-9
        i, j, part = i[open_], j[open_], part[open_]
    exact = (x[i] * y[j]).sum(axis=1) >= threshold
    return i[exact], j[exact]


def _forest(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """The least index connected to each of n points by the links (i, j)."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, i, label[j])
        np.minimum.at(new, j, label[i])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def link_near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                      label_col: str = "label", threshold: float = 0.98) -> DataFrame:
    """(id, n_links, component_id, kept) of every row of `vectors`.

    Two rows link when their labels are equal and not null, and the cosine of their vectors
    is at least `threshold`. n_links counts the other rows linked directly; component_id
    is the least id reachable by links; `kept` says that it is the row's own. Vectors that
    are null, zero, or hold null or non-finite numbers link with nothing, nor do vectors
    of different lengths. Rows with equal labels and vectors are compared once. An empty
    table gives no rows.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"),
                          (usable_vectors(vectors, vector_col) & F.col(label_col).isNotNull()).alias("usable"))
    keyed = rows.withColumn("node", F.when(F.col("usable"), F.xxhash64("label", "vector")))
    distinct = stored(keyed.where("usable").groupBy("node", "label", "vector").agg(F.count("*").alias("copies")), "vectors")
    axes = principal_axes(distinct)
    width = float(np.sqrt(2 - 2 * threshold))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(2).value_lengths().to_numpy()
            cells = np.zeros((len(sizes), 2), np.int64)
            for size in np.unique(sizes).tolist():
                x = matrix(batch.column(2).filter(pa.array(sizes == size)))
                lead = (x / np.linalg.norm(x, axis=1, keepdims=True)) @ axes[size][:, :2]
                cells[sizes == size, : lead.shape[1]] = np.floor(lead / (width + 1e-9))
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, cells.T)], [*batch.schema.names, "cx", "cy"])

    label_type = vectors.schema[label_col].dataType.simpleString()
    vector_type = vectors.schema[vector_col].dataType.simpleString()
    placed = distinct.mapInArrow(place, f"node long, label {label_type}, vector {vector_type}, copies long, cx long, cy long")
    # A vector is at home in its cell and a guest in half of the cells around it.
    around = F.array(*(F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))))
    cell = F.xxhash64("label", F.size("vector"), F.col("cx") + F.col("at.dx"), F.col("cy") + F.col("at.dy"))
    members = placed.withColumn("at", F.explode(around)).select(
        "node", "copies", "vector", cell.alias("cell"), F.expr("at.dx = 0 and at.dy = 0").alias("home"))
    members = stored(members, "cells")
    tiles = members.groupBy("cell").agg(F.count("*").alias("n"), F.max("home").alias("lived")).where("lived").select(
        "cell", F.ceil(F.col("n") / TILE).alias("tiles")).checkpoint()
    own = F.pmod(F.xxhash64("node"), F.col("tiles"))
    tiled = members.join(tiles, "cell").withColumn("tile", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))).select(
        F.xxhash64("cell", F.least("tile", "other"), F.greatest("tile", "other")).alias("block"),
        (F.col("tile") > F.col("other")).alias("second"), (F.col("tile") == F.col("other")).alias("same"),
        "home", "node", "copies", "vector")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block", 4096):
            keys = table["block"].to_numpy()
            heads = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1))
            for start, stop in zip(heads, [*heads[1:], len(keys)], strict=True):
                part = table.slice(start, stop - start)
                node, copies, home, second, same = (part[c].to_numpy() for c in ("node", "copies", "home", "second", "same"))
                x = matrix(part["vector"])
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                if same[0]:
                    i, j = _close_pairs(x, x, axes[x.shape[1]], threshold)
                    use = i < j
                else:
                    first, last = np.flatnonzero(~second), np.flatnonzero(second)
                    i, j = _close_pairs(x[first], x[last], axes[x.shape[1]], threshold)
                    i, j, use = first[i], last[j], np.ones(len(i), bool)
                use &= home[i] | home[j]
                i, j = i[use], j[use]
                links = np.bincount(i, copies[j], len(node)) + np.bincount(j, copies[i], len(node))
                some = links > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node[some]), pa.array(node[_forest(i, j, len(node))][some]), pa.array(links[some].astype(np.int64))],
                    ["a", "b", "links"])

    found = tiled.repartition("block").sortWithinPartitions("block").mapInArrow(compare, "a long, b long, links long").checkpoint()
    links = found.groupBy("a").agg(F.sum("links").alias("links"))
    parts = edge_components(found.select("a", "b"))
    nodes = distinct.select("node", "copies").join(links.withColumnRenamed("a", "node"), "node", "left").join(parts, "node", "left").select(
        "node", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component")).checkpoint()
    linked = keyed.select("id", "node").join(nodes, "node", "left").checkpoint()
    least = linked.where("component is not null").groupBy("component").agg(F.min("id").alias("least")).checkpoint()
    return linked.join(least, "component", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("least", "id").alias("component_id"), F.coalesce(F.col("least") == F.col("id"), F.lit(True)).alias("kept"))
