"""Near-duplicate embeddings within a label, exact, by int8 tile products with error bounds.

Equal vectors are merged first.  The distinct vectors of a label are dealt into tiles, and every pair of
tiles is one piece of work.  There, unit vectors are rounded to int8; the product of two rounded tiles and
the rounding error of each vector bound every cosine from below and above.  Pairs surely above or below
the threshold are settled by that, and only the others are computed in double precision.

A piece of work returns a link count for each vector and a spanning forest of its links, so a group of
many near copies gives a few rows a vector and not all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package, state_root
from .forest import merge_links, new_forest, roots_of
from .links import connected_components

THRESHOLD = 0.98
TILE = 2048
_STRIP = 256  # rows multiplied at a time


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def tile_links(left: np.ndarray, right: np.ndarray, threshold: float, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (row of ``left``, row of ``right``) whose cosine is at least ``threshold``, strip by strip.

    ``same``: both tiles are one, and each pair is given once."""

    def rounded(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        norms = np.linalg.norm(x / np.abs(x).max(axis=1, keepdims=True), axis=1) * np.abs(x).max(axis=1)
        unit = x / norms[:, None]
        scale = np.abs(unit).max(axis=1) / 127
        whole = np.rint(unit / scale[:, None]).astype(np.int8)
        error = np.linalg.norm(unit - whole * scale[:, None], axis=1)
        return unit, whole, scale, error

    a, b = rounded(left), rounded(right)
    # products of int8 values are exact in single precision up to 1,000 dimensions, in double beyond
    kind = np.float32 if left.shape[1] <= 1000 else np.float64
    whole_b = b[1].astype(kind).T
    for top in range(0, len(left), _STRIP):
        unit, whole, scale, error = (x[top : top + _STRIP] for x in a)
        about = (whole.astype(kind) @ whole_b) * scale[:, None] * b[2]
        # |x.y - x'.y'| <= |x - x'| |y| + |x'| |y - y'|, with |y| = 1 and |x'| <= 1 + |x - x'|
        bound = error[:, None] + (1 + error[:, None]) * b[3] + 1e-6
        maybe = about + bound >= threshold
        if same:
            maybe &= np.arange(len(right)) > np.arange(top, top + len(unit))[:, None]
        i, j = np.nonzero(maybe)
        sure = (about - bound)[i, j] >= threshold
        for k in range(0, len(i), 1 << 16):  # full precision only where the bounds leave it open
            part = slice(k, k + (1 << 16))
            open_ = np.flatnonzero(~sure[part]) + k
            x, y = left[top + i[open_]], right[j[open_]]
            sure[open_] = np.einsum("ij,ij->i", x, y) / (np.sqrt(np.einsum("ij,ij->i", x, x)) * np.sqrt(np.einsum("ij,ij->i", y, y))) >= threshold
        yield top + i[sure], j[sure]


def link_embeddings(vectors: DataFrame, threshold: float = THRESHOLD, tile: int = TILE, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label") -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Two vectors are linked when they have the same label and number of dimensions and a cosine of at
    least ``threshold``.  Vectors that are null, empty or zero, hold null or non-finite components or
    have no label have no link.  ``component_id`` is the smallest id reachable by links, ``kept``
    whether it is the row's own.  Rows that repeat an id count as one vector each for the links."""
    ship_package(vectors.sparkSession)
    state_root(vectors.sparkSession)
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("v"), F.col(label).alias("label"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = rows.where(F.col("label").isNotNull() & F.forall("v", finite) & F.exists("v", lambda x: x != 0))
    distinct = usable.groupBy("label", "v").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")).checkpoint()
    group = ["label", F.size("v").alias("size")]
    tiles = distinct.groupBy(*group).agg(F.ceil(F.count("*") / tile).cast("int").alias("tiles"))
    dealt = (
        distinct.select(*group, "first", "copies", "v")
        .join(tiles, ["label", "size"])
        .withColumn("own", F.pmod(F.xxhash64("first"), F.col("tiles")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select("label", "size", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "own", "first", "copies", "v")
    )

    def compare(table: pa.Table) -> pa.Table:
        a, b = table.column("a")[0].as_py(), table.column("b")[0].as_py()
        own = table.column("own").to_numpy()
        # a fixed order makes a repeated task return the same rows
        order = np.lexsort((table.column("first").to_numpy(), own))
        table, own = table.take(pa.array(order)), own[order]
        ids, copies = table.column("first").to_numpy(), table.column("copies").to_numpy()
        values = _matrix(table.column("v").combine_chunks())
        split = int(np.searchsorted(own, b)) if a != b else 0
        left = slice(0, split) if a != b else slice(0, len(ids))
        links, forest = np.zeros(len(ids), np.int64), new_forest(len(ids))
        if left.stop and split < len(ids):
            for i, j in tile_links(values[left], values[split:], threshold, a == b):
                j = j + split
                links += np.bincount(i, copies[j], len(ids)).astype(np.int64) + np.bincount(j, copies[i], len(ids)).astype(np.int64)
                merge_links(forest, i, j)
        found = np.flatnonzero(links)
        return pa.table({"vec": ids[found], "links": links[found], "root": ids[roots_of(forest)[found]]})

    links = dealt.groupBy("label", "size", "a", "b").applyInArrow(compare, "vec long, links long, root long").checkpoint()
    # copies of a vector are linked with each other and share the links of the first
    members = usable.join(distinct, ["label", "v"]).select("vec_id", "first", "copies")
    components = connected_components(links.select(F.col("vec").alias("a"), F.col("root").alias("b")))
    sums = links.groupBy("vec").agg(F.sum("links").alias("links"))
    linked = (
        members.join(sums, F.col("first") == F.col("vec"), "left")
        .join(components, F.col("first") == F.col("node"), "left")
        .groupBy("vec_id")
        .agg(F.max(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.min(F.coalesce("component", "first")).alias("component_id"))
    )
    result = rows.select("vec_id").join(linked, "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
