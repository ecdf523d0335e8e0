"""Link vectors whose cosine is high, exactly, by a metric range join.

On unit vectors a cosine limit is a distance limit r.  Pivots split the space
into cells, each vector living in the cell of its nearest pivot.  By the triangle
inequality, whatever lies within r of a cell's vectors is at most 2r nearer to
its own pivot than to the cell's; those vectors are copied to the cell, which
then finds all links of its own vectors without any other.  How many are copied
depends on how clustered the vectors are: evenly spread ones in many dimensions
go to nearly every cell, and the join becomes a comparison of all with all, in
tiles.  Equal vectors count as one throughout, and tasks return counts and the
smallest id reached, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuenca.llm.components import connected_components, local_labels
from cuenca.llm.storage import staged
from cuenca.sources.tables import read_table

TILE_VECTORS = 16384
MOST_PIVOTS = 1024
ROWS_AT_ONCE = 256


def link_close_vectors(vectors: DataFrame, cosine: float = 0.9, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """One row per row of ``vectors``: id, n_links, component_id and kept.

    Vectors of one length are linked if their cosine, in double precision, is at
    least ``cosine``, which must be above 0.  n_links counts the others linked directly, component_id is
    the smallest id reachable by links and kept marks the vector that has it.
    Vectors that are null, empty, zero or hold a null or non-finite component
    link with nothing, as do vectors of different lengths.  Ids must be unique
    whole numbers; an empty table gives an empty one; other columns are ignored.
    """
    v = F.col(vector_col).cast("array<double>")
    finite = ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))
    same = F.when(usable, F.struct(F.xxhash64(v).alias("a"), F.hash(v).alias("b")))
    keyed = vectors.select(F.col(id_col).cast("long").alias("id"), v.alias("vector"), same.alias("same"))
    distinct = staged(keyed.where("same is not null").groupBy("same").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")))

    reach = float(np.sqrt(2 - 2 * cosine))
    pivots = choose_pivots(distinct)
    placed = staged(distinct.select("id", "copies", "vector").mapInArrow(
        _placer(pivots, reach), "id long, copies long, size int, vector binary, home int, cells array<int>"))
    member = placed.select("size", "home", F.explode("cells").alias("cell"))
    # One row per pivot and vector length.
    tiles = staged(member.groupBy("size", "cell").agg(
        F.ceil(F.count_if(F.col("home") == F.col("cell")) / TILE_VECTORS).alias("own_tiles"),
        F.ceil(F.count("*") / TILE_VECTORS).alias("all_tiles")).where("own_tiles > 0"))

    spread = placed.withColumn("cell", F.explode("cells")).join(tiles, ["size", "cell"])
    own = _tiled(spread.where("cell = home"), "own_tiles", "all_tiles", True)
    others = _tiled(spread, "all_tiles", "own_tiles", False)
    found = staged(own.unionByName(others).groupBy("tile").applyInArrow(
        _comparer(cosine), "id long, links long, root long"))
    roots = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    linked = staged(distinct.select("same", "id", "copies").join(links, "id", "left")
                    .join(roots.withColumnRenamed("node", "id"), "id", "left")
                    .select("same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                            F.coalesce("component", "id").alias("component_id")).where("n_links > 0"))
    component = F.coalesce("component_id", "id")
    return keyed.select("id", "same").join(linked, "same", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"), (F.col("id") == component).alias("kept"))


def _tiled(rows: DataFrame, by: str, times: str, own: bool) -> DataFrame:
    """Rows dealt into ``by`` chunks, each sent to the ``times`` tiles that need it."""
    mine, other = F.pmod(F.xxhash64("id"), F.col(by)), F.col("other")
    corner = (mine, other) if own else (other, mine)
    return rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col(times) - 1))).select(
        F.xxhash64("size", "cell", *corner).alias("tile"), F.lit(own).alias("own"), "id", "copies", "size", "vector")


def choose_pivots(distinct: DataFrame) -> dict[int, np.ndarray]:
    """Unit vectors by length: one for every TILE_VECTORS vectors, MOST_PIVOTS at most."""
    wanted = min(MOST_PIVOTS, -(-distinct.count() // TILE_VECTORS))
    chosen = [unit(np.array(row.vector)[None])[0]
              for row in distinct.orderBy(F.xxhash64("id"), "id").limit(wanted).select("vector").collect()]
    return {size: np.array([p for p in chosen if len(p) == size]) for size in {len(p) for p in chosen}}


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _placer(pivots: dict[int, np.ndarray], reach: float):
    """Each vector's cell, and all cells with vectors that it may be linked to."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy()
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                vectors = unit(rows.column("vector").flatten().to_numpy().reshape(-1, size))
                centres = pivots.get(int(size), vectors[:1] * 0)
                away = np.sqrt(np.maximum(0, (vectors**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * vectors @ centres.T))
                near = away <= away.min(axis=1, keepdims=True) + 2 * reach + 1e-6
                yield pa.record_batch({
                    "id": rows.column("id"), "copies": rows.column("copies"),
                    "size": pa.array(np.full(len(rows), size), pa.int32()),
                    "vector": pa.array([v.tobytes() for v in vectors], pa.binary()),
                    "home": pa.array(away.argmin(axis=1), pa.int32()),
                    "cells": pa.array([np.flatnonzero(n) for n in near], pa.list_(pa.int32()))})

    return place


def _comparer(cosine: float):
    def compare(rows: pa.Table) -> pa.Table:
        mine = rows["own"].to_numpy()
        ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
        vectors = np.frombuffer(b"".join(rows["vector"].to_pylist())).reshape(len(ids), -1)
        own, others = np.flatnonzero(mine), np.flatnonzero(~mine)
        links, stars = np.zeros(len(ids), np.int64), []
        single = vectors.astype(np.float32)
        for start in range(0, len(own), ROWS_AT_ONCE):
            block = own[start:start + ROWS_AT_ONCE]
            about = single[block] @ single[others].T
            close = about >= cosine + 1e-4
            a, b = np.nonzero(np.abs(about - cosine) < 1e-4)  # too close to call in single precision
            close[a, b] = np.einsum("ij,ij->i", vectors[block[a]], vectors[others[b]]) >= cosine
            a, b = np.nonzero(close)
            a, b = block[a], others[b]
            a, b = a[ids[a] != ids[b]], b[ids[a] != ids[b]]
            np.add.at(links, a, copies[b])
            touched, place = np.unique(np.concatenate([ids[a], ids[b]]), return_inverse=True)
            stars.append((touched, local_labels(touched, place[:len(a)], place[len(a):])))
        nodes = np.concatenate([ids[own], *(s[0] for s in stars)])
        roots = np.concatenate([ids[own], *(s[1] for s in stars)])
        counts = np.concatenate([links[own], np.zeros(len(nodes) - len(own), np.int64)])
        told = (nodes != roots) | (counts > 0)
        return pa.table({"id": nodes[told], "links": counts[told], "root": roots[told]})

    return compare


def close_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding under a cosine of 0.9."""
    return link_close_vectors(read_table(spark, folder, "embeddings"))
