"""Links between near-identical embeddings, by an exact metric range join.

Cosine similarity of at least ``c`` means that unit vectors lie at most
``sqrt(2 - 2c)`` apart.  Every vector belongs to the cell of its nearest pivot.
By the triangle inequality, a vector can only have a partner in another cell if
that cell's pivot is at most twice this distance farther away than its own, so
it is copied to those cells and each cell is joined on its own.

Vectors in many dimensions lie far from all pivots and are copied to most cells;
the join then does the work of comparing all vectors of a label.  A cell of any
size is joined in blocks of bounded size, which report counts and a spanning
forest instead of pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorstream.llm.components import connected_components
from sensorstream.session import materialize

# Vectors of one side that a task compares at a time.
BLOCK_ROWS = 2_048
MOST_PIVOTS = 64
# Distances are compared with this much room for rounding; similarities are not.
ROUNDING = 1e-6


def similar_embeddings(vectors: DataFrame, similarity: float = 0.93) -> DataFrame:
    """Link vectors of equal label whose cosine similarity reaches ``similarity``.

    ``vectors`` has ``vec_id``, ``embedding`` (an array of numbers) and
    ``label``; other columns are ignored.  Vectors that are null, empty or zero, or
    hold a null or a non-finite component, and those with a null label or id,
    link with nothing; nor do vectors of different lengths.

    Returns per row of ``vectors``: ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (the smallest id reached by links, its own
    included) and ``kept`` (whether that is the vector itself).  Rows that
    repeat an id count as vectors of their own with the same component.
    """
    vectors = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    copies = vectors.where(usable).groupBy("label", "embedding")
    copies = materialize(copies.agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "vectors")

    found = materialize(_joined(_blocks(_cells(copies, similarity)), similarity), "links")
    counts = found.where("links is not null").groupBy(F.col("id").alias("first_id")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("root <> id").select(F.col("id").alias("a"), F.col("root").alias("b")))
    groups = groups.withColumnRenamed("node", "first_id")
    results = copies.join(counts, "first_id", "left").join(groups, "first_id", "left").select(
        "label", "embedding", "first_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), "component"
    )
    results = materialize(results, "vectors")
    component = F.coalesce("component", "first_id", "vec_id")
    return vectors.join(results, ["label", "embedding"], "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def _cells(copies: DataFrame, similarity: float) -> DataFrame:
    """Each distinct vector in its own cell (``home``) and in those where it may have partners."""
    largest = copies.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    wanted = min(MOST_PIVOTS, 1 + largest // BLOCK_ROWS)
    drawn = copies.select("embedding").orderBy(F.xxhash64("embedding"), "embedding").limit(wanted)
    pivots: dict[int, list] = {}
    for (vector,) in drawn.collect():  # at most MOST_PIVOTS rows
        pivots.setdefault(len(vector), []).append(vector)
    pivots = {size: _unit(np.array(rows)) for size, rows in pivots.items()}
    reach = 2 * math.sqrt(max(0.0, 2 - 2 * similarity)) + ROUNDING

    def place(batches):
        for batch in batches:
            places, cells, homes = [], [], []
            for i, vector in enumerate(batch.column("embedding").to_pylist()):
                near = pivots.get(len(vector))
                distance = np.zeros(1) if near is None else np.linalg.norm(near - _unit(np.array([vector])), axis=1)
                cell = np.flatnonzero(distance <= distance.min() + reach)
                places += [i] * len(cell)
                cells += cell.tolist()
                homes += (cell == distance.argmin()).tolist()
            rows = batch.take(pa.array(places, pa.int64()))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(cells, pa.int32()), pa.array(homes, pa.bool_())], [*rows.schema.names, "cell", "home"])

    return copies.mapInArrow(place, f"{_fields(copies)}, cell int, home boolean")


def _blocks(cells: DataFrame) -> DataFrame:
    """Deal the two sides of every cell into blocks and pair each block of one side with each of the other."""
    cells = materialize(cells.withColumn("size", F.size("embedding")), "cells")
    key = ["label", "size", "cell"]
    split = lambda rows: F.ceil(rows / BLOCK_ROWS).cast("int")
    sides = cells.groupBy(*key).agg(split(F.count_if("home")).alias("left_blocks"), split(F.count("*")).alias("right_blocks"))
    cells = cells.join(materialize(sides.where("left_blocks > 0"), "cells"), key)
    deal = lambda blocks: F.pmod(F.xxhash64("first_id"), F.col(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    rows = [*key, "first_id", "embedding", "copies"]
    left = cells.where("home").select(*rows, F.lit(True).alias("asks"), deal("left_blocks").alias("left_block"), every("right_blocks").alias("right_block"))
    right = cells.select(*rows, F.lit(False).alias("asks"), deal("right_blocks").alias("right_block"), every("left_blocks").alias("left_block"))
    return left.unionByName(right)


def _joined(blocks: DataFrame, similarity: float) -> DataFrame:
    """Compare the two sides of every block.

    Returns ``id, links, root``: how many rows a vector links with in the block
    (null for vectors that were only compared with) and the smallest id it
    reaches there.
    """

    def compare(rows: pa.Table) -> pa.Table:
        asks = rows.column("asks").to_numpy(zero_copy_only=False)
        ids, copies = rows.column("first_id").to_numpy(), rows.column("copies").to_numpy()
        values = rows.column("embedding").combine_chunks()
        values = values.flatten().to_numpy().reshape(len(ids), -1)
        unit = _unit(values)
        left, right = ids[asks], ids[~asks]
        linked = (unit[asks] @ unit[~asks].T >= similarity) & (left[:, None] != right[None, :])
        links = linked @ copies[~asks]
        keep = linked.any(axis=0)
        right, linked = right[keep], linked[:, keep]
        roots_left, roots_right = _roots(left, right, linked)
        return pa.table(
            {
                "id": np.concatenate([left, right]),
                "links": pa.array(np.concatenate([links, np.zeros(len(right), np.int64)]), mask=np.arange(len(left) + len(right)) >= len(left)),
                "root": np.concatenate([roots_left, roots_right]),
            }
        )

    return blocks.groupBy("label", "size", "cell", "left_block", "right_block").applyInArrow(compare, "id long, links long, root long").where(
        "links > 0 or root <> id"
    )


def _roots(left: np.ndarray, right: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each vector of a block reaches through links inside it."""
    none = np.iinfo(np.int64).max
    while linked.size:
        new_left = np.minimum(left, np.where(linked, right, none).min(axis=1))
        new_right = np.minimum(right, np.where(linked, new_left[:, None], none).min(axis=0))
        if (new_left == left).all() and (new_right == right).all():
            break
        left, right = new_left, new_right
    return left, right


def _unit(rows: np.ndarray) -> np.ndarray:
    """Scale rows to length 1, without overflow for very large or small numbers."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _fields(table: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in table.dtypes)
