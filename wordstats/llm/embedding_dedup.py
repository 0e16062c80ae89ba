"""Near-duplicate vectors by cosine, found with cover trees.

A cover tree nests balls of halving radius: each node's children lie within its
radius and start balls of half that radius. Two trees are walked together. A
pair of nodes is left out when even their nearest points must be farther apart
than the threshold, by the distance of their centres and the radii they really
cover; points are compared only below the pairs that remain. On unit vectors a
cosine is a distance, so the pairs found are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from wordstats.llm.components import connected_components, merge_links
from wordstats.llm.store import stored

MIN_COSINE = 0.93
#: A label's vectors are dealt into units of about this many; two are compared at a time.
PART_ROWS = 4096
#: About so many centres are chosen for all labels together, from a sample so many times as large.
MAX_CENTRES = 2048
SAMPLED = 4
#: Balls of so few points, or of less than this radius, are not divided further.
LEAF_POINTS = 48
LEAF_RADIUS = 0.05
#: Rows compared at once below a pair of large leaves.
SLAB_ROWS = 256


@dataclass
class Node:
    """A ball: the points it covers, the first of them its centre, and how far the farthest lies from it."""

    points: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)
    centres: np.ndarray | None = None
    radii: np.ndarray | None = None


def cover_tree(vectors: np.ndarray, points: np.ndarray, reach: float = 2.0) -> Node:
    """The tree over ``points``, whose balls have radii of ``reach`` and its halves at most."""
    away = distances(vectors[points], vectors[points[:1]])[:, 0]
    node = Node(points, float(away.max()))
    if len(points) <= LEAF_POINTS or node.radius <= LEAF_RADIUS:
        return node
    reach = min(reach, node.radius) / 2
    while len(points):
        near = distances(vectors[points], vectors[points[:1]])[:, 0] <= reach
        near[0] = True
        node.children.append(cover_tree(vectors, points[near], reach))
        points = points[~near]
    node.centres = vectors[[child.points[0] for child in node.children]]
    node.radii = np.array([child.radius for child in node.children])
    return node


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * (left @ right.T)))


def near_points(vectors: np.ndarray, rows: np.ndarray, others: np.ndarray, min_cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of one of ``rows`` and one of ``others`` with a cosine of ``min_cosine`` or more, a slab of rows at a time."""
    for k in range(0, len(rows), SLAB_ROWS):
        i, j = np.nonzero(vectors[rows[k : k + SLAB_ROWS]] @ vectors[others].T >= min_cosine)
        if len(i):
            yield rows[i + k], others[j]


def near_pairs(vectors: np.ndarray, one: Node, other: Node, min_cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs, one from each tree, with a cosine of ``min_cosine`` or more; each pair of places once.

    Walking a tree against itself gives each unordered pair once, and no point with itself.
    Undivided balls are compared with all undivided balls near them at once.
    """
    limit = math.sqrt(2.0 - 2.0 * min_cosine) + 1e-6
    waiting = [(one, other)]
    while waiting:
        a, b = waiting.pop()
        if not a.children and not b.children:
            for rows, others in near_points(vectors, a.points, b.points, min_cosine):
                # The points of one ball are all different, so their indexes tell each pair's two directions apart.
                once = rows < others if a is b else slice(None)
                yield rows[once], others[once]
            continue
        left, right = (n.children or [n] for n in (a, b))
        centres = [n.centres if n.children else vectors[n.points[:1]] for n in (a, b)]
        radii = [n.radii if n.children else np.array([n.radius]) for n in (a, b)]
        undivided = np.array([not n.children for n in right])
        points = np.concatenate([n.points for n in right])
        ball = np.repeat(np.arange(len(right)), [len(n.points) for n in right])
        for k in range(0, len(left), SLAB_ROWS):
            gaps = distances(centres[0][k : k + SLAB_ROWS], centres[1]) - radii[0][k : k + SLAB_ROWS, None] - radii[1]
            for i, near in enumerate(gaps <= limit, k):
                if a is b:
                    near[:i] = False
                    if near[i]:
                        waiting.append((left[i], left[i]))
                    near[i] = False
                if not left[i].children:
                    yield from near_points(vectors, left[i].points, points[(near & undivided)[ball]], min_cosine)
                    near &= ~undivided
                waiting += [(left[i], right[j]) for j in np.flatnonzero(near)]


def usable_vectors(table: DataFrame) -> DataFrame:
    """Rows with a label and a vector that has a direction: no null, infinite or undefined part, and not all zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    vector = F.col("embedding").cast("array<double>")
    return table.select("vec_id", "label", vector.alias("vector")).where(
        F.col("label").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", bad) & F.exists("vector", lambda x: x != 0)
    )


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """The vectors, all of one dimension, as rows of length 1."""
    rows = np.stack(vectors.to_numpy())
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def choose_centres(firsts: DataFrame) -> dict[tuple, np.ndarray]:
    """Centres for the cells of every label and dimension with more than PART_ROWS vectors.

    There is one for about every PART_ROWS vectors, and fewer when these would
    be more than MAX_CENTRES in all. They are chosen among about SAMPLED times
    as many vectors, each as far as possible from those before it, as the top
    of a cover tree is. They only decide how the work is divided, so a sample is enough.
    """
    sizes = firsts.groupBy("label", "n").agg(F.count("*").alias("rows"))
    total = sizes.agg(F.sum("rows")).first()[0] or 0
    cell_rows = max(PART_ROWS, math.ceil(total / MAX_CENTRES))
    crowded = sizes.where(F.col("rows") > cell_rows).withColumn("cells", F.ceil(F.col("rows") / cell_rows))
    drawn = F.pmod(F.xxhash64("first_id", F.lit("centres")), F.lit(cell_rows)) < SAMPLED

    def choose(sample: pd.DataFrame) -> pd.DataFrame:
        unit = unit_rows(sample["vector"])
        chosen = [0]
        away = distances(unit, unit[:1])[:, 0]
        while len(chosen) < min(sample["cells"].iloc[0], len(unit)) and away.max() > LEAF_RADIUS:
            chosen.append(int(away.argmax()))
            away = np.minimum(away, distances(unit, unit[chosen[-1:]])[:, 0])
        return sample.iloc[chosen][["label", "n"]].assign(centre=list(unit[chosen]))

    sample = firsts.where(drawn).join(crowded, ["label", "n"]).select("label", "n", "cells", "vector")
    schema = StructType([*sample.select("label", "n").schema, StructField("centre", ArrayType(DoubleType()))])
    centres = sample.groupBy("label", "n").applyInPandas(choose, schema).toPandas()
    return {kind: np.stack(rows["centre"].to_numpy()) for kind, rows in centres.groupby(["label", "n"])}


def by_kind(labels: pd.Series, vectors: pd.Series, known: dict[tuple, np.ndarray]) -> Iterator[tuple[np.ndarray, tuple, np.ndarray]]:
    """For each label and dimension among ``known``: the places of its vectors, itself, and their distances to its centres."""
    for kind, rows in vectors.groupby([labels, vectors.map(len)]):
        if kind in known:
            yield labels.index.get_indexer(rows.index), kind, distances(unit_rows(rows), known[kind])


def place_in_cells(firsts: DataFrame, min_cosine: float) -> DataFrame:
    """Adds each vector's ``unit`` of work and the ``others``, its own included, that can hold a vector it links with.

    A vector belongs to the cell of its nearest centre. Nothing in a cell is
    farther from the centre than the cell's radius, so a vector farther away
    than that and the threshold together has no link there. Cells with more than
    PART_ROWS vectors are dealt into several units. Labels without centres are
    one cell, whose radius is noted as -1.
    """
    centres = choose_centres(firsts)
    limit = math.sqrt(2.0 - 2.0 * min_cosine) + 1e-6

    @F.pandas_udf("cell int, away double")
    def nearest(labels: pd.Series, vectors: pd.Series) -> pd.DataFrame:
        cell, away = np.zeros(len(labels), np.int32), np.full(len(labels), -1.0)
        for at, _, gaps in by_kind(labels, vectors, centres):
            cell[at], away[at] = gaps.argmin(axis=1), gaps.min(axis=1)
        return pd.DataFrame({"cell": cell, "away": away})

    placed = firsts.withColumn("place", nearest("label", "vector") if centres else F.struct(F.lit(0).alias("cell"), F.lit(-1.0).alias("away")))
    placed = stored(placed.select("*", "place.*").drop("place"), "embeddings")
    cells = stored(
        placed.groupBy("label", "n", "cell").agg(F.max("away").alias("radius"), F.ceil(F.count("*") / PART_ROWS).alias("parts")), "embeddings"
    )
    radii = {kind: np.full(len(found), -np.inf) for kind, found in centres.items()}
    for row in cells.where("radius >= 0").collect():
        radii[row.label, row.n][row.cell] = row.radius

    @F.pandas_udf("array<int>")
    def in_reach(labels: pd.Series, vectors: pd.Series) -> pd.Series:
        found = np.empty(len(labels), object)
        found[:] = [[0]] * len(labels)
        for at, kind, gaps in by_kind(labels, vectors, centres):
            for i, near in zip(at, gaps <= radii[kind] + limit, strict=True):
                found[i] = np.flatnonzero(near)
        return pd.Series(found)

    parts = cells.groupBy("label", "n").agg(F.map_from_entries(F.collect_list(F.struct("cell", "parts"))).alias("parts"))
    unit = lambda cell, part: F.struct(cell.cast("int").alias("cell"), part.cast("int").alias("part"))
    own = F.pmod(F.xxhash64("first_id"), F.col("parts")[F.col("cell")])
    units_of = lambda cell: F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts")[cell] - 1), lambda part: unit(cell, part))
    return placed.withColumn("near", in_reach("label", "vector") if centres else F.array(F.lit(0))).join(parts, ["label", "n"]).select(
        *firsts.columns, unit(F.col("cell"), own).alias("unit"), F.flatten(F.transform("near", units_of)).alias("others")
    )


def link_vectors(table: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Every vector's ``n_links``, ``component_id`` and whether it is ``kept`` as the first of its component.

    Vectors (``vec_id``, ``embedding``, ``label``) are linked when their labels
    and dimensions are equal and their cosine is ``min_cosine`` or more. Rows
    that cannot be compared (see ``usable_vectors``, or null labels) link with
    nothing. Exact copies of a row count as one vector and each keep their row.

    Equal vectors are compared once and counted by their number. A label's
    vectors are dealt into cells around shared centres, and each pair of cells
    near enough for a link is compared on its own, which returns counts and one
    link per vector, not the pairs.
    """
    vectors = stored(usable_vectors(table).distinct(), "embeddings")
    alike = ["label", "vector"]
    firsts = stored(vectors.groupBy(*alike).agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "embeddings")
    dealt = place_in_cells(firsts.withColumn("n", F.size("vector")), min_cosine).withColumn("other", F.explode("others"))
    cells = dealt.select(
        "label", "n", F.least("unit", "other").alias("a"), F.greatest("unit", "other").alias("b"),
        (F.col("unit") <= F.col("other")).alias("first"), "first_id", "copies", "vector",
    )

    def link(cell: pd.DataFrame) -> pd.DataFrame:
        unit = unit_rows(cell["vector"])
        ids, copies = cell["first_id"].to_numpy(), cell["copies"].to_numpy()
        trees = [cover_tree(unit, np.flatnonzero(cell["first"] == side)) for side in set(cell["first"])]
        counts, roots = np.zeros(len(ids), np.int64), np.arange(len(ids))
        alone = cell["a"].iloc[0] == cell["b"].iloc[0]
        for left, right in near_pairs(unit, trees[0], trees[-1], min_cosine) if alone or len(trees) == 2 else ():
            np.add.at(counts, left, copies[right])
            np.add.at(counts, right, copies[left])
            roots = merge_links(roots, left, right)
        linked = counts > 0
        return pd.DataFrame({"first_id": ids[linked], "root": ids[roots[linked]], "links": counts[linked]})

    found = stored(cells.groupBy("label", "n", "a", "b").applyInPandas(link, "first_id long, root long, links long"), "embeddings")
    components = connected_components(found.select("first_id", "root")).withColumnRenamed("node", "first_id")
    links = found.groupBy("first_id").agg(F.sum("links").alias("links"))
    groups = stored(
        firsts.join(links, "first_id", "left").join(components, "first_id", "left")
        .select(*alike, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first_id").alias("component_id")),
        "embeddings",
    )
    linked = vectors.join(groups, alike).select("vec_id", "n_links", "component_id")
    return (
        table.select("vec_id").join(linked, "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
