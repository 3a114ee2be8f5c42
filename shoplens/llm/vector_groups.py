"""Groups of near-duplicate embeddings, found through small-world graphs of nearby vectors.

Equal vectors are represented once.  Some representatives serve as centres, and every
representative lives in the cell of its nearest centre.  It is searched in the graph of
that cell and of each cell that is almost as near.  Planted links tell how near: vectors
moved to the least cosine that counts, in random directions and towards other vectors.
They also audit each graph: its beam is widened until it finds them, however rare links are.
A vector whose whole beam consists of links may have more of them; it alone is compared with
the whole graph's vectors.  Every link is verified by its exact cosine before components are formed.

Large cells are divided, for their vectors as well as their queries, so a task holds
a bounded number of both whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.small_world import BATCH, SmallWorld
from shoplens.llm.storage import settle
from shoplens.llm.vectors import cosines, lengths, stacked, usable_vectors

#: One of so many vectors is a centre.
CELL_VECTORS = 4096
#: The most vectors of one graph and the most queries that one task puts to it, about.
GRAPH_VECTORS = 16_384
GRAPH_QUERIES = 65_536
#: Vectors whose planted links tell which cells to search.
ROUTED = 2048
AUDITED = 256
#: Share of the planted links whose cells are searched.
REACHED = 0.995
#: Share of the planted links that must be found.
RECALL = 0.99
_WIDTH = 32
#: The graph works in single precision; links are verified later.
_SINGLE = 1e-5


def _planted(units: np.ndarray, least: float, most: int = AUDITED) -> tuple[np.ndarray, np.ndarray]:
    """Places of some vectors, and vectors in random directions from them with a cosine of ``least``."""
    rng = np.random.default_rng(3)
    places = rng.permutation(len(units))[:most]
    aside = rng.standard_normal((len(places), units.shape[1]))
    aside -= (aside * units[places]).sum(axis=1)[:, None] * units[places]
    aside /= np.maximum(lengths(aside), 1e-12)[:, None]
    return places, least * units[places] + np.sqrt(1 - least * least) * aside


def _search_width(graph: SmallWorld, units: np.ndarray, least: float) -> int:
    """The narrowest beam, doubled from ``_WIDTH`` on, that finds the planted links."""
    width = _WIDTH
    places, planted = _planted(units, least)
    while width < len(units):
        ids, sims = graph.search(planted, width)
        # A beam full of links is settled by comparison later.
        found = (ids == places[:, None]).any(axis=1) | (sims >= least - _SINGLE).all(axis=1)
        if found.mean() >= RECALL:
            break
        width *= 2
    return width


def _compared(asked: np.ndarray, units: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """All links of some queries, by comparison with every vector of the graph."""
    return np.nonzero(asked @ units.T >= least)


def _pairs_found(graph: SmallWorld, units: np.ndarray, asked: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Query rows and places of the vectors that they may link with."""
    width = _search_width(graph, units, least)
    least -= _SINGLE
    for first in range(0, len(asked), BATCH):
        rows = np.arange(first, min(first + BATCH, len(asked)))
        full = np.ones(len(rows), dtype=bool)  # a beam as wide as the graph is all of it
        if width < len(units):
            ids, sims = graph.search(asked[rows], width)
            links = (sims >= least) & (ids >= 0)
            full = links.all(axis=1)
            at, beam = np.nonzero(links & ~full[:, None])
            yield rows[at], ids[at, beam]
        if full.any():
            at, places = _compared(asked[rows[full]], units, least)
            yield rows[full][at], places


def _linked(least: float):
    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        """Links between the vectors that ask and those that live in one cell, or part of it."""
        pairs = []
        members, queries = rows[rows["lives"]].sort_values("vec_id"), rows[rows["asks"]]
        if len(queries) and len(members):
            ids, own = members["vec_id"].to_numpy(np.int64), queries["vec_id"].to_numpy(np.int64)
            vectors = stacked(members["embedding"], int(rows["dimension"].iloc[0]))
            asked = stacked(queries["embedding"], vectors.shape[1])
            of_vectors, of_asked = lengths(vectors), lengths(asked)
            units = vectors / of_vectors[:, None]
            for at, places in _pairs_found(SmallWorld(units), units, asked / of_asked[:, None], least):
                for first in range(0, len(at), 100_000):
                    r, p = at[first : first + 100_000], places[first : first + 100_000]
                    near = (cosines(asked[r], vectors[p], of_asked[r], of_vectors[p]) >= least) & (own[r] != ids[p])
                    pairs.append(np.stack([own[r[near]], ids[p[near]]], axis=1))
        found = np.unique(np.vstack(pairs), axis=0) if pairs else np.empty((0, 2), np.int64)
        return pd.DataFrame({"a": found[:, 0], "b": found[:, 1]})

    return linked


def _margin(units: np.ndarray, centres: np.ndarray, least: float) -> float:
    """How much farther than the nearest centre a cell may be to be searched.

    A link is found from either end, so the nearer way counts.
    """
    places, planted = _planted(units, least, ROUTED)
    others = units[np.roll(places, 1)]
    towards = others - (others * units[places]).sum(axis=1)[:, None] * units[places]
    towards /= np.maximum(lengths(towards), 1e-12)[:, None]
    ends = np.vstack([planted, least * units[places] + np.sqrt(1 - least * least) * towards])
    here, there = np.tile(units[places], (2, 1)) @ centres.T, ends @ centres.T
    row, home, away = np.arange(len(ends)), here.argmax(axis=1), there.argmax(axis=1)
    farther = np.minimum(here.max(axis=1) - here[row, away], there.max(axis=1) - there[row, home])
    return float(np.quantile(farther, REACHED)) + _SINGLE


def _units_by_dimension(rows: DataFrame) -> dict[int, np.ndarray]:
    found: dict[int, list] = {}
    for row in rows.select("dimension", "embedding").toLocalIterator():
        found.setdefault(row["dimension"], []).append(row["embedding"])
    vectors = {dimension: np.array(some, dtype=np.float64) for dimension, some in found.items()}
    return {dimension: some / lengths(some)[:, None] for dimension, some in vectors.items()}


def _cells(vectors: DataFrame, least: float):
    """A function of ``embedding``: the cell that it lives in, then the others to search."""
    place = lambda seed, every: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(every)) == 0
    centres = _units_by_dimension(vectors.where(place(1, CELL_VECTORS)))
    sample = _units_by_dimension(vectors.where(place(2, max(1, vectors.count() // ROUTED))))
    margins = {dimension: _margin(sample[dimension], some, least) if dimension in sample else 2.0 for dimension, some in centres.items()}

    def near(embedding: np.ndarray) -> list[int]:
        if len(embedding) not in centres:
            return [0]
        scores = centres[len(embedding)] @ (embedding / np.sqrt(embedding @ embedding))
        home = int(scores.argmax())
        return [home, *(int(c) for c in np.flatnonzero(scores >= scores[home] - margins[len(embedding)]) if c != home)]

    @F.pandas_udf("array<int>")
    def cells(embeddings: pd.Series) -> pd.Series:
        return embeddings.map(near)

    return cells


def _graph_rows(vectors: DataFrame, least: float) -> DataFrame:
    """``vectors`` once for each graph that they live in or ask: ``graph`` numbers those of a ``cell``."""
    placed = vectors.select("*", F.posexplode(_cells(vectors, least)("embedding")).alias("place", "cell"))
    parts, blocks = (F.greatest(F.lit(1), F.ceil(n / most)).cast("int") for n, most in (
        (F.count_if(F.col("place") == 0), GRAPH_VECTORS), (F.count(F.lit(1)), GRAPH_QUERIES)
    ))
    sizes = placed.groupBy("dimension", "cell").agg(parts.alias("parts"), blocks.alias("blocks"))
    part, block = F.pmod(F.xxhash64("vec_id"), "parts").cast("int"), F.pmod(F.hash("vec_id"), "blocks")
    sized = placed.join(F.broadcast(sizes), ["dimension", "cell"]).withColumns({"part": part, "block": block})
    asked = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: p * F.col("blocks") + F.col("block"))
    lived = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.col("part") * F.col("blocks") + b)
    graphs = F.when(F.col("place") == 0, F.array_union(asked, lived)).otherwise(asked)
    return sized.withColumn("graph", F.explode(graphs)).select(
        "vec_id", "embedding", "dimension", "cell", "graph",
        ((F.col("place") == 0) & (F.floor(F.col("graph") / F.col("blocks")) == F.col("part"))).alias("lives"),
        (F.col("graph") % F.col("blocks") == F.col("block")).alias("asks"),
    )


def near_duplicate_vectors(embeddings: DataFrame, least: float = 0.95) -> DataFrame:
    """Link vectors with a cosine of at least ``least`` and group them.

    ``embeddings`` needs a unique integer ``vec_id`` and ``embedding``, an array
    of numbers.  Returns one row per vector: vec_id, n_links, component_id (the
    smallest vec_id reachable by links) and kept.  Vectors that are NULL, zero
    or not finite link with nothing; neither do vectors of different lengths.
    """
    vectors = usable_vectors(embeddings)
    equal = settle(vectors.groupBy("embedding", "dimension").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")))
    asked = _graph_rows(equal.select("vec_id", "embedding", "dimension"), least)
    found = asked.groupBy("dimension", "cell", "graph").applyInPandas(_linked(least), "a long, b long")
    found = settle(found.unionByName(found.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    sizes = equal.select(F.col("vec_id").alias("b"), "copies")
    links = found.join(sizes, "b").groupBy(F.col("a").alias("vec_id")).agg(F.sum("copies").alias("others"))
    groups = connected_components(found).withColumnRenamed("node", "vec_id")
    placed = equal.join(links, "vec_id", "left").join(groups, "vec_id", "left").select(
        "embedding", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")
    )
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where("vec_id is not null")
    component = F.coalesce("component_id", "vec_id")
    return rows.join(placed, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )


def vector_group_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every embedding."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
