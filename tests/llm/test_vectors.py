"""Vector operators against exact search over all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import nearest, small_world, vector_groups
from tests.llm.rows import vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(vectors(), SCHEMA)


@pytest.fixture(scope="module")
def exact():
    rows = [(i, np.array(v, dtype=np.float32).astype(float)) for i, v, _ in vectors() if v and None not in v]
    rows = [(i, v) for i, v in rows if np.isfinite(v).all() and v.any()]
    ids, units = np.array([i for i, _ in rows]), np.array([v / np.linalg.norm(v) for _, v in rows])
    return ids, units @ units.T


def test_nearest_recall(table, exact):
    ids, cosine = exact
    found = nearest.nearest_vectors(table, F.col("vec_id") % 10 == 0, 5).toPandas()
    hits = total = 0
    for at in np.flatnonzero(ids % 10 == 0):
        others = np.delete(np.arange(len(ids)), at)
        best = np.sort(cosine[at][others])[-5:]
        own = found[found.query_id == ids[at]].sort_values("rank")
        assert own["rank"].tolist() == [1, 2, 3, 4, 5] and ids[at] not in own.vec_id.tolist()
        hits += (own.score.to_numpy() >= best[0] - 1e-9).sum()
        total += 5
    assert hits / total >= 0.95
    assert nearest.nearest_vectors(table.where("vec_id >= 500"), F.col("vec_id") % 10 == 0, 5).count() == 0


def test_vector_groups_equal_all_pairs(table, exact):
    ids, cosine = exact
    linked = cosine >= 0.95
    np.fill_diagonal(linked, False)
    label = ids.copy()
    for _ in range(8):
        label = np.array([min([label[i], *label[linked[i]]]) for i in range(len(ids))])
    found = vector_groups.near_duplicate_vectors(table).toPandas().set_index("vec_id")
    assert len(found) == len(vectors())
    assert found.loc[ids].n_links.tolist() == linked.sum(axis=1).tolist()
    assert found.loc[ids].component_id.tolist() == label.tolist()
    alone = found.loc[[500, 501, 502, 503, 504]]
    assert alone.kept.all() and (alone.n_links == 0).all()
    assert vector_groups.near_duplicate_vectors(table.where("vec_id < 0")).count() == 0


def test_rare_links_among_thousands_of_vectors_per_shard(spark):
    rng = np.random.default_rng(12)
    base = rng.standard_normal((9000, 16))
    table = np.vstack([base, base[:40] + 0.03 * rng.standard_normal((40, 16))]).astype(np.float32).astype(float)
    units = table / np.linalg.norm(table, axis=1)[:, None]
    links = (units @ units.T >= 0.95).sum(axis=1) - 1
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(table)], "vec_id long, embedding array<float>")
    found = vector_groups.near_duplicate_vectors(rows).toPandas().sort_values("vec_id")
    assert links.sum() >= 80 and found.n_links.tolist() == links.tolist()


def test_tasks_and_rows_per_vector_stay_bounded_as_the_table_grows(spark, monkeypatch):
    for name, most in {"CELL_VECTORS": 100, "GRAPH_VECTORS": 400, "GRAPH_QUERIES": 1600}.items():
        monkeypatch.setattr(vector_groups, name, most)
    rng, sent = np.random.default_rng(8), []
    base = rng.standard_normal((8000, 64))
    base[1::20] = base[::20] + 0.02 * rng.standard_normal((400, 64))
    for size in (2000, 8000):
        rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(base[:size])], "vec_id long, embedding array<double>")
        graphs = vector_groups._graph_rows(vector_groups.usable_vectors(rows), 0.95).groupBy("cell", "graph")
        found = graphs.agg(F.count_if("lives").alias("lives"), F.count_if("asks").alias("asks"), F.count("*").alias("rows")).toPandas()
        assert found.lives.max() <= 1.5 * 400 and found.asks.max() <= 1.5 * 1600
        sent.append(found["rows"].sum() / size)
        assert vector_groups.near_duplicate_vectors(rows).where("n_links > 0").count() == size / 10
    assert sent[1] < 2 * sent[0]


def test_beams_widen_where_links_are_too_rare_to_audit():
    class ShortSighted:
        """Finds nothing but the first vectors until the beam is 64 wide."""

        def search(self, queries, width):
            sims = queries @ units.T
            ids = np.argsort(-sims, axis=1)[:, :width] if width >= 64 else np.tile(np.arange(width), (len(queries), 1))
            return ids, np.take_along_axis(sims, ids, axis=1)

    rng = np.random.default_rng(2)
    units = rng.standard_normal((4000, 32))
    units /= np.linalg.norm(units, axis=1)[:, None]
    asked = rng.standard_normal((2000, 32))
    asked /= np.linalg.norm(asked, axis=1)[:, None]
    unaudited = np.random.default_rng(3).permutation(len(asked))[-1]
    asked[unaudited] = units[3000]
    pairs = [(r, p) for rows, places in vector_groups._pairs_found(ShortSighted(), units, asked, 0.95) for r, p in zip(rows, places)]
    assert pairs == [(unaudited, 3000)]


def test_graph_finds_close_vectors():
    rng = np.random.default_rng(1)
    base = rng.standard_normal((3000, 32))
    close = base + 0.1 * rng.standard_normal(base.shape)
    unit = lambda x: x / np.linalg.norm(x, axis=1)[:, None]
    found, _ = small_world.SmallWorld(unit(base)).search(unit(close), 32)
    assert (found[:, 0] == np.arange(3000)).mean() > 0.98


def test_the_graph_finds_links_without_comparing_whole_shards(monkeypatch):
    rng = np.random.default_rng(6)
    unit = lambda x: x / np.linalg.norm(x, axis=1)[:, None]
    monkeypatch.setattr(vector_groups, "_compared", None)
    spread = unit(rng.standard_normal((8000, 64)))
    clustered = unit(np.repeat(rng.standard_normal((400, 64)), 20, axis=0) + 0.35 * rng.standard_normal((8000, 64)))
    for units in (spread, clustered):
        places, asked = vector_groups._planted(units, 0.955)
        graph = small_world.SmallWorld(units)
        assert vector_groups._search_width(graph, units, 0.95) <= 128
        found = {pair for rows, at in vector_groups._pairs_found(graph, units, asked, 0.95) for pair in zip(rows.tolist(), at.tolist())}
        true = set(zip(*(x.tolist() for x in np.nonzero(asked @ units.T >= 0.95))))
        assert len(true) >= len(places) and len(found & true) >= 0.98 * len(true)
