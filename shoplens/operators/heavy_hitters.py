"""Frequent items from summaries of fixed size.

Each task keeps at most ``counters`` items.  When more have come up, the count of the
first item beyond them is taken off all: every unit taken off one item is taken off that many
others too, so no item loses more than a ``counters``-th part of the task's rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.products import top_k

COUNTERS = 4000


def _summarized(counters: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def summarized(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.Series(dtype="int64", index=pd.Index([], dtype="int64"))
        for rows in batches:
            held = held.add(rows["goods_id"].value_counts(), fill_value=0).astype("int64")
            if len(held) > counters:
                ranked = held.sort_values(ascending=False)
                # Items left at zero stay, so that a flat catalog fills a list too.
                held = ranked.iloc[:counters] - ranked.iloc[counters]
        yield pd.DataFrame({"goods_id": held.index, "events": held.to_numpy()})

    return summarized


def approx_top_goods(log: DataFrame, behavior: str, k: int = 20, counters: int = COUNTERS) -> DataFrame:
    """About the ``k`` items with the most rows of one behavior: ``goods_id``, ``events`` and ``rank``.

    ``events`` is never too high, and too low by at most one in ``counters`` of all these rows.
    """
    items = log.where(F.col("behavior") == behavior).select("goods_id")
    summaries = items.mapInPandas(_summarized(counters), "goods_id long, events long")
    return top_k(summaries.groupBy("goods_id").agg(F.sum("events").alias("events")), "goods_id", "events", k)
