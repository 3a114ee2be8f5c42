"""Shards that are compact in several metadata dimensions at once.

Every dimension is quantised at its quantiles, so heavily repeated values don't
crowd one cell.  Rows are sorted along a Hilbert curve through the cells, and
the order is cut into runs of equal row counts.  Neighbours on the curve are
alike in all dimensions, so the minimum and maximum of each file are narrow and
readers skip most files for a filter on any of them.

Everything is built from column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import written

BITS = 5
#: monotonically_increasing_id() holds the partition above this many bits of row number.
_ROW_BITS = 33


def curve_table(dimensions: int) -> tuple[list[int], list[int]]:
    """Rank and next state for each state of the curve and each half-cell choice.

    A state is the corner where the curve enters a cell and the axis it leaves
    along.  Both lists are indexed by state * 2**dimensions + choice, where bit
    k of the choice is the half taken in dimension k.
    """
    n, corners = dimensions, 1 << dimensions

    def turned(bits: int, by: int) -> int:
        by %= n
        return ((bits << by) | (bits >> (n - by))) & (corners - 1)

    def gray(i: int) -> int:
        return i ^ (i >> 1)

    rank_of = {gray(i): i for i in range(corners)}
    ranks, following = [], []
    for state in range(corners * n):
        entry, axis = divmod(state, n)
        for choice in range(corners):
            rank = rank_of[turned(choice ^ entry, -(axis + 1))]
            start = gray(2 * ((rank - 1) // 2)) if rank else 0
            ones = rank if rank % 2 else rank - 1
            step = 0 if rank == 0 else ((ones + 1) & -(ones + 1)).bit_length() - 1
            ranks.append(rank)
            following.append((entry ^ turned(start, axis + 1)) * n + (axis + step + 1) % n)
    return ranks, following


def curve_index(cells: list[Column], bits: int = BITS) -> Column:
    """Place on the Hilbert curve of a cell, given its coordinates (0 to 2**bits - 1)."""
    n = len(cells)
    ranks, following = (F.array(*[F.lit(x) for x in table]) for table in curve_table(n))
    levels = F.array(*[
        sum((F.shiftright(cell, level).bitwiseAND(1) * (1 << k) for k, cell in enumerate(cells)), F.lit(0))
        for level in reversed(range(bits))
    ])

    def descend(done: Column, choice: Column) -> Column:
        at = done["state"] * (1 << n) + choice
        return F.struct((done["place"] * (1 << n) + ranks[at]).alias("place"), following[at].alias("state"))

    start = F.struct(F.lit(0).cast("long").alias("place"), F.lit(0).alias("state"))
    return F.aggregate(levels, start, descend, lambda done: done["place"])


def _number(df: DataFrame, name: str) -> Column:
    """A dimension as a number in the same order; of strings, the first seven bytes count."""
    if df.schema[name].dataType.typeName() in ("string", "binary"):
        head = F.rpad(F.hex(F.substring(F.col(name).cast("binary"), 1, 7)), 14, "0")
        return F.conv(head, 16, 10).cast("long").cast("double")
    return F.col(name).cast("double")


def hilbert_shards(df: DataFrame, key: str, dimensions: list[str], shards: int, bits: int = BITS) -> DataFrame:
    """Deal rows to ``shards`` runs of the curve whose row counts differ by one at most.

    ``key`` must be unique; it orders rows of one cell.  NULLs lie in the first
    cell of a dimension.  Returns all columns and ``curve_index``, ``shard``
    (from 0) and ``slot`` (gapless from 0 in a shard); existing columns of
    these names are replaced.  The sorted rows are kept as a table in the
    shared folder, one file for each run of the sort.
    """
    numbers = {name: _number(df, name) for name in dimensions}
    points = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = df.agg(*[F.percentile_approx(value, points).alias(name) for name, value in numbers.items()]).first()
    cells = []
    for name, value in numbers.items():
        limits = F.array(*[F.lit(float(x)) for x in cuts[name] or []]).cast("array<double>")
        cells.append(F.coalesce(F.size(F.filter(limits, lambda cut, value=value: cut < value)), F.lit(0)))
    ordered = df.withColumn("curve_index", curve_index(cells, bits)).repartitionByRange("curve_index", key)
    ordered = written(ordered.sortWithinPartitions("curve_index", key).withColumn("_place", F.monotonically_increasing_id()))
    run = F.shiftright("_place", _ROW_BITS).alias("_run")
    before = F.sum("count").over(Window.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1))
    # One row for each file of the sort.
    runs = ordered.groupBy(run).count().select("_run", F.coalesce(before, F.lit(0)).alias("_before"))
    total = ordered.count()
    position = F.col("_before") + F.col("_place").bitwiseAND((1 << _ROW_BITS) - 1)
    placed = ordered.withColumn("_run", run).join(F.broadcast(runs), "_run").withColumn("_at", position)
    placed = placed.withColumn("shard", F.expr(f"cast(_at * {shards} div {max(total, 1)} as int)"))
    placed = placed.withColumn("slot", F.expr(f"_at - (shard * {total}L + {shards - 1}) div {shards}"))
    return placed.drop("_run", "_place", "_before", "_at")


def write_shards(sharded: DataFrame, path: str) -> None:
    """One folder for each shard; rows keep the order of the curve."""
    sharded.write.partitionBy("shard").parquet(path)


def shard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with size and checksum of the text that went there."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    text = F.coalesce("text", F.lit("")).cast("binary")
    return hilbert_shards(docs, "doc_id", ["source", "lang", "n_chars"], 24).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "curve_index",
    )
