"""Dense, 1-based line ids in file order, computed in parallel.

A single ``row_number() OVER (ORDER BY path, line_no)`` would run in one
task. Instead lines are grouped into blocks of at most ``block_size``
consecutive line numbers of one file. The block table (one row per block)
is small; its running sum, computed in parallel by ``running_totals``, gives
each block's first id, and a window partitioned by block numbers the lines
inside it. A block never holds more than
``block_size`` lines, so even a file holding a third of all rows is spread
over many tasks. The result depends only on (path, line_no), not on file
splits, partitioning or read order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Lines in a block; whole records of so many are sorted in a task's memory.
DEFAULT_BLOCK_SIZE = 1 << 16

PARQUET_PACKING = 8


def _bytes(text: str) -> int:
    units = {"b": 1, "k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40}
    t = text.strip().lower().rstrip("b") or "0"
    if t[-1] in units:
        return int(float(t[:-1]) * units[t[-1]])
    return int(t)


def partition_count(df: DataFrame) -> int:
    """Partitions for a table made from the inputs of ``df``.

    About one adaptive advisory size (64 MiB by default) per partition, and at
    least one per core, so partitions keep their size however much there is.
    Log records take about ``PARQUET_PACKING`` times as much in memory as in Parquet.
    """
    spark = df.sparkSession
    advisory = _bytes(spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64MB"))
    try:
        # The sizes of what is read; estimates of joins multiply those of their sides.
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        sizes = [
            int(str(leaf.stats().sizeInBytes())) * (PARQUET_PACKING if leaf.toString().rstrip().endswith(" parquet") else 1)
            for leaf in map(leaves.apply, range(leaves.size()))
        ]
    except Exception:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    if any(size >= 1 << 60 for size in sizes):
        # Spark's mark for an input of unknown size.
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, -(-sum(sizes) // max(advisory, 1)))


def running_totals(df: DataFrame, order: list[str], weight: str, name: str = "__before") -> DataFrame:
    """Add ``name`` = sum of ``weight`` over all rows before this one in ``order`` (a total order).

    Computed in parallel: ``orderBy`` range-partitions the rows; a running sum
    inside each sort partition (a window over one partition's rows) and a
    prefix over the per-partition totals (one row per partition) give the
    global running total. No step holds more than one sort partition.
    """
    tagged = df.orderBy(*order).withColumn("__m", F.monotonically_increasing_id())
    tagged = tagged.withColumn("__p", F.shiftright(F.col("__m"), 33))
    local = Window.partitionBy("__p").orderBy("__m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = tagged.withColumn("__local", F.sum(weight).over(local) - F.col(weight))
    totals = tagged.groupBy("__p").agg(F.sum(weight).alias("__total"))
    across = Window.orderBy("__p").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per sort partition.
    starts = totals.select("__p", (F.sum("__total").over(across) - F.col("__total")).alias("__start"))
    return within.join(F.broadcast(starts), "__p").withColumn(
        name, F.col("__start") + F.col("__local")
    ).drop("__m", "__p", "__local", "__start")


def block_of(line_no, block_size: int = DEFAULT_BLOCK_SIZE):
    """The block number of a line number."""
    return F.floor(F.col(line_no) / F.lit(block_size)) if isinstance(line_no, str) else F.floor(line_no / F.lit(block_size))


def assign_ids(
    df: DataFrame, path: str = "source", line_no: str = "line_no", id_col: str = "id",
    block_size: int = DEFAULT_BLOCK_SIZE, start: int = 0, block_col: str | None = None,
) -> DataFrame:
    """Add ``id_col`` = ``start`` + dense 1-based rank of (path, line_no); keys must be unique.

    ``block_col`` names an existing column holding ``block_of(line_no)``;
    when ``df`` is already hash-partitioned on (path, block_col), the block
    counts and the numbering window reuse that partitioning and add no
    shuffle of their own. Otherwise rows are dealt into partitions small enough
    to be sorted in memory.
    """
    if block_col is None:
        block_col = "__block"
        keyed = df.withColumn(block_col, block_of(line_no, block_size)).repartition(partition_count(df), path, block_col)
    else:
        keyed = df
    in_block = Window.partitionBy(path, block_col).orderBy(F.col(line_no))
    numbered = keyed.withColumn("__rn", F.row_number().over(in_block))
    # Block sizes are the last row numbers, so both branches share the numbering
    # and its shuffle.
    counts = numbered.groupBy(path, block_col).agg(F.max("__rn").alias("__n"))
    # One row per block of up to block_size lines. It grows with the number
    # of files, so its running sum is computed in parallel, and it is joined
    # without a forced broadcast: the lines are already partitioned on the
    # join keys and only this side moves, and AQE broadcasts it when its
    # measured size is small.
    offsets = running_totals(counts, [path, block_col], "__n").select(
        F.col(path).alias("__opath"), F.col(block_col).alias("__oblock"),
        (F.col("__before") + F.lit(start)).alias("__offset"),
    )
    joined = numbered.join(
        offsets,
        (F.col(path) == F.col("__opath")) & (F.col(block_col) == F.col("__oblock")),
        "inner",
    ).withColumn(id_col, (F.col("__offset") + F.col("__rn")).cast("bigint"))
    drop = ["__opath", "__oblock", "__offset", "__rn"] + (["__block"] if block_col == "__block" else [])
    return joined.drop(*drop)
