"""Order-dependent operators that stay balanced when one key is hot.

A plain ``lag``/``lead`` window puts every row of a key into one task; when one
account holds a large share of the log, that task holds the same share of the
data. These helpers first count rows per key (a map-side combined
aggregation), split only the keys above ``piece_rows`` into ranges of the
order column, run the window per (key, range), and stitch the range edges
together from a table with one row per range. Both small tables have at most
``2 * rows / piece_rows`` rows, a bound that holds at any scale, so they are
broadcast. Keys below the threshold take the plain window path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changelake.workspace import work_root

DEFAULT_PIECE_ROWS = 2_000_000
_QUANTILE_ACCURACY = 10_000


def range_pieces(df: DataFrame, column: str, rows_per_piece: int, out: str = "_piece") -> DataFrame:
    """Add ``out``: a piece number that grows with ``column``, about ``rows_per_piece`` rows each.

    Piece boundaries are approximate quantiles of ``column`` (one aggregation
    whose result, one value per piece, is all that reaches the driver), so the
    pieces stay balanced however the values cluster. Each row is placed by a
    binary search over the boundaries.
    """
    from pyspark.ml.feature import Bucketizer

    n = df.count()
    pieces = max(1, -(-n // rows_per_piece))
    if pieces == 1:
        return df.withColumn(out, F.lit(0).cast("long"))
    qs = [i / pieces for i in range(1, pieces)]
    bounds = df.select(F.percentile_approx(F.col(column).cast("double"), qs,
                                           _QUANTILE_ACCURACY)).first()[0]
    splits = [float("-inf"), *sorted({float(b) for b in bounds}), float("inf")]
    staged = df.withColumn("_rp_value", F.col(column).cast("double"))
    bucketed = Bucketizer(splits=splits, inputCol="_rp_value", outputCol="_rp_piece").transform(staged)
    return bucketed.withColumn(out, F.col("_rp_piece").cast("long")).drop("_rp_value", "_rp_piece")


def _pieces(df: DataFrame, key: str, order: str, piece_rows: int) -> tuple[DataFrame, DataFrame | None]:
    """Add ``_piece``: ranges of ``order`` with about ``piece_rows`` rows within each hot key.

    Only the two columns are read to count the keys and to find the ranges, which
    lie between approximate quantiles of the key's own rows.
    """
    work_root(df.sparkSession)
    counts = (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") > F.lit(piece_rows))).checkpoint()
    most = counts.agg(F.max("_n")).first()[0]
    if most is None:
        return df.withColumn("_piece", F.lit(0)), None
    pieces = -(-most // piece_rows)
    # at most rows / piece_rows hot keys with as many bounds as the hottest has pieces
    hot = (df.select(key, order).join(F.broadcast(counts), key, "left_semi").groupBy(key)
           .agg(F.percentile_approx(order, [i / pieces for i in range(1, pieces)], _QUANTILE_ACCURACY)
                .alias("_bounds"))).checkpoint()
    piece = F.size(F.filter("_bounds", lambda bound: bound < F.col(order)))
    tagged = (df.join(F.broadcast(hot), key, "left")
              .withColumn("_piece", F.when(F.col("_bounds").isNull(), 0).otherwise(piece)).drop("_bounds"))
    return tagged, hot.select(key)


def with_neighbour(df: DataFrame, key: str, order: str, value: Column | str, out: str,
                   direction: str = "prev", piece_rows: int = DEFAULT_PIECE_ROWS) -> DataFrame:
    """Add ``out``: ``value`` of the previous (or next) row of the same key by ``order``.

    Rows with equal ``key`` and ``order`` are copies, of which one is kept. NULL for
    the first (last) row of a key. The rows are shuffled once, and ``value`` is worked
    out after that, so it may parse or combine columns without being moved itself.
    """
    if direction not in ("prev", "next"):
        raise ValueError("direction must be 'prev' or 'next'")
    value_col = F.col(value) if isinstance(value, str) else value
    shift = F.lag if direction == "prev" else F.lead
    tagged, hot_keys = _pieces(df, key, order, piece_rows)
    w = Window.partitionBy(key, "_piece").orderBy(order)
    tagged = (tagged.repartition(key, "_piece")
              .withColumn("_copy", F.coalesce(F.lag(order, 1).over(w) == F.col(order), F.lit(False)))
              .where(~F.col("_copy")).withColumn("_v", value_col)
              .withColumn(out, shift("_v", 1).over(w))
              .withColumn("_edge", shift(F.col(order), 1).over(w).isNull()))
    if hot_keys is None:
        return tagged.drop("_v", "_piece", "_edge", "_copy")
    ends = (tagged.join(F.broadcast(hot_keys), key, "left_semi")
            .groupBy(key, "_piece")
            .agg((F.max_by("_v", order) if direction == "prev" else F.min_by("_v", order)).alias("_end")))
    wp = Window.partitionBy(key).orderBy("_piece")
    ends = ends.select(key, "_piece", shift("_end", 1).over(wp).alias("_carry"))
    return (tagged.join(F.broadcast(ends), [key, "_piece"], "left")
            .withColumn(out, F.when(F.col("_edge"), F.col("_carry")).otherwise(F.col(out)))
            .drop("_v", "_piece", "_edge", "_copy", "_carry"))


def with_running_max_before(df: DataFrame, order: str, value: str, out: str,
                            piece_rows: int = DEFAULT_PIECE_ROWS) -> DataFrame:
    """Add ``out``: the greatest ``value`` over all rows with a smaller ``order``.

    A distributed prefix scan: rows are cut into ranges of ``order`` of about
    ``piece_rows`` rows (quantile boundaries, so clustered values still split
    evenly), each range computes its own running maximum, and a table with one
    row per range carries the maximum of all earlier ranges.
    """
    df = range_pieces(df, order, piece_rows)
    inside = Window.partitionBy("_piece").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_inside", F.max(value).over(inside))
    before = Window.orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    carry = (df.groupBy("_piece").agg(F.max(value).alias("_pmax"))
             .select("_piece", F.max("_pmax").over(before).alias("_carry")))
    return (df.join(F.broadcast(carry), "_piece", "left")
            .withColumn(out, F.greatest("_inside", "_carry"))
            .drop("_piece", "_inside", "_carry"))


def with_running_sum(df: DataFrame, order: str, value: str, out: str,
                     piece_rows: int = DEFAULT_PIECE_ROWS) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows up to and including each ``order``, which is unique.

    Ranges are cut and stitched as in ``with_running_max_before``.
    """
    df = range_pieces(df, order, piece_rows)
    before = Window.orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    carry = (df.groupBy("_piece").agg(F.sum(value).alias("_psum"))
             .select("_piece", F.coalesce(F.sum("_psum").over(before), F.lit(0)).alias("_carry")))
    inside = F.sum(value).over(Window.partitionBy("_piece").orderBy(order))
    return df.withColumn(out, inside).join(F.broadcast(carry), "_piece").withColumn(out, F.col(out) + F.col("_carry")).drop("_piece", "_carry")


def hot_keys(df: DataFrame, key: str, hot_rows: int) -> DataFrame | None:
    """Keys holding more than ``hot_rows`` rows, or None when there are none.

    The counts are combined map-side; at most ``rows / hot_rows`` keys qualify,
    so the result is small enough to broadcast at any scale.
    """
    hot = (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
           .where(F.col("_n") > F.lit(hot_rows)).select(key))
    return None if hot.isEmpty() else hot


def join_unique(big: DataFrame, small: DataFrame, key: str, how: str = "inner",
                hot_rows: int = DEFAULT_PIECE_ROWS) -> DataFrame:
    """Join ``big`` to ``small`` (one row per ``key``) without sending a hot key to one task.

    Rows of ``big`` whose key holds more than ``hot_rows`` rows are joined
    map-side against the matching rows of ``small`` (one per hot key, a bounded
    broadcast); every other row takes the ordinary shuffle join.
    """
    return join_split(big, small, key, hot_keys(big, key, hot_rows), how)


def join_split(big: DataFrame, small: DataFrame, key: str, hot: DataFrame | None,
               how: str = "inner") -> DataFrame:
    """``join_unique`` for hot keys that are known already (from ``hot_keys``)."""
    if hot is None:
        return big.join(small, key, how)
    hot = F.broadcast(hot)
    hot_small = F.broadcast(small.join(hot, key, "left_semi"))
    split = big.join(hot, key, "left_semi").join(hot_small, key, how)
    rest = big.join(hot, key, "left_anti").join(small, key, how)
    return split.unionByName(rest)
