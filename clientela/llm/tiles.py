"""Tile arbitrarily large groups so that their probe members can be compared with all members in parallel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.operators.joins import with_group_totals

TILE_KEYS = ("group", "tile")


def deal_into_tiles(members: DataFrame, tile_size: int) -> DataFrame:
    """Replicate members across tiles so that each (probe, target) pair within a group occurs in exactly one tile.

    ``members`` must have ``group``, ``node``, a positive ``size`` and a ``probing`` flag, and is scanned twice. The
    result adds ``tile`` and the per-tile flags ``is_probe`` and ``is_target``, which may both be true. A tile's probes
    and its targets each have a total size of at most about ``tile_size``, so a small group is a single tile and a
    skewed one is spread over many tasks. Groups without probing members produce no tiles.
    """
    is_probing = F.col("probing")
    num_rows = F.col("_rows")
    num_cols = F.col("_columns")
    grid_df = with_group_totals(
        members,
        ["group"],
        _rows=F.ceil(F.sum(F.when(is_probing, F.col("size"))) / tile_size),
        _columns=F.ceil(F.sum("size") / tile_size),
    )
    row_start = F.pmod(F.xxhash64("node"), num_rows) * num_cols
    col_index = F.pmod(F.xxhash64("node"), num_cols)
    row_end = row_start + num_cols - 1
    column_tiles = F.sequence(
        col_index, (num_rows - 1) * num_cols + col_index, num_cols
    )
    tiles = F.when(
        is_probing, F.array_union(column_tiles, F.sequence(row_start, row_end))
    ).otherwise(column_tiles)
    tiled_df = grid_df.filter(num_rows > 0).withColumn("tile", F.explode(tiles))
    return tiled_df.select(
        *members.columns,
        "tile",
        (is_probing & F.col("tile").between(row_start, row_end)).alias("is_probe"),
        (F.col("tile") % num_cols == col_index).alias("is_target"),
    )
