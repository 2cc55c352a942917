"""Partition a large group's pairwise comparisons into tiles, each a pair of bounded-size blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def replicate_to_tiles(
    df: DataFrame, group_col: str, block: Column, partner_blocks: Column
) -> DataFrame:
    """Replicate each row to every tile that pairs its ``block`` with one of ``partner_blocks``.

    Adds a ``tile`` key, and ``left`` and ``right`` flags for the row's side of the tile. Both flags
    are true in diagonal tiles, where a block is paired with itself.
    """
    exploded_df = df.withColumn("_block", block).withColumn(
        "_partner", F.explode(partner_blocks)
    )
    own, partner = F.col("_block"), F.col("_partner")
    tile = F.struct(
        group_col, F.least(own, partner).alias("i"), F.greatest(own, partner).alias("j")
    )
    tile_columns = {"tile": tile, "left": own <= partner, "right": own >= partner}
    return exploded_df.withColumns(tile_columns).drop("_block", "_partner")


def assign_block(key: str, n_blocks: Column) -> Column:
    """Hash ``key`` into one of ``n_blocks`` blocks, deterministically across task retries."""
    return F.pmod(F.xxhash64(key), n_blocks)


def all_block_ids(n_blocks: Column) -> Column:
    """Return an array of the block ids from 0 to ``n_blocks - 1``."""
    return F.sequence(F.lit(0).cast("long"), n_blocks - 1)
