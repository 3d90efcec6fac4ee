"""Skew-aware joins that stay balanced when one key holds a large share of the rows."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandloom.operators.skew import Expansion, Salting
from strandloom.sources.scratch import Stored, materialize

_TILE_SIDE = 512


def lookup(
    df: DataFrame | Expansion,
    table: DataFrame | Stored,
    on: str | Sequence[str],
    how: Literal["inner", "left", "left_semi", "left_anti"] = "inner",
    hot_in: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a lookup ``table`` with few rows per key.

    The table is materialized and measured. It is broadcast if it is small; otherwise both sides
    are shuffled, with the hot keys salted. Spark's own size estimates are unreliable here, because
    they ignore the expansion from reads to k-mers.

    Hot keys are detected by sampling ``df``. If it is the result of earlier joins, pass its
    materialized source as ``hot_in`` so that sampling does not execute those joins.
    """
    keys = [on] if isinstance(on, str) else list(on)
    left = df if isinstance(df, Expansion) else Expansion(df)
    right = table if isinstance(table, Stored) else materialize(table)
    sample_source = left if hot_in is None else Expansion(hot_in)
    if (
        not right.fits_broadcast
        and (salting := Salting.plan(sample_source, keys)).hot.rows
    ):
        replicated = salting.replicate(right.df).hint("merge")
        return (
            salting.split(left.rows())
            .join(replicated, [*keys, "salt"], how)
            .drop("salt")
        )
    return left.rows().join(right.join_side(), keys, how)


def materialize_for_lookup(df: DataFrame, table: Stored) -> DataFrame:
    """Materialize ``df`` if ``lookup`` would otherwise recompute it to detect hot keys."""
    return df if table.fits_broadcast else materialize(df).df


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on keys that may have many rows on both sides.

    ``left`` has ids in ``src`` and ``right`` in ``dst``. Both carry ``group_size``, an upper bound
    on the key's row count on either side. A hot key is split into square tiles of bounded size
    that join in different tasks; a small key fits in one tile and is not replicated.
    """
    n_tiles = F.ceil(F.col("group_size") / _TILE_SIDE)

    def assign_tiles(df: DataFrame, id_column: str, other_id_column: str) -> DataFrame:
        return df.select(
            "*",
            F.pmod(F.xxhash64(id_column), n_tiles).alias(f"{id_column}_tile"),
            F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias(
                f"{other_id_column}_tile"
            ),
        )

    tile_keys = ["group_size", "src_tile", "dst_tile"]
    left_tiled = assign_tiles(left, "src", "dst")
    right_tiled = assign_tiles(right, "dst", "src")
    return left_tiled.join(right_tiled.hint("merge"), [*keys, *tile_keys]).drop(
        *tile_keys
    )
