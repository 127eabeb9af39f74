"""Product dimension: catalog rows with group, brand and subgroup names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.sources.schemas import LOOKUP_BROADCAST_MAX_ROWS

DIMENSION_COLUMNS = (
    "product_id",
    "product_code",
    "name",
    "unit",
    "cost",
    "price",
    "group_name",
    "brand_name",
    "subgroup_name",
)


def broadcast_if_bounded(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast only after checking that ``df`` has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  Larger inputs are left
    to the optimizer (sort-merge join, or an AQE broadcast when runtime
    statistics show the side is small).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def bounded_sizes(frames: list[DataFrame], max_rows: int) -> list[bool]:
    """For each frame, whether it has at most ``max_rows`` rows, checked in one job.

    Each frame contributes at most ``max_rows + 1`` rows to the count.
    """
    if not frames:
        return []
    counts = None
    for i, df in enumerate(frames):
        c = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n")).select(F.lit(i).alias("i"), "n")
        counts = c if counts is None else counts.unionByName(c)
    sizes = {r["i"]: r["n"] for r in counts.collect()}
    return [sizes[i] <= max_rows for i in range(len(frames))]


def _attach(dim: DataFrame, lookup: DataFrame | None, code: str, name: str, small: bool) -> DataFrame:
    if lookup is None:
        return dim.withColumn(name, F.lit(None).cast("string"))
    side = lookup.select(code, name)
    return dim.join(F.broadcast(side) if small else side, code, "left")


def product_dimension(
    products: DataFrame,
    groups: DataFrame | None = None,
    brands: DataFrame | None = None,
    subgroups: DataFrame | None = None,
) -> DataFrame:
    """One row per catalog row, with lookup names joined by exact code.

    Leading zeros matter and nothing is trimmed; null or unknown codes give
    null names.  A lookup passed as ``None`` yields a null name column.
    """
    lookups = [(groups, "group_code", "group_name"), (brands, "brand_code", "brand_name"),
               (subgroups, "subgroup_code", "subgroup_name")]
    present = [lk for lk in lookups if lk[0] is not None]
    small = dict(zip([lk[2] for lk in present], bounded_sizes([lk[0] for lk in present], LOOKUP_BROADCAST_MAX_ROWS)))
    dim = products
    for lookup, code, name in lookups:
        dim = _attach(dim, lookup, code, name, small.get(name, False))
    return dim.select(*DIMENSION_COLUMNS)


def enrich_with_products(facts: DataFrame, dim: DataFrame, attributes: list[str]) -> DataFrame:
    """Left-join catalog attributes on exact ``product_code``.

    Unknown codes keep null attributes; a code carried by two catalog rows
    repeats the fact row (as the catalog says).  The join strategy is left
    to Catalyst/AQE because the catalog grows with the business.
    """
    right = dim.where(F.col("product_code").isNotNull()).select("product_code", *attributes)
    return facts.join(right, "product_code", "left")
