"""Attaching item and shop attributes to lines or pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions.joins import bounded_broadcast, fits_broadcast, skew_safe_join
from demandcast.operators import dimensions as dims

ATTRIBUTES = ["item_category_id", "big_category", "city"]

# Items whose pairs one task joins, if there are too many items to broadcast.
ITEMS_PER_TASK = 20_000


def lookups(goods: DataFrame, item_categories: DataFrame, shops: DataFrame,
            category_names: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Item lookup ``(item_id, item_category_id, big_category)`` and shop lookup ``(shop_id, city)``."""
    return (dims.prepare_items(goods, item_categories, category_names), dims.prepare_shops(shops))


def attach_attributes(df: DataFrame, items: DataFrame, shops: DataFrame, split_by: str | None = None,
                      item_counts: DataFrame | None = None) -> DataFrame:
    """``df`` with ``item_category_id``, ``big_category`` and ``city`` by left joins.

    Unknown or NULL keys give NULL attributes; no row is multiplied because
    lookup keys are unique.  Lookups within the broadcast limit are
    broadcast.  At pair grain a larger item table is joined by shuffle, in as
    many tasks as it has items for (an item has at most one pair per shop).  At line grain pass ``split_by``
    (a unique column such as ``line_id``): items holding very many lines are
    then split across tasks.  ``item_counts`` (``item_id, lines``) names them
    without a pass over ``df``; too high a count only splits an item further.
    """
    if split_by is None:
        items = F.broadcast(items) if fits_broadcast(items) else items.repartition(-(-items.count() // ITEMS_PER_TASK), "item_id")
        out = df.join(items, "item_id", "left")
    else:
        out = skew_safe_join(df, items, ["item_id"], "left", split_by=split_by, key_counts=item_counts)
    out = out.join(bounded_broadcast(shops), "shop_id", "left")
    return out.select(*df.columns, *ATTRIBUTES)
