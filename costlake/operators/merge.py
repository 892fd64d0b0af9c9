"""Keyed merges of a batch into a stored table, as pure DataFrame functions.

Two operators cover every store load:

* ``insert_if_absent``: insert batch rows whose key is neither stored nor earlier in
  the batch (the first batch row of a key wins). Rows outside the key's domain (for
  example an empty reference) are always appended.
* ``upsert``: per key the last batch row wins; stored rows with that key take its
  values for the update columns, other batch keys are inserted.

Keys compare NULL-safely. New ids are ``max(id) + 1 + monotonically_increasing_id()``,
unique without a global sort. Both operators shuffle only on the key; the batch is
reduced to one row per key before it meets the store, so a key repeated many times
in the batch never meets the store more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def next_ids(store: DataFrame, rows: DataFrame, id_col: str = "id") -> DataFrame:
    """Give ``rows`` ids above every stored id."""
    top = store.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("_top"))
    with_mid = rows.withColumn("_mid", F.monotonically_increasing_id())
    # One-row table of the current maximum, attached on a constant key.
    joined = with_mid.withColumn("_k", F.lit(1)).join(F.broadcast(top.withColumn("_k", F.lit(1))), "_k")
    return joined.withColumn(id_col, (F.col("_top") + 1 + F.col("_mid")).cast("bigint")).drop(
        "_k", "_top", "_mid")


def first_per_key(batch: DataFrame, keys: list[str], ord_col: str = "_ord", last: bool = False) -> DataFrame:
    order = F.col(ord_col).desc() if last else F.col(ord_col).asc()
    w = Window.partitionBy(*keys).orderBy(order)
    return batch.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def insert_if_absent(store: DataFrame, batch: DataFrame, keys: list[str], applies: Column | None = None,
                     ord_col: str = "_ord", id_col: str = "id") -> tuple[DataFrame, DataFrame]:
    """(new store, inserted rows). ``batch`` has the store's columns except ``id_col``."""
    cols = [c for c in store.columns if c != id_col]
    if applies is None:
        keyed, loose = batch, None
    else:
        flagged = batch.withColumn("_applies", F.coalesce(applies, F.lit(False)))
        keyed = flagged.where("_applies").drop("_applies")
        loose = flagged.where(~F.col("_applies")).drop("_applies")
    firsts = first_per_key(keyed, keys, ord_col)
    fresh = firsts.join(store.select(*keys), _null_safe(firsts, store, keys), "left_anti")
    new_rows = fresh if loose is None else fresh.unionByName(loose)
    new_rows = next_ids(store, new_rows.select(*cols), id_col).select(*store.columns)
    return store.unionByName(new_rows), new_rows


def upsert(store: DataFrame, batch: DataFrame, keys: list[str], update: dict[str, Column],
           insert: dict[str, Column], ord_col: str = "_ord", id_col: str | None = "id") -> DataFrame:
    """Merge ``batch`` into ``store`` on ``keys``.

    ``update`` maps store columns to expressions over ``s.*`` (stored) and ``b.*``
    (batch winner) for matched keys; ``insert`` maps every store column to an
    expression over ``b.*`` for new keys (ids are generated when ``id_col`` is set).
    """
    winners = first_per_key(batch, keys, ord_col, last=True)
    s = store.alias("s")
    b = winners.alias("b")
    cond = None
    for k in keys:
        c = F.col(f"s.{k}").eqNullSafe(F.col(f"b.{k}"))
        cond = c if cond is None else cond & c
    matched = s.join(b, cond, "left")
    hit = F.col("b._ord").isNotNull()
    kept = matched.select(*[
        (F.when(hit, update[c]).otherwise(F.col(f"s.{c}")) if c in update else F.col(f"s.{c}")).alias(c)
        for c in store.columns])
    fresh = b.join(s, cond, "left_anti")
    new_cols = [insert[c].alias(c) for c in store.columns if c != id_col]
    new_rows = fresh.select(*new_cols)
    if id_col:
        new_rows = next_ids(store, new_rows, id_col)
    return kept.unionByName(new_rows.select(*store.columns))
