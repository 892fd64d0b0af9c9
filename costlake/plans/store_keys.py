"""Make the declared keys of the stored tables unique again.

Loads append rows again now and then, and a store cannot refuse them. Of the rows that share a key the one
with the smallest id stays; the others move to quarantine, in full, with the id of the row that stays.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlake.session import snapshot_path, work_dir, write_snapshot
from costlake.sources import tables

#: Per store: its table, the columns of the key, and which rows have one, as a condition in SQL.
STORE_KEYS = {
    "contractors": ("contractor_store", ["name_en", "category", "group_code"], "true"),
    "tenders": ("tender_store", ["source", "tender_ref", "title_en", "closing_date"], "tender_ref <> '' AND title_en <> ''"),
    "awards": ("award_store", ["source", "tender_ref", "contractor_name", "award_date"], "tender_ref <> '' OR contractor_name <> ''"),
}
#: Columns that tell when a row was stored, not what it says.
STAMPS = ["id", "first_seen", "last_updated"]


def split_by_key(store: DataFrame, key: list[str], counts: str) -> tuple[DataFrame, DataFrame]:
    """(rows that stay, surplus rows with ``kept_id`` and ``differs``) of a store with a file-order column ``_ord``.

    Text compares exactly and NULL counts as empty. Rows for which ``counts`` is not true have no key and stay.
    """
    def filled(c: str) -> Column:
        return F.coalesce(c, F.lit("")) if store.schema[c].dataType.typeName() == "string" else F.col(c)

    content = F.sha2(F.to_json(F.struct(*[filled(c).alias(c) for c in store.columns if c not in [*STAMPS, "_ord"]])), 256)
    keys = [f"_key{i}" for i in range(len(key))]
    row = F.struct("id", "_ord")  # rows that repeat an id are told apart by their place
    keyed = store.select("*", F.coalesce(F.expr(counts), F.lit(False)).alias("_keyed"), *[filled(c).alias(k) for c, k in zip(key, keys)])
    # Only keys that repeat go back to the rows, one row each.
    repeated = (keyed.where("_keyed").select(*keys, row.alias("_row"), content.alias("_content")).groupBy(*keys)
                .agg(F.min_by("_content", "_row").alias("_kept_content"), F.min("_row").alias("_kept"), F.count(F.lit(1)).alias("_n"))
                .where("_n > 1").withColumn("_keyed", F.lit(True)))
    joined = keyed.join(repeated, ["_keyed", *keys], "left")
    surplus = joined.where(F.col("_kept").isNotNull() & (row != F.col("_kept")))
    stay = joined.where(F.col("_kept").isNull() | (row == F.col("_kept")))
    columns = [c for c in store.columns if c != "_ord"]
    return stay.select(*columns), surplus.select(*columns, F.col("_kept.id").alias("kept_id"), (content != F.col("_kept_content")).alias("differs"))


def enforce_store_keys(spark: SparkSession, root: str) -> DataFrame:
    """Write each store without surplus rows, and those to quarantine. Returns one row per quarantined row."""
    work_dir(spark)
    moved = []
    for name, (table, key, counts) in STORE_KEYS.items():
        stay, surplus = split_by_key(tables.read_table(spark, root, table, file_order=True), key, counts)
        write_snapshot(stay, snapshot_path(spark, f"{table}/unique"))
        quarantined = write_snapshot(surplus, snapshot_path(spark, f"quarantine/{table}"))
        moved.append(quarantined.select(F.lit(name).alias("store"), "id", "kept_id", "differs"))
    return reduce(DataFrame.unionByName, moved)


def _surplus_sql(name: str, columns: list[str]) -> str:
    table, key, counts = STORE_KEYS[name]
    same = ", ".join(f"coalesce({c}, '')" for c in key)
    row = ", ".join(f"coalesce({c}::VARCHAR, '')" for c in columns if c not in STAMPS)
    return f"""SELECT '{name}' AS store, id, kept_id, said <> kept_said AS differs FROM (
  SELECT id, [{row}] AS said, first_value(id) OVER w AS kept_id, first_value([{row}]) OVER w AS kept_said, row_number() OVER w AS place
  FROM {table} WHERE {counts} WINDOW w AS (PARTITION BY {same} ORDER BY id)) WHERE place > 1"""


#: The quarantined rows, stated in SQL (DuckDB, tables registered as views).
SURPLUS_ROWS_SQL = "\nUNION ALL\n".join([
    _surplus_sql("contractors", tables.CONTRACTOR_COLUMNS), _surplus_sql("tenders", tables.TENDER_COLUMNS), _surplus_sql("awards", tables.AWARD_COLUMNS)])
