"""What registered companies were called, where they were and what they were, over time.

The company store keeps the newest facts only. Here every registry response counts, dated by the time it
was fetched, whatever the order in which responses are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlake.plans.matching import REGISTRY_RECORDS_SQL
from costlake.session import snapshot_path, write_snapshot
from costlake.sources.registry import registry_records, registry_rejects, responses

FACTS = ["english_name", "chinese_name", "registered_address", "company_type", "date_of_incorporation"]


def company_periods(records: DataFrame) -> DataFrame:
    """One row per company and time at which one of its facts changes.

    A fact holds until a later record gives another value; a missing value changes nothing. Records of the same
    time take effect together, the last one (by response and position) winning each fact.
    """
    at = F.struct("response_id", "pos")
    # One row per company and time leaves each task, however many responses repeat it.
    known = (records.where("brn is not null").groupBy("brn", F.col("fetched_at").alias("valid_from"))
             .agg(*[F.max_by(f, F.when(F.col(f).isNotNull(), at)).alias(f) for f in FACTS]))
    by_time = Window.partitionBy("brn").orderBy("valid_from")
    held = known.select("brn", "valid_from", *[F.last(f, ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, 0)).alias(f) for f in FACTS])
    facts = F.struct(*FACTS)
    before = F.lag(facts).over(by_time)
    changes = held.withColumn("_changes", before.isNull() | ~before.eqNullSafe(facts)).where("_changes")
    return changes.select("brn", F.row_number().over(by_time).cast("bigint").alias("version"), *FACTS, "valid_from",
                          F.lead("valid_from").over(by_time).alias("valid_to"))


def build_company_history(spark: SparkSession, root: str) -> DataFrame:
    """The dated history of every company in the registry responses; unreadable responses go to rejects."""
    resp = responses(spark, root)
    registry_rejects(resp).write.parquet(snapshot_path(spark, "rejects/registry_responses"))
    return write_snapshot(company_periods(registry_records(resp)), snapshot_path(spark, "company_history"))


def _held_sql(fact: str) -> str:
    return f"last_value({fact} IGNORE NULLS) OVER (PARTITION BY brn ORDER BY fetched_at, response_id, pos) AS {fact}"


#: The history stated in SQL (DuckDB, tables registered as views).
COMPANY_HISTORY_SQL = f"""
WITH {REGISTRY_RECORDS_SQL},
held AS (SELECT brn, fetched_at, response_id, pos, {", ".join(map(_held_sql, FACTS))} FROM reg WHERE brn IS NOT NULL),
by_time AS (SELECT * FROM held QUALIFY row_number() OVER (PARTITION BY brn, fetched_at ORDER BY response_id DESC, pos DESC) = 1),
compared AS (SELECT *, [{", ".join(FACTS)}] AS facts, lag([{", ".join(FACTS)}]) OVER (PARTITION BY brn ORDER BY fetched_at) AS before FROM by_time),
changes AS (SELECT * FROM compared WHERE before IS NULL OR facts IS DISTINCT FROM before)
SELECT brn, row_number() OVER w AS version, {", ".join(FACTS)}, fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY brn ORDER BY fetched_at)
"""
