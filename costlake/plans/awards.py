"""Award-level standardizing, filtering and reporting jobs over the stored awards.

Each public function takes ``(spark, root)`` where ``root`` is the folder holding
the stored tables, and returns a DataFrame. All work is native column expressions,
joins and aggregations; skewed contractors (one name may hold a large share of all
awards) are handled by aggregating per key before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlake.functions import dates, money, names, text
from costlake.sources import tables

# ---------------------------------------------------------------------------
# Column standardizing
# ---------------------------------------------------------------------------


def standardize_dates(spark: SparkSession, root: str, lenient: bool = False) -> DataFrame:
    """Parse every stored award date; status is 'ok', 'blank' or 'invalid'."""
    df = dates.with_date(tables.awards(spark, root, ["id", "award_date"]), "award_date", "date",
                         lenient=lenient)
    return df.select("id", F.col("award_date").alias("raw"), "date",
                     dates.date_status("award_date", F.col("date")).alias("status"))


def standardize_money(spark: SparkSession, root: str) -> DataFrame:
    """Parse published supply-award amounts strictly and leniently into exact cents."""
    df = tables.read_table(spark, root, "supply_award_lines", ["line_id", "amount"])
    lenient_value, trailing = money.lenient_money("amount")
    return df.select("line_id", F.col("amount").alias("raw"),
                     money.strict_money("amount").alias("value"),
                     lenient_value.alias("lenient_value"), trailing.alias("trailing_text"))


def with_calendar_keys(df: DataFrame, date_col: str = "award_date") -> DataFrame:
    return dates.with_calendar(df, date_col).where(F.col("year").isNotNull())


def derive_calendar_keys(spark: SparkSession, root: str) -> DataFrame:
    """year, 'YYYY-MM', 'Qn' and 'YYYY Qn' of each award date; undated awards dropped."""
    df = tables.awards(spark, root, ["id", "award_date"])
    return with_calendar_keys(df).select("id", "year", "period", "quarter", "label")


def conform_awards(df: DataFrame) -> DataFrame:
    """Trim strings (blank -> NULL), NaN value -> NULL, missing currency -> 'HKD'."""
    cols = []
    for field in df.schema.fields:
        name = field.name
        if field.dataType.simpleString() == "string":
            c = text.blank_to_null(name)
            if name == "contract_value_currency":
                c = F.coalesce(c, F.lit("HKD"))
            cols.append(c.alias(name))
        elif name == "contract_value":
            cols.append(F.when(~F.isnan(name), F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def conform_records(spark: SparkSession, root: str) -> DataFrame:
    """Stored awards projected onto their schema with clean text and defaults."""
    return conform_awards(tables.awards(spark, root))


# ---------------------------------------------------------------------------
# Filters
# ---------------------------------------------------------------------------


def named_awards(df: DataFrame) -> DataFrame:
    return df.where(~text.is_blank_or_dash("contractor_name"))


def filter_named_awards(spark: SparkSession, root: str) -> DataFrame:
    """Awards that name a contractor (blank and '-' names dropped); names as stored."""
    return named_awards(tables.awards(spark, root, ["id", "contractor_name"]))


def ledger_awards(df: DataFrame, date_out: str | None = None) -> DataFrame:
    """Awards fit for the ledger; ``date_out`` keeps the parsed award date under that
    name (so the ledger does not parse it a second time)."""
    name = text.utrim("contractor_name")
    has_value = F.col("contract_value").isNotNull() & ~F.isnan("contract_value")
    named = df.where(F.col("contractor_name").isNotNull() & (name != "") & ~name.endswith("/"))
    dated = dates.with_date(named, "award_date", "__ledger_date")
    kept = dated.where(F.col("__ledger_date").isNotNull() | has_value)
    return kept.withColumnRenamed("__ledger_date", date_out) if date_out else kept.drop("__ledger_date")


def filter_ledger_awards(spark: SparkSession, root: str) -> DataFrame:
    """Awards fit for the ledger: a real name and a parsed date or a value."""
    df = tables.awards(spark, root, ["id", "contractor_name", "award_date", "contract_value"])
    return ledger_awards(df)


def priced_awards(df: DataFrame) -> DataFrame:
    return df.where(~text.is_blank_or_dash("award_date") & F.col("contract_value").isNotNull()
                    & F.col("contractor_name").isNotNull() & ~F.col("contractor_name").contains("/"))


def filter_priced_awards(spark: SparkSession, root: str) -> DataFrame:
    """Awards that can enter the cost table: dated, priced, no '/' in the name."""
    df = tables.awards(spark, root, ["id", "contractor_name", "award_date", "contract_value"])
    return priced_awards(df)


def linkable_awards(df: DataFrame) -> DataFrame:
    return df.where(F.col("contractor_brn").isNull() & names.is_linkable_name("contractor_name"))


def filter_linkable_awards(spark: SparkSession, root: str) -> DataFrame:
    """Unlinked awards whose name may belong to a registered company."""
    df = tables.awards(spark, root, ["id", "contractor_name", "contractor_brn"])
    return linkable_awards(df).select("id", "contractor_name")


# ---------------------------------------------------------------------------
# Index lookups
# ---------------------------------------------------------------------------


def attach_quarterly_index(df: DataFrame, tpi: DataFrame) -> DataFrame:
    """Left-join (year, quarter) to the index. The index holds one row per quarter, so
    its size is bounded by the calendar and it is broadcast."""
    idx = tpi.select("year", "quarter", F.col("rlb").alias("tpi_rlb"), F.col("asd").alias("tpi_asd"))
    return df.join(F.broadcast(idx), ["year", "quarter"], "left")


def join_quarterly_index(spark: SparkSession, root: str) -> DataFrame:
    """Each dated award with the two index values of its quarter (no carry-forward)."""
    keyed = with_calendar_keys(tables.awards(spark, root, ["id", "award_date"]))
    return (attach_quarterly_index(keyed, tables.price_index(spark, root))
            .select("id", "year", "quarter", "tpi_rlb", "tpi_asd"))


def real_award_values(spark: SparkSession, root: str) -> DataFrame:
    """Priced awards restated in the prices of the newest index quarter (RLB series)."""
    tpi = tables.price_index(spark, root)
    base_row = (tpi.where(F.col("rlb").isNotNull())
                .orderBy(F.col("year").desc(), F.col("quarter").desc()).select("rlb").limit(1)
                .collect())
    base = base_row[0]["rlb"] if base_row else None
    df = priced_awards(tables.awards(spark, root, ["id", "contractor_name", "award_date",
                                                   "contract_value"]))
    df = attach_quarterly_index(with_calendar_keys(df), tpi)
    real = F.when(F.col("tpi_rlb").isNotNull() & (F.col("tpi_rlb") != 0),
                  F.col("contract_value") * F.lit(base).cast("double") / F.col("tpi_rlb"))
    return df.select("id", "year", "quarter", "contract_value", "tpi_rlb", real.alias("real_value"))


# ---------------------------------------------------------------------------
# Names
# ---------------------------------------------------------------------------


def contractor_names(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-null names from awards and the approved-contractor list."""
    a = tables.awards(spark, root, ["contractor_name"]).select(F.col("contractor_name").alias("name"))
    c = tables.read_table(spark, root, "contractor_store", ["name_en"]).select(
        F.col("name_en").alias("name"))
    return a.union(c).where(F.col("name").isNotNull()).distinct()


def normalize_company_names(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct contractor name with its comparison key."""
    return contractor_names(spark, root).select("name", names.name_key("name").alias("key"))


def derive_blocking_keys(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct contractor name with its word keys and link key."""
    k2, k1 = names.word_keys("name")
    return contractor_names(spark, root).select(
        "name", k2.alias("word_key2"), k1.alias("word_key1"), names.link_key("name").alias("link_key"))


def distinct_entities(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct approved-contractor name and linked BRN once, with its first id."""
    c = (tables.read_table(spark, root, "contractor_store", ["id", "name_en"])
         .where(F.col("name_en").isNotNull())
         .groupBy(F.col("name_en").alias("value")).agg(F.min("id").alias("first_id"))
         .select(F.lit("name").alias("kind"), "value", "first_id"))
    b = (tables.awards(spark, root, ["id", "contractor_brn"])
         .where(F.col("contractor_brn").isNotNull())
         .groupBy(F.col("contractor_brn").alias("value")).agg(F.min("id").alias("first_id"))
         .select(F.lit("brn").alias("kind"), "value", "first_id"))
    return c.unionByName(b)


# ---------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------


def _keyed_distinct_awards(spark: SparkSession, root: str) -> DataFrame:
    df = tables.distinct_awards(spark, root).withColumn("key", names.name_key("contractor_name"))
    return df.where(F.col("key").isNotNull() & (F.col("key") != ""))


def contractor_award_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per normalized contractor: awards, priced awards, total value and date range."""
    df = dates.with_date(_keyed_distinct_awards(spark, root), "award_date", "d")
    return df.groupBy("key").agg(
        F.count(F.lit(1)).alias("awards"),
        F.count("contract_value").alias("priced"),
        F.sum("contract_value").alias("total_value"),
        F.min("d").alias("first_award"),
        F.max("d").alias("last_award"))


def award_value_by_source_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Award counts and values per source and calendar quarter of award."""
    df = with_calendar_keys(tables.distinct_awards(spark, root))
    out = df.groupBy("source", "year", "quarter").agg(
        F.count(F.lit(1)).alias("awards"),
        F.count("contract_value").alias("priced"),
        F.sum("contract_value").alias("total_value"))
    return out.withColumn("mean_value", F.when(F.col("priced") > 0,
                                               F.col("total_value") / F.col("priced")))


def top_contractors_by_value(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The ``top`` contractors by total award value per source and award year."""
    df = with_calendar_keys(_keyed_distinct_awards(spark, root)).where(
        F.col("contract_value").isNotNull())
    totals = df.groupBy("source", "year", "key").agg(
        F.sum("contract_value").alias("total_value"), F.count(F.lit(1)).alias("awards"))
    w = Window.partitionBy("source", "year").orderBy(F.col("total_value").desc(), F.col("key"))
    return (totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("source", "year", "rank", "key", "total_value", "awards"))


def contractor_category_awards(spark: SparkSession, root: str) -> DataFrame:
    """Per approved works category: listed contractors, those with awards, awards, value."""
    listed = (tables.read_table(spark, root, "contractor_store", ["category", "name_en"])
              .select("category", names.name_key("name_en").alias("key"))
              .where(F.col("key") != "").distinct())
    # Aggregate awards per key first: a dominant contractor becomes one row.
    per_key = _keyed_distinct_awards(spark, root).groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("contract_value").alias("v"))
    joined = listed.join(per_key, "key", "left")
    return joined.groupBy("category").agg(
        F.count("key").alias("listed"),
        F.count("n").alias("with_awards"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("awards"),
        F.sum("v").alias("total_value"))


def suspended_contractor_awards(spark: SparkSession, root: str) -> DataFrame:
    """Stored awards whose contractor is suspended in at least one works category."""
    suspended = (tables.read_table(spark, root, "contractor_store", ["category", "name_en", "status"])
                 .where(F.col("status") == "suspended")
                 .select("category", names.name_key("name_en").alias("key"))
                 .where(F.col("key") != "")
                 .groupBy("key").agg(F.array_sort(F.collect_set("category")).alias("categories")))
    aw = tables.awards(spark, root, ["id", "contractor_name"]).select(
        "id", names.name_key("contractor_name").alias("key"))
    return aw.join(suspended, "key").select("id", "key", "categories")


def repeated_award_keys(spark: SparkSession, root: str) -> DataFrame:
    """Award keys stored more than once (re-appended rows), for cleanup."""
    df = tables.awards(spark, root, ["id", "source", "tender_ref", "contractor_name", "award_date",
                                     "contract_value", "first_seen"])
    out = df.groupBy("source", "tender_ref", "contractor_name", "award_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_list("id")).alias("ids"),
        (F.countDistinct("contract_value")
         + F.max(F.when(F.col("contract_value").isNull(), 1).otherwise(0))).cast("bigint")
        .alias("values"),
        F.min("first_seen").alias("first_seen_min"),
        F.max("first_seen").alias("first_seen_max"))
    return out.where(F.col("rows") > 1)


def approx_distinct_contractors(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct contractors per source and award year."""
    df = with_calendar_keys(tables.awards(spark, root, ["id", "award_date", "contractor_name",
                                                        "source"]))
    df = df.withColumn("key", names.name_key("contractor_name")).where(F.col("key") != "")
    return df.groupBy("source", "year").agg(
        F.approx_count_distinct("key", rsd).cast("double").alias("contractors"))


def approx_award_value_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile award value per source."""
    df = tables.awards(spark, root, ["source", "contract_value"]).where(
        F.col("contract_value").isNotNull() & ~F.isnan("contract_value"))
    q = F.percentile_approx("contract_value", [0.5, 0.9, 0.99], accuracy)
    out = df.groupBy("source").agg(F.count(F.lit(1)).alias("priced"), q.alias("q"))
    return out.select("source", "priced", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB, tables registered as views under their
# names). Each statement describes the job of the same stem and is compared with
# it in the test suite.
# ---------------------------------------------------------------------------

# Whitespace trim that also removes no-break and ideographic spaces, like ``utrim``.
_TRIM_SQL = "regexp_replace({c}, '^[\\s\\x{{00A0}}\\x{{3000}}]+|[\\s\\x{{00A0}}\\x{{3000}}]+$', '', 'g')"
# Comparison key of a company name: A-Z0-9 only, trailing legal suffixes removed.
_KEY_SQL = ("regexp_replace(regexp_replace(upper({c}), '[^A-Z0-9]', '', 'g'), "
            "'(LIMITED|LTD|COMPANY|CORPORATION|CORP|INCORPORATED|INC|CO|BERHAD|PTE|SDNBHD)+$', '')")

NAMED_AWARDS_SQL = f"""
SELECT id, contractor_name FROM award_store
WHERE contractor_name IS NOT NULL AND {_TRIM_SQL.format(c='contractor_name')} NOT IN ('', '-')
"""

PRICED_AWARDS_SQL = f"""
SELECT id, contractor_name, award_date, contract_value FROM award_store
WHERE award_date IS NOT NULL AND {_TRIM_SQL.format(c='award_date')} NOT IN ('', '-')
  AND contract_value IS NOT NULL AND contractor_name IS NOT NULL
  AND NOT contains(contractor_name, '/')
"""

LINKABLE_AWARDS_SQL = f"""
SELECT id, contractor_name FROM award_store
WHERE contractor_brn IS NULL AND contractor_name IS NOT NULL
  AND {_TRIM_SQL.format(c='contractor_name')} <> ''
  AND NOT regexp_matches({_TRIM_SQL.format(c='contractor_name')}, '^[0-9][0-9,]*\\s*[/,]')
  AND (NOT contains(contractor_name, '/')
       OR regexp_matches(lower(contractor_name),
                         'limited|ltd|company|corp|corporation|co\\.|construction|engineering|building'))
"""

REPEATED_AWARD_KEYS_SQL = """
SELECT source, tender_ref, contractor_name, award_date, count(*) AS rows,
       list(id ORDER BY id) AS ids,
       count(DISTINCT contract_value) + max(CASE WHEN contract_value IS NULL THEN 1 ELSE 0 END) AS values,
       min(first_seen) AS first_seen_min, max(first_seen) AS first_seen_max
FROM award_store
GROUP BY source, tender_ref, contractor_name, award_date
HAVING count(*) > 1
"""

SUSPENDED_AWARDS_SQL = f"""
WITH s AS (
  SELECT {_KEY_SQL.format(c='name_en')} AS key, list(DISTINCT category ORDER BY category) AS categories
  FROM contractor_store WHERE status = 'suspended' AND {_KEY_SQL.format(c='name_en')} <> ''
  GROUP BY 1)
SELECT a.id, s.key, s.categories FROM award_store a JOIN s ON {_KEY_SQL.format(c='a.contractor_name')} = s.key
"""

CATEGORY_AWARDS_SQL = f"""
WITH listed AS (
  SELECT DISTINCT category, {_KEY_SQL.format(c='name_en')} AS key FROM contractor_store
  WHERE {_KEY_SQL.format(c='name_en')} <> ''),
aw AS (
  SELECT {_KEY_SQL.format(c='contractor_name')} AS key, contract_value FROM (
    SELECT DISTINCT tender_ref, award_date, contractor_name, contractor_brn, contract_value,
           contract_value_currency, source, source_url FROM award_store)),
per_key AS (SELECT key, count(*) AS n, sum(contract_value) AS v FROM aw GROUP BY key)
SELECT l.category, count(*) AS listed, count(p.key) AS with_awards,
       coalesce(sum(p.n), 0) AS awards, sum(p.v) AS total_value
FROM listed l LEFT JOIN per_key p ON l.key = p.key
GROUP BY l.category
"""

NAME_KEYS_SQL = f"""
SELECT name, {_KEY_SQL.format(c='name')} AS key FROM (
  SELECT contractor_name AS name FROM award_store WHERE contractor_name IS NOT NULL
  UNION SELECT name_en FROM contractor_store WHERE name_en IS NOT NULL)
"""

DISTINCT_ENTITIES_SQL = """
SELECT 'name' AS kind, name_en AS value, min(id) AS first_id FROM contractor_store
WHERE name_en IS NOT NULL GROUP BY name_en
UNION ALL
SELECT 'brn', contractor_brn, min(id) FROM award_store WHERE contractor_brn IS NOT NULL GROUP BY contractor_brn
"""
