"""Company-registry search responses read into typed company records.

A response body is JSON: a bare list of records, or an object whose ``data`` (else
``results``) member is that list. Each field comes in two spellings. Parsing is
native ``from_json``; bodies that fit none of the shapes are rejects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlake.functions.text import blank_to_null
from costlake.sources import tables

# Output field -> the two spellings found in responses, in order of preference.
REGISTRY_FIELDS = {
    "brn": ("Brn", "brn"),
    "english_name": ("English_Company_Name", "english_company_name"),
    "chinese_name": ("Chinese_Company_Name", "chinese_company_name"),
    "registered_address": ("Address_of_Registered_Office", "address_of_registered_office"),
    "company_type": ("Company_Type", "company_type"),
    "date_of_incorporation": ("Date_of_Incorporation", "date_of_incorporation"),
}

_LIST = "array<map<string,string>>"
_ENVELOPE = "struct<data:array<map<string,string>>,results:array<map<string,string>>>"


def responses(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, "registry_responses", ["response_id", "query", "fetched_at", "body"])


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json(body: Column) -> Column:
    """Whether the whole text is one JSON value. Parsers stop behind a value, so text that follows it is only
    noticed inside brackets; two kinds of them leave no text that could close both."""
    item = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", _STRICT)
    member = F.from_json(F.concat(F.lit('{"value":'), body, F.lit("}")), "struct<value:string>", _STRICT)
    return F.coalesce((F.size(item) == 1) & member["value"].isNotNull(), F.lit(False))


def with_record_list(df: DataFrame) -> DataFrame:
    """Add ``records`` (the list of record maps, NULL when unreadable)."""
    body = F.regexp_replace("body", r"^\s+", "")
    as_list = F.from_json(F.col("body"), _LIST)
    env = F.from_json(F.col("body"), _ENVELOPE)
    records = F.when(is_json(F.col("body")), F.when(body.startswith("["), as_list)
                     .when(body.startswith("{"), F.coalesce(env["data"], env["results"])))
    return df.withColumn("records", records)


def registry_records(resp: DataFrame) -> DataFrame:
    """One row per record: response_id, fetched_at, pos and the six typed fields."""
    parsed = with_record_list(resp).where(F.col("records").isNotNull())
    exploded = parsed.select("response_id", "fetched_at",
                             F.posexplode("records").alias("pos", "rec"))
    fields = [blank_to_null(F.coalesce(F.col("rec")[a], F.col("rec")[b])).alias(name)
              for name, (a, b) in REGISTRY_FIELDS.items()]
    return exploded.select("response_id", "fetched_at", F.col("pos").cast("int").alias("pos"), *fields)


def registry_rejects(resp: DataFrame) -> DataFrame:
    """Responses that are not valid JSON in one of the accepted shapes."""
    return (with_record_list(resp).where(F.col("records").isNull())
            .select("response_id", F.lit("unreadable response body").alias("reason")))
