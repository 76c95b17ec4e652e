"""What order lines hold beyond their declared fields, and what can still be read of defective ones."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.orders import DATE_TEXT, INVALID, ORDER_FIELDS, ORDER_SCHEMA, decode_order_lines, defect_of, field_texts
from landfall.jobs.landing_sql import LANDING_SQL
from landfall.jobs.order_records import DEFECTS_SQL
from landfall.plans.records import order_records
from landfall.session import new_run_folder
from landfall.sources.landing import landing

#: An id written as a whole number: digits, and at most zeros behind the point.
WHOLE_NUMBER = r"^(-?[0-9]+)(?:\.0+)?$"
#: Customer ids may carry this prefix.
CUSTOMER_ID = r"^(?:C-)?(-?[0-9]+)(?:\.0+)?$"
DAY_FIRST_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"

_PLACE = "file_id bigint, line_no int, batch_id bigint"


def unknown_field_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every field of the order files that the declared schema ignores: how many records and files have
    it, how many with a value, and its first and last batch.

    Objects are read as maps, which keep every entry of a repeated key. Counts go by file first, so a
    field that all records have isn't gathered in one task.
    """
    records = order_records(landing(spark, root), keep_value=True).where("is_object")
    entries = F.map_entries(F.from_json("value", "map<string,string>"))
    entries = records.select("file_id", "batch_id", entries.alias("entries"))
    names = lambda e: F.array_distinct(F.transform(e, lambda x: x["key"]))
    filled = F.filter("entries", lambda x: x["value"].isNotNull())
    fields = (entries.select("file_id", "batch_id", names(F.col("entries")).alias("names"), names(filled).alias("filled"))
              .select("file_id", "batch_id", "filled", F.explode("names").alias("field")).where(~F.col("field").isin(*ORDER_FIELDS)))
    per_file = fields.groupBy("field", "file_id", "batch_id").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.array_contains("filled", F.col("field"))).alias("filled"))
    return per_file.groupBy("field").agg(
        F.sum("records").alias("records"), F.sum("filled").alias("filled"), F.count(F.lit(1)).alias("files"),
        F.min("batch_id").alias("first_batch_id"), F.max("batch_id").alias("last_batch_id"))


def _trimmed(value: Column) -> Column:
    return F.regexp_replace(value, r"^\s+|\s+$", "")


def _whole(text: Column, pattern: str) -> Column:
    """The number a text writes, null if it is none or beyond 64 bits."""
    digits = F.regexp_extract(text, pattern, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def reread(records: DataFrame) -> DataFrame:
    """Defective records with their badly written fields read again, and an outcome: 'repaired' if all of
    them could be read, else 'open'.

    Takes decoded records with their raw ``value``. Fields that had parsed keep their values. Ids may be
    quoted or end in a zero fraction, dates may be written day first.
    """
    text = lambda f: _trimmed(F.col(f"{f}_text"))
    day = text("order_date")
    again = {"order_id": _whole(text("order_id"), WHOLE_NUMBER), "order_customer_id": _whole(text("order_customer_id"), CUSTOMER_ID),
             "order_date": F.when(day.rlike(DAY_FIRST_DATE), F.try_to_date(day, "dd/MM/yyyy"))
                            .when(day.rlike(DATE_TEXT), F.try_to_date(F.substring(day, 1, 10), "yyyy-MM-dd")),
             "order_status": F.lit(None).cast("string")}
    invalid = lambda f: F.coalesce(F.col(f"{f}_state") == INVALID, F.lit(False))
    fields = field_texts(records).withColumns({f: F.when(invalid(f), again[f]).otherwise(F.col(f)) for f in ORDER_FIELDS})
    unread = reduce(or_, [invalid(f) & F.col(f).isNull() for f in ORDER_FIELDS], ~F.col("is_object"))
    return fields.select("file_id", "line_no", "batch_id", "value", *ORDER_FIELDS, F.when(unread, "open").otherwise("repaired").alias("outcome"))


class OrderIngest:
    """Clean records and a quarantine of raw lines, in stored tables, with repairs added to the clean ones.

    Ingest and repair each write folders of their own, so running either again replaces what it wrote
    and adds nothing twice.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def ingest(self, records: DataFrame) -> None:
        """Stores decoded records with their raw ``value`` by whether they have a defect."""
        place = ["file_id", "line_no", "batch_id"]
        marked = records.withColumn("defect", defect_of(F.struct(*records.columns)))
        marked.where("defect is null").select(*place, *ORDER_FIELDS).write.mode("overwrite").parquet(f"{self.folder}/clean/part=ingested")
        marked.where("defect is not null").select(*place, "value", "defect").write.mode("overwrite").parquet(f"{self.folder}/quarantine")

    def repair(self) -> None:
        """Adds what can be read of the quarantine to the clean records, and lists the rest."""
        held = self.spark.read.schema(f"{_PLACE}, value string").parquet(f"{self.folder}/quarantine")
        read = reread(decode_order_lines(held)).persist()
        try:
            for outcome, path in (("repaired", "clean/part=repaired"), ("open", "open")):
                kept = read.where(F.col("outcome") == outcome).drop("outcome")
                (kept.drop("value") if outcome == "repaired" else kept).write.mode("overwrite").parquet(f"{self.folder}/{path}")
        finally:
            read.unpersist()

    def clean(self) -> DataFrame:
        """Clean records; ``part`` tells repaired from ingested ones."""
        return self.spark.read.schema(f"{_PLACE}, {ORDER_SCHEMA}, part string").parquet(f"{self.folder}/clean")

    def open(self) -> DataFrame:
        """Lines that stay in quarantine, with those fields that could be read."""
        return self.spark.read.schema(f"{_PLACE}, value string, {ORDER_SCHEMA}").parquet(f"{self.folder}/open")


def quarantined_order_repair(spark: SparkSession, root: str) -> DataFrame:
    """Every quarantined order record as far as it can be read: repaired, and so among the clean records
    from now on, or still open."""
    tables = OrderIngest(spark, new_run_folder(spark, "order-ingest"))
    tables.ingest(order_records(landing(spark, root), keep_value=True))
    tables.repair()
    columns = ["file_id", "line_no", "batch_id", *ORDER_FIELDS]
    return (tables.clean().where("part = 'repaired'").select(*columns, F.lit("repaired").alias("outcome"))
            .unionByName(tables.open().select(*columns, F.lit("open").alias("outcome"))))


# DuckDB statements of what the jobs above return, over views named after the landing tables.
UNKNOWN_FIELD_CATALOG_SQL = LANDING_SQL + """
, k AS (SELECT file_id, line_no, batch_id, value, unnest(list_distinct(json_keys(value))) AS field FROM recs WHERE is_object)
, v AS (SELECT *, json_type(json_extract(value, '$."' || field || '"')) AS t FROM k
        WHERE field NOT IN ('order_id', 'order_date', 'order_customer_id', 'order_status'))
SELECT field, count(*)::BIGINT AS records, count(*) FILTER (WHERE t <> 'NULL')::BIGINT AS filled, count(DISTINCT file_id)::BIGINT AS files,
       min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id
FROM v GROUP BY field"""

QUARANTINED_ORDER_REPAIR_SQL = LANDING_SQL + DEFECTS_SQL + r"""
, x AS (SELECT *, trim(json_extract_string(value, '$.order_id')) AS id_x, trim(json_extract_string(value, '$.order_customer_id')) AS cust_x,
               trim(json_extract_string(value, '$.order_date')) AS date_x FROM d WHERE defect = 'bad_field')
, r AS (SELECT file_id, line_no, batch_id,
    coalesce(order_id, TRY_CAST(regexp_extract(id_x, '^(-?[0-9]+)(\.0+)?$', 1) AS BIGINT)) AS order_id,
    coalesce(order_date, try_strptime(regexp_extract(date_x, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$'), '%d/%m/%Y')::DATE) AS order_date,
    coalesce(order_customer_id, TRY_CAST(regexp_extract(cust_x, '^(C-)?(-?[0-9]+)(\.0+)?$', 2) AS BIGINT)) AS order_customer_id,
    order_status, id_t, cust_t, date_t, status_t FROM x)
SELECT file_id, line_no, batch_id, order_id, order_date, order_customer_id, order_status,
       CASE WHEN (order_id IS NULL AND coalesce(id_t, 'NULL') <> 'NULL') OR (order_customer_id IS NULL AND coalesce(cust_t, 'NULL') <> 'NULL')
              OR (order_date IS NULL AND coalesce(date_t, 'NULL') <> 'NULL') OR (order_status IS NULL AND coalesce(status_t, 'NULL') <> 'NULL')
            THEN 'open' ELSE 'repaired' END AS outcome
FROM r
UNION ALL SELECT file_id, line_no, batch_id, NULL, NULL, NULL, NULL, 'open' FROM d WHERE defect = 'malformed'"""
