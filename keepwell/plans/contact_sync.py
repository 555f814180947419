"""The nightly contact sync: a new contact build applied to the stored contacts.

Contacts and companies that people keep by hand stay as they are. Each sync writes a
complete set of tables to a folder of its own and then publishes that folder, so a sync
that fails on the way leaves readers with the tables they had.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwell.sources.tables import write_table
from keepwell.streaming.versions import has_path

TABLES = ["contacts", "companies", "contact_tags"]
COMPANY_COLUMNS = ["company_key", "name", "source", "company_id"]


def sync_contacts(stored: DataFrame, incoming: DataFrame, curated_contact: Column, curated_company: Column) -> DataFrame:
    """The next contacts, with what happened to each in ``change``.

    Both tables hold one row per ``email_key``. ``curated_contact`` is a condition on the
    columns of a contact, ``curated_company`` one on ``company_key``; NULL means no.

    - ``curated``: a stored contact kept by hand, unchanged whatever ``incoming`` says.
    - ``updated``: takes every incoming value, NULLs too, but stays with a curated company.
    - ``added``: only ``incoming`` has it.

    Other stored contacts are gone. Applying the same build again changes no value.
    """
    fields = [c for c in stored.columns if c != "email_key"]
    old = stored.select(
        F.col("email_key").alias("_old_key"), F.struct(fields).alias("_old"),
        F.coalesce(curated_contact, F.lit(False)).alias("_by_hand"), F.coalesce(curated_company, F.lit(False)).alias("_company_by_hand"),
    )
    new = incoming.select(F.col("email_key").alias("_new_key"), F.struct(fields).alias("_new"))
    joined = old.join(new, F.col("_old_key").eqNullSafe(F.col("_new_key")), "full").where("_by_hand OR _new IS NOT NULL")
    change = F.when(F.col("_by_hand"), "curated").when(F.col("_old").isNotNull(), "updated").otherwise("added")

    def value(field: str) -> Column:
        stays = F.col("_by_hand") | F.col("_company_by_hand") if field in ("company", "company_key") else F.col("_by_hand")
        return F.when(stays, F.col("_old")[field]).otherwise(F.col("_new")[field]).alias(field)

    return joined.select(F.coalesce("_old_key", "_new_key").alias("email_key"), change.alias("change"), *[value(f) for f in fields])


def sync_companies(stored: DataFrame, incoming: DataFrame, contacts: DataFrame, curated_company: Column) -> DataFrame:
    """The next companies: curated stored ones unchanged, the others as in ``incoming``
    if it has them, and none without a contact unless it is curated."""
    ranked = stored.select(*COMPANY_COLUMNS, F.when(curated_company, 2).otherwise(0).alias("_rank")).unionByName(incoming.select(*COMPANY_COLUMNS, F.lit(1).alias("_rank")))
    one = ranked.groupBy("company_key").agg(F.max_by(F.struct("name", "source", "company_id"), "_rank").alias("_c")).select("company_key", "_c.*")
    used = contacts.where("company_key IS NOT NULL").select("company_key").distinct().withColumn("_used", F.lit(True))
    return one.join(used, "company_key", "left").where(F.col("_used") | curated_company).select(*COMPANY_COLUMNS)


def published_tables(spark: SparkSession, warehouse: str) -> dict[str, DataFrame] | None:
    """The tables of the last sync that finished, or None before the first."""
    log = f"{warehouse}/published"
    if not has_path(spark, log):
        return None
    folder = spark.read.parquet(log).agg(F.max_by("folder", "number")).first()[0]
    return {name: spark.read.parquet(f"{warehouse}/{folder}/{name}") for name in TABLES}


def run_contact_sync(spark: SparkSession, build: dict[str, DataFrame], warehouse: str, curated_contact: Column, curated_company: Column) -> dict[str, DataFrame]:
    """Applies ``build`` (``contacts`` and ``companies``, as the contact merge returns them)
    to the tables published under ``warehouse``, publishes the result and returns it.

    The build is stored before anything else: if a source fails, or the build holds no
    contact at all, the sync stops there. One sync at a time may run on a warehouse.
    """
    folder = f"sync-{uuid.uuid4().hex[:12]}"
    base = f"{warehouse}/{folder}"
    incoming = write_table(build["contacts"].withColumn("company_key", F.lower("company")), f"{base}/build/contacts")
    companies = write_table(build["companies"].select(*COMPANY_COLUMNS), f"{base}/build/companies")
    if incoming.isEmpty():
        raise ValueError("the contact build is empty; refusing to delete every contact")
    stored = published_tables(spark, warehouse) or {"contacts": incoming.limit(0), "companies": companies.limit(0)}

    synced = sync_contacts(stored["contacts"].drop("change"), incoming, curated_contact, curated_company)
    tables = {"contacts": write_table(synced, f"{base}/contacts")}
    tables["companies"] = write_table(sync_companies(stored["companies"], companies, tables["contacts"], curated_company), f"{base}/companies")
    tables["contact_tags"] = write_table(tables["contacts"].select("email_key", F.explode("tags").alias("tag")), f"{base}/contact_tags")

    log = f"{warehouse}/published"
    number = spark.read.parquet(log).agg(F.max("number")).first()[0] + 1 if has_path(spark, log) else 0
    spark.range(1).select(F.lit(number).cast("long").alias("number"), F.lit(folder).alias("folder")).write.mode("append").parquet(log)
    return tables
