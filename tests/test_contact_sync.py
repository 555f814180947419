import pytest
from pyspark.sql import functions as F

from keepwell.plans import contact_sync as CS
from keepwell.session import scratch_path


def sync(spark, build, base):
    return CS.run_contact_sync(spark, build, base, F.col("honorific") == "Dr.", F.col("company_key").endswith("supply"))


def build_of(spark, rows):
    """A build from (email, honorific, company, tags); the people are made up for the test."""
    contacts = spark.createDataFrame(rows, "email_key string, honorific string, company string, tags array<string>")
    companies = contacts.where("company IS NOT NULL").groupBy(F.lower("company").alias("company_key")).agg(F.min("company").alias("name"))
    return {"contacts": contacts, "companies": companies.select("*", F.lit("outlook").alias("source"), F.sha2("company_key", 256).alias("company_id"))}


def test_sync_leaves_curated_rows_alone_and_publishes_whole_versions(spark):
    base = scratch_path(spark, "contact-sync-test")
    first = build_of(spark, [("a", "Dr.", "Acme", ["x"]), ("b", None, "Pipe Supply", ["y"]), ("c", None, "Gone", ["z"]), ("d", "Ms.", "Old", None)])
    second = build_of(spark, [("a", None, "Other", []), ("b", "Mr.", "New", ["w"]), ("d", None, None, ["v"]), ("e", None, "NEW", [])])
    sync(spark, first, base)

    def state():
        tables = CS.published_tables(spark, base)
        contacts = {(r.email_key, r.honorific, r.company) for r in tables["contacts"].collect()}
        return contacts, {r.company_key for r in tables["companies"].collect()}, {tuple(r) for r in tables["contact_tags"].collect()}

    before = state()
    broken = {**second, "companies": second["companies"].withColumn("name", F.raise_error(F.lit("source failed")).cast("string"))}
    with pytest.raises(Exception, match="source failed"):
        sync(spark, broken, base)
    with pytest.raises(ValueError, match="empty"):
        sync(spark, build_of(spark, []), base)
    assert state() == before

    tables = sync(spark, second, base)
    assert {(r.email_key, r.change) for r in tables["contacts"].collect()} == {("a", "curated"), ("b", "updated"), ("d", "updated"), ("e", "added")}
    after = state()
    assert after == (
        {("a", "Dr.", "Acme"), ("b", "Mr.", "Pipe Supply"), ("d", None, None), ("e", None, "NEW")},
        {"acme", "pipe supply", "new"}, {("a", "x"), ("b", "w"), ("d", "v")},
    )
    sync(spark, second, base)
    assert state() == after
