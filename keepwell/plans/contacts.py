"""Contacts: mailing-list members and contact records from several systems, merged
into one contact per case-insensitive email, plus companies and contact tags.

Records merge by source priority: a record overwrites the contact when its
source ranks at least as high as every earlier record of that contact,
otherwise it only fills fields that are still empty.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwell.functions.text import compact_values, normalize_phone, strip_non_ascii
from keepwell.plans.phone_slots import merge_phone_slots
from keepwell.session import scratch_path
from keepwell.sources.tables import read_table, write_table

# Source priority of contact systems, compared ignoring case; others rank 0.
SOURCE_RANKS = {"outlook": 4, "pipedrive": 3, "zendesk": 2, "mailchimp": 1}
# Member statuses that leave the mailing list.
GONE_STATUSES = ["cleaned", "archived"]
MEMBER_TAG_PREFIX = "mailchimp_tag_"
MEMBER_SOURCE = "mailchimp"
NAME_FIELDS = ["first_name", "last_name", "title"]
ADDRESS_FIELDS = ["company", "address_1", "address_2", "city", "state", "zip_code"]
PHONE_FIELDS = ["phone_1", "phone_2", "phone_3"]
MERGED_FIELDS = [
    "first_name", "last_name", "honorific", "title", "company", "address_1", "address_2", "city", "state",
    "zip_code", "notes", "last_modified",
]
LATEST_FIELDS = ["first_name", "last_name", "title", "company", "address_1", "address_2", "city", "state", "zip_code", "phone_1", "phone_2", "phone_3"]
DEFAULT_CHANGE_TIME = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def source_rank(source: Column) -> Column:
    rank = F.lit(0)
    expr = None
    for name, value in SOURCE_RANKS.items():
        expr = (F.when if expr is None else expr.when)(F.lower(source) == F.lit(name), F.lit(value))
    return expr.otherwise(rank)


# ---------------------------------------------------------------------------
# Mailing-list members.

def clean_members(members: DataFrame, as_of: Column) -> DataFrame:
    """Eligible members with normalised fields: an email whose local part is not all
    digits, a status other than cleaned or archived, and a name or title.
    Non-ASCII characters are deleted; the member's tags are kept alongside."""
    eligible = members.filter(
        F.col("email").isNotNull() & ~F.col("email").rlike("^[0-9]+@")
        & F.col("status").isNotNull() & ~F.col("status").isin(*GONE_STATUSES)
    )
    cols = [
        "id", "list_id", F.lower(strip_non_ascii("email")).alias("email"),
        *[strip_non_ascii(F.nullif(F.col(f), F.lit(""))).alias(f) for f in NAME_FIELDS],
        *[strip_non_ascii(F.coalesce(F.nullif(F.col(f), F.lit("")), F.nullif(F.col(f"alt_{f}"), F.lit("")))).alias(f) for f in ADDRESS_FIELDS],
        *[normalize_phone(f).alias(f) for f in PHONE_FIELDS],
        F.coalesce(F.col("last_changed"), as_of).alias("last_modified"),
        "tags",
    ]
    named = F.col("first_name").isNotNull() | F.col("last_name").isNotNull() | F.col("title").isNotNull()
    return eligible.select(*cols).filter(named)


CLEAN_MEMBER_COLUMNS = ["id", "list_id", "email", *NAME_FIELDS, *ADDRESS_FIELDS, *PHONE_FIELDS, "last_modified"]


def latest_member_fields(cleaned: DataFrame) -> DataFrame:
    """One record per email; each field separately takes its newest non-NULL value
    (greatest change time, then greatest member id). Phones are then compacted:
    empty and repeated numbers dropped, the first two kept."""
    order = F.struct("last_modified", "id")
    picks = [F.max_by(F.col(f), F.when(F.col(f).isNotNull(), order)).alias(f) for f in LATEST_FIELDS]
    merged = cleaned.groupBy("email").agg(*picks, F.max("last_modified").alias("last_modified"))
    phones = compact_values(*PHONE_FIELDS)
    return merged.select(
        "email", *[f for f in LATEST_FIELDS if f not in PHONE_FIELDS],
        F.try_element_at(phones, F.lit(1)).alias("phone_1"), F.try_element_at(phones, F.lit(2)).alias("phone_2"),
        "last_modified",
    )


def collect_member_tags(cleaned: DataFrame) -> DataFrame:
    """Per email, the sorted distinct prefixed tag names of all its memberships.
    Tags are exploded and de-duplicated in the aggregation, so an email on many
    lists sends only its distinct tags through the shuffle."""
    tag = F.concat(F.lit(MEMBER_TAG_PREFIX), F.nullif(strip_non_ascii(F.col("t.name")), F.lit("")))
    exploded = cleaned.select("email", F.explode_outer("tags").alias("t")).select("email", tag.alias("tag"))
    return exploded.groupBy("email").agg(F.array_sort(F.collect_set("tag")).alias("tags"))


def exclude_overrides(incoming: DataFrame, curated_emails: DataFrame, key: str = "email") -> DataFrame:
    """Drops incoming rows whose email, lower-cased, belongs to a hand-curated contact."""
    curated = curated_emails.select(F.lower(F.col(curated_emails.columns[0])).alias("_curated")).distinct()
    return incoming.join(curated, F.lower(incoming[key]) == curated["_curated"], "left_anti")


# ---------------------------------------------------------------------------
# Merging contact records by source priority.

def mark_overwrites(records: DataFrame, key: str, seq: str) -> DataFrame:
    """Adds ``_rank`` and ``_overwrites`` to each record.

    A record overwrites when its rank is at least the rank of the last overwriting
    record before it. Those ranks never decrease, so this is the same as "no
    earlier record ranks higher": it needs only the earliest record of each rank
    per key - one aggregation and a join, no per-key sort.
    """
    ranked = records.withColumn("_rank", source_rank(F.col("source")))
    firsts = ranked.groupBy(key).agg(
        *[F.min(F.when(F.col("_rank") == F.lit(r), F.col(seq))).alias(f"_first{r}") for r in range(5)]
    )
    joined = ranked.join(firsts, key, "inner")
    overwrites = F.lit(True)
    for r in range(5):
        higher = [F.col(f"_first{u}") for u in range(r + 1, 5)]
        earliest_higher = F.least(*higher) if len(higher) > 1 else (higher[0] if higher else F.lit(None))
        cond = earliest_higher.isNull() | (F.col(seq) < earliest_higher) if higher else F.lit(True)
        overwrites = F.when(F.col("_rank") == F.lit(r), cond).otherwise(overwrites) if r else F.when(F.col("_rank") == F.lit(0), cond)
    return joined.withColumn("_overwrites", overwrites).drop(*[f"_first{r}" for r in range(5)])


def merge_by_priority(marked: DataFrame, key: str, seq: str, fields: list[str]) -> DataFrame:
    """One contact per key. Each field ends as the value of the last overwriting
    record that has one, else the first record that has one; ``source`` is that
    of the last overwriting record."""
    def final(f: str) -> Column:
        over = F.max_by(F.col(f), F.when(F.col("_overwrites") & F.col(f).isNotNull(), F.col(seq)))
        first = F.min_by(F.col(f), F.when(F.col(f).isNotNull(), F.col(seq)))
        return F.coalesce(over, first).alias(f)

    return marked.groupBy(key).agg(
        F.max_by(F.col("source"), F.when(F.col("_overwrites"), F.col(seq))).alias("source"),
        *[final(f) for f in fields],
    )


def union_tags(records: DataFrame, key: str) -> DataFrame:
    """Per key, the sorted distinct tags over all records; empty strings kept,
    NULL arrays and NULL tags ignored; an empty array when there are none."""
    exploded = records.select(key, F.explode_outer("tags").alias("tag"))
    return exploded.groupBy(key).agg(F.array_sort(F.collect_set("tag")).alias("tags"))


def company_assignments(marked: DataFrame, key: str, seq: str) -> DataFrame:
    """Records that set their contact's company: those with a company that
    overwrite, and each contact's first record with a company."""
    first_company = marked.filter(F.col("company").isNotNull()).groupBy(key).agg(F.min(seq).alias("_first_company"))
    with_first = marked.join(first_company, key, "left")
    assigns = F.col("company").isNotNull() & (F.col("_overwrites") | (F.col(seq) == F.col("_first_company")))
    return with_first.filter(assigns).drop("_first_company")


def split_companies(marked: DataFrame, merged: DataFrame, key: str, seq: str) -> DataFrame:
    """Companies keyed by lower-cased name: the first assigned spelling and its
    source, a stable id from the key, and the number of contacts ending there."""
    assigned = company_assignments(marked, key, seq).select(
        F.lower("company").alias("company_key"), F.struct(F.col(seq).alias("s"), F.col("company").alias("name"), F.col("source").alias("source")).alias("_a")
    )
    firsts = assigned.groupBy("company_key").agg(F.min("_a").alias("_a"))
    counts = merged.filter(F.col("company").isNotNull()).groupBy(F.lower("company").alias("company_key")).agg(F.count(F.lit(1)).alias("contacts"))
    return firsts.join(counts, "company_key", "left").select(
        "company_key", F.col("_a.name").alias("name"), F.col("_a.source").alias("source"),
        F.coalesce(F.col("contacts"), F.lit(0)).cast("bigint").alias("contacts"),
        F.sha2(F.col("company_key"), 256).alias("company_id"),
    )


def link_companies(contacts: DataFrame, companies: DataFrame) -> DataFrame:
    """``contacts`` with the ``company_id`` of their company, NULL without one."""
    ids = companies.select(F.col("company_key").alias("_ck"), "company_id")
    return contacts.join(ids, F.lower(contacts["company"]) == F.col("_ck"), "left").drop("_ck")


def contact_records_keyed(records: DataFrame) -> DataFrame:
    return records.withColumn("email_key", F.lower("email"))


def _no_stage(df: DataFrame, name: str) -> DataFrame:
    return df


def merge_contacts(records: DataFrame, seq: str = "seq", stage=_no_stage) -> dict[str, DataFrame]:
    """Merges keyed records into contacts (fields, phones, tags) and companies.
    ``stage(df, name)`` may store an intermediate result that several outputs
    read (the marked records and the merged fields), so it is computed once."""
    marked = stage(mark_overwrites(records, "email_key", seq), "marked")
    merged = stage(merge_by_priority(marked, "email_key", seq, MERGED_FIELDS), "merged")
    phones = merge_phone_slots(marked, "email_key", seq)
    tags = union_tags(records, "email_key")
    contacts = (
        merged.join(phones, "email_key", "left").join(tags, "email_key", "left")
        .select("email_key", "source", *MERGED_FIELDS, "phone_1", "phone_2", "tags")
    )
    companies = split_companies(marked, merged, "email_key", seq)
    return {"contacts": contacts, "companies": companies}


def member_records(latest: DataFrame, tags: DataFrame) -> DataFrame:
    """Mailing-list members as contact records of the member source, ordered after
    every other record of the same contact."""
    return latest.join(tags, "email", "left").select(
        F.struct(F.lit(1).alias("batch"), F.lit(None).cast("bigint").alias("seq"), F.col("email").alias("email")).alias("order"),
        "email", F.lit(MEMBER_SOURCE).alias("source"), "first_name", "last_name", F.lit(None).cast("string").alias("honorific"),
        "title", "company", "address_1", "address_2", "city", "state", "zip_code", "phone_1", "phone_2",
        F.lit(None).cast("string").alias("notes"), "last_modified", F.coalesce("tags", F.array().cast("array<string>")).alias("tags"),
    )


def build_contacts(records: DataFrame, members: DataFrame, as_of: Column, curated_emails: DataFrame | None = None, stage=_no_stage) -> dict[str, DataFrame]:
    """The whole contact build: contact records first, then one record per member
    email; merged into contacts, companies and contact-tag pairs."""
    cleaned = clean_members(members, as_of)
    latest = latest_member_fields(cleaned)
    if curated_emails is not None:
        latest = exclude_overrides(latest, curated_emails)
    from_members = member_records(latest, collect_member_tags(cleaned))
    from_records = records.select(
        F.struct(F.lit(0).alias("batch"), F.col("seq"), F.lit(None).cast("string").alias("email")).alias("order"),
        *[c for c in from_members.columns if c != "order"],
    )
    merged = merge_contacts(contact_records_keyed(from_records.unionByName(from_members)), seq="order", stage=stage)
    companies = merged["companies"]
    contacts = merged["contacts"]
    linked = link_companies(contacts, companies)
    contact_tags = contacts.select("email_key", F.explode("tags").alias("tag"))
    return {"contacts": contacts, "contacts_linked": linked, "companies": companies, "contact_tags": contact_tags}


# ---------------------------------------------------------------------------
# Jobs over a folder of source tables.

def _as_of() -> Column:
    return F.lit(DEFAULT_CHANGE_TIME)


def run_clean_members(spark: SparkSession, root: str) -> DataFrame:
    return clean_members(read_table(spark, root, "members"), _as_of()).select(*CLEAN_MEMBER_COLUMNS)


def run_latest_member_fields(spark: SparkSession, root: str) -> DataFrame:
    return latest_member_fields(clean_members(read_table(spark, root, "members"), _as_of()))


def run_collect_member_tags(spark: SparkSession, root: str) -> DataFrame:
    return collect_member_tags(clean_members(read_table(spark, root, "members"), _as_of()))


def _merged(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return merge_contacts(contact_records_keyed(read_table(spark, root, "contact_records")))


def run_merge_contact_records(spark: SparkSession, root: str) -> DataFrame:
    return _merged(spark, root)["contacts"].select("email_key", "source", *MERGED_FIELDS)


def run_merge_phone_slots(spark: SparkSession, root: str) -> DataFrame:
    records = contact_records_keyed(read_table(spark, root, "contact_records"))
    return merge_phone_slots(mark_overwrites(records, "email_key", "seq"), "email_key", "seq")


def run_contact_tag_union(spark: SparkSession, root: str) -> DataFrame:
    return union_tags(contact_records_keyed(read_table(spark, root, "contact_records")), "email_key")


def run_split_companies(spark: SparkSession, root: str) -> DataFrame:
    """Stores the companies with their ids, and which contact belongs to which; returns
    the companies."""
    records = contact_records_keyed(read_table(spark, root, "contact_records"))
    base = scratch_path(spark, "companies")
    marked = write_table(mark_overwrites(records, "email_key", "seq"), f"{base}/marked")
    merged = write_table(merge_by_priority(marked, "email_key", "seq", MERGED_FIELDS), f"{base}/merged")
    companies = write_table(split_companies(marked, merged, "email_key", "seq"), f"{base}/companies")
    write_table(link_companies(merged, companies).select("email_key", "company_id"), f"{base}/contact_companies")
    return companies.select("company_key", "name", "source", "contacts")


def run_build_contacts(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Builds and writes the contact, company and contact-tag tables; returns the contacts."""
    base = warehouse or scratch_path(spark, "contacts")
    def stage(df: DataFrame, name: str) -> DataFrame:
        return write_table(df, f"{base}/staged/{name}")

    built = build_contacts(read_table(spark, root, "contact_records"), read_table(spark, root, "members"), _as_of(), stage=stage)
    write_table(built["companies"], f"{base}/companies")
    write_table(built["contact_tags"], f"{base}/contact_tags")
    stored = write_table(built["contacts_linked"], f"{base}/contacts")
    return stored.select(*built["contacts"].columns)


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect), used by the tests to check the jobs above.

def _strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '[^\\x00-\\x7F]', '', 'g')"


def _phone_sql(x: str) -> str:
    return f"nullif(right(regexp_replace({x}, '[^0-9]', '', 'g'), 10), '')"


CLEAN_MEMBERS_SQL = f"""
SELECT * FROM (
  SELECT id, list_id, lower({_strip_sql('email')}) AS email,
    {_strip_sql("nullif(first_name, '')")} AS first_name, {_strip_sql("nullif(last_name, '')")} AS last_name,
    {_strip_sql("nullif(title, '')")} AS title,
    {_strip_sql("coalesce(nullif(company, ''), nullif(alt_company, ''))")} AS company,
    {_strip_sql("coalesce(nullif(address_1, ''), nullif(alt_address_1, ''))")} AS address_1,
    {_strip_sql("coalesce(nullif(address_2, ''), nullif(alt_address_2, ''))")} AS address_2,
    {_strip_sql("coalesce(nullif(city, ''), nullif(alt_city, ''))")} AS city,
    {_strip_sql("coalesce(nullif(state, ''), nullif(alt_state, ''))")} AS state,
    {_strip_sql("coalesce(nullif(zip_code, ''), nullif(alt_zip_code, ''))")} AS zip_code,
    {_phone_sql('phone_1')} AS phone_1, {_phone_sql('phone_2')} AS phone_2, {_phone_sql('phone_3')} AS phone_3,
    coalesce(last_changed, TIMESTAMPTZ '2027-01-01 00:00:00+00') AS last_modified
  FROM members
  WHERE email IS NOT NULL AND NOT regexp_matches(email, '^[0-9]+@') AND status IS NOT NULL AND status NOT IN ('cleaned', 'archived'))
WHERE first_name IS NOT NULL OR last_name IS NOT NULL OR title IS NOT NULL
"""

_LATEST = ", ".join(
    f"arg_max({f}, {{'t': last_modified, 'i': id}}) FILTER (WHERE {f} IS NOT NULL) AS {f}" for f in LATEST_FIELDS
)

LATEST_MEMBER_FIELDS_SQL = f"""
WITH g AS (SELECT email, {_LATEST}, max(last_modified) AS last_modified FROM ({CLEAN_MEMBERS_SQL}) GROUP BY email),
p AS (SELECT *, list_distinct_ordered AS x FROM (
        SELECT *, list_filter([phone_1, phone_2, phone_3], lambda v: v IS NOT NULL AND v <> '') AS list_distinct_ordered FROM g))
SELECT email, first_name, last_name, title, company, address_1, address_2, city, state, zip_code,
  x[1] AS phone_1, CASE WHEN x[2] IS DISTINCT FROM x[1] THEN x[2] ELSE x[3] END AS phone_2, last_modified
FROM p
"""

COLLECT_MEMBER_TAGS_SQL = f"""
WITH c AS (SELECT m.email, m.id FROM ({CLEAN_MEMBERS_SQL}) m),
t AS (SELECT c.email, 'mailchimp_tag_' || nullif({_strip_sql('u.tag.name')}, '') AS tag
      FROM c JOIN (SELECT id, unnest(tags) AS tag FROM members) u USING (id))
SELECT c.email, coalesce(list_sort(list_distinct(list(t.tag) FILTER (WHERE t.tag IS NOT NULL))), []) AS tags
FROM (SELECT DISTINCT email FROM c) c LEFT JOIN t USING (email) GROUP BY c.email
"""

CONTACT_TAG_UNION_SQL = """
WITH k AS (SELECT lower(email) AS email_key, tags FROM contact_records),
u AS (SELECT email_key, unnest(tags) AS tag FROM k)
SELECT k.email_key, coalesce(list_sort(list_distinct(list(u.tag) FILTER (WHERE u.tag IS NOT NULL))), []) AS tags
FROM (SELECT DISTINCT email_key FROM k) k LEFT JOIN u USING (email_key) GROUP BY k.email_key
"""
