"""Help desk: audit the job codes typed on solved tickets and suggest corrections.

Staff type job references by hand into a custom ticket field. The audit splits
each reference into tokens, finds tokens matching no known job code, ranks the
known codes nearest to each unknown token by edit distance, and groups the
findings per assignee into an HTML digest.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwell.functions.distance import Candidates, sorted_words, within_one_edit
from keepwell.functions.html import escape_html
from keepwell.functions.text import trim_controls
from keepwell.operators.keys import latest_per_key, top_k_per_group
from keepwell.plans.accounting import current_job_records
from keepwell.session import scratch_path, ship_package
from keepwell.sources.tables import read_table, write_table

# The custom field holding the typed job reference, and the company's own
# organisation, whose members count as staff.
JOB_FIELD_ID = 4100001
HOME_ORGANIZATION_ID = 7700001
STAFF_ROLES = ["agent", "admin"]
# A whole reference near one of these means "no job"; tokens near any of the
# four are dropped.
NO_JOB_WORDS = ["N/A", "NONE"]
PLACEHOLDER_TOKENS = ["ONSITE", "OFFSITE", "N/A", "NONE"]
# Token separators: whitespace, '&' and ','.
TOKEN_SEPARATORS = r"[ \t\r\n\x0B\f&,]+"
SUGGESTIONS = 8
# Known ids of one search tree, and unknown tokens that one task looks up: at least so many,
# as long as every core has some, and at most so many.
BLOCK_IDS = 1 << 18
LEAST_TOKENS = 256
MOST_TOKENS = 1 << 16


def eligible_staff(users: DataFrame) -> DataFrame:
    """Users with id, name and email who are agents or admins or belong to the
    company's own organisation; unknown role or organisation counts as no."""
    staff = F.coalesce(F.col("role").isin(*STAFF_ROLES), F.lit(False)) | F.coalesce(
        F.col("organization_id") == F.lit(HOME_ORGANIZATION_ID), F.lit(False)
    )
    return users.filter(F.col("id").isNotNull() & F.col("name").isNotNull() & F.col("email").isNotNull() & staff).select("id", "name", "email")


def enrich_tickets(tickets: DataFrame, users: DataFrame) -> DataFrame:
    """Solved tickets (by their latest version) assigned to staff, with the
    assignee's name and email and the upper-cased typed job reference."""
    latest = latest_per_key(tickets.select("id", "updated_at", "status", "subject", "assignee_id", "organization_id", "custom_fields"), ["id"], [F.col("updated_at")])
    solved = latest.filter(F.col("status") == F.lit("solved"))
    field = F.try_element_at(
        F.filter("custom_fields", lambda f: (f["id"] == F.lit(JOB_FIELD_ID)) & f["value"].isNotNull()), F.lit(1)
    )["value"]
    staff = eligible_staff(users).select(F.col("id").alias("assignee_id"), F.col("name").alias("assignee_name"), F.col("email").alias("assignee_email"))
    return solved.join(staff, "assignee_id", "inner").select(
        "id", "organization_id", "subject", "assignee_name", "assignee_email", F.upper(field).alias("job_id")
    )


def _not_near(text: Column, words: list[str]) -> Column:
    near = F.lit(False)
    for w in words:
        near = near | within_one_edit(text, w)
    return ~near


def extract_references(enriched: DataFrame) -> DataFrame:
    """Candidate job-code tokens of each ticket's reference, in order (``pos`` from 0).

    The reference is trimmed and skipped when empty or near "N/A" or "NONE";
    parenthesised notes are cut out, each piece trimmed and split on whitespace,
    '&' and ','; tokens near a placeholder are dropped.
    """
    text = trim_controls("job_id")
    usable = enriched.filter(F.col("job_id").isNotNull()).select("id", text.alias("ref")).filter(
        (F.col("ref") != F.lit("")) & _not_near(F.col("ref"), NO_JOB_WORDS)
    )
    pieces = F.split(F.regexp_replace("ref", r"\([^)]*\)", "\u0000"), "\u0000")
    tokens = F.flatten(F.transform(pieces, lambda p: F.split(trim_controls(p), TOKEN_SEPARATORS)))
    kept = F.filter(tokens, lambda t: (t != F.lit("")) & _not_near(t, PLACEHOLDER_TOKENS))
    return usable.select("id", F.posexplode(kept).alias("pos", "token")).select("id", F.col("pos").cast("int"), "token")


def known_job_ids(jobs: DataFrame) -> DataFrame:
    """Known ids: current job codes upper-cased and trimmed, with the name and
    status of the current record (the latest created when two codes meet)."""
    current = current_job_records(jobs, keep=["status"]).select(
        trim_controls(F.upper("code")).alias("job_id"), "name", "status", "created", "link_id"
    ).filter(F.col("job_id") != F.lit(""))
    return latest_per_key(current, ["job_id"], [F.col("created"), F.col("link_id")]).select(
        "job_id", "name", (F.col("status") == F.lit("Active")).alias("active")
    )


def unknown_references(references: DataFrame, known: DataFrame) -> DataFrame:
    """Tokens equal to no known id."""
    return references.join(known.select(F.col("job_id").alias("token")), "token", "left_anti").select("id", "pos", "token")


def _rank_block(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """The ``k`` ids of one block nearest to each of the tokens that ask for it."""

    def rank(tokens: pd.DataFrame, ids: pd.DataFrame) -> pd.DataFrame:
        candidates = Candidates(sorted_words(ids["job_id"]))
        asked = list(tokens["token"])
        rows = [(token, word, distance) for token, found in zip(asked, candidates.nearest_each(asked, k)) for _, word, distance in found]
        return pd.DataFrame(rows, columns=["token", "job_id", "distance"])

    return rank


def suggest_matches(unknown: DataFrame, known: DataFrame, k: int = SUGGESTIONS, block: int = BLOCK_IDS) -> DataFrame:
    """For each distinct unknown token, the ``k`` known ids nearest by optimal string
    alignment distance, ties broken by id in code-point order; no distance limit.

    Ids are kept in trees of about ``block`` of them, in which a token visits only what is
    near it. Tokens are dealt over a few parts for each core, and each part gets every
    tree, so the ids that are moved grow with their number, not with that of the tokens.
    """
    spark = unknown.sparkSession
    ship_package(spark)
    base = scratch_path(spark, "suggestions")
    tokens = write_table(unknown.select("token").distinct(), f"{base}/tokens")
    ids = write_table(known, f"{base}/known")
    asked, blocks = tokens.count(), max(1, -(-ids.count() // block))
    parts = max(1, min(-(-asked // LEAST_TOKENS), 4 * spark.sparkContext.defaultParallelism), -(-asked // MOST_TOKENS))

    def spread(word: str, n: int) -> Column:
        return F.pmod(F.xxhash64(word), F.lit(n)).cast("int")

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    asking = tokens.select("token", spread("token", parts).alias("part"), each(blocks).alias("block"))
    held = ids.select("job_id", each(parts).alias("part"), spread("job_id", blocks).alias("block"))
    place = ["part", "block"]
    near = asking.groupBy(*place).cogroup(held.groupBy(*place)).applyInPandas(_rank_block(k), "token string, job_id string, distance int")
    ranked = top_k_per_group(near, ["token"], [F.col("distance"), F.col("job_id")], k)
    return ranked.join(ids, "job_id").select("token", "rank", "job_id", "distance", "name", "active")


def audit_findings(enriched: DataFrame, unknown: DataFrame, suggestions: DataFrame) -> DataFrame:
    """One row per unknown token occurrence with its ticket, assignee and the
    ranked suggestions (id, name, active)."""
    per_token = suggestions.groupBy("token").agg(
        F.array_sort(F.collect_list(F.struct("rank", "job_id", "name", "active"))).alias("_s")
    ).select("token", F.transform("_s", lambda s: F.struct(s["job_id"].alias("job_id"), s["name"].alias("name"), s["active"].alias("active"))).alias("suggestions"))
    return (
        unknown.join(enriched, "id", "inner")
        .join(per_token, "token", "left")
        .select(
            "assignee_email", "assignee_name", "id", "organization_id", "subject", "pos", "token",
            F.coalesce(F.col("suggestions"), F.array().cast("array<struct<job_id:string,name:string,active:boolean>>")).alias("suggestions"),
        )
    )


def exception_digest(findings: DataFrame) -> DataFrame:
    """One HTML fragment per assignee: a section per ticket, newest first, that names each
    unknown code and the open jobs it may stand for, then closed ones. All text is escaped."""
    def job(s: Column) -> Column:
        return F.concat(F.lit("<b>"), escape_html(s["job_id"]), F.lit("</b> "), escape_html(s["name"]))

    def jobs(label: str, wanted: Column) -> Column:
        listed = F.array_join(F.transform(wanted, job), "; ")
        return F.when(F.size(wanted) > 0, F.concat(F.lit(f"<br>{label}: "), listed)).otherwise("")

    is_open = lambda s: F.coalesce(s["active"], F.lit(False))
    line = F.concat(
        F.lit("<p>No job is called <code>"), escape_html(F.col("token")), F.lit("</code>."),
        jobs("Open jobs like it", F.filter("suggestions", is_open)),
        jobs("Closed jobs like it", F.filter("suggestions", lambda s: ~is_open(s))),
        F.lit("</p>"),
    )
    tickets = findings.groupBy("assignee_email", "id").agg(
        F.max("assignee_name").alias("assignee_name"),
        F.max("subject").alias("subject"),
        F.array_sort(F.collect_list(F.struct("pos", line.alias("html")))).alias("lines"),
    )
    section = F.concat(
        F.lit("<section><h3>"), escape_html(F.coalesce("subject", F.lit("No subject"))), F.lit(" (ticket "), F.col("id").cast("string"), F.lit(")</h3>"),
        F.array_join("lines.html", ""), F.lit("</section>"),
    )
    digests = tickets.groupBy("assignee_email").agg(
        F.max("assignee_name").alias("assignee_name"),
        F.sum(F.size("lines")).alias("findings"),
        F.array_sort(F.collect_list(F.struct((-F.col("id")).alias("newest"), section.alias("html")))).alias("sections"),
    )
    greeting = F.concat(F.lit("<p>"), escape_html(F.col("assignee_name")), F.lit(", please correct the job codes of these tickets.</p>"))
    return digests.select("assignee_email", "assignee_name", "findings", F.concat(greeting, F.array_join("sections.html", "")).alias("html"))


def audit_tickets(tickets: DataFrame, users: DataFrame, jobs: DataFrame) -> DataFrame:
    """The whole audit: one finding per unknown token, with its ticket and suggestions.
    ``exception_digest`` turns the findings into notices. Tickets, known ids and unknown
    tokens are stored once, as the search and the findings both read them."""
    base = scratch_path(tickets.sparkSession, "audit")
    enriched = write_table(enrich_tickets(tickets, users), f"{base}/tickets")
    known = write_table(known_job_ids(jobs), f"{base}/known")
    unknown = write_table(unknown_references(extract_references(enriched), known), f"{base}/unknown")
    return audit_findings(enriched, unknown, suggest_matches(unknown, known))


# ---------------------------------------------------------------------------
# Jobs over a folder of source tables.

def run_eligible_staff(spark: SparkSession, root: str) -> DataFrame:
    return eligible_staff(read_table(spark, root, "help_users"))


def run_enrich_tickets(spark: SparkSession, root: str) -> DataFrame:
    return enrich_tickets(read_table(spark, root, "tickets"), read_table(spark, root, "help_users"))


def run_extract_references(spark: SparkSession, root: str) -> DataFrame:
    return extract_references(run_enrich_tickets(spark, root))


def run_unknown_references(spark: SparkSession, root: str) -> DataFrame:
    return unknown_references(run_extract_references(spark, root), known_job_ids(read_table(spark, root, "source_jobs")))


def run_suggest_matches(spark: SparkSession, root: str) -> DataFrame:
    known = known_job_ids(read_table(spark, root, "source_jobs"))
    unknown = unknown_references(run_extract_references(spark, root), known)
    return suggest_matches(unknown, known)


def run_audit_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Stores the findings, then the digest of each assignee made from them, and returns
    the findings."""
    base = scratch_path(spark, "audit-tickets")
    findings = write_table(audit_tickets(read_table(spark, root, "tickets"), read_table(spark, root, "help_users"), read_table(spark, root, "source_jobs")), f"{base}/findings")
    write_table(exception_digest(findings), f"{base}/digests")
    return findings


def run_exception_digest(spark: SparkSession, root: str) -> DataFrame:
    return exception_digest(audit_tickets(read_table(spark, root, "tickets"), read_table(spark, root, "help_users"), read_table(spark, root, "source_jobs")))


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect), used by the tests to check the jobs above.

ELIGIBLE_STAFF_SQL = """
SELECT id, name, email FROM help_users
WHERE id IS NOT NULL AND name IS NOT NULL AND email IS NOT NULL
  AND (coalesce(role IN ('agent', 'admin'), false) OR coalesce(organization_id = 7700001, false))
"""

ENRICHED_TICKETS_SQL = f"""
WITH latest AS (SELECT * FROM tickets QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
staff AS ({ELIGIBLE_STAFF_SQL})
SELECT t.id, t.organization_id, t.subject, s.name AS assignee_name, s.email AS assignee_email,
  upper(list_filter(t.custom_fields, lambda f: f.id = 4100001 AND f.value IS NOT NULL)[1].value) AS job_id
FROM latest t JOIN staff s ON s.id = t.assignee_id
WHERE t.status = 'solved'
"""
