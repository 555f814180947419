import re

import pytest

from keepwell.functions.distance import osa
from keepwell.plans import tickets as T
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_staff_and_enrichment_match_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    assert_same(T.run_eligible_staff(spark, root), root, T.ELIGIBLE_STAFF_SQL)
    assert_same(T.run_enrich_tickets(spark, root), root, T.ENRICHED_TICKETS_SQL)


def _trim(s: str) -> str:
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 32:
        i += 1
    while j > i and ord(s[j - 1]) <= 32:
        j -= 1
    return s[i:j]


def brute_tokens(ref: str) -> list[str]:
    """Straightforward model of the tokenizer, using the full distance."""
    ref = _trim(ref)
    if not ref or any(osa(ref, w) <= 1 for w in T.NO_JOB_WORDS):
        return []
    out = []
    for piece in re.sub(r"\([^)]*\)", "\0", ref).split("\0"):
        for tok in re.split(r"[ \t\r\n\x0b\x0c&,]+", _trim(piece)):
            if tok and all(osa(tok, w) > 1 for w in T.PLACEHOLDER_TOKENS):
                out.append(tok)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_references_and_suggestions_equal_brute_force(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    enriched = T.run_enrich_tickets(spark, root).collect()
    want = sorted((r.id, p, t) for r in enriched if r.job_id is not None for p, t in enumerate(brute_tokens(r.job_id)))
    got = sorted(tuple(r) for r in T.run_extract_references(spark, root).collect())
    assert got == want

    known = {r.job_id: (r.name, r.active) for r in T.known_job_ids(T.read_table(spark, root, "source_jobs")).collect()}
    unknown = sorted((i, p, t) for i, p, t in want if t not in known)
    assert sorted(tuple(r) for r in T.run_unknown_references(spark, root).collect()) == unknown

    expected = []
    for token in sorted({t for _, _, t in unknown}):
        ranked = sorted(known, key=lambda j: (osa(token, j), j))[:8]
        expected += [(token, r + 1, j, osa(token, j), known[j][0], known[j][1]) for r, j in enumerate(ranked)]
    got = sorted(tuple(r) for r in T.run_suggest_matches(spark, root).collect())
    assert got == sorted(expected)


def test_examples(spark):
    assert brute_tokens("AB-1, CD-2 (OLD) & ONSIT") == ["AB-1", "CD-2"]
    assert brute_tokens("NA") == [] and brute_tokens("NOEN") == []
    df = spark.createDataFrame([(1, "AB-1, CD-2 (OLD) & ONSIT"), (2, "NA"), (3, "NOEN"), (4, " (x) OFSITE\tEF-3 ")], "id long, job_id string")
    got = sorted(tuple(r) for r in T.extract_references(df).collect())
    assert got == [(1, 0, "AB-1"), (1, 1, "CD-2"), (4, 0, "EF-3")]


def test_matching_in_small_blocks_is_the_same(spark, sf001):
    known = T.known_job_ids(T.read_table(spark, sf001, "source_jobs"))
    unknown = T.run_unknown_references(spark, sf001)
    one = sorted(tuple(r) for r in T.suggest_matches(unknown, known).collect())
    blocks = sorted(tuple(r) for r in T.suggest_matches(unknown, known, block=7).collect())
    assert one == blocks


def test_digest_escapes_markup(spark):
    rows = [("a@x", "Zoë <Admin>", 5, 77, "Pump & \"valve\"", 0, "AB-9", [("AB-1", "Job <1>", True)])]
    findings = spark.createDataFrame(
        rows,
        "assignee_email string, assignee_name string, id long, organization_id long, subject string, pos int, token string, "
        "suggestions array<struct<job_id:string,name:string,active:boolean>>",
    )
    html = T.exception_digest(findings).collect()[0].html
    assert "Zo&#235; &lt;Admin&gt;" in html and "Pump &amp; &quot;valve&quot;" in html and "Job &lt;1&gt;" in html
    assert html.index("Job &lt;1&gt;") > html.index("AB-9") and "Closed" not in html
