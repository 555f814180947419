from collections import defaultdict

import pytest

from keepwell.plans import contacts as C
from tests.oracle import assert_same, norm

CASES = [
    ("clean_members", C.run_clean_members, C.CLEAN_MEMBERS_SQL),
    ("latest_member_fields", C.run_latest_member_fields, C.LATEST_MEMBER_FIELDS_SQL),
    ("collect_member_tags", C.run_collect_member_tags, C.COLLECT_MEMBER_TAGS_SQL),
    ("contact_tag_union", C.run_contact_tag_union, C.CONTACT_TAG_UNION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, name, job, sql):
    root = f"{data_root}/{folder}"
    assert_same(job(spark, root), root, sql)


def sequential_merge(records):
    """Record-by-record model of the merge rules, in arrival order."""
    ranks = C.SOURCE_RANKS
    contacts, phones, firsts, assigned = {}, {}, {}, {}
    last_rank = {}
    for r in sorted(records, key=lambda r: r["seq"]):
        key = r["email"].lower()
        rank = ranks.get((r["source"] or "").lower(), 0)
        c = contacts.get(key)
        ow = c is None or rank >= last_rank[key]
        if c is None:
            c = contacts[key] = {f: None for f in C.MERGED_FIELDS}
            phones[key] = [None, None]
        if ow:
            last_rank[key] = rank
            c["source"] = r["source"]
        if r["company"] is not None and (ow or c["company"] is None):
            ck = r["company"].lower()
            if ck not in firsts:
                firsts[ck] = (r["company"], r["source"])
        for f in C.MERGED_FIELDS:
            if r[f] is not None and (ow or c[f] is None):
                c[f] = r[f]
        s = phones[key]
        p1, p2, use2 = r["phone_1"], r["phone_2"], True
        if p1 is not None:
            if s[0] is None:
                s[0] = p1
            elif p1 != s[0]:
                if s[1] is None:
                    s[1], use2 = p1, False
                elif p1 == s[1]:
                    use2 = False
                elif ow:
                    s[0] = p1
        if use2 and p2 is not None and (ow or s[1] is None):
            s[1] = p2
        assigned[key] = True
    counts = defaultdict(int)
    for c in contacts.values():
        if c["company"] is not None:
            counts[c["company"].lower()] += 1
    companies = {k: (v[0], v[1], counts.get(k, 0)) for k, v in firsts.items()}
    return contacts, phones, companies


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merges_equal_sequential_model(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    records = [r.asDict() for r in C.read_table(spark, root, "contact_records").collect()]
    contacts, phones, companies = sequential_merge(records)

    got = {r.email_key: r for r in C.run_merge_contact_records(spark, root).collect()}
    assert set(got) == set(contacts)
    for key, c in contacts.items():
        row = got[key]
        assert row.source == c["source"], key
        for f in C.MERGED_FIELDS:
            assert norm(row[f]) == norm(c[f]), (key, f)

    got_phones = {r.email_key: [r.phone_1, r.phone_2] for r in C.run_merge_phone_slots(spark, root).collect()}
    for key, s in phones.items():
        assert got_phones[key] == s, key

    got_companies = {r.company_key: (r.name, r.source, r.contacts) for r in C.run_split_companies(spark, root).collect()}
    assert got_companies == companies


def test_priority_example(spark):
    rows = [
        (1, "a@x", "outlook", None, None),
        (2, "A@x", "mailchimp", "a", "111"),
        (3, "a@x", "Pipedrive", "b", "222"),
    ]
    df = spark.createDataFrame(rows, "seq long, email string, source string, first_name string, phone_1 string")
    full = df
    for f in C.MERGED_FIELDS:
        if f not in df.columns:
            full = full.withColumn(f, C.F.lit(None).cast("timestamp" if f == "last_modified" else "string"))
    full = full.withColumn("phone_2", C.F.lit(None).cast("string"))
    marked = C.mark_overwrites(C.contact_records_keyed(full), "email_key", "seq")
    merged = C.merge_by_priority(marked, "email_key", "seq", C.MERGED_FIELDS).collect()[0]
    assert merged.first_name == "a" and merged.source == "outlook"
    slots = C.merge_phone_slots(marked, "email_key", "seq").collect()[0]
    assert (slots.phone_1, slots.phone_2) == ("111", "222")
