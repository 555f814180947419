import random

from keepwell.plans import phone_slots as P


def fold(slots, records):
    """The rule as it reads, one record after the other."""
    one, two = slots
    for overwrites, first, second in records:
        use_second = True
        if first is not None:
            if one is None:
                one = first
            elif first != one:
                if two is None:
                    two, use_second = first, False
                elif first == two:
                    use_second = False
                elif overwrites:
                    one = first
        if use_second and second is not None and (overwrites or two is None):
            two = second
    return one, two


def random_records(rng, n):
    numbers = [None, "a", "b", "c", "d"]
    return [(rng.random() < 0.7, rng.choice(numbers), rng.choice(numbers)) for _ in range(n)]


def test_cases_hold_for_every_start():
    rng = random.Random(5)
    most = 0
    for _ in range(1500):
        records = random_records(rng, rng.randint(0, 9))
        for one in (None, "a", "b", "e"):
            for two in (None, "a", "b", "f"):
                cases = [(P.NOTHING_KNOWN, (one and P.OLD_1, two and P.OLD_2))]
                for record in records:
                    cases = P.next_cases(cases, *record)
                most = max(most, len(cases))
                slots = next(slots for known, slots in cases if all(k is None or k == s for k, s in zip(known, (one, two))))
                old = {P.OLD_1: one, P.OLD_2: two}
                assert tuple(old.get(s, s) for s in slots) == fold((one, two), records), (one, two, records)
    assert most <= 8


def test_a_contact_over_many_ranges(spark):
    rng = random.Random(6)
    records = [("busy", *r) for r in random_records(rng, 3000)] + [(f"c{i % 40}", *r) for i, r in enumerate(random_records(rng, 300))] + [("none", True, None, None)]
    rows = [(k, seq, *r) for seq, (k, *r) in enumerate(records)]
    marked = spark.createDataFrame(rows, "k string, seq long, _overwrites boolean, phone_1 string, phone_2 string").repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.k: (r.phone_1, r.phone_2) for r in P.merge_phone_slots(marked, "k", "seq").collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got == {k: fold((None, None), [r for key, *r in records if key == k]) for k in {r[0] for r in records}}
    assert P.merge_phone_slots(marked.limit(0), "k", "seq").collect() == []
