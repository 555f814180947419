"""Folding a contact's phone numbers into two slots, in parts.

What a record does to the slots depends on the records before it, so the fold has an
order. To keep a contact with very many records from filling one task, records are split
into ranges by contact and arrival. A range that may start in the middle of a contact
doesn't know the slots it starts from. It works out the result for every start instead, as
a short list of cases, and the ranges of a contact are then chained.
"""

from __future__ import annotations

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepwell.session import ship_package

# The numbers that a range finds in the slots, while nothing is known about them.
OLD_1, OLD_2 = 1, 2
NOTHING_KNOWN = (None, None)

# A case holds for starts with numbers in the slots that has_1 and has_2 name, equal to is_1
# and is_2 where given. A slot then ends with the old number from_* names, else with to_*.
_CASE = "has_1 boolean, has_2 boolean, is_1 string, is_2 string, from_1 int, to_1 string, from_2 int, to_2 string"
_PART = f"k string, part int, phone_1 string, phone_2 string, cases array<struct<{_CASE}>>"


class Undecided(Exception):
    """The outcome depends on whether an old number equals the record's first one."""


def next_slots(slots: tuple, overwrites: bool, first, second, unequal=()) -> tuple:
    """The slots after a record with the numbers ``first`` and ``second``. Old numbers
    among ``unequal`` are known to differ from ``first``."""
    one, two = slots
    if one is not None and two is not None and not overwrites:
        return slots

    def is_first(number) -> bool:
        if number in (OLD_1, OLD_2) and number not in unequal:
            raise Undecided(number)
        return number == first

    if first is not None:
        if one is None:
            one = first
        elif two is None:
            if not is_first(one):
                return one, first
        elif is_first(two):
            if not is_first(one):
                return slots
        else:
            one = first
    return one, second if second is not None and (overwrites or two is None) else two


def _covers(wide: tuple, narrow: tuple) -> bool:
    return all(w is None or w == n for w, n in zip(wide, narrow))


def _filled(slots: tuple, known: tuple) -> tuple:
    return tuple(known[s - 1] if s in (OLD_1, OLD_2) and known[s - 1] is not None else s for s in slots)


def next_cases(cases: list, overwrites: bool, first, second) -> list:
    """Cases after one more record. Each is a pair: what is known of the old numbers, and
    the slots. The first case that fits a start holds for it; the last one always fits."""
    after = []
    for known, slots in cases:
        pending = [(known, slots, ())]
        while pending:
            known, slots, unequal = pending.pop()
            try:
                after.append((known, next_slots(slots, overwrites, first, second, unequal)))
            except Undecided as which:
                (old,) = which.args
                equal = tuple(first if i == old else k for i, k in enumerate(known, 1))
                pending += [(known, slots, (*unequal, old)), (equal, _filled(slots, equal), unequal)]
    if len(after) == 1:
        return after
    kept = []
    for i, (known, slots) in enumerate(after):
        if any(_covers(earlier, known) for earlier, _ in kept):
            continue
        for later, outcome in after[i + 1:]:
            if all(a is None or b is None or a == b for a, b in zip(later, known)):
                if not _covers(later, known) or _filled(outcome, known) != slots:
                    kept.append((known, slots))
                break
        else:
            kept.append((known, slots))
    return kept


def _case_rows(starts: dict) -> list[dict]:
    rows = []
    for (has_1, has_2), cases in starts.items():
        for (is_1, is_2), slots in cases:
            row = {"has_1": has_1, "has_2": has_2, "is_1": is_1, "is_2": is_2}
            for i, slot in enumerate(slots, 1):
                old = slot in (OLD_1, OLD_2)
                row |= {f"from_{i}": slot if old else 0, f"to_{i}": None if old else slot}
            rows.append(row)
    return rows


def _fold_range(batches):
    """A row for each contact of a sorted range. Only the range's first contact can have
    begun before it; it gets cases, the others their slots."""
    import pandas as pd

    part = TaskContext.get().partitionId()
    starts = {(a, b): [(NOTHING_KNOWN, (OLD_1 if a else None, OLD_2 if b else None))] for a in (False, True) for b in (False, True)}
    contact, slots, begun = None, None, False
    rows = []

    def finished() -> tuple:
        return (contact, part, None, None, _case_rows(starts)) if slots is None else (contact, part, *slots, None)

    for batch in batches:
        for k, overwrites, first, second in zip(batch["k"], batch["ow"], batch["p1"], batch["p2"]):
            if not begun:
                contact, begun = k, True
            elif k != contact:
                rows.append(finished())
                contact, slots = k, (None, None)
            if slots is None:
                starts = {start: next_cases(cases, overwrites, first, second) for start, cases in starts.items()}
            else:
                slots = next_slots(slots, overwrites, first, second)
        if rows:
            yield pd.DataFrame(rows, columns=["k", "part", "phone_1", "phone_2", "cases"])
            rows = []
    if begun:
        yield pd.DataFrame([finished()], columns=["k", "part", "phone_1", "phone_2", "cases"])


def _chain(slots: Column, part: Column) -> Column:
    """The slots after a range that starts from ``slots``."""
    def fits(case: Column) -> Column:
        tests = [(slots[f"phone_{i}"].isNotNull() == case[f"has_{i}"]) & (case[f"is_{i}"].isNull() | (case[f"is_{i}"] == slots[f"phone_{i}"])) for i in (1, 2)]
        return tests[0] & tests[1]

    case = F.get(F.filter(part["cases"], fits), F.lit(0))

    def slot(i: int) -> Column:
        chained = F.when(case[f"from_{i}"] == OLD_1, slots["phone_1"]).when(case[f"from_{i}"] == OLD_2, slots["phone_2"]).otherwise(case[f"to_{i}"])
        return F.when(part["cases"].isNull(), part[f"phone_{i}"]).otherwise(chained).alias(f"phone_{i}")

    return F.struct(slot(1), slot(2))


def merge_phone_slots(marked: DataFrame, key: str, seq: str) -> DataFrame:
    """Each contact's two phone slots after all its records in order of ``seq``.

    ``marked`` says in ``_overwrites`` which records may replace a number. Records without
    phones change nothing and skip the fold; a contact without any has two empty slots.
    """
    ship_package(marked.sparkSession)
    carrying = marked.where("phone_1 IS NOT NULL OR phone_2 IS NOT NULL").select(
        F.col(key).alias("k"), F.col(seq).alias("_seq"), F.col("_overwrites").alias("ow"), F.col("phone_1").alias("p1"), F.col("phone_2").alias("p2")
    )
    ranges = carrying.repartitionByRange("k", "_seq").sortWithinPartitions("k", "_seq").drop("_seq")
    parts = ranges.mapInPandas(_fold_range, _PART).select("k", F.struct("part", "phone_1", "phone_2", "cases").alias("_part"))
    every = parts.unionByName(marked.select(F.col(key).alias("k")), allowMissingColumns=True)
    empty = F.struct(F.lit(None).cast("string").alias("phone_1"), F.lit(None).cast("string").alias("phone_2"))
    chained = F.aggregate(F.array_sort(F.collect_list("_part"), lambda a, b: a["part"] - b["part"]), empty, _chain)
    return every.groupBy("k").agg(chained.alias("_slots")).select(F.col("k").alias(key), "_slots.phone_1", "_slots.phone_2")
