import datetime as dt
import json
import re
from collections import Counter
import unicodedata

import pytest

from keepwell.plans import timekeeping as K


def fold(s):
    return None if s is None else "".join(c for c in unicodedata.normalize("NFD", s) if ord(c) < 128)


def item(items, name):
    for it in items or []:
        if (it.get("name") or "").lower() == name.lower():
            return it.get("value")
    return None


def name(p):
    return f"{p.get('LastName') or ''}, {p.get('FirstName') or ''}"


def model_lines(responses, rejects=False):
    out, rejected = [], []
    for r in responses:
        if r.endpoint != "timecards":
            continue
        b = json.loads(r.body)
        for ci, card in enumerate(b.get("TimeCards") or []):
            emp = card.get("Employee") or {}
            for di, d in enumerate(card.get("Dates") or []):
                for li, line in enumerate(d.get("Lines") or []):
                    items = (line.get("Variables") or {}).get("Items")
                    sec = line.get("Seconds")
                    sec = item(items, "SECONDS") if sec is None else sec
                    sec = None if sec is None else str(sec)
                    if sec is None or not re.fullmatch(r"[+-]?[0-9]+", sec):
                        rejected.append((r.response_id, ci, di, li, emp.get("EmployeeCode"), dt.date.fromisoformat(d["Date"]["Value"]), sec))
                        continue
                    pay = fold(line.get("BaseCategoryR"))
                    pay = "Regular" if pay is None else pay
                    ot = pay.lower() in ("overtime", "ot", "o/t")
                    wc, job = fold(item(items, "WorkCategory")), fold(item(items, "Job"))
                    notes = [e.get("EditComment") for e in (line.get("EditEvents") or [])]
                    notes = [n for n in notes if n is not None and n.strip(" \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f") != ""]
                    out.append((
                        r.response_id, ci, di, li, emp.get("EmployeeCode"), name(emp),
                        dt.date.fromisoformat(d["Date"]["Value"]), round(int(sec) / 3600.0, 4), pay, not ot, ot,
                        "NO CATEGORY SELECTED" if wc is None else wc, "01-Office Time Overhead" if job is None else job,
                        json.dumps(notes, ensure_ascii=False, separators=(",", ":")),
                    ))
    return sorted(rejected if rejects else out, key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_timecards_equal_model(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    responses = K.read_table(spark, root, "timecard_responses").collect()
    got = sorted((tuple(round(v, 4) if isinstance(v, float) else v for v in r) for r in K.run_flatten_timecards(spark, root).collect()), key=str)
    assert got == model_lines(responses)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_time_off_roster_balances_equal_model(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    responses = K.read_table(spark, root, "timecard_responses").collect()
    want_off = []
    roster = set()
    for r in responses:
        b = json.loads(r.body)
        if r.endpoint == "time_off":
            for ri, p in enumerate(b.get("Results") or []):
                for di, d in enumerate(p.get("Days") or []):
                    h = d.get("Hours") if d.get("Hours") is not None else d.get("ProposedHours")
                    if h is not None and h > 0:
                        want_off.append((r.response_id, ri, di, p.get("EmployeeCode"), h))
        if r.endpoint == "timecards":
            roster |= {(c.get("Employee") or {}).get("EmployeeCode") for c in b.get("TimeCards") or []}
    got_off = sorted((r.response_id, r.result_pos, r.day_pos, r.employee_number, r.hours) for r in K.run_flatten_time_off(spark, root).collect())
    assert got_off == sorted(want_off)
    roster.discard(None)
    assert {r.employee_number for r in K.run_employee_roster(spark, root).collect()} == roster
    latest = max((r for r in responses if r.endpoint == "balances"), key=lambda r: (r.requested_at, r.response_id))
    want_bal = []
    for p in json.loads(latest.body).get("Results") or []:
        if p.get("EmployeeCode") in roster:
            for bal in p.get("Balances") or []:
                v = (bal.get("value") or "").strip(" ")
                if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", v):
                    want_bal.append((p.get("EmployeeCode"), bal.get("category"), float(v)))
    got_bal = sorted((r.employee_number, r.category, r.hours) for r in K.run_flatten_balances(spark, root).collect())
    assert got_bal == sorted(want_bal, key=str) or got_bal == sorted(want_bal)


def test_restating_equals_response_by_response(spark, sf001):
    lines = K.flatten_timecards(K.read_table(spark, sf001, "timecard_responses"))["lines"]
    rows = [r.asDict() for r in lines.select("response_id", "requested_at", "period_begin", "period_end", "employee_number", "date", "line_pos", "card_pos", "date_pos").collect()]
    state = []
    for rid in sorted({r["response_id"] for r in rows}, key=lambda i: (min(r["requested_at"] for r in rows if r["response_id"] == i), i)):
        batch = [r for r in rows if r["response_id"] == rid]
        emps = {r["employee_number"] for r in batch}
        b, e = batch[0]["period_begin"], batch[0]["period_end"]
        state = [s for s in state if not (s["employee_number"] in emps and s["date"] is not None and b <= s["date"] <= e)] + batch
    want = sorted((s["response_id"], s["card_pos"], s["date_pos"], s["line_pos"]) for s in state)
    got = sorted((r.response_id, r.card_pos, r.date_pos, r.line_pos) for r in K.restate_pay_periods(lines).collect())
    assert got == want


def test_purge_refuses_empty_roster(spark):
    stored = spark.createDataFrame([("E1", dt.date(2026, 12, 14))], "employee_number string, date date")
    empty = spark.createDataFrame([], "employee_number string")
    with pytest.raises(ValueError):
        K.purge_unlisted(stored, empty, "employee_number", "date", K.F.lit(dt.date(2026, 12, 13)), K.F.lit(dt.date(2026, 12, 26)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_roster_matches_sql(spark, data_root, folder):
    from tests.oracle import assert_same

    root = f"{data_root}/{folder}"
    assert_same(K.run_employee_roster(spark, root), root, K.EMPLOYEE_ROSTER_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rejects_and_backfill_equal_model(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    responses = K.read_table(spark, root, "timecard_responses").collect()
    assert sorted(map(tuple, K.run_timecard_rejects(spark, root).collect()), key=str) == model_lines(responses, rejects=True)

    lines = model_lines(responses)
    codes = {c["Employee"].get("EmployeeCode") for r in responses if r.endpoint == "timecards" for c in json.loads(r.body).get("TimeCards") or [] if c.get("Employee")} - {None}
    day = dt.timedelta(1)
    sunday = lambda d: d - day * ((d.weekday() + 1) % 7)
    landed = Counter((line[4], sunday(line[6])) for line in lines)
    dates = [dt.date(2026, 1, 1) + 7 * day * i for i in range(53)]
    recent = {sunday(dt.date(2027, 1, 2) - day * n) for n in (0, 7, 20)}
    want = [(c, d, sunday(d), sunday(d) + 6 * day, landed[c, sunday(d)], sunday(d) in recent) for c in codes for d in dates]
    assert dates[-2] < dt.date(2026, 12, 30) <= dates[-1]
    assert sorted(map(tuple, K.run_plan_backfill(spark, root).collect())) == sorted(want)


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_load_timecards_equals_model(spark, data_root, folder):
    """Responses one after the other in plain Python, then the purge."""
    root = f"{data_root}/{folder}"
    responses = sorted(K.read_table(spark, root, "timecard_responses").collect(), key=lambda r: (r.requested_at, r.response_id))
    stored = []
    for r in responses:
        if rows := model_lines([r]):
            body = json.loads(r.body)
            first, last = (dt.date.fromisoformat(body[k][:10]) for k in ("PayPeriodBeginDate", "PayPeriodEndDate"))
            codes = {row[4] for row in rows} - {None}
            stored = [s for s in stored if s[0] not in codes or not first <= s[2] <= last] + [(*row[4:], r.requested_at.date()) for row in rows]
    latest = json.loads([r for r in responses if r.endpoint == "balances"][-1].body)
    listed = {p["EmployeeCode"] for p in latest["Results"]}
    inside = lambda d: dt.date(2026, 12, 13) <= d <= dt.date(2026, 12, 26)
    want = [s for s in stored if s[0] is None or s[0] in listed or not inside(s[2])]
    assert len(want) < len(stored) or all(s[0] in listed for s in stored if inside(s[2]))
    got = [tuple(round(v, 4) if isinstance(v, float) else v for v in r) for r in K.run_load_timecards(spark, root).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
