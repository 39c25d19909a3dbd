"""Recovery of payments, churn by tenure and warnings, on small rows with known answers."""

from __future__ import annotations

import datetime as dt

from retentio.operators.lifetimes import churn_by_tenure, churn_warning_review
from retentio.operators.recovery import attach_recovery_feature

D, T = dt.date, dt.datetime
STATE = "sbsc_id long, user_id string, prod_id string, start_dt date, sbsc_end_dt date"


def test_recovery_ends_after_168_hours_and_at_the_feature_date(spark):
    at, week = T(2026, 8, 1, 12), dt.timedelta(days=7)
    one = dt.timedelta(microseconds=1)
    cases = {  # user: (times of success, unrecovered on 4 August, on 8 August, on 31 August)
        "none": ([], 1, 1, 0), "same instant": ([at], 1, 1, 0), "just after": ([at + one], 0, 0, 0),
        "168 hours": ([at + week], 1, 0, 0), "too late": ([at + week + one], 1, 1, 0),
        "next day": ([at + dt.timedelta(days=1)], 0, 0, 0), "before": ([at - one], 1, 1, 0)}
    rows = [(u, at, " FAIL") for u in cases] + [(u, s, "success") for u, c in cases.items() for s in c[0]]
    rows += [("none", at, "refund"), ("none", at + one, "refund")]
    pay = spark.createDataFrame([(i, u, "p", t, s) for i, (u, t, s) in enumerate(rows)],
                                "payment_id long, user_id string, prod_id string, paid_at timestamp, status string")
    dates = [D(2026, 8, 4), D(2026, 8, 8), D(2026, 8, 31)]
    spine = spark.createDataFrame([(u, "p", d) for u in cases for d in dates],
                                  "user_id string, prod_id string, feature_date date")
    got = {(r.user_id, r.feature_date): r.unrecovered_fail_cnt_30d
           for r in attach_recovery_feature(spine, pay.union(pay), dates).collect()}
    assert got == {(u, d): c[i + 1] for u, c in cases.items() for i, d in enumerate(dates)}


def test_life_table_equals_a_plain_one(spark):
    first, last = D(2026, 7, 1), D(2026, 12, 31)
    days = [None, *(first + dt.timedelta(days=n) for n in range(-40, 260, 7))]
    rows = [(i, "u", f"p{i % 3}", first + dt.timedelta(days=i % 300 - 150), days[i * 17 % len(days)]) for i in range(900)]
    products = spark.createDataFrame([("p0", "monthly"), ("p1", "annual")], "prod_id string, billing_cycle string")
    found = churn_by_tenure(spark.createDataFrame(rows, STATE), products).collect()
    want: dict[tuple, list[int]] = {}
    for _, _, prod, start, end in rows:
        for k in range(40):
            a, b = (start + dt.timedelta(days=30 * j) for j in (k, k + 1))
            if a >= first and b <= last and (end is None or end > a):
                cell = want.setdefault(({"p0": "monthly", "p1": "annual"}.get(prod), k), [0, 0])
                cell[0] += 1
                cell[1] += end is not None and end <= b
    assert {(r.billing_cycle, r.period): [r.at_risk, r.ended] for r in found} == want
    for r in found:
        survival = 1.0
        for (cycle, k), (at_risk, ended) in want.items():
            if cycle == r.billing_cycle and k <= r.period:
                survival *= 1 - ended / at_risk
        assert abs(r.survival - survival) < 1e-12


def test_later_scores_and_contacts_change_no_review(spark):
    end = D(2026, 9, 30)
    state = spark.createDataFrame([(i, f"u{i}", "p", D(2026, 9, 1), end) for i in range(6)], STATE)
    scores = [("u1", 0.5, T(2026, 9, 29)), ("u2", 0.7, T(2026, 9, 29, 23)), ("u3", 0.9, T(2026, 9, 10)),
              ("u3", 0.8, T(2026, 9, 5)), ("u4", 0.9, T(2026, 8, 31, 23)), ("u4", 0.9, T(2026, 9, 30)), ("u5", 0.9, T(2026, 9, 10))]
    sent = [("u3", "sent", T(2026, 9, 5)), ("u2", "sent", T(2026, 9, 30)), ("u2", "issued", T(2026, 9, 29, 22)),
            ("u5", "skipped", T(2026, 9, 12))]
    events = spark.createDataFrame([(u, "p", s, t) for u, s, t in scores], "user_id string, prod_id string, score double, scored_at timestamp")
    actions = spark.createDataFrame([(u, "p", r, t) for u, r, t in sent], "user_id string, prod_id string, result string, created_at timestamp")
    got = {r.sbsc_id: (r.first_warning, r.lead_days, r.outcome) for r in churn_warning_review(state, events, actions).collect()}
    assert got == {0: (None, None, "unscored"), 1: (None, None, "missed"), 2: (T(2026, 9, 29, 23), 1, "warned"),
                   3: (T(2026, 9, 5), 25, "contacted"), 4: (None, None, "unscored"), 5: (T(2026, 9, 10), 20, "warned")}
