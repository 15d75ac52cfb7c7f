"""Surgeon linkage and history on small made-up rows, and the measured quality on the samples."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from paystar import jobs
from paystar.plans import people
from paystar.sources import sinks

# Made-up surgeons: (name, specialty, city, state, profile id).
SPELLINGS = [
    ("Ann Lee", "Hand", "Austin", "TX", "1"), ("ANN  LEE ", "hand", "Austin", "TX", "1"), ("Ann Lee", "Hand", "Dallas", "TX", "1"),
    ("Ann Lee", "Hand", "", "TX", "1"), ("Ann", "Hand", "Austin", "TX", "1"), ("Lee", "Hand", "Dallas", "TX", "1"),
    ("Ann Lee", "Unknown", "Austin", "TX", "1"),
    ("Ann Lee", "Hand", "Miami", "FL", "2"), ("Ann Lee", "Spine", "Dallas", "TX", "3"),
    ("Bo Kim", "Spine", "Reno", "NV", "4"), ("Bo Roe", "Spine", "Reno", "NV", "5"), ("Bo", "Spine", "Reno", "NV", "4"),
    ("Mary Ann Fox", "Hand", "Reno", "NV", "6"), ("Mary Ann", "Hand", "Reno", "NV", "6"), ("Mary", "Hand", "Reno", "NV", "6"),
]


def surgeons(spark, rows):
    return spark.createDataFrame([(*r, 1) for r in rows],
                                 "surgeon_name string, specialty string, city string, state string, profile_id string, payments long")


def test_rows_of_one_person_are_linked(spark):
    got = people.link_surgeons(surgeons(spark, SPELLINGS)).collect()
    person = {(r.surgeon_name, r.specialty, r.city, r.state): r.person_id for r in got}
    assert len(got) == len(person) == len(SPELLINGS) and sum(r.payments for r in got) == len(SPELLINGS)
    groups = defaultdict(set)
    for row in SPELLINGS:
        groups[person[row[:4]]].add(row)
    # "Bo" fits two surgeons of one place, so it stays alone; all others meet their person.
    expected = defaultdict(set)
    for row in SPELLINGS:
        expected["alone" if row[0] == "Bo" else row[4]].add(row)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected.values()))


def test_quality_by_hand(spark):
    rows = surgeons(spark, [("a", "", "", "", "1"), ("b", "", "", "", "1"), ("c", "", "", "", "2"), ("d", "", "", "", "2")])
    links = spark.createDataFrame([("a", "", "", "", 7), ("b", "", "", "", 7), ("c", "", "", "", 7), ("d", "", "", "", 8)],
                                  "surgeon_name string, specialty string, city string, state string, person_id long").selectExpr("*", "1L payments")
    precision, recall, payments = people.linkage_quality(rows, links).first()
    assert (precision, recall, payments) == (pytest.approx((2 / 3 + 2 / 3 + 1 / 3 + 1) / 4), pytest.approx((1 + 1 + 0.5 + 0.5) / 4), 4)


@pytest.mark.parametrize("sample", ["sf0.001", "sf0.01", "sf0.1"])
def test_links_are_nearly_always_right(spark, data_root, sample):
    jobs.link_surgeons(spark, f"{data_root}/{sample}")
    quality = spark.read.parquet(sinks.output_path(jobs.output_root(spark, "link_surgeons"), "quality")).first()
    assert quality.precision >= 0.99 and quality.recall >= 0.99 and quality.payments > 0


def test_history_equals_a_walk_through_the_days(spark):
    pick = random.Random(3)
    day = lambda k: dt.date(2022, 1, 1) + dt.timedelta(days=k)
    rows = [(pick.choice("pq"), day(pick.randrange(60)), "Hand", pick.choice(["Austin", "Dallas"]), "TX", Decimal(pick.randint(1, 999)) / 100)
            for _ in range(120)]
    payments = spark.createDataFrame(rows, "profile_id string, payment_date date, specialty string, city string, state string, payment_usd decimal(14,2)")
    history = people.surgeon_history(payments)
    expected = set()
    for who in "pq":
        held = {}
        for _, date, *details, _ in sorted(r for r in rows if r[0] == who):
            held[date] = min(held.get(date, details), details)
        starts = [d for k, d in enumerate(sorted(held)) if k == 0 or held[d] != held[sorted(held)[k - 1]]]
        for start, after in zip(starts, [*starts[1:], None]):
            of = [r for r in rows if r[0] == who and r[1] >= start and (after is None or r[1] < after)]
            expected.add((who, start, after and after - dt.timedelta(days=1), *held[start], len(of), sum(r[5] for r in of)))
    assert {tuple(r) for r in history.collect()} == expected
    met = people.with_details_of_day(payments, history).collect()
    assert len(met) == len(rows)
    for r in met:
        same_day = [x[2:5] for x in rows if x[0] == r.profile_id and x[1] == r.payment_date]
        assert (r.specialty_of_day, r.city_of_day, r.state_of_day) == min(same_day)
