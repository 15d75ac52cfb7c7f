"""A star that grows batch by batch: keys stay, batches are added once, a stop half-way does no harm."""

import os

import pytest

from paystar.plans import increments, star
from staging_rows import staging

# Made-up payments: Ann Lee is in both years, in the second one also from another city.
FIRST = [dict(record_id=2, name="Ann Lee", city="Austin", state="TX", date="2022-01-31", amount=10),
         dict(record_id=1, name="Cy Roe", city="Reno", state="NV", date="2022-02-01", amount=20)]
SECOND = [dict(record_id=0, name="ANN LEE ", city="Austin", state="TX", date="2023-01-31", amount=30),
          dict(record_id=3, name="Ann Lee", city="Dallas", state="TX", date="2023-02-01", amount=40),
          dict(record_id=3, name="Ann Lee", city="Dallas", state="TX", date="2023-02-01", amount=40)]


def keys(fact):
    return sorted((r.payment_key, r.record_id, r.surgeon_key) for r in fact.collect())


def files(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(root) for f in names}


def test_keys_stay_valid(spark, scratch_dir):
    assert keys(increments.add_years(staging(spark, FIRST), scratch_dir)) == [(1, "1", 2), (2, "2", 1)]
    before = files(f"{scratch_dir}/fact_payments")
    both = staging(spark, FIRST + SECOND)
    grown = [(1, "1", 2), (2, "2", 1), (3, "0", 1), (4, "3", 3), (5, "3", 3)]
    assert keys(increments.add_years(both, scratch_dir)) == grown
    after = files(f"{scratch_dir}/fact_payments")
    assert {f: t for f, t in after.items() if f in before} == before
    surgeons = {r.surgeon_key: (r.surgeon_name, r.city) for r in increments.read_surgeons(spark, scratch_dir).collect()}
    assert surgeons == {1: ("Ann Lee", "Austin"), 2: ("Cy Roe", "Reno"), 3: ("Ann Lee", "Dallas")}
    everything = files(scratch_dir)
    assert not increments.add_batch(staging(spark, SECOND), "2023", scratch_dir)
    assert files(scratch_dir) == everything


def test_a_stopped_batch_is_written_anew(spark, scratch_dir, monkeypatch):
    increments.add_years(staging(spark, FIRST), scratch_dir)
    second, build = staging(spark, SECOND), star.star_rows

    def stop(*args, **more):
        raise KeyboardInterrupt
    monkeypatch.setattr(star, "star_rows", stop)
    with pytest.raises(KeyboardInterrupt):  # after the new surgeons are written
        increments.add_batch(second, "2023", scratch_dir)
    assert len(keys(increments.read_fact(spark, scratch_dir))) == 2 and increments.read_surgeons(spark, scratch_dir).count() == 2
    monkeypatch.setattr(star, "star_rows", build)
    assert increments.add_batch(second, "2023", scratch_dir)
    assert keys(increments.read_fact(spark, scratch_dir)) == [(1, "1", 2), (2, "2", 1), (3, "0", 1), (4, "3", 3), (5, "3", 3)]
