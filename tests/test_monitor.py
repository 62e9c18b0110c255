"""The landing monitor's per-day report on small hand-built landings,
checked against a brute-force count in Python."""

import datetime as dt
import re

from labormart.streaming.monitor import daily_report, process_batch, read_report

UTC = dt.timezone.utc


def _brute_force(landings):
    def quarter(name):
        m = re.search(r"_([0-9]{4})_Q([0-9]+)\.csv$", name)
        return int(m.group(1)) * 4 + int(m.group(2)) - 1 if m else None

    per = {}
    for name, at, n in landings:
        per[(name, at)] = per.get((name, at), 0) + n
    first = {}
    for name, at in per:
        first[name] = min(first.get(name, at), at)
    days = {}
    for (name, at), n in per.items():
        earlier = [quarter(f) for f, t in per if t < at and quarter(f) is not None]
        q = quarter(name)
        late = at == first[name] and q is not None and bool(earlier) and q <= max(earlier) - 2
        day = at.astimezone(UTC).date()
        d = days.setdefault(day, [0, 0, 0, 0])
        d[0] += 1
        d[1] += n
        d[2] += at > first[name]
        d[3] += late
    return sorted((day, *v) for day, v in days.items())


def test_daily_report_matches_brute_force_in_any_session_zone(spark):
    t = lambda d, h, m=0: dt.datetime(2024, 3, d, h, m, tzinfo=UTC)
    landings = [
        ("AL_2023_Q4.csv", t(1, 10), 5),
        ("AK_2024_Q1.csv", t(1, 10), 3),           # same landing time as another file
        ("AL_2023_Q4.csv", t(1, 23, 30), 2),       # revision later the same UTC day
        ("AL_2023_Q4.csv", t(1, 23, 30), 1),       # a second batch of that landing
        ("AZ_2023_Q2.csv", t(2, 0, 30), 4),        # late: three quarters behind, just after midnight UTC
        ("AR_2023_Q3.csv", t(2, 5), 6),            # two quarters behind: late
        ("CA_2023_Q4.csv", t(2, 6), 1),            # one quarter behind: not late
        ("county_misc.csv", t(3, 1), 7),           # no quarter in the name
        ("AK_2024_Q1.csv", t(3, 1), 3),            # revision on a later day
    ]
    df = spark.createDataFrame(landings, "slice_file string, landed_at timestamp, rows long")
    want = _brute_force(landings)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "America/Los_Angeles", "Asia/Tokyo"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = sorted(tuple(r) for r in daily_report(df).collect())
            assert got == want, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert want[1] == (dt.date(2024, 3, 2), 3, 11, 0, 2)


def test_batches_in_any_order_give_the_whole_report(spark, tmp_path):
    t = lambda d, h: dt.datetime(2024, 3, d, h, tzinfo=UTC)
    batches = [
        [("AL_2023_Q4.csv", t(5, 10)), ("AZ_2023_Q1.csv", t(6, 10)), ("AZ_2023_Q1.csv", t(6, 10))],
        # older landings that come late: a first landing, and a newer quarter before all others
        [("AL_2023_Q4.csv", t(2, 10)), ("AK_2024_Q1.csv", t(1, 9))],
        [("AZ_2023_Q1.csv", t(6, 10)), ("notes.csv", t(1, 9)), ("CA_2022_Q1.csv", t(5, 23))],
    ]
    root, seen = str(tmp_path), []
    for number, rows in enumerate(batches):
        df = spark.createDataFrame(rows, "slice_file string, landed_at timestamp")
        for _ in range(2):  # the second run of a batch changes nothing
            process_batch(spark, df, number, root)
        seen += [(name, at, 1) for name, at in rows]
        assert sorted(tuple(r) for r in read_report(spark, root).collect()) == _brute_force(seen)
