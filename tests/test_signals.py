"""Recession signals, areas of high unemployment and gaps between groups.  Small rows are made up for the tests."""

import random

import pytest

from labormart import jobs
from labormart.operators.components import linked_groups
from labormart.plans import unemployment_signals as S
from tests.oracle import rows_equal, run_sql


def _reachable(nodes, links):
    group = {n: n for n in nodes}
    while True:
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            return group


@pytest.mark.parametrize("links", [0, 30, 60])
def test_linked_groups_match_a_search(spark, links):
    rng = random.Random(links)
    nodes = [f"n{i:02}" for i in range(60)]
    pairs = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(links)]
    chain = rng.sample(nodes, 25)  # a long chain in mixed order
    pairs += list(zip(chain, chain[1:])) if links else []
    got = linked_groups(spark.createDataFrame([(n,) for n in nodes], "name string"), spark.createDataFrame(pairs, "a string, b string"), "name")
    assert {r.name: r.group for r in got.collect()} == _reachable(nodes, pairs)


def _spells(rates, threshold=0.5):
    """Month by month from {month number: rate}."""
    average = {m: (rates[m] + rates[m - 1] + rates[m - 2]) / 3 for m in rates if all(rates.get(m - k) is not None for k in range(3))}
    rise = {m: a - min(average[m - k] for k in range(1, 13)) for m, a in average.items() if all(m - k in average for k in range(1, 13))}
    signals, spells = sorted(m for m in rise if rise[m] >= threshold), []
    for m in signals:
        if spells and spells[-1][-1] == m - 1:
            spells[-1].append(m)
        else:
            spells.append([m])
    name = lambda m: m // 12 * 100 + m % 12 + 1
    return {(name(s[0]), name(s[-1]), len(s), round(max(rise[m] for m in s), 9)) for s in spells}


@pytest.mark.parametrize("seed", range(3))
def test_recession_signals_match_a_loop(spark, seed):
    rng = random.Random(seed)
    states = {}
    for state in ("AL", "OH", "TX"):
        rates = {2019 * 12 + m: 5 + 2 * rng.random() + 3 * (30 < m < 40) for m in range(72)}
        rates[2019 * 12 + 50] = None
        if state == "TX":
            del rates[2019 * 12 + 35]
        states[state] = rates
    rows = [(s, m // 12 * 100 + m % 12 + 1, rate) for s, rates in states.items() for m, rate in rates.items()]
    got = S.recession_signals(spark.createDataFrame(rows, "state_code string, date_id int, derived_rate double")).collect()
    expected = {(s, *spell) for s, rates in states.items() for spell in _spells(rates)}
    assert {(*tuple(r)[:4], round(r.peak_rise, 9)) for r in got} == expected and expected


def test_high_areas_are_connected_through_neighbors(spark):
    # on a line, far from one another: five high ones, six low ones, one high one; another has no place
    places = [(f"a{i:02}", 1.0, float(i)) for i in range(5)] + [(f"b{i:02}", 1.0, 40.0 + i) for i in range(6)] + [("c", 1.0, 46.5), ("d", None, None)]
    high = {"a00", "a01", "a02", "a03", "a04", "c", "d"}
    rows = [(key, month, 100.0, 20.0 if key in high else 2.0) for key, *_ in places for month in (202301, 202412)]
    rows += [("b00", 202212, 100.0, 100.0), ("b01", 202301, None, 90.0), ("zero", 202301, 0.0, 0.0)]
    monthly = spark.createDataFrame(rows, "geography_key string, date_id int, labor_force double, unemployed double")
    dimension = spark.createDataFrame(places + places[:2], "geography_key string, latitude double, longitude double")
    got = {r.geography_key: tuple(r)[1:] for r in S.high_unemployment_areas(monthly, dimension).collect()}
    assert got == {**{f"a{i:02}": (20.0, "a00", 5, 20.0) for i in range(5)}, "c": (20.0, "c", 1, 20.0), "d": (20.0, "d", 1, 20.0)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_demographic_gaps_match_sql(spark, data_dir, folder):
    base = str(data_dir / folder)
    got = [tuple(r) for r in jobs.demographic_rate_gaps(spark, base).collect()]
    assert got and rows_equal(got, run_sql(base, S.DEMOGRAPHIC_RATE_GAPS_SQL))
