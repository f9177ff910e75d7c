"""Personal bests, decoupling, map tiles and missing parts against plain versions, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from helpers import activities, activity, gear, laps, samples

from stridelake.operators import maps, quality, recordings, staging

DAY = dt.date(2026, 5, 3)


def sample(activity_id, offset, distance=None, heartrate=None, athlete_id=1, **more):
    return {"activity_id": activity_id, "time_offset": offset, "athlete_id": athlete_id, "distance": distance, "heartrate": heartrate, **more}


def plain_shortest(time, distance, wanted):
    times = [time[j] - time[i] for j in range(len(time)) for i in range(j) if distance[j] - distance[i] >= wanted]
    return min(times, default=None)


def test_shortest_time_equals_all_pairs():
    rng = np.random.default_rng(4)
    for trial in range(300):
        n = int(rng.integers(0, 60))
        time = np.cumsum(rng.choice([1, 1, 2, 60], n))
        steps = rng.choice([0.0, 0.1, 3.3, 40.0, -2.0, -45.0] + [-900.0] * (trial % 3 == 0), n)
        distance = np.cumsum(steps)
        for wanted in (0.1, 40.0, 43.3, 300.0):
            assert recordings.shortest_time(time, distance, wanted) == plain_shortest(time, distance, wanted)


def test_long_pauses_and_resets_stay_fast():
    distance = np.concatenate([np.repeat(np.arange(0.0, 3000, 3), 60), np.arange(0.0, 5000, 2.5)])
    assert recordings.shortest_time(np.arange(len(distance)), distance, 1000.0) == 400


def test_personal_bests(spark):
    runs = activities(spark, [activity(1, DAY), activity(2, dt.date(2026, 5, 1)), activity(3, DAY, athlete_id=2),
                              activity(4, DAY, sport_type="Ride"), activity(5, None)])
    whole = [sample(1, t, 4.0 * t) for t in range(0, 300, 10)] + [sample(1, 295, math.nan), sample(1, 296, None)]
    whole += [sample(4, t, 9.0 * t) for t in range(300)]
    other = [sample(1, t, 8.0 * t) for t in range(300)]  # not counted, since activity 1 has a whole recording
    other += [sample(2, t, 4.0 * t) for t in range(0, 300, 10)] + [sample(5, t, 4.0 * t) for t in range(0, 300, 10)]
    other += [sample(3, 0, 0.0), sample(3, 100, 999.0), sample(3, 200, 5200.0), sample(3, 200, 5200.0)]
    found = recordings.personal_bests(staging.stg_activities(runs), samples(spark, whole), samples(spark, other))
    assert sorted(map(tuple, found.collect())) == [(1, 1000.0, 250, 2, dt.date(2026, 5, 1)), (2, 1000.0, 100, 3, DAY), (2, 5000.0, 200, 3, DAY)]


def test_decoupling_of_halves(spark):
    runs = activities(spark, [activity(i, DAY, name="Sunday Long Run" if i != 4 else "Jog") for i in range(1, 6)])
    # 180 m a minute at 150 beats, then 171: 1.20 and 1.14 metres a beat
    even = [(0, 0.0), (60, 180.0), (120, 360.0), (180, 531.0), (240, 702.0)]
    rows = [sample(1, t, d, 150.0) for t, d in even]
    rows = rows[:3] + [sample(1, 121, 361.0, 150.0), *rows[3:], sample(1, 900, 5000.0, 0.0), sample(1, 901, None, 150.0)]
    rows += [sample(2, 0, 0.0, 150.0)]
    rows += [sample(3, t, d, 150.0) for t, d in [(0, 0.0), (900, 900.0), (950, 950.0), (1000, 1000.0)]]  # one sample in the first half
    rows += [sample(4, t, d, 150.0) for t, d in even]
    rows += [sample(5, t, 50.0, 150.0) for t in (0, 10, 20, 30)]  # no distance covered
    found = recordings.aerobic_decoupling(staging.stg_activities(runs), samples(spark, rows), samples(spark, [])).collect()
    assert [r["activity_id"] for r in found] == [1]
    first, second = 360 / 2 / 150, (702 - 361) / ((240 - 121) / 60) / 150
    assert tuple(found[0])[1:] == (1, DAY, pytest.approx(first), pytest.approx(second), pytest.approx((first - second) / first * 100))


def plain_tile(latitude, longitude, zoom):
    a = math.radians(latitude)
    return (math.floor((longitude + 180) / 360 * 2**zoom), math.floor((1 - math.log(math.tan(a) + 1 / math.cos(a)) / math.pi) / 2 * 2**zoom))


def test_tiles_of_every_zoom(spark):
    rng = random.Random(2)
    points = [(rng.randint(1, 9), rng.uniform(46, 47), rng.uniform(8, 9)) for _ in range(300)]
    points += [(10, -85.0511, -180.0), (10, 85.0511, 179.999), (11, 0.0, 0.0)]
    odd = [(12, 86.0, 0.0), (12, 1.0, 180.0), (12, None, 1.0), (12, 1.0, None), (12, math.nan, 1.0), (12, 1.0, math.nan)]
    rows = [sample(i, n, athlete_id=i % 3, latitude=la, longitude=lo) for n, (i, la, lo) in enumerate(points + odd)]
    found = {tuple(r)[:3]: tuple(r)[3:] for r in maps.map_tile_heatmap([samples(spark, rows[:150]), samples(spark, rows[150:])]).collect()}
    expected = {}
    for i, la, lo in points:
        for zoom in range(15):
            expected.setdefault((zoom, *plain_tile(la, lo, zoom)), set()).add(i)
    assert found == {k: (len(v), len({i % 3 for i in v})) for k, v in expected.items()}


def test_missing_parts_are_listed(spark):
    runs = activities(spark, [activity(1, DAY), activity(2, DAY, gear_id=" g1"), activity(3, DAY, gear_id=""), activity(4, DAY, gear_id=None)])
    shoes = gear(spark, [{"gear_id": "g1"}])
    splits = laps(spark, [{"activity_id": i, "lap_index": n, "athlete_id": 7} for i in (1, 2, 3, 5) for n in (1, 2)])
    short, long = samples(spark, [sample(1, 0), sample(1, 1), sample(6, 0, athlete_id=9)]), samples(spark, [sample(3, 0), sample(5, 0, athlete_id=8)])
    found = {tuple(r) for r in quality.refetch_list(runs, [short, long], splits, shoes).collect()}
    assert found == {(2, 1, False, True, False, True, " g1"), (4, 1, False, True, True, False, None), (5, 7, True, False, False, False, None),
                     (6, 9, True, False, True, False, None)}
