"""Range-partitioned row numbers against a plain sort."""

import random

from pyspark.sql import functions as F

from stridelake.operators.ranking import row_number_within


def test_row_numbers_match_a_sort_with_a_hot_group_and_copies(spark):
    rnd = random.Random(7)
    rows = []
    # Athlete 1 holds most rows, including 300 exact copies of one row.
    for i in range(3000):
        rows.append((1, rnd.randint(0, 40), i))
    rows += [(1, 17, 5)] * 300
    for a in (2, 3):
        for i in range(50):
            rows.append((a, rnd.randint(0, 40), i))
    rows += [(None, 3, 1), (None, 3, 2), (4, None, 9)]
    df = spark.createDataFrame(rows, "athlete_id bigint, day int, run_id int").repartition(5)
    out = row_number_within(df, "athlete_id", [F.col("day").desc(), F.col("run_id").desc()], "pos").collect()
    assert len(out) == len(rows)
    by_group = {}
    for r in out:
        by_group.setdefault(r["athlete_id"], []).append(r)
    for group, got in by_group.items():
        got.sort(key=lambda r: r["pos"])
        assert [r["pos"] for r in got] == list(range(1, len(got) + 1))
        keys = [(-1 if r["day"] is None else r["day"], r["run_id"]) for r in got]
        assert keys == sorted(keys, reverse=True), group
    expected = sorted(((a, d, i) for a, d, i in rows if a == 1), key=lambda t: (-t[1], -t[2]))
    got1 = [(r["athlete_id"], r["day"], r["run_id"]) for r in by_group[1]]
    assert got1 == expected


def test_one_large_group_is_numbered_through(spark):
    df = spark.range(4000).select(F.lit(1).cast("bigint").alias("g"), F.col("id"))
    out = row_number_within(df, "g", [F.col("id").desc()], "n")
    assert out.where("n = 1").select("id").first()["id"] == 3999
    assert out.agg(F.max("n")).first()[0] == 4000


def test_numbering_repeats_exactly_and_copies_are_consecutive(spark):
    rows = [(1, d % 7, d) for d in range(500)] + [(1, 3, 1000)] * 40 + [(2, 1, 1)] * 3
    df = spark.createDataFrame(rows, "athlete_id bigint, day int, run_id int").repartition(6)

    def numbering():
        out = row_number_within(df, "athlete_id", [F.col("day").desc()], "pos").collect()
        return sorted((r["athlete_id"], r["day"], r["run_id"], r["pos"]) for r in out)

    first, second = numbering(), numbering()
    assert first == second
    copies = sorted(p for a, d, i, p in first if (a, d, i) == (1, 3, 1000))
    assert len(copies) == 40 and copies == list(range(copies[0], copies[0] + 40))
    assert sorted(p for a, _, _, p in first if a == 2) == [1, 2, 3]
