"""Nearest places against comparing all pairs, all over the globe."""

from __future__ import annotations

import math
import random
import re

from pyspark.sql import functions as F

from tallyframe.operators import nearest
from tallyframe.operators.joins import join_uneven
from tallyframe.operators.nearest import EARTH_M, cube, look_around, nearest_in_group
from tallyframe.sources.store import materialize

PLACES = "id long, kind string, lat double, lng double, size int"


def apart(a, b):
    up, along = (math.sin(math.radians(b[i] - a[i]) / 2) for i in (2, 3))
    h = up * up + math.cos(math.radians(a[2])) * math.cos(math.radians(b[2])) * along * along
    return 2 * EARTH_M * math.asin(min(1.0, math.sqrt(h)))


def test_equals_all_pairs_near_poles_date_line_and_in_crowds(spark):
    draw = random.Random(3)
    spots = [(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(80)]
    spots += [(draw.uniform(89.9, 90), draw.uniform(-180, 180)) for _ in range(30)]
    spots += [(draw.uniform(10, 10.001), draw.choice([-1, 1]) * draw.uniform(179.999, 180)) for _ in range(30)]
    spots += [(55.75 + draw.gauss(0, 1e-4), 37.6 + draw.gauss(0, 1e-4)) for _ in range(300)] + [(55.75, 37.6)] * 200
    rows = [(i * 7919 % 10_007, draw.choice("ab"), *spot, i) for i, spot in enumerate(spots)]
    rows += [(20_000, "alone", 1.0, 1.0, 0), (20_001, "a", float("nan"), 0.0, 0), (20_002, "a", 91.0, 0.0, 0), (20_003, "b", None, 0.0, 0),
             (20_004, None, 1.0, 1.0, 0), (20_005, "far", 0.0, 0.0, 1), (20_006, "far", 0.0, 180.0, 2)]
    got = {r.id: r for r in nearest_in_group(spark.createDataFrame(rows, PLACES), "id", "kind", "lat", "lng", keep=["size"]).collect()}
    known = [r for r in rows if r[0] < 20_000 or r[1] == "far"]
    assert set(got) == {r[0] for r in known}
    for a in known:
        best = min((apart(a, b), b[0], b[4]) for b in known if b[1] == a[1] and b[0] != a[0])
        found = got[a[0]]
        assert math.isclose(found.distance_m, best[0], rel_tol=1e-9, abs_tol=1e-6)
        if best[0] == 0 or found.nearest.id == best[1]:
            assert tuple(found.nearest) == best[1:]


def test_no_places(spark):
    assert nearest_in_group(spark.createDataFrame([], PLACES), "id", "kind", "lat", "lng").count() == 0


def test_places_that_look_around_are_not_broadcast(spark, capsys):
    places = spark.createDataFrame([(i, "a", 55.0 + i / 1000, 37.0, 1) for i in range(20)], PLACES).checkpoint()
    there = places.withColumn("cube", cube(F.col("lat"), F.col("lng"), 500.0))
    look_around(places, 500.0).join(there, "cube").explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_tables_of_places_are_not_broadcast(spark, capsys, monkeypatch):
    def explained(df):
        df.explain()
        return materialize(df)

    monkeypatch.setattr(nearest, "materialize", explained)
    places = spark.range(40).selectExpr("id", "if(id % 2 = 0, 'a', 'b') as kind", "55.0D + floor(id / 4) / 1000 as lat", "37.0D as lng")
    nearest_in_group(places, "id", "kind", "lat", "lng")
    broadcast = re.findall(r"BroadcastHashJoin \[([^\]]*)\]", capsys.readouterr().out)
    # only the list of groups with a single place is
    assert broadcast and all(re.fullmatch(r"group#\d+L?", keys) for keys in broadcast)


def test_only_keys_of_many_rows_are_broadcast(spark, capsys):
    rows = spark.range(20).selectExpr("id % 5 as k")
    join_uneven(rows, rows.groupBy("k").agg(F.count("*").alias("n")), ["k"], "n", 20).explain()
    plan = capsys.readouterr().out
    assert plan.count("BroadcastHashJoin") == 2 and plan.count("SortMergeJoin") == 1
