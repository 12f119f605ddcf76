"""Corrected place names, against the reference SQL and plain edit distances."""

import os
import random

from forkcast.operators.places import correct_places, known_places
from forkcast.plans import catalog
from tests.conftest import assert_matches_sql


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_places_match_sql(spark, sf_dir, odd_dir, data_root_dir):
    for d in (sf_dir, odd_dir, os.path.join(data_root_dir, "sf0.1")):
        assert_matches_sql(catalog.correct_business_places(spark, d), d, catalog.CORRECT_BUSINESS_PLACES_SQL)


def test_up_to_two_edits_lead_to_the_nearest_place(spark):
    r = random.Random(4)
    areas = [("Elm, New Park, WA",), ("Cedar Bay,  WA ",), ("Cedar Day, WA",), ("cedar bay, OR",), ("Ash, wa",), ("no state",), (None,)]
    places = known_places(spark.createDataFrame(areas, "area string"))
    known = {tuple(p) for p in places.collect()}
    assert known == {("Elm, New Park", "WA"), ("Cedar Bay", "WA"), ("Cedar Day", "WA"), ("cedar bay", "OR"), ("Ash", "wa")}
    names = {("", "WA"), (" ASH ", "Wa "), ("Cedar Bay", "TX"), ("C" * 500, "WA"), ("A", "WA"), ("Cedar Cay", "WA")}
    for _ in range(200):
        letters = list(r.choice(sorted(known))[0])
        for _ in range(r.randint(0, 3)):
            at = r.randrange(len(letters) + 1)
            letters[at:at + r.randint(0, 1)] = r.choice(["", "x", "e", " "])
        names.add(("".join(letters), r.choice(["WA", "wa", "OR"])))
    got = correct_places(spark.createDataFrame(sorted(names), "city string, state string"), places)
    found = {(x.stored_city, x.stored_state): (x.city, x.state) for x in got.collect()}
    for city, state in names:
        plain = state.strip().lower()
        near = sorted((edits(city.strip().lower(), c.lower()), c) for c, s in known if s.lower() == plain)
        right = near[0][1] if near and near[0][0] <= 2 else city
        assert found[city, state] == (right, min([s for _, s in known if s.lower() == plain], default=state)), (city, state)
    again = correct_places(got.select("city", "state"), places)
    assert again.where("city != stored_city or state != stored_state").count() == 0
