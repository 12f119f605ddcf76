"""Misspelled city and state names, corrected against a list of known places."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _plain(column: str | Column) -> Column:
    """Names are compared in lower case and without white space at their ends."""
    return F.lower(F.regexp_replace(column, r"^\s+|\s+$", ""))


def known_places(areas: DataFrame) -> DataFrame:
    """Distinct (city, state) of ``areas`` (area, such as "Cedar Bay, WA"), split at
    the last ", ". Values without one are left out."""
    city, state = (F.regexp_replace(F.regexp_extract("area", r"(?s)^(.*), (.*)$", part), r"^\s+|\s+$", "") for part in (1, 2))
    return areas.where(F.contains("area", F.lit(", "))).select(city.alias("city"), state.alias("state")).distinct()


def _shortened(name: Column) -> Column:
    """The name, and what is left of it without any one or two of its characters.

    Names that two edits turn into each other have one of these in common.
    """
    def without_one(s: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.length(s), F.lit(1))), lambda i: F.concat(
            s.substr(F.lit(1), i - 1), s.substr(i + 1, F.length(s))))

    once = F.array_append(without_one(name), name)
    return F.array_distinct(F.concat(once, F.flatten(F.transform(once, without_one))))


def correct_places(names: DataFrame, places: DataFrame) -> DataFrame:
    """The known spelling of each distinct (city, state) in ``names``.

    A state is matched up to case and white space. A city becomes the known one
    of that state that the fewest edits lead to, two at most (ties: the smaller
    name). What matches nothing stays as it is. Candidates meet in an
    equi-join on shortened names, so the work grows with the names and not with
    the pairs of names. Returns stored_city, stored_state, city and state.
    """
    stored = (names.select(F.col("city").alias("stored_city"), F.col("state").alias("stored_state")).distinct()
              .withColumn("in_state", _plain("stored_state")).withColumn("name", _plain("stored_city")))
    states = places.groupBy(_plain("state").alias("in_state")).agg(F.min("state").alias("state"))
    cities = places.select(_plain("state").alias("in_state"), "city", _plain("city").alias("known")).distinct()
    longest = cities.agg(F.max(F.length("known")).alias("longest"))
    asked = (stored.select("in_state", "name").distinct().crossJoin(F.broadcast(longest))
             .where(F.length("name") <= F.col("longest") + 2)
             .select("in_state", "name", F.explode(_shortened(F.col("name"))).alias("key")))
    near = (asked.join(cities.withColumn("key", F.explode(_shortened(F.col("known")))), ["in_state", "key"])
            .withColumn("edits", F.levenshtein("name", "known", 2)).where("edits >= 0")
            .groupBy("in_state", "name").agg(F.min(F.struct("edits", "city")).alias("best")))
    return (stored.join(states, "in_state", "left").join(near, ["in_state", "name"], "left")
            .select("stored_city", "stored_state", F.coalesce("best.city", "stored_city").alias("city"),
                    F.coalesce("state", "stored_state").alias("state")))
