"""The medal job: score medals, credit athletes and coaches, and rank them.

Text is compared after upper-casing every string column (without trimming), so joins are
case-blind and reported names are upper case. Inner joins keep ordinary multiplicity: a
repeated row on either side counts once per match.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from tidemark.operators.ranking import Key, first_per_group, top_n_per_group

# Games whose medals are scored.
GAMES_YEARS = (2012, 2016, 2020)
# Points per medal by games year.
MEDAL_POINTS = {
    2012: {"GOLD": 20, "SILVER": 15, "BRONZE": 10},
    2016: {"GOLD": 12, "SILVER": 8, "BRONZE": 6},
    2020: {"GOLD": 15, "SILVER": 12, "BRONZE": 7},
}
# Athlete countries whose coaches are ranked.
COACH_COUNTRIES = ("CHINA", "INDIA", "USA")
ATHLETE_COLUMNS = ["id", "name", "sport", "event", "country", "coach_id"]
MEDAL_KEYS = ["id", "sport", "year", "event"]


def upper_strings(df: DataFrame) -> DataFrame:
    """Upper-case every string column found in the schema; other columns pass through."""
    return df.select(*[F.upper(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType)
                       else F.col(f.name) for f in df.schema.fields])


def athletes_all_years(frames_by_year: Mapping[int, DataFrame]) -> DataFrame:
    """Stack yearly athlete files by column name, tag each with its year, keep duplicates."""
    tagged = [frame.select(*ATHLETE_COLUMNS, F.lit(year).cast("int").alias("year"))
              for year, frame in sorted(frames_by_year.items())]
    stacked = tagged[0]
    for frame in tagged[1:]:
        stacked = stacked.unionByName(frame)
    return upper_strings(stacked)


def medal_points(year: str = "year", medal: str = "medal",
                 table: Mapping[int, Mapping[str, int]] | None = None):
    """Points of a medal in a year as a map lookup; unknown medals and years score 0."""
    table = table or MEDAL_POINTS
    by_year = F.create_map(*[x for y, medals in sorted(table.items()) for x in (
        F.lit(y), F.create_map(*[F.lit(v) for kv in sorted(medals.items()) for v in kv]))])
    return F.coalesce(F.try_element_at(F.try_element_at(by_year, F.col(year)), F.col(medal)), F.lit(0)).cast("int")


def scored_medals(medals: DataFrame, years=GAMES_YEARS) -> DataFrame:
    """Medals of the scored games, upper-cased, with their points; the year filter reaches the scan."""
    kept = upper_strings(medals.where(F.col("year").isin(*years)).select("id", "sport", "event", "year", "medal"))
    return kept.withColumn("points", medal_points())


def athlete_medals(athletes: DataFrame, scored: DataFrame) -> DataFrame:
    """Every athlete entry paired with each medal of the same id, sport, year and event."""
    return (athletes.join(scored, MEDAL_KEYS)
            .select("id", "name", "sport", "event", "country", "coach_id", "year", "medal", "points"))


def _medal_counts():
    return [F.sum("points").cast("bigint").alias("total_points"),
            F.count_if(F.col("medal") == "GOLD").alias("gold"),
            F.count_if(F.col("medal") == "SILVER").alias("silver"),
            F.count_if(F.col("medal") == "BRONZE").alias("bronze")]


def athlete_tally(matched: DataFrame) -> DataFrame:
    """Points and medal counts per (id, name, sport) over all games and countries."""
    return matched.groupBy("id", "name", "sport").agg(*_medal_counts())


def athlete_year_tally(matched: DataFrame) -> DataFrame:
    """Points and medal counts per (id, name, sport, year)."""
    return matched.groupBy("id", "name", "sport", "year").agg(*_medal_counts())


def medal_order(name_col: str, id_col: str) -> list[Key]:
    """Points, then gold, silver, bronze descending; name ascending with nulls last; then id."""
    return [Key("total_points", descending=True), Key("gold", descending=True),
            Key("silver", descending=True), Key("bronze", descending=True),
            Key(name_col, nulls_last=True), Key(id_col)]


def best_athlete_per_sport(tally: DataFrame) -> DataFrame:
    """The single best athlete of each sport (no country filter)."""
    best = first_per_group(tally, ["sport"], medal_order("name", "id"))
    return best.select("sport", "id", "name", "total_points", "gold", "silver", "bronze")


def top_athletes_per_sport(tally: DataFrame, k: int = 3) -> DataFrame:
    """The first ``k`` athletes of each sport in medal order, with their rank."""
    top = top_n_per_group(tally, ["sport"], medal_order("name", "id"), k)
    return top.select("sport", F.col("rank").cast("int"), "id", "name", "total_points", "gold", "silver", "bronze")


def coach_medals(athletes: DataFrame, coaches: DataFrame, scored: DataFrame,
                 countries=COACH_COUNTRIES) -> DataFrame:
    """Medals of athletes from ``countries`` credited to their coach in the same sport."""
    coach = upper_strings(coaches.select(F.col("id").alias("coach_id"), F.col("name").alias("coach_name"), "sport"))
    entries = athletes.where(F.col("country").isin(*countries))
    credited = entries.join(scored, MEDAL_KEYS).join(coach, ["coach_id", "sport"])
    return credited.select("country", "coach_id", "coach_name", F.col("id").alias("athlete_id"),
                           "sport", "event", "year", "medal", "points")


def coach_tally(credited: DataFrame) -> DataFrame:
    """Points and medal counts per (athlete country, coach name, coach id)."""
    return credited.groupBy("country", "coach_name", "coach_id").agg(*_medal_counts())


def top_coaches(tally: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` coaches of each country in medal order, with their rank."""
    top = top_n_per_group(tally, ["country"], medal_order("coach_name", "coach_id"), n)
    return top.select("country", F.col("rank").cast("int"), "coach_id", "coach_name",
                      "total_points", "gold", "silver", "bronze")


def medal_report(best: DataFrame, top: DataFrame) -> DataFrame:
    """One row: athlete names by sport, coach names by country then rank, and the text line.

    Both inputs are already one row per sport or per country and rank, so the single
    collecting aggregate holds a bounded list.
    """
    entries = (best.where(F.col("name").isNotNull())
               .select(F.lit(0).alias("list"), F.struct(F.col("sport").alias("a"), F.lit(0).alias("b"))
                       .alias("k"), F.col("name"))
               .unionByName(top.where(F.col("coach_name").isNotNull())
                            .select(F.lit(1).alias("list"), F.struct(F.col("country").alias("a"),
                                                                    F.col("rank").alias("b")).alias("k"),
                                    F.col("coach_name").alias("name"))))

    def names(which: int):
        picked = F.array_sort(F.collect_list(F.when(F.col("list") == which, F.struct("k", "name"))))
        return F.transform(picked, lambda x: x["name"])

    lists = entries.agg(names(0).alias("athletes"), names(1).alias("coaches"))
    line = F.concat(F.lit("("), F.to_json("athletes"), F.lit(", "), F.to_json("coaches"), F.lit(")"))
    return lists.select("athletes", "coaches", line.alias("line"))


def country_medal_table(matched: DataFrame) -> DataFrame:
    """Medal counts and points per athlete country and games year."""
    known = F.col("medal").isin("GOLD", "SILVER", "BRONZE")
    return (matched.groupBy("country", "year")
            .agg(F.count_if(F.col("medal") == "GOLD").alias("gold"),
                 F.count_if(F.col("medal") == "SILVER").alias("silver"),
                 F.count_if(F.col("medal") == "BRONZE").alias("bronze"),
                 F.count_if(~F.coalesce(known, F.lit(False))).alias("other"),
                 F.sum("points").cast("bigint").alias("points")))


def coaches_in_many_countries(tally: DataFrame) -> DataFrame:
    """Coaches credited under two or more athlete countries (the country set is small)."""
    per_coach = (tally.groupBy("coach_id")
                 .agg(F.array_sort(F.collect_set("country")).alias("country_list"),
                      F.sum("total_points").cast("bigint").alias("total_points")))
    return (per_coach.select("coach_id", F.size("country_list").cast("bigint").alias("countries"),
                             "country_list", "total_points")
            .where(F.col("countries") >= 2))


def unmatched_medals(scored: DataFrame, athletes: DataFrame) -> DataFrame:
    """Scored medals with no athlete entry of the same id, sport, year and event."""
    keys = athletes.select(*MEDAL_KEYS).distinct()
    return scored.join(keys, MEDAL_KEYS, "left_anti").select("id", "sport", "event", "year", "medal", "points")


def athlete_coach_gaps(athletes: DataFrame, coaches: DataFrame) -> DataFrame:
    """Athlete entries no coach can be credited for, with the reason.

    Coaches are first reduced to one row per id with the set of their sports, so the join
    cannot multiply athlete rows.
    """
    sports = (upper_strings(coaches.select("id", "sport"))
              .groupBy(F.col("id").alias("coach_id")).agg(F.collect_set("sport").alias("_sports")))
    joined = athletes.join(sports, "coach_id", "left")
    reason = (F.when(F.col("coach_id").isNull(), "no_coach_id")
              .when(F.col("_sports").isNull(), "unknown_coach")
              .when(~F.coalesce(F.array_contains("_sports", F.col("sport")), F.lit(False)), "other_sport"))
    return (joined.select("id", "year", "sport", "event", "coach_id", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def coach_year_tally(credited: DataFrame) -> DataFrame:
    """Points and medal counts per (athlete country, coach name, coach id, games year)."""
    return credited.groupBy("country", "coach_name", "coach_id", "year").agg(*_medal_counts())


def athlete_master(frames_by_year: Mapping[int, DataFrame]) -> DataFrame:
    """One row per athlete with the latest known value of each column over the yearly files.

    Text is stripped and upper-cased, and empty text and NaN count as unknown. Of several values in the same games the smallest is taken.
    Every choice is a minimum, combined before the shuffle, so an athlete with very many rows costs no more than another.
    """
    names = ["id", "name", "dob", "height", "weight", "sport", "country", "coach_id"]

    def known(field) -> Column:
        value = F.col(field.name)
        if isinstance(field.dataType, StringType):
            value = F.upper(F.trim(value, F.lit(" \t\r\n")))
            return F.when(value != "", value).alias(field.name)
        return (F.when(~F.isnan(value), value) if isinstance(field.dataType, (DoubleType, FloatType)) else value).alias(field.name)

    stacked = reduce(DataFrame.unionByName, [frame.select(*[known(frame.schema[c]) for c in names], F.lit(year).alias("year"))
                                             for year, frame in frames_by_year.items()])
    latest = {c: F.min(F.when(F.col(c).isNotNull(), F.struct((-F.col("year")).alias("y"), F.col(c).alias("v"))))["v"].alias(c)
              for c in ("name", "dob", "height", "weight", "country", "coach_id")}
    values = {c: F.collect_set(c) for c in ("sport", "year", "country", "coach_id")}
    return stacked.groupBy("id").agg(
        *latest.values(), F.array_sort(values["sport"]).alias("sports"), F.size(values["year"]).alias("games"), F.max("year").alias("last_year"),
        F.size(values["country"]).cast("bigint").alias("countries"), F.size(values["coach_id"]).cast("bigint").alias("coaches")).select(
        "id", "name", "dob", "height", "weight", "country", "coach_id", "sports", "games", "last_year", "countries", "coaches")
