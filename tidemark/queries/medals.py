"""Medal job entry points: each takes a session and the folder holding the medal tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import medals as plan
from tidemark.sources.tables import load


def athlete_frames(spark: SparkSession, data_dir: str) -> dict[int, DataFrame]:
    """The yearly athlete tables, keyed by games year."""
    return {year: load(spark, data_dir, f"athletes_{year}") for year in plan.GAMES_YEARS}


def _athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.athletes_all_years(athlete_frames(spark, data_dir))


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.scored_medals(load(spark, data_dir, "medals"))


def _matched(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.athlete_medals(_athletes(spark, data_dir), _scored(spark, data_dir))


def _coach_medals(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.coach_medals(_athletes(spark, data_dir), load(spark, data_dir, "coaches"), _scored(spark, data_dir))


def athletes_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """All yearly athlete rows, upper-cased and tagged with the year."""
    return _athletes(spark, data_dir)


def scored_medals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medals of the scored games with their points."""
    return _scored(spark, data_dir)


def athlete_medals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Athlete entries matched to their medals."""
    return _matched(spark, data_dir)


def athlete_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points and medal counts per athlete and sport."""
    return plan.athlete_tally(_matched(spark, data_dir))


def athlete_year_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points and medal counts per athlete, sport and year."""
    return plan.athlete_year_tally(_matched(spark, data_dir))


def best_athlete_per_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best athlete of each sport."""
    return plan.best_athlete_per_sport(plan.athlete_tally(_matched(spark, data_dir)))


def top_athletes_per_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best athletes of each sport."""
    return plan.top_athletes_per_sport(plan.athlete_tally(_matched(spark, data_dir)))


def coach_medals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medals credited to coaches of China, India and USA athletes."""
    return _coach_medals(spark, data_dir)


def coach_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points and medal counts per coach and athlete country."""
    return plan.coach_tally(_coach_medals(spark, data_dir))


def top_coaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best coaches of each country."""
    return plan.top_coaches(plan.coach_tally(_coach_medals(spark, data_dir)))


def medal_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two-list text report."""
    return plan.medal_report(plan.best_athlete_per_sport(plan.athlete_tally(_matched(spark, data_dir))),
                             plan.top_coaches(plan.coach_tally(_coach_medals(spark, data_dir))))


def country_medal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medal table per athlete country and year."""
    return plan.country_medal_table(_matched(spark, data_dir))


def coaches_in_many_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coaches credited under several athlete countries."""
    return plan.coaches_in_many_countries(plan.coach_tally(_coach_medals(spark, data_dir)))


def unmatched_medals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored medals without a matching athlete entry."""
    return plan.unmatched_medals(_scored(spark, data_dir), _athletes(spark, data_dir))


def athlete_coach_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Athlete entries whose coach cannot be credited."""
    return plan.athlete_coach_gaps(_athletes(spark, data_dir), load(spark, data_dir, "coaches"))


def coach_year_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points and medal counts per coach, athlete country and year."""
    return plan.coach_year_tally(_coach_medals(spark, data_dir))


def athlete_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """One up-to-date record per athlete from the yearly files."""
    return plan.athlete_master(athlete_frames(spark, data_dir))
