"""Questions people ask of the catalogue: what to watch, who works with whom, how series fare.

Each job takes the rows that the named tables' loads would publish, after
their checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.operators.normalize import filter_not_null
from reelhouse.plans.loads import Workspace, loaded_rows
from reelhouse.plans.validation import validate_loads
from reelhouse.session import dealt_out

PERFORMERS = ("actor", "actress")


def _tables(spark: SparkSession, snapshot_dir: str, root: str | None, version: str | None, *names: str) -> list[DataFrame]:
    ws = Workspace.for_snapshot(spark, snapshot_dir, root, version)
    validate_loads(ws.source(*names), list(names))
    return [loaded_rows(ws, n, validate=False) for n in names]


def movie_list(spark: SparkSession, snapshot_dir: str, root: str | None = None, version: str | None = None) -> DataFrame:
    """Every movie with its genres, rating, directors and writers in one row.

    Each list is gathered per title before it meets the movie, so lists never
    multiply each other.  Lists are in byte order and empty when there is
    nothing to list; people without a name are left out.
    """
    titles, genres, ratings, directors, writers, names = _tables(
        spark, snapshot_dir, root, version, "title_basics", "title_genres", "title_ratings", "title_directors", "title_writers", "name_basics")
    people = filter_not_null(names, "primary_name").select("nconst", "primary_name")

    def gathered(rows: DataFrame, item: str, name: str) -> DataFrame:
        return rows.groupBy("tconst").agg(F.sort_array(F.collect_list(item)).alias(name))

    lists = {"genres": gathered(genres, "genre", "genres"),
             "directors": gathered(directors.join(people, "nconst"), "primary_name", "directors"),
             "writers": gathered(writers.join(people, "nconst"), "primary_name", "writers")}
    out = titles.where("title_type = 'movie'").join(ratings, "tconst", "left")
    for found in lists.values():
        out = out.join(found, "tconst", "left")
    out = out.withColumns({n: F.coalesce(n, F.array().cast("array<string>")) for n in lists})
    return out.select("tconst", "primary_title", "original_title", "start_year", "runtime_minutes", "genres", "average_rating",
                      "num_votes", "directors", "writers")


def ratings_by_genre(spark: SparkSession, snapshot_dir: str, root: str | None = None, version: str | None = None) -> DataFrame:
    """Each genre's rated titles, their votes and the rating weighted by votes."""
    genres, ratings = _tables(spark, snapshot_dir, root, version, "title_genres", "title_ratings")
    rated = filter_not_null(ratings, "average_rating", "num_votes").withColumn("points", F.col("average_rating") * F.col("num_votes"))
    found = genres.join(rated, "tconst").groupBy("genre").agg(
        F.count("*").alias("titles"), F.sum("num_votes").alias("votes"), F.sum("points").alias("points"))
    return found.select("genre", "titles", "votes", (F.col("points").cast("double") / F.nullif("votes", F.lit(0))).alias("weighted_rating"))


def title_principals_by_person(spark: SparkSession, snapshot_dir: str, root: str | None = None, version: str | None = None) -> DataFrame:
    """Credits and distinct titles of every credited person.

    Credits are counted per person and title first, which spreads a person
    with very many over all tasks; each task then adds one row per person.
    No task holds more than its share of the credits.
    """
    credits, names = _tables(spark, snapshot_dir, root, version, "title_principals", "name_basics")
    credited = filter_not_null(credits, "nconst").select("nconst", "tconst")
    per_title = dealt_out(credited, "nconst", "tconst").groupBy("nconst", "tconst").agg(F.count("*").alias("credits"))
    per_person = per_title.groupBy("nconst").agg(F.sum("credits").alias("credits"), F.count("*").alias("titles"))
    return per_person.join(dealt_out(names, "nconst"), "nconst", "left").select("nconst", "primary_name", "credits", "titles")


def season_ratings(spark: SparkSession, snapshot_dir: str, root: str | None = None, version: str | None = None) -> DataFrame:
    """Per season of a series: episodes, how many are rated, their plain mean rating and the best one.

    The best episode has the highest rating, then the most votes (unknown ones
    count lowest), then the smallest key.  It is the least of (-rating, -votes,
    key), which merges map-side like any minimum, so a series with a large
    share of all episodes sends one row per task and season.
    """
    episodes, titles, ratings = _tables(spark, snapshot_dir, root, version, "title_episode", "title_basics", "title_ratings")
    rank = F.struct((-F.col("average_rating")).alias("r"), (-F.coalesce("num_votes", F.lit(-1))).alias("v"), F.col("tconst").alias("tconst"))
    seasons = episodes.join(filter_not_null(ratings, "average_rating"), "tconst", "left").groupBy("parent_tconst", "season_number").agg(
        F.count("*").alias("episodes"), F.count("average_rating").alias("rated_episodes"),
        F.sum("average_rating").cast("double").alias("total"), F.min(F.when(F.col("average_rating").isNotNull(), rank)).alias("best"))
    series = titles.select(F.col("tconst").alias("parent_tconst"), F.col("primary_title").alias("series_title"))
    return seasons.join(series, "parent_tconst").select(
        "parent_tconst", "season_number", "series_title", "episodes", "rated_episodes",
        (F.col("total") / F.nullif("rated_episodes", F.lit(0))).alias("mean_rating"), F.col("best.tconst").alias("best_episode"))


def director_performer_pairs(spark: SparkSession, snapshot_dir: str, root: str | None = None, version: str | None = None) -> DataFrame:
    """How many titles each director and performer made together, and over which years.

    A performer's credits on a title are reduced to one before they meet its
    directors, so a pair counts once per title.
    """
    directors, credits, titles = _tables(spark, snapshot_dir, root, version, "title_directors", "title_principals", "title_basics")
    directing = filter_not_null(directors, "nconst", "tconst").select("tconst", F.col("nconst").alias("director_nconst"))
    performing = (filter_not_null(credits.where(F.col("category").isin(*PERFORMERS)), "nconst")
                  .select("tconst", F.col("nconst").alias("performer_nconst")).distinct())
    # few titles have directors: their years travel with them
    dated = directing.join(titles.select("tconst", "start_year"), "tconst")
    return (dated.join(performing, "tconst").where("director_nconst <> performer_nconst").groupBy("director_nconst", "performer_nconst")
            .agg(F.count("*").alias("titles"), F.min("start_year").alias("first_year"), F.max("start_year").alias("last_year")))


def episode_gaps(spark: SparkSession, snapshot_dir: str, root: str | None = None, version: str | None = None) -> DataFrame:
    """Unbroken runs of episode numbers that a season lacks between its first and last one."""
    episodes, = _tables(spark, snapshot_dir, root, version, "title_episode")
    numbers = filter_not_null(episodes, "season_number", "episode_number").select("parent_tconst", "season_number", "episode_number").distinct()
    following = F.lead("episode_number").over(Window.partitionBy("parent_tconst", "season_number").orderBy("episode_number"))
    return (numbers.withColumn("following", following).where("following - episode_number > 1")
            .select("parent_tconst", "season_number", (F.col("episode_number") + 1).alias("first_missing"), (F.col("following") - 1).alias("last_missing")))
