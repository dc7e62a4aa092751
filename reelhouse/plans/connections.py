"""What to watch next: a personal list matched to the catalogue, performers by closeness, movies by shared people."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.operators.normalize import filter_not_null
from reelhouse.plans.catalogue import PERFORMERS
from reelhouse.plans.loads import Workspace, loaded_rows
from reelhouse.plans.validation import validate_loads


def checked_rows(ws: Workspace, *names: str) -> list[DataFrame]:
    """The rows that loads of the named tables would publish, after their checks."""
    validate_loads(ws.source(*names), list(names))
    return [loaded_rows(ws, n, validate=False) for n in names]


def _same_name(name: Column | str) -> Column:
    """Names that differ in case or in the number of spaces only are one."""
    return F.trim(F.regexp_replace(F.lower(name), " +", " "))


def match_add_list(entries: DataFrame, titles: DataFrame, akas: DataFrame, path: str) -> DataFrame:
    """Finds the movies that a list of films means and writes the list, sorted out, to the new folder ``path``.

    entries: entry_id, entry_title, entry_year.  A movie matches by any of its
    names if the years agree; an entry without a year takes any year.  The
    folder holds entries with exactly one movie in ``list=watch_list`` and all
    others in ``list=set_aside``.  Returns every entry with its number of
    matches and, if that is one, the movie.

    Movies are counted per name and year before entries meet them, so a name
    that many entries and many movies bear is one row on the movies' side.
    """
    movies = titles.where("title_type = 'movie'").select("tconst", "start_year", "primary_title", "original_title")
    own = movies.select("tconst", "start_year", F.explode(F.array("primary_title", "original_title")).alias("name"))
    other = akas.select("tconst", F.col("title").alias("name")).join(movies.select("tconst", "start_year"), "tconst").select("tconst", "start_year", "name")
    names = filter_not_null(own.union(other), "name").select("tconst", "start_year", _same_name("name").alias("name")).distinct()
    found = (F.count("*").alias("found"), F.min("tconst").alias("movie"))
    # a row without a year stands for all years
    known = (filter_not_null(names, "start_year").groupBy("name", "start_year").agg(*found)
             .unionByName(names.groupBy("name").agg(*found).withColumn("start_year", F.lit(None).cast("smallint"))))
    listed = entries.select("entry_id", "entry_title", "entry_year")
    same = (_same_name("entry_title") == F.col("name")) & F.col("entry_year").eqNullSafe(F.col("start_year"))
    matched = listed.join(known, same, "left").select(
        *listed.columns, F.coalesce("found", F.lit(0)).cast("bigint").alias("matches"), F.when(F.col("found") == 1, F.col("movie")).alias("tconst"))
    matched.withColumn("list", F.when(F.col("matches") == 1, "watch_list").otherwise("set_aside")).write.partitionBy("list").parquet(path)
    return entries.sparkSession.read.schema(matched.schema).parquet(path).select(matched.columns)


def performer_distances(spark: SparkSession, snapshot_dir: str, root: str | None = None, version: str | None = None,
                        start: str | None = None) -> DataFrame:
    """How many shared titles lead from every actor or actress to ``start``, and the next step on the way.

    Without ``start`` it is the performer with the most titles.  The search
    goes outwards title by title: each title keeps only the smallest of its
    performers reached last, so casts are never expanded into pairs, and a
    step compares its finds with the step before alone.
    """
    ws = Workspace.for_snapshot(spark, snapshot_dir, root, version)
    credits, = checked_rows(ws, "title_principals")
    folder = ws.work_path("distances")
    filter_not_null(credits.where(F.col("category").isin(*PERFORMERS)), "nconst").select("nconst", "tconst").distinct().write.parquet(f"{folder}/casts")
    casts = spark.read.parquet(f"{folder}/casts")
    if start is None:
        busiest = casts.groupBy("nconst").count().orderBy(F.desc("count"), "nconst").first()
        start = busiest.nconst if busiest else None

    people = "nconst string, via_nconst string, via_tconst string"
    reached = casts.where(F.col("nconst") == start).select("nconst", *(F.lit(None).cast("string").alias(c) for c in ("via_nconst", "via_tconst"))).limit(1)
    seen_titles, distance = None, 0
    while True:
        step = f"{folder}/people/distance={distance}"
        reached.write.parquet(step)
        reached = spark.read.schema(people).parquet(step)
        if reached.isEmpty():
            break
        titles = casts.join(reached.select("nconst"), "nconst").groupBy("tconst").agg(F.min("nconst").alias("via_nconst"))
        if seen_titles is not None:
            titles = titles.join(seen_titles, "tconst", "left_anti")
        titles.write.parquet(f"{folder}/titles/distance={distance}")
        titles = spark.read.schema("tconst string, via_nconst string").parquet(f"{folder}/titles/distance={distance}")
        seen_titles = titles.select("tconst")
        via = F.min(F.struct("via_nconst", "tconst")).alias("via")
        reached = (casts.join(titles, "tconst").groupBy("nconst").agg(via).join(reached.select("nconst"), "nconst", "left_anti")
                   .select("nconst", "via.via_nconst", F.col("via.tconst").alias("via_tconst")))
        distance += 1
    found = spark.read.schema(f"{people}, distance int").parquet(f"{folder}/people")
    return casts.select("nconst").distinct().join(found, "nconst", "left").select("nconst", "distance", "via_nconst", "via_tconst")


def related_movies(spark: SparkSession, snapshot_dir: str, root: str | None = None, version: str | None = None) -> DataFrame:
    """For every movie the ten others with the largest share of directors, writers and performers in common."""
    ws = Workspace.for_snapshot(spark, snapshot_dir, root, version)
    titles, directors, writers, credits = checked_rows(ws, "title_basics", "title_directors", "title_writers", "title_principals")
    people = (directors.select("tconst", "nconst").union(writers.select("tconst", "nconst"))
              .union(credits.where(F.col("category").isin(*PERFORMERS)).select("tconst", "nconst")))
    made = filter_not_null(people, "nconst").join(titles.where("title_type = 'movie'").select("tconst"), "tconst", "left_semi").distinct()
    return most_related(made, ws.work_path("related"))


def most_related(made: DataFrame, folder: str, most: int = 10, crowd: int = 1000) -> DataFrame:
    """The ``most`` nearest movies of each movie by people shared over people in either.

    made: distinct tconst and nconst.  folder: a new folder for tables in between.

    The movies of one person are paired with each other only up to ``crowd``
    of them.  Beyond that, two movies that share just this person are the more
    similar the fewer people they have, so only the person's smallest movies
    can be among anyone's nearest.  Movies that share several such people are
    found in the same way from the movies these people have in common.  So the
    result is exact, and the work for a person grows with their movies, not
    with the square.
    """
    spark = made.sparkSession

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    made = kept(made.select("tconst", "nconst"), "made")
    busy = made.groupBy("nconst").count().where(F.col("count") > crowd).select("nconst")
    sizes = made.groupBy("tconst").agg(F.count("*").alias("people"))
    stars = made.join(busy, "nconst").groupBy("tconst").agg(F.sort_array(F.collect_list("nconst")).alias("stars"))
    movies = kept(sizes.join(stars, "tconst", "left").withColumn("stars", F.coalesce("stars", F.array().cast("array<string>"))), "movies")

    def pairs(groups: DataFrame) -> DataFrame:
        return (groups.select("group", F.col("tconst").alias("a")).join(groups.select("group", F.col("tconst").alias("b")), "group").where("a < b"))

    shared = pairs(made.join(busy, "nconst", "left_anti").withColumnRenamed("nconst", "group")).groupBy("a", "b").agg(F.count("*").alias("shared"))
    # groups of movies that have one busy person in common, then two, and so on while such groups stay large
    groups = movies.select("tconst", "people", "stars", F.explode("stars").alias("last")).withColumn("group", F.col("last"))
    level = 0
    while not (groups := kept(groups, f"groups-{level}")).isEmpty():
        large = groups.groupBy("group").count().where(F.col("count") > crowd).select("group")
        crowded = groups.join(large, "group")
        place = F.row_number().over(Window.partitionBy("group").orderBy("people", "tconst"))
        smallest = crowded.withColumn("place", place).where(F.col("place") <= most + 1).select("group", F.col("tconst").alias("other"))
        near = crowded.select("group", "tconst").join(smallest, "group").where("tconst <> other").select(F.least("tconst", "other").alias("a"), F.greatest("tconst", "other").alias("b"))
        found = near.union(pairs(groups.join(large, "group", "left_anti")).select("a", "b")).distinct()
        shared = shared.union(found.withColumn("shared", F.lit(0).cast("bigint")))
        groups = (crowded.withColumn("next", F.explode(F.filter("stars", lambda s: s > F.col("last"))))
                  .select("tconst", "people", "stars", F.col("next").alias("last"), F.concat_ws(" ", "group", "next").alias("group")))
        level += 1

    counted = shared.groupBy("a", "b").agg(F.sum("shared").alias("shared")) if level else shared
    for side in ("a", "b"):
        counted = counted.join(movies.select(F.col("tconst").alias(side), F.col("people").alias(f"people_{side}"), F.col("stars").alias(f"stars_{side}")), side)
    common = F.col("shared") + F.size(F.array_intersect("stars_a", "stars_b"))
    counted = counted.select("a", "b", common.alias("shared_people"), (F.col("people_a") + F.col("people_b") - common).alias("either"))
    scored = counted.withColumn("similarity", F.col("shared_people") / F.col("either"))
    both = scored.select(F.explode(F.array(F.struct(F.col("a").alias("tconst"), F.col("b").alias("related_tconst")),
                                           F.struct(F.col("b").alias("tconst"), F.col("a").alias("related_tconst")))).alias("pair"), "shared_people", "similarity")
    rank = F.row_number().over(Window.partitionBy("tconst").orderBy(F.desc("similarity"), "related_tconst"))
    return (both.select("pair.*", "shared_people", "similarity").withColumn("rank", rank).where(F.col("rank") <= most)
            .select("tconst", "rank", "related_tconst", "shared_people", "similarity"))
