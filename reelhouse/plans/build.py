"""How each warehouse table is built from the typed raw dumps.

A builder returns the table's rows *before* pruning, with every row the
dump yields (repeats kept) and without the generated id: this is the frame
the checks see.  :func:`prune_rules` then names the foreign keys that
remove orphans, :func:`conform` fits the columns to their storage types and
:func:`finish` numbers the rows of tables with a serial id.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.casts import int_to_flag
from reelhouse.functions.text import fit_varchar, strip_list_punctuation
from reelhouse.operators.ids import assign_ids
from reelhouse.operators.integrity import KeyRule
from reelhouse.operators.normalize import explode_list, project_drop, project_rename
from reelhouse.plans.model import KEY_LENGTH, TABLE_BY_NAME, TITLE_KEYS, foreign_keys_of


class TypedSource(Protocol):
    """Anything with ``typed(raw_table) -> DataFrame`` (a snapshot or a staged copy)."""

    def typed(self, table: str) -> DataFrame:
        ...


def title_basics(src: TypedSource) -> DataFrame:
    t = src.typed("raw_titles")
    t = t.withColumn("isAdult", int_to_flag(F.col("isAdult")))
    t = project_drop(t, "genres")
    return project_rename(t, {
        "titleType": "title_type", "primaryTitle": "primary_title",
        "originalTitle": "original_title", "isAdult": "is_adult",
        "startYear": "start_year", "endYear": "end_year",
        "runtimeMinutes": "runtime_minutes",
    })


def name_basics(src: TypedSource) -> DataFrame:
    n = project_drop(src.typed("raw_names"), "primaryProfession", "knownForTitles")
    return project_rename(n, {"primaryName": "primary_name", "birthYear": "birth_year",
                              "deathYear": "death_year"})


def title_genres(src: TypedSource) -> DataFrame:
    return explode_list(src.typed("raw_titles"), ["tconst"], "genres", "genre")


def name_primary_profession(src: TypedSource) -> DataFrame:
    return explode_list(src.typed("raw_names"), ["nconst"], "primaryProfession",
                        "primary_profession", keep_empty=True)


def name_known_for_titles(src: TypedSource) -> DataFrame:
    return explode_list(src.typed("raw_names"), ["nconst"], "knownForTitles", "tconst")


def title_directors(src: TypedSource) -> DataFrame:
    return explode_list(src.typed("raw_crew"), ["tconst"], "directors", "nconst")


def title_writers(src: TypedSource) -> DataFrame:
    return explode_list(src.typed("raw_crew"), ["tconst"], "writers", "nconst")


def title_akas(src: TypedSource) -> DataFrame:
    a = src.typed("raw_akas").withColumn("isOriginalTitle", int_to_flag(F.col("isOriginalTitle")))
    return project_rename(a, {"titleId": "tconst", "isOriginalTitle": "is_original_title"})


def title_episode(src: TypedSource) -> DataFrame:
    return project_rename(src.typed("raw_episodes"), {
        "parentTconst": "parent_tconst", "seasonNumber": "season_number",
        "episodeNumber": "episode_number"})


def title_principals(src: TypedSource) -> DataFrame:
    return src.typed("raw_principals").withColumn("characters", strip_list_punctuation(F.col("characters")))


def title_ratings(src: TypedSource) -> DataFrame:
    return project_rename(src.typed("raw_ratings"), {"averageRating": "average_rating",
                                                     "numVotes": "num_votes"})


BUILDERS: dict[str, Callable] = {
    "title_basics": title_basics,
    "name_basics": name_basics,
    "title_genres": title_genres,
    "name_primary_profession": name_primary_profession,
    "name_known_for_titles": name_known_for_titles,
    "title_directors": title_directors,
    "title_writers": title_writers,
    "title_akas": title_akas,
    "title_episode": title_episode,
    "title_principals": title_principals,
    "title_ratings": title_ratings,
}


def build(name: str, src: TypedSource, cut_keys: bool = True) -> DataFrame:
    """The table's rows before pruning, in declared column order, without an id.

    Title keys are cut to their stored length here, so that checks and joins
    see the keys as every table stores them; ``cut_keys`` off leaves them as given.
    """
    spec = TABLE_BY_NAME[name]
    cut = set(TITLE_KEYS if cut_keys else ())
    return BUILDERS[name](src).select(*[fit_varchar(F.col(c), KEY_LENGTH).alias(c) if c in cut else c for c in spec.built_columns])


def prune_rules(name: str, parents: dict[str, DataFrame]) -> list[KeyRule]:
    """The foreign keys whose orphans the table's load removes."""
    return [KeyRule(fk.child_column, parents[fk.parent_table], fk.parent_column)
            for fk in foreign_keys_of(name) if fk.on_orphan == "prune"]


def fail_keys(name: str) -> list:
    """Foreign keys whose orphans fail the table's load."""
    return [fk for fk in foreign_keys_of(name) if fk.on_orphan == "fail"]


def conform(name: str, df: DataFrame) -> DataFrame:
    """Fit values to their storage: surplus trailing spaces beyond a
    length limit are cut, as a ``varchar(n)`` column stores them.  Person keys are
    kept exactly as given; title keys were cut when the rows were built."""
    spec = TABLE_BY_NAME[name]
    fitted = {c.name: fit_varchar(F.col(c.name), c.max_length)
              for c in spec.length_limited if c.max_length != KEY_LENGTH}
    return df.withColumns(fitted) if fitted else df


def finish(name: str, pruned: DataFrame, work_path: str) -> DataFrame:
    """Conform the kept rows and number them when the table has a serial id."""
    spec = TABLE_BY_NAME[name]
    out = conform(name, pruned)
    if spec.generated_id:
        out = assign_ids(out, list(spec.id_order), work_path)
    return out.select(*spec.column_names)
