"""The film and television warehouse: raw dumps, tables, domains and keys."""

from __future__ import annotations

from reelhouse.specs import Column, ForeignKey, RawDataset, RawField, TableSpec

SMALLINT = (-32768, 32767)
INT = (-2147483648, 2147483647)

# Closed value lists of the warehouse enums, in declared order.
TITLE_TYPES = (
    "movie", "short", "tvEpisode", "tvMiniSeries", "tvMovie", "tvPilot",
    "tvSeries", "tvShort", "tvSpecial", "video", "videoGame",
)
GENRES = (
    "Action", "Adult", "Adventure", "Animation", "Biography", "Comedy", "Crime",
    "Documentary", "Drama", "Family", "Fantasy", "Film-Noir", "Game-Show",
    "History", "Horror", "Music", "Musical", "Mystery", "News", "Reality-TV",
    "Romance", "Sci-Fi", "Short", "Sport", "Talk-Show", "Thriller", "War", "Western",
)
CATEGORIES = (
    "actor", "actress", "archive_footage", "archive_sound", "casting_director",
    "category", "cinematographer", "composer", "director", "editor", "producer",
    "production_designer", "self", "writer",
)

KEY_LENGTH = 11
# Columns that hold a title key; a key longer than KEY_LENGTH only through trailing spaces is stored cut.
TITLE_KEYS = ("tconst", "parent_tconst")


def _int(name: str, sql_type: str, lo: int, hi: int) -> RawField:
    return RawField(name, "int", sql_type, lo, hi)


def _text(*names: str) -> tuple[RawField, ...]:
    return tuple(RawField(n) for n in names)


# The seven raw dumps of one snapshot, in refresh order.
TITLES = RawDataset("title.basics", "raw_titles", (
    *_text("tconst", "titleType", "primaryTitle", "originalTitle"),
    _int("isAdult", "smallint", *SMALLINT),
    _int("startYear", "smallint", *SMALLINT),
    _int("endYear", "smallint", *SMALLINT),
    _int("runtimeMinutes", "int", *INT),
    RawField("genres"),
))
NAMES = RawDataset("name.basics", "raw_names", (
    *_text("nconst", "primaryName"),
    _int("birthYear", "smallint", *SMALLINT),
    _int("deathYear", "smallint", *SMALLINT),
    *_text("primaryProfession", "knownForTitles"),
))
CREW = RawDataset("title.crew", "raw_crew", _text("tconst", "directors", "writers"))
AKAS = RawDataset("title.akas", "raw_akas", (
    RawField("titleId"),
    _int("ordering", "smallint", 0, 32767),
    *_text("title", "region", "language", "types", "attributes"),
    _int("isOriginalTitle", "smallint", 0, 255),
))
EPISODES = RawDataset("title.episode", "raw_episodes", (
    *_text("tconst", "parentTconst"),
    _int("seasonNumber", "int", 0, 65535),
    _int("episodeNumber", "int", 0, INT[1]),
))
PRINCIPALS = RawDataset("title.principals", "raw_principals", (
    RawField("tconst"),
    _int("ordering", "smallint", *SMALLINT),
    *_text("nconst", "category", "job", "characters"),
))
RATINGS = RawDataset("title.ratings", "raw_ratings", (
    RawField("tconst"),
    RawField("averageRating", "rating", "decimal(3,1)", 0, 999),
    _int("numVotes", "int", 0, INT[1]),
))

DATASETS: tuple[RawDataset, ...] = (TITLES, NAMES, CREW, AKAS, EPISODES, PRINCIPALS, RATINGS)
DATASET_BY_TABLE = {d.table: d for d in DATASETS}


def _key(name: str, not_null: bool = False) -> Column:
    return Column(name, "string", not_null=not_null, max_length=KEY_LENGTH)


def _id() -> Column:
    return Column("id", "bigint", not_null=True)


TITLE_BASICS = TableSpec("title_basics", (
    _key("tconst", True),
    Column("title_type", "string", domain=TITLE_TYPES),
    Column("primary_title", "string"),
    Column("original_title", "string"),
    Column("is_adult", "boolean"),
    Column("start_year", "smallint"),
    Column("end_year", "smallint"),
    Column("runtime_minutes", "int"),
), primary_key=("tconst",))

NAME_BASICS = TableSpec("name_basics", (
    _key("nconst", True),
    Column("primary_name", "string", max_length=120),
    Column("birth_year", "smallint"),
    Column("death_year", "smallint"),
), primary_key=("nconst",))

TITLE_GENRES = TableSpec("title_genres", (
    _id(), _key("tconst", True), Column("genre", "string", not_null=True, domain=GENRES),
), primary_key=("id",), unique=("tconst", "genre"), generated_id=True,
    id_order=("tconst", "genre"), parents=("title_basics",))

NAME_PRIMARY_PROFESSION = TableSpec("name_primary_profession", (
    _key("nconst"), Column("primary_profession", "string", max_length=26),
), parents=("name_basics",))

NAME_KNOWN_FOR_TITLES = TableSpec("name_known_for_titles", (
    _key("nconst", True), _key("tconst", True),
), parents=("title_basics", "name_basics"))

TITLE_DIRECTORS = TableSpec("title_directors", (
    _id(), _key("tconst"), _key("nconst"),
), primary_key=("id",), unique=("tconst", "nconst"), generated_id=True,
    id_order=("tconst", "nconst"), parents=("title_basics", "name_basics"))

TITLE_WRITERS = TableSpec("title_writers", (
    _id(), _key("tconst"), _key("nconst"),
), primary_key=("id",), unique=("tconst", "nconst"), generated_id=True,
    id_order=("tconst", "nconst"), parents=("title_basics", "name_basics"))

TITLE_AKAS = TableSpec("title_akas", (
    _id(), _key("tconst", True),
    Column("ordering", "smallint"),
    Column("title", "string"),
    Column("region", "string", max_length=5),
    Column("language", "string", max_length=5),
    Column("types", "string"),
    Column("attributes", "string"),
    Column("is_original_title", "boolean"),
), primary_key=("id",), unique=("tconst", "ordering"), generated_id=True,
    id_order=("tconst", "ordering", "title", "region", "language", "types",
              "attributes", "is_original_title"))

TITLE_EPISODE = TableSpec("title_episode", (
    _key("tconst", True), _key("parent_tconst", True),
    Column("season_number", "int"), Column("episode_number", "int"),
), primary_key=("tconst",), parents=("title_basics",))

TITLE_PRINCIPALS = TableSpec("title_principals", (
    _key("tconst", True), Column("ordering", "smallint", not_null=True), _key("nconst"),
    Column("category", "string", domain=CATEGORIES),
    Column("job", "string"), Column("characters", "string"),
), primary_key=("tconst", "ordering"))

TITLE_RATINGS = TableSpec("title_ratings", (
    _key("tconst", True),
    Column("average_rating", "decimal(3,1)"),
    Column("num_votes", "int"),
), primary_key=("tconst",), parents=("title_basics",))

# Parents first, as a refresh builds them.
TABLES: tuple[TableSpec, ...] = (
    TITLE_BASICS, NAME_BASICS, TITLE_GENRES, NAME_PRIMARY_PROFESSION,
    NAME_KNOWN_FOR_TITLES, TITLE_DIRECTORS, TITLE_WRITERS, TITLE_AKAS,
    TITLE_EPISODE, TITLE_PRINCIPALS, TITLE_RATINGS,
)
TABLE_BY_NAME = {t.name: t for t in TABLES}

# Raw dumps each table is built from.
TABLE_SOURCES: dict[str, tuple[str, ...]] = {
    "title_basics": ("raw_titles",),
    "name_basics": ("raw_names",),
    "title_genres": ("raw_titles",),
    "name_primary_profession": ("raw_names",),
    "name_known_for_titles": ("raw_names",),
    "title_directors": ("raw_crew",),
    "title_writers": ("raw_crew",),
    "title_akas": ("raw_akas",),
    "title_episode": ("raw_episodes",),
    "title_principals": ("raw_principals",),
    "title_ratings": ("raw_ratings",),
}

_T, _N = ("title_basics", "tconst"), ("name_basics", "nconst")

# The fourteen foreign keys; all MATCH SIMPLE.
FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("title_genres", "tconst", *_T, "fail", "cascade"),
    ForeignKey("title_ratings", "tconst", *_T, "fail", "cascade"),
    ForeignKey("title_akas", "tconst", *_T, "prune", "no action"),
    ForeignKey("title_episode", "tconst", *_T, "prune", "cascade"),
    ForeignKey("title_episode", "parent_tconst", *_T, "prune", "cascade"),
    ForeignKey("title_principals", "tconst", *_T, "prune", "cascade"),
    ForeignKey("title_directors", "tconst", *_T, "prune", "no action"),
    ForeignKey("title_writers", "tconst", *_T, "prune", "no action"),
    ForeignKey("name_known_for_titles", "tconst", *_T, "prune", "cascade"),
    ForeignKey("title_principals", "nconst", *_N, "prune", "cascade"),
    ForeignKey("title_directors", "nconst", *_N, "prune", "no action"),
    ForeignKey("title_writers", "nconst", *_N, "prune", "no action"),
    ForeignKey("name_known_for_titles", "nconst", *_N, "prune", "cascade"),
    ForeignKey("name_primary_profession", "nconst", *_N, "prune", "cascade"),
)


def foreign_keys_of(table: str) -> list[ForeignKey]:
    return [fk for fk in FOREIGN_KEYS if fk.child_table == table]


def parents_of(table: str) -> list[str]:
    """The tables that ``table`` references, titles first."""
    return sorted({fk.parent_table for fk in foreign_keys_of(table)}, reverse=True)


def referencing(parent: str) -> list[ForeignKey]:
    return [fk for fk in FOREIGN_KEYS if fk.parent_table == parent]
