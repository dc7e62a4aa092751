"""Reference SQL for the warehouse jobs, stated over the raw dumps.

Each constant is a DuckDB query over views named after the raw tables
(``raw_titles`` ... ``raw_ratings``) that states what the matching job
returns.  They are independent formulations: pruning uses ``EXISTS``
subqueries where the jobs use marker joins, ids come from ``row_number``
over the whole table where the jobs number partitions, and casts are
SQL casts where the jobs parse text.  Tests compare the jobs with them.
"""

from __future__ import annotations


def _cut(col: str, n: int) -> str:
    return f"CASE WHEN length({col}) > {n} AND length(rtrim({col}, ' ')) <= {n} THEN substr({col}, 1, {n}) ELSE {col} END"


# The eleven tables as built, before pruning (b_*), and as written (w_*).
_TABLES = f"""
WITH
t_keys AS (SELECT NULLIF(tconst, '') AS k FROM raw_titles),
n_keys AS (SELECT NULLIF(nconst, '') AS k FROM raw_names),
b_title_basics AS (
  SELECT NULLIF(tconst, '') AS tconst, NULLIF(titleType, '') AS title_type,
         NULLIF(primaryTitle, '') AS primary_title, NULLIF(originalTitle, '') AS original_title,
         CAST(NULLIF(isAdult, '') AS INTEGER) <> 0 AS is_adult,
         CAST(NULLIF(startYear, '') AS SMALLINT) AS start_year,
         CAST(NULLIF(endYear, '') AS SMALLINT) AS end_year,
         CAST(NULLIF(runtimeMinutes, '') AS INTEGER) AS runtime_minutes
  FROM raw_titles),
b_name_basics AS (
  SELECT NULLIF(nconst, '') AS nconst, NULLIF(primaryName, '') AS primary_name,
         CAST(NULLIF(birthYear, '') AS SMALLINT) AS birth_year,
         CAST(NULLIF(deathYear, '') AS SMALLINT) AS death_year
  FROM raw_names),
b_title_genres AS (
  SELECT NULLIF(tconst, '') AS tconst, unnest(string_split(genres, ',')) AS genre
  FROM raw_titles WHERE NULLIF(genres, '') IS NOT NULL),
b_name_primary_profession AS (
  SELECT NULLIF(nconst, '') AS nconst,
         unnest(CASE WHEN NULLIF(primaryProfession, '') IS NULL THEN [NULL::VARCHAR]
                     ELSE string_split(primaryProfession, ',') END) AS primary_profession
  FROM raw_names),
b_name_known_for_titles AS (
  SELECT NULLIF(nconst, '') AS nconst, unnest(string_split(knownForTitles, ',')) AS tconst
  FROM raw_names WHERE NULLIF(knownForTitles, '') IS NOT NULL),
b_title_directors AS (
  SELECT NULLIF(tconst, '') AS tconst, unnest(string_split(directors, ',')) AS nconst
  FROM raw_crew WHERE NULLIF(directors, '') IS NOT NULL),
b_title_writers AS (
  SELECT NULLIF(tconst, '') AS tconst, unnest(string_split(writers, ',')) AS nconst
  FROM raw_crew WHERE NULLIF(writers, '') IS NOT NULL),
b_title_akas AS (
  SELECT NULLIF(titleId, '') AS tconst, CAST(NULLIF(ordering, '') AS SMALLINT) AS ordering,
         NULLIF(title, '') AS title, NULLIF(region, '') AS region, NULLIF(language, '') AS language,
         NULLIF(types, '') AS types, NULLIF(attributes, '') AS attributes,
         CAST(NULLIF(isOriginalTitle, '') AS INTEGER) <> 0 AS is_original_title
  FROM raw_akas),
b_title_episode AS (
  SELECT NULLIF(tconst, '') AS tconst, NULLIF(parentTconst, '') AS parent_tconst,
         CAST(NULLIF(seasonNumber, '') AS INTEGER) AS season_number,
         CAST(NULLIF(episodeNumber, '') AS INTEGER) AS episode_number
  FROM raw_episodes),
b_title_principals AS (
  SELECT NULLIF(tconst, '') AS tconst, CAST(NULLIF(ordering, '') AS SMALLINT) AS ordering,
         NULLIF(nconst, '') AS nconst, NULLIF(category, '') AS category, NULLIF(job, '') AS job,
         regexp_replace(NULLIF(characters, ''), '[\\[\\]"]', '', 'g') AS characters
  FROM raw_principals),
b_title_ratings AS (
  SELECT NULLIF(tconst, '') AS tconst, CAST(NULLIF(averageRating, '') AS DECIMAL(3,1)) AS average_rating,
         CAST(NULLIF(numVotes, '') AS INTEGER) AS num_votes
  FROM raw_ratings),
w_title_basics AS (SELECT * FROM b_title_basics),
w_name_basics AS (
  SELECT nconst, {_cut('primary_name', 120)} AS primary_name, birth_year, death_year FROM b_name_basics),
w_title_genres AS (
  SELECT row_number() OVER (ORDER BY tconst, genre) AS id, tconst, genre FROM b_title_genres),
w_name_primary_profession AS (
  SELECT nconst, {_cut('primary_profession', 26)} AS primary_profession FROM b_name_primary_profession b
  WHERE b.nconst IS NULL OR EXISTS (SELECT 1 FROM n_keys WHERE n_keys.k = b.nconst)),
w_name_known_for_titles AS (
  SELECT nconst, tconst FROM b_name_known_for_titles b
  WHERE EXISTS (SELECT 1 FROM t_keys WHERE t_keys.k = b.tconst)
    AND EXISTS (SELECT 1 FROM n_keys WHERE n_keys.k = b.nconst)),
w_title_directors AS (
  SELECT row_number() OVER (ORDER BY tconst NULLS FIRST, nconst NULLS FIRST) AS id, tconst, nconst
  FROM b_title_directors b
  WHERE (b.tconst IS NULL OR EXISTS (SELECT 1 FROM t_keys WHERE t_keys.k = b.tconst))
    AND (b.nconst IS NULL OR EXISTS (SELECT 1 FROM n_keys WHERE n_keys.k = b.nconst))),
w_title_writers AS (
  SELECT row_number() OVER (ORDER BY tconst NULLS FIRST, nconst NULLS FIRST) AS id, tconst, nconst
  FROM b_title_writers b
  WHERE (b.tconst IS NULL OR EXISTS (SELECT 1 FROM t_keys WHERE t_keys.k = b.tconst))
    AND (b.nconst IS NULL OR EXISTS (SELECT 1 FROM n_keys WHERE n_keys.k = b.nconst))),
akas_kept AS (
  SELECT tconst, ordering, title, {_cut('region', 5)} AS region, {_cut('language', 5)} AS language,
         types, attributes, is_original_title
  FROM b_title_akas b WHERE EXISTS (SELECT 1 FROM t_keys WHERE t_keys.k = b.tconst)),
w_title_akas AS (
  SELECT row_number() OVER (ORDER BY tconst NULLS FIRST, ordering NULLS FIRST, title NULLS FIRST,
         region NULLS FIRST, language NULLS FIRST, types NULLS FIRST, attributes NULLS FIRST,
         is_original_title NULLS FIRST) AS id, *
  FROM akas_kept),
w_title_episode AS (
  SELECT * FROM b_title_episode b
  WHERE EXISTS (SELECT 1 FROM t_keys WHERE t_keys.k = b.tconst)
    AND EXISTS (SELECT 1 FROM t_keys WHERE t_keys.k = b.parent_tconst)),
w_title_principals AS (
  SELECT * FROM b_title_principals b
  WHERE EXISTS (SELECT 1 FROM t_keys WHERE t_keys.k = b.tconst)
    AND (b.nconst IS NULL OR EXISTS (SELECT 1 FROM n_keys WHERE n_keys.k = b.nconst))),
w_title_ratings AS (SELECT * FROM b_title_ratings)
"""

TABLE_NAMES = (
    "title_basics", "name_basics", "title_genres", "name_primary_profession",
    "name_known_for_titles", "title_directors", "title_writers", "title_akas",
    "title_episode", "title_principals", "title_ratings",
)

# The rows each load writes.
LOADED_ROWS = {name: f"{_TABLES}\nSELECT * FROM w_{name}" for name in TABLE_NAMES}

FIRST_FIVE_RATINGS = f"{_TABLES}\nSELECT * FROM w_title_ratings ORDER BY tconst LIMIT 5"

TABLE_MAX_RUNTIME_PER_TITLE = f"""{_TABLES}
SELECT tconst, (SELECT max(runtime_minutes) FROM w_title_basics) AS max_runtime_minutes
FROM w_title_basics"""

TITLE_KEY_MULTISET_DIFFERENCE = """
WITH a AS (SELECT NULLIF(tconst, '') AS v, count(*) AS n FROM raw_titles GROUP BY 1),
     b AS (SELECT NULLIF(tconst, '') AS v, count(*) AS n FROM raw_principals GROUP BY 1),
     j AS (SELECT coalesce(a.n, 0) AS na, coalesce(b.n, 0) AS nb
           FROM a FULL OUTER JOIN b ON a.v IS NOT DISTINCT FROM b.v)
SELECT coalesce(sum(greatest(na - nb, 0)), 0) = 0 AND coalesce(sum(greatest(nb - na, 0)), 0) = 0 AS keys_equal,
       CAST(coalesce(sum(greatest(na - nb, 0)), 0) AS BIGINT) AS titles_extra,
       CAST(coalesce(sum(greatest(nb - na, 0)), 0) AS BIGINT) AS principals_extra
FROM j"""

TITLE_KEY_COVERAGE = """
WITH t AS (SELECT DISTINCT NULLIF(tconst, '') AS k FROM raw_titles WHERE NULLIF(tconst, '') IS NOT NULL),
     p AS (SELECT DISTINCT NULLIF(tconst, '') AS k FROM raw_principals WHERE NULLIF(tconst, '') IS NOT NULL),
     d AS (SELECT DISTINCT NULLIF(tconst, '') AS k FROM raw_crew
           WHERE NULLIF(tconst, '') IS NOT NULL AND NULLIF(directors, '') IS NOT NULL),
     w AS (SELECT DISTINCT NULLIF(tconst, '') AS k FROM raw_crew
           WHERE NULLIF(tconst, '') IS NOT NULL AND NULLIF(writers, '') IS NOT NULL)
SELECT 'principals' AS comparison,
       (SELECT count(*) FROM (SELECT k FROM t EXCEPT SELECT k FROM p)) AS titles_only,
       (SELECT count(*) FROM (SELECT k FROM p EXCEPT SELECT k FROM t)) AS other_only,
       (SELECT count(*) FROM (SELECT k FROM t INTERSECT SELECT k FROM p)) AS both
UNION ALL
SELECT 'directors',
       (SELECT count(*) FROM (SELECT k FROM t EXCEPT SELECT k FROM d)),
       (SELECT count(*) FROM (SELECT k FROM d EXCEPT SELECT k FROM t)),
       (SELECT count(*) FROM (SELECT k FROM t INTERSECT SELECT k FROM d))
UNION ALL
SELECT 'writers',
       (SELECT count(*) FROM (SELECT k FROM t EXCEPT SELECT k FROM w)),
       (SELECT count(*) FROM (SELECT k FROM w EXCEPT SELECT k FROM t)),
       (SELECT count(*) FROM (SELECT k FROM t INTERSECT SELECT k FROM w))"""

EPISODES_PER_SERIES = f"""{_TABLES}
SELECT parent_tconst, count(*) AS episodes, count(DISTINCT season_number) AS seasons,
       count(*) FILTER (WHERE season_number IS NULL OR episode_number IS NULL) AS unnumbered,
       min(season_number) AS first_season, max(season_number) AS last_season,
       max(episode_number) AS max_episode_number
FROM w_title_episode GROUP BY parent_tconst"""

EPISODES_WITH_SERIES = f"""{_TABLES}
SELECT e.tconst, t.primary_title AS episode_title, e.parent_tconst, s.primary_title AS series_title,
       s.title_type AS series_type, e.season_number, e.episode_number
FROM w_title_episode e
JOIN w_title_basics t ON t.tconst = e.tconst
JOIN w_title_basics s ON s.tconst = e.parent_tconst"""

DIRECTOR_WRITER_PAIRS = f"""{_TABLES}
SELECT DISTINCT * FROM (
  SELECT 'director' AS role, tconst, nconst FROM w_title_directors
  UNION ALL SELECT 'director', tconst, nconst FROM w_title_principals WHERE category = 'director'
  UNION ALL SELECT 'writer', tconst, nconst FROM w_title_writers
  UNION ALL SELECT 'writer', tconst, nconst FROM w_title_principals WHERE category = 'writer')
WHERE tconst IS NOT NULL AND nconst IS NOT NULL"""

_FKS = (
    ("title_genres", "tconst", "title_basics", "tconst", "fail"),
    ("title_ratings", "tconst", "title_basics", "tconst", "fail"),
    ("title_akas", "tconst", "title_basics", "tconst", "prune"),
    ("title_episode", "tconst", "title_basics", "tconst", "prune"),
    ("title_episode", "parent_tconst", "title_basics", "tconst", "prune"),
    ("title_principals", "tconst", "title_basics", "tconst", "prune"),
    ("title_directors", "tconst", "title_basics", "tconst", "prune"),
    ("title_writers", "tconst", "title_basics", "tconst", "prune"),
    ("name_known_for_titles", "tconst", "title_basics", "tconst", "prune"),
    ("title_principals", "nconst", "name_basics", "nconst", "prune"),
    ("title_directors", "nconst", "name_basics", "nconst", "prune"),
    ("title_writers", "nconst", "name_basics", "nconst", "prune"),
    ("name_known_for_titles", "nconst", "name_basics", "nconst", "prune"),
    ("name_primary_profession", "nconst", "name_basics", "nconst", "prune"),
)


def _orphan(child: str, col: str, parent: str, pcol: str, alias: str = "c") -> str:
    return (f"{alias}.{col} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM b_{parent} p WHERE p.{pcol} = {alias}.{col})")


MISSING_PARENT_KEYS = _TABLES + "\n" + "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{c}' AS child_table, '{col}' AS child_column, c.{col} AS missing_key "
    f"FROM b_{c} c WHERE {_orphan(c, col, p, pc)}"
    for c, col, p, pc, _ in _FKS)

ORPHANS_BEFORE_AND_AFTER_PRUNING = _TABLES + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS child_table, '{col}' AS child_column, '{p}' AS parent_table, '{mode}' AS on_orphan, "
    f"(SELECT count(*) FROM b_{c} c WHERE {_orphan(c, col, p, pc)}) AS orphans_before, "
    f"(SELECT count(*) FROM w_{c} c WHERE {_orphan(c, col, p, pc)}) AS orphans_after"
    for c, col, p, pc, mode in _FKS)

_NOT_NULL = (
    ("title_basics", "tconst"), ("name_basics", "nconst"), ("title_genres", "tconst"),
    ("title_genres", "genre"), ("name_known_for_titles", "nconst"), ("name_known_for_titles", "tconst"),
    ("title_akas", "tconst"), ("title_episode", "tconst"), ("title_episode", "parent_tconst"),
    ("title_principals", "tconst"), ("title_principals", "ordering"), ("title_ratings", "tconst"),
)

NULLS_IN_NOT_NULL_COLUMNS = _TABLES + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, (SELECT count(*) FROM b_{t} WHERE {c} IS NULL) AS nulls"
    for t, c in _NOT_NULL)

_PKS = (
    ("title_basics", "tconst"), ("name_basics", "nconst"), ("title_genres", None),
    ("title_directors", None), ("title_writers", None), ("title_akas", None),
    ("title_episode", "tconst"), ("title_principals", "tconst,ordering"), ("title_ratings", "tconst"),
)


def _pk(t: str, cols: str | None) -> str:
    if cols is None:
        return f"SELECT '{t}' AS table_name, 'id' AS key_columns, 0 AS duplicate_rows, 0 AS null_rows"
    nulls = " OR ".join(f"{c} IS NULL" for c in cols.split(","))
    return (f"SELECT '{t}', '{cols}', "
            f"(SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM b_{t} GROUP BY {cols}) WHERE n > 1), "
            f"(SELECT count(*) FROM b_{t} WHERE {nulls})")


PRIMARY_KEY_REPEATS_AND_NULLS = _TABLES + "\n" + "\nUNION ALL\n".join(_pk(t, c) for t, c in _PKS)

_UNIQUE = (("title_akas", "tconst,ordering"), ("title_genres", "tconst,genre"),
           ("title_directors", "tconst,nconst"), ("title_writers", "tconst,nconst"))

UNIQUE_KEY_REPEATS = _TABLES + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{cols}' AS key_columns, "
    f"(SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM b_{t} "
    f"WHERE {' AND '.join(c + ' IS NOT NULL' for c in cols.split(','))} GROUP BY {cols}) WHERE n > 1) AS duplicate_rows"
    for t, cols in _UNIQUE)

_TYPES = "'movie','short','tvEpisode','tvMiniSeries','tvMovie','tvPilot','tvSeries','tvShort','tvSpecial','video','videoGame'"
_GENRES = ("'Action','Adult','Adventure','Animation','Biography','Comedy','Crime','Documentary','Drama',"
           "'Family','Fantasy','Film-Noir','Game-Show','History','Horror','Music','Musical','Mystery','News',"
           "'Reality-TV','Romance','Sci-Fi','Short','Sport','Talk-Show','Thriller','War','Western'")
_CATEGORIES = ("'actor','actress','archive_footage','archive_sound','casting_director','category',"
               "'cinematographer','composer','director','editor','producer','production_designer','self','writer'")

OUT_OF_DOMAIN_VALUES = _TABLES + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS violations, count(DISTINCT {c}) AS bad_values "
    f"FROM b_{t} WHERE {c} IS NOT NULL AND {c} NOT IN ({dom})"
    for t, c, dom in (("title_basics", "title_type", _TYPES), ("title_genres", "genre", _GENRES),
                      ("title_principals", "category", _CATEGORIES)))

_LIMITS = (
    ("title_basics", "tconst", 11), ("name_basics", "nconst", 11), ("name_basics", "primary_name", 120),
    ("title_genres", "tconst", 11), ("name_primary_profession", "nconst", 11),
    ("name_primary_profession", "primary_profession", 26), ("name_known_for_titles", "nconst", 11),
    ("name_known_for_titles", "tconst", 11), ("title_directors", "tconst", 11),
    ("title_directors", "nconst", 11), ("title_writers", "tconst", 11), ("title_writers", "nconst", 11),
    ("title_akas", "tconst", 11), ("title_akas", "region", 5), ("title_akas", "language", 5),
    ("title_episode", "tconst", 11), ("title_episode", "parent_tconst", 11),
    ("title_principals", "tconst", 11), ("title_principals", "nconst", 11), ("title_ratings", "tconst", 11),
)

LENGTH_LIMIT_VIOLATIONS = _TABLES + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {n} AS max_length, "
    f"count(*) FILTER (WHERE length(rtrim({c}, ' ')) > {n}) AS too_long, "
    f"count(*) FILTER (WHERE length({c}) > {n} AND length(rtrim({c}, ' ')) <= {n}) AS cut FROM b_{t}"
    for t, c, n in _LIMITS)

_CASTS = (
    ("raw_titles", "tconst", "isAdult", -32768, 32767), ("raw_titles", "tconst", "startYear", -32768, 32767),
    ("raw_titles", "tconst", "endYear", -32768, 32767),
    ("raw_titles", "tconst", "runtimeMinutes", -2147483648, 2147483647),
    ("raw_names", "nconst", "birthYear", -32768, 32767), ("raw_names", "nconst", "deathYear", -32768, 32767),
    ("raw_akas", "titleId", "ordering", 0, 32767), ("raw_akas", "titleId", "isOriginalTitle", 0, 255),
    ("raw_episodes", "tconst", "seasonNumber", 0, 65535),
    ("raw_episodes", "tconst", "episodeNumber", 0, 2147483647),
    ("raw_principals", "tconst", "ordering", -32768, 32767),
    ("raw_ratings", "tconst", "numVotes", 0, 2147483647),
)


def _int_bad(col: str, lo: int, hi: int) -> str:
    v = f"NULLIF({col}, '')"
    return (f"({v} IS NOT NULL AND NOT coalesce(regexp_full_match({v}, '-?[0-9]+') "
            f"AND TRY_CAST({v} AS HUGEINT) BETWEEN {lo} AND {hi}, false))")


_RATING_BAD = ("(NULLIF(averageRating, '') IS NOT NULL AND NOT coalesce("
               "regexp_full_match(averageRating, '[0-9]+(\\.[0-9]+)?') "
               "AND round(TRY_CAST(averageRating AS DECIMAL(38,10)), 1) <= 99.9, false))")

FIELDS_FAILING_TYPED_READ = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, '{c}' AS column_name, {k} AS row_key, {c} AS value FROM {t} WHERE {_int_bad(c, lo, hi)}"
     for t, k, c, lo, hi in _CASTS]
    + [f"SELECT 'raw_ratings', 'averageRating', tconst, averageRating FROM raw_ratings WHERE {_RATING_BAD}"])


def _report(name: str, pruned: bool) -> str:
    written = f"(SELECT count(*) FROM w_{name})"
    return (f"SELECT '{name}' AS table_name, (SELECT count(*) FROM b_{name}) AS num_rows, "
            f"(SELECT count(*) FROM b_{name}) - {written} AS rows_pruned, {written} AS rows_written")


LOAD_REPORT = _TABLES + "\n" + "\nUNION ALL\n".join(_report(n, True) for n in TABLE_NAMES)

STAGED_ROW_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_staged FROM {t}"
    for t in ("raw_titles", "raw_names", "raw_crew", "raw_akas", "raw_episodes", "raw_principals", "raw_ratings"))

_TITLE_CHILDREN = ("title_basics", "title_genres", "title_ratings", "title_akas", "title_episode",
                   "title_principals", "title_directors", "title_writers", "name_known_for_titles")

TRUNCATED_TITLE_TABLES = _TABLES + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM w_{t}) AS rows_before, 0 AS rows_after"
    for t in _TITLE_CHILDREN)

_ACTIONS = (
    ("title_genres", "tconst", "cascade"), ("title_ratings", "tconst", "cascade"),
    ("title_akas", "tconst", "no action"), ("title_episode", "tconst", "cascade"),
    ("title_episode", "parent_tconst", "cascade"), ("title_principals", "tconst", "cascade"),
    ("title_directors", "tconst", "no action"), ("title_writers", "tconst", "no action"),
    ("name_known_for_titles", "tconst", "cascade"),
)

VIDEO_GAME_DELETE_EFFECTS = _TABLES + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS child_table, '{col}' AS child_column, '{a}' AS on_delete, n AS referencing_rows, "
    f"{'n > 0' if a == 'no action' else 'false'} AS blocks FROM (SELECT count(*) AS n FROM w_{c} c "
    f"WHERE c.{col} IN (SELECT tconst FROM w_title_basics WHERE title_type = 'videoGame'))"
    for c, col, a in _ACTIONS)

TV_SERIES_TITLES = f"{_TABLES}\nSELECT * FROM w_title_basics WHERE title_type = 'tvSeries'"
SELF_CREDITS = f"{_TABLES}\nSELECT * FROM w_title_principals WHERE category = 'self'"
PEOPLE_WITHOUT_PROFESSION = f"{_TABLES}\nSELECT * FROM w_name_primary_profession WHERE primary_profession IS NULL"

RATING_AND_CREDIT_CARDINALITY = f"""{_TABLES},
r AS (SELECT t.tconst, (SELECT count(*) FROM w_title_ratings c WHERE c.tconst = t.tconst) AS n FROM w_title_basics t),
p AS (SELECT t.tconst, (SELECT count(*) FROM w_title_principals c WHERE c.tconst = t.tconst) AS n FROM w_title_basics t)
SELECT 'ratings' AS relationship, '0..1' AS expected, count(*) AS titles,
       count(*) FILTER (WHERE n = 0) AS without_child, min(n) AS min_children, max(n) AS max_children,
       count(*) FILTER (WHERE n > 1) AS over_one, count(*) FILTER (WHERE n > 1) = 0 AS holds FROM r
UNION ALL
SELECT 'principals', '0..n', count(*), count(*) FILTER (WHERE n = 0), min(n), max(n),
       count(*) FILTER (WHERE n > 1), true FROM p"""

PRINCIPALS_BATCH_BOUNDS = f"""{_TABLES},
numbered AS (SELECT tconst, ordering, row_number() OVER (ORDER BY tconst, ordering) - 1 AS pos FROM w_title_principals)
SELECT CAST(pos // 500000 AS INTEGER) AS batch_no,
       arg_min(tconst, pos) AS first_tconst, CAST(arg_min(ordering, pos) AS SMALLINT) AS first_ordering,
       arg_max(tconst, pos) AS last_tconst, CAST(arg_max(ordering, pos) AS SMALLINT) AS last_ordering,
       count(*) AS rows
FROM numbered GROUP BY 1 ORDER BY 1"""

EMPTY_COLUMN_DIFFERENCES = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, []::VARCHAR[] AS missing, []::VARCHAR[] AS extra" for n in TABLE_NAMES)


def _rule_rows() -> str:
    parts = [f"SELECT table_name, 'not_null' AS rule, column_name, nulls AS violations FROM ({NULLS_IN_NOT_NULL_COLUMNS.replace(_TABLES, '')})"]
    pk = []
    for t, cols in _PKS:
        if cols is None:
            pk.append(f"SELECT '{t}', 'primary_key', 'id', 0")
        else:
            nulls = " OR ".join(f"{c} IS NULL" for c in cols.split(","))
            pk.append(f"SELECT '{t}', 'primary_key', '{cols}', (SELECT coalesce(sum(CASE WHEN n > 1 OR has_null THEN n ELSE 0 END), 0) "
                      f"FROM (SELECT count(*) AS n, bool_or({nulls}) AS has_null FROM b_{t} GROUP BY {cols}))")
    parts += pk
    parts.append(f"SELECT table_name, 'unique', key_columns, duplicate_rows FROM ({UNIQUE_KEY_REPEATS.replace(_TABLES, '')})")
    parts.append(f"SELECT table_name, 'enum', column_name, violations FROM ({OUT_OF_DOMAIN_VALUES.replace(_TABLES, '')})")
    parts.append(f"SELECT table_name, 'max_length', column_name, too_long FROM ({LENGTH_LIMIT_VIOLATIONS.replace(_TABLES, '')})")
    for c in ("title_genres", "title_ratings"):
        parts.append(f"SELECT '{c}', 'foreign_key', 'tconst', (SELECT count(*) FROM b_{c} c WHERE {_orphan(c, 'tconst', 'title_basics', 'tconst')})")
    for t, _k, c, lo, hi in _CASTS:
        parts.append(f"SELECT '{t}', 'cast', '{c}', (SELECT count(*) FROM {t} WHERE {_int_bad(c, lo, hi)})")
    parts.append(f"SELECT 'raw_ratings', 'cast', 'averageRating', (SELECT count(*) FROM raw_ratings WHERE {_RATING_BAD})")
    return _TABLES + "\n" + "\nUNION ALL\n".join(parts)


SNAPSHOT_RULE_VIOLATIONS = _rule_rows()
