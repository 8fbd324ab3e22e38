"""DuckDB SQL stating what the jobs return, used to test them.

Simple jobs have their SQL in ``sql/<job>.sql``. Jobs that use the rank model
get theirs here: the fit is stated as least squares over population
covariances, solved by Gauss-Jordan elimination written as one CTE per pivot,
followed by the job's own query over the fitted terms. All SQL runs on DuckDB
with the input tables registered as views under their table names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

# Feature order of the rank model.
FEATURES = ("points", "goals_for", "goals_against", "win", "draw", "lose")
FIVE_FEATURES = ("points", "goals_for", "goals_against", "win", "draw")


def least_squares_sql(train: str, features=FEATURES, label: str = "rank",
                      group_cols: tuple[str, ...] = (), ridge: float = 0.0) -> str:
    """SQL giving, per group of ``train``, ``n``, ``intercept`` and ``w_<f>``
    minimizing ``(1/2n)|y - b - Xw|^2 + (ridge/2)|w|^2``."""
    k = len(features)
    g = list(group_cols)
    gsel = "".join(f"{c}, " for c in g)

    def on(a: str, b: str) -> str:
        return "".join(f"{a}.{c} = {b}.{c} AND " for c in g)

    moments = [f"count(*) AS n", f"avg({label}) AS my"]
    moments += [f"avg({f}) AS m{i}" for i, f in enumerate(features)]
    moments += [f"covar_pop({features[i]}, {features[j]}) AS c{i}_{j}"
                for i in range(k) for j in range(i, k)]
    moments += [f"covar_pop({f}, {label}) AS c{i}_y" for i, f in enumerate(features)]
    group_by = f" GROUP BY {', '.join(g)}" if g else ""
    ctes = [f"mom AS (SELECT {gsel}{', '.join(moments)} FROM ({train}) t{group_by})"]
    cells = []
    for i in range(k):
        for j in range(k + 1):
            if j == k:
                value = f"c{i}_y"
            else:
                value = f"c{min(i, j)}_{max(i, j)}" + (f" + {ridge!r}" if i == j and ridge else "")
            cells.append(f"SELECT {gsel}{i} AS i, {j} AS j, CAST({value} AS DOUBLE) AS v FROM mom")
    ctes.append(f"a0 AS ({' UNION ALL '.join(cells)})")
    for p in range(k):
        src = f"a{p}"
        ctes.append(
            f"a{p + 1} AS (SELECT {''.join(f'r.{c}, ' for c in g)}r.i, r.j, "
            f"CASE WHEN r.i = {p} THEN r.v / piv.v ELSE r.v - f.v * pr.v / piv.v END AS v "
            f"FROM {src} r "
            f"JOIN {src} piv ON {on('piv', 'r')}piv.i = {p} AND piv.j = {p} "
            f"JOIN {src} pr ON {on('pr', 'r')}pr.i = {p} AND pr.j = r.j "
            f"JOIN {src} f ON {on('f', 'r')}f.i = r.i AND f.j = {p})")
    weights = [f"max(v) FILTER (WHERE i = {i} AND j = {k}) AS w_{f}" for i, f in enumerate(features)]
    ctes.append(f"w AS (SELECT {gsel}{', '.join(weights)} FROM a{k}{group_by})")
    intercept = "mom.my - (" + " + ".join(f"w.w_{f} * mom.m{i}" for i, f in enumerate(features)) + ")"
    join = f"JOIN mom USING ({', '.join(g)})" if g else "CROSS JOIN mom"
    return (f"WITH {', '.join(ctes)} SELECT {''.join(f'w.{c}, ' for c in g)}mom.n, "
            f"{intercept} AS intercept, {', '.join(f'w.w_{f}' for f in features)} "
            f"FROM w {join}")


def complete(features=FEATURES, label: str = "rank") -> str:
    return " AND ".join(f"{c} IS NOT NULL" for c in (label, *features))


def prediction(features=FEATURES, alias: str = "m") -> str:
    return f"{alias}.intercept + " + " + ".join(f"{alias}.w_{f} * {f}" for f in features)


def clamp(x: str) -> str:
    return f"CASE WHEN {x} <= 1 THEN 1.0 WHEN {x} >= 20 THEN 20.0 ELSE {x} END"


LOADED = ("SELECT TRY_CAST(trim(season) AS INTEGER) AS season, league_id, "
          "regexp_replace(name, '^\\s+|\\s+$', '', 'g') AS name, rank, points, goals_for, "
          "goals_against, win, draw, lose FROM standing_history "
          "WHERE regexp_full_match(trim(season), '[0-9]+')")

# The rank model fitted on every complete history line, repeats counted.
RANK_MODEL_SQL = least_squares_sql(f"SELECT * FROM standing_history WHERE {complete()}")

# Terms of the rank model.
RANK_MODEL_TERMS_SQL = (
    f"WITH m AS ({RANK_MODEL_SQL}) "
    "SELECT 'intercept' AS term, intercept AS weight, n AS rows_used FROM m"
    + "".join(f" UNION ALL SELECT '{f}', w_{f}, n FROM m" for f in FEATURES))

# Terms of the five-feature model (no lose column).
FIVE_FEATURE_TERMS_SQL = (
    f"WITH m AS ({least_squares_sql(f'SELECT * FROM standing_history WHERE {complete(FIVE_FEATURES)}', FIVE_FEATURES)}) "
    "SELECT 'intercept' AS term, intercept AS weight, n AS rows_used FROM m"
    + "".join(f" UNION ALL SELECT '{f}', w_{f}, n FROM m" for f in FIVE_FEATURES))

# Ridge terms with penalty 0.1 on unscaled weights.
RIDGE_TERMS_SQL = (
    f"WITH m AS ({least_squares_sql(f'SELECT * FROM standing_history WHERE {complete()}', ridge=0.1)}) "
    "SELECT 'intercept' AS term, intercept AS weight, 1 AS iterations FROM m"
    + "".join(f" UNION ALL SELECT '{f}', w_{f}, 1 FROM m" for f in FEATURES))

# In-sample RMSE of the rank model, and divided by 20.
EVALUATE_SQL = (
    f"WITH m AS ({RANK_MODEL_SQL}) "
    f"SELECT count(*) AS rows, sqrt(avg(power({prediction()} - rank, 2))) AS rmse, "
    f"sqrt(avg(power({prediction()} - rank, 2))) / 20 AS normalized_rmse "
    f"FROM standing_history CROSS JOIN m WHERE {complete()}")

# Every complete raw line with its raw and clamped prediction.
SCORE_HISTORY_SQL = (
    f"WITH m AS ({RANK_MODEL_SQL}), s AS (SELECT h.*, {prediction()} AS raw_prediction "
    f"FROM standing_history h CROSS JOIN m WHERE {complete()}) "
    f"SELECT season, league_id, name, rank, raw_prediction, {clamp('raw_prediction')} AS predicted_rank FROM s")

# Distinct complete loaded lines scored by the rank model.
SCORED_DISTINCT = (
    f"WITH m AS ({RANK_MODEL_SQL}), u AS (SELECT DISTINCT * FROM ({LOADED}) WHERE {complete()}), "
    f"s AS (SELECT u.*, {prediction()} AS raw_prediction FROM u CROSS JOIN m), "
    f"sc AS (SELECT *, {clamp('raw_prediction')} AS predicted_rank FROM s)")

PREDICTED_TABLE_SQL = (
    f"{SCORED_DISTINCT} SELECT league_id, season, CAST(row_number() OVER (PARTITION BY league_id, season "
    "ORDER BY raw_prediction, name, rank) AS INTEGER) AS predicted_position, name, rank, raw_prediction FROM sc")

RANK_ERROR_BY_LEAGUE_SEASON_SQL = (
    f"{SCORED_DISTINCT} SELECT league_id, season, count(*) AS clubs, "
    "sqrt(avg(power(predicted_rank - rank, 2))) AS rmse, avg(abs(predicted_rank - rank)) AS mae, "
    "max(abs(predicted_rank - rank)) AS max_abs_error FROM sc GROUP BY ALL")

RANK_ERROR_BY_POSITION_SQL = (
    f"{SCORED_DISTINCT} SELECT rank, count(*) AS rows, avg(predicted_rank - rank) AS mean_error, "
    "avg(abs(predicted_rank - rank)) AS mae, sqrt(avg(power(predicted_rank - rank, 2))) AS rmse "
    "FROM sc GROUP BY ALL")

BIGGEST_SURPRISES_SQL = (
    f"{SCORED_DISTINCT}, o AS (SELECT *, predicted_rank - rank AS surprise, row_number() OVER ("
    "PARTITION BY league_id ORDER BY predicted_rank - rank DESC, season DESC, name, rank) AS place FROM sc) "
    "SELECT league_id, CAST(place AS INTEGER) AS place, season, name, rank, predicted_rank, surprise "
    "FROM o WHERE place <= 10")

RESIDUAL_OUTLIERS_SQL = (
    f"WITH m AS ({RANK_MODEL_SQL}), s AS (SELECT h.*, {prediction()} AS raw_prediction, "
    f"rank - ({prediction()}) AS residual FROM standing_history h CROSS JOIN m WHERE {complete()}), "
    "e AS (SELECT sqrt(avg(residual * residual)) AS rmse FROM s) "
    "SELECT DISTINCT season, league_id, name, rank, points, raw_prediction, residual, residual / e.rmse AS z "
    "FROM s CROSS JOIN e WHERE abs(residual) > 3 * e.rmse")

ZONE_ACCURACY_SQL = (
    f"{PREDICTED_TABLE_SQL.replace('SELECT league_id, season, CAST(row_number()', ', t AS (SELECT league_id, season, CAST(row_number()', 1)}) "
    "SELECT t.league_id, t.season, count(*) AS clubs, "
    "count(*) FILTER (WHERE rank BETWEEN 1 AND 4 AND predicted_position BETWEEN 1 AND 4) AS top_hits, "
    "count(*) FILTER (WHERE rank > l.clubs_per_season - 3 AND predicted_position > l.clubs_per_season - 3) AS bottom_hits "
    "FROM t LEFT JOIN leagues l USING (league_id) GROUP BY ALL")

SEASON_RANK_CORRELATION_SQL = (
    f"{PREDICTED_TABLE_SQL.replace('SELECT league_id, season, CAST(row_number()', ', t AS (SELECT league_id, season, CAST(row_number()', 1)}), "
    "p AS (SELECT *, rank() OVER (PARTITION BY league_id, season ORDER BY rank) "
    "+ (count(*) OVER (PARTITION BY league_id, season, rank) - 1) / 2.0 AS rp FROM t) "
    "SELECT league_id, season, count(*) AS clubs, "
    "CASE WHEN var_pop(predicted_position) > 0 AND var_pop(rp) > 0 THEN corr(predicted_position, rp) END AS spearman, "
    "count(*) FILTER (WHERE predicted_position = rank) AS exact_positions FROM p GROUP BY ALL HAVING count(*) >= 2")

_LOADED_COMPLETE = f"SELECT * FROM ({LOADED}) WHERE {complete()}"

HOLDOUT_RMSE_SQL = (
    f"WITH r AS ({_LOADED_COMPLETE}), tests AS (SELECT DISTINCT season AS s FROM r WHERE season BETWEEN 2011 AND 2023), "
    f"m AS ({least_squares_sql('SELECT tests.s, r.* FROM tests JOIN r ON r.season < tests.s', group_cols=('s',))}) "
    f"SELECT r.season, coalesce(max(m.n), 0) AS train_rows, count(*) AS test_rows, "
    f"sqrt(avg(power({prediction()} - r.rank, 2))) AS rmse, "
    f"sqrt(avg(power({clamp(prediction())} - r.rank, 2))) AS clamped_rmse "
    "FROM r JOIN tests ON r.season = tests.s LEFT JOIN m ON m.s = r.season GROUP BY r.season")

CROSS_VALIDATED_RMSE_SQL = (
    f"WITH r AS (SELECT *, CAST(season % 5 AS INTEGER) AS fold FROM ({_LOADED_COMPLETE})), "
    "folds AS (SELECT DISTINCT fold AS f FROM r), "
    f"m AS ({least_squares_sql('SELECT folds.f, r.* FROM folds JOIN r ON r.fold <> folds.f', group_cols=('f',))}) "
    f"SELECT r.fold, coalesce(max(m.n), 0) AS train_rows, count(*) AS test_rows, "
    f"sqrt(avg(power({prediction()} - r.rank, 2))) AS rmse "
    "FROM r LEFT JOIN m ON m.f = r.fold GROUP BY r.fold")


def _draw_sql(key: str, start: int, length: int, modulus: int) -> str:
    return f"(CAST(('0x' || substr(md5({key}), {start}, {length})) AS BIGINT) % {modulus})"


# The text hashed for a random line: the seed (0) and the row keys joined by ':'.
PREDICT_KEY = "'0:' || request_id"
SIMULATE_KEY = "'0:' || request_id || ':' || club_id"


RANDOM_PREDICTION_DISTRIBUTION_SQL = (
    f"WITH m AS ({RANK_MODEL_SQL}), ids AS (SELECT range AS id FROM range(7800000)), "
    "c AS (SELECT id // 10000 AS t, CAST((id // 100) % 100 AS INTEGER) AS goals_for, "
    "CAST(id % 100 AS INTEGER) AS goals_against FROM ids), "
    "d AS (SELECT *, CAST(floor((79 - sqrt(6241 - 8 * t)) / 2) AS INTEGER) AS win FROM c), "
    "e AS (SELECT *, CAST(t - (79 * win - win * win) / 2 AS INTEGER) AS draw FROM d), "
    "f AS (SELECT *, 38 - win - draw AS lose, 3 * win + draw AS points FROM e), "
    f"p AS (SELECT {clamp(prediction())} AS p FROM f CROSS JOIN m), "
    "b AS (SELECT CAST(floor(p + 0.5) AS INTEGER) AS bucket, count(*) AS n, avg(p) AS mean_prediction FROM p GROUP BY 1) "
    "SELECT CAST(k.range AS INTEGER) AS bucket, coalesce(b.n, 0) / 7800000.0 AS probability, b.mean_prediction "
    "FROM range(1, 21) k LEFT JOIN b ON b.bucket = k.range")

PREDICT_WHAT_IF_SQL = (
    f"WITH m AS ({RANK_MODEL_SQL}), r AS (SELECT DISTINCT * FROM chat_requests WHERE command = 'predict'), "
    "v AS (SELECT *, regexp_replace(club_name, '^\\s+|\\s+$', '', 'g') AS nm, "
    "(win IS NOT NULL)::INT + (draw IS NOT NULL)::INT + (lose IS NOT NULL)::INT "
    "+ (goals_for IS NOT NULL)::INT + (goals_against IS NOT NULL)::INT AS given FROM r), "
    "ok AS (SELECT * FROM v WHERE nm IS NOT NULL AND nm <> '' AND season IS NOT NULL AND given IN (0, 5)), "
    f"dr AS (SELECT *, {_draw_sql(PREDICT_KEY, 1, 15, 780)} AS t, "
    f"{_draw_sql(PREDICT_KEY, 16, 8, 100)} AS rgf, "
    f"{_draw_sql(PREDICT_KEY, 24, 8, 100)} AS rga FROM ok), "
    "dw AS (SELECT *, CAST(floor((79 - sqrt(6241 - 8 * t)) / 2) AS INTEGER) AS rw FROM dr), "
    "dd AS (SELECT *, CAST(t - (79 * rw - rw * rw) / 2 AS INTEGER) AS rd FROM dw), "
    "l AS (SELECT request_id, nm AS name, season, given = 0 AS random_stats, "
    "CAST(CASE WHEN given = 0 THEN rw ELSE win END AS INTEGER) AS win, "
    "CAST(CASE WHEN given = 0 THEN rd ELSE draw END AS INTEGER) AS draw, "
    "CAST(CASE WHEN given = 0 THEN 38 - rw - rd ELSE lose END AS INTEGER) AS lose, "
    "CAST(CASE WHEN given = 0 THEN rgf ELSE goals_for END AS INTEGER) AS goals_for, "
    "CAST(CASE WHEN given = 0 THEN rga ELSE goals_against END AS INTEGER) AS goals_against FROM dd), "
    "lp AS (SELECT *, CAST(3 * win + draw AS INTEGER) AS points, win + draw + lose <> 38 AS off_total FROM l) "
    f"SELECT request_id, name, season, random_stats, win, draw, lose, goals_for, goals_against, points, off_total, "
    f"{clamp('(' + prediction() + ')')} AS predicted_rank FROM lp CROSS JOIN m")

SIMULATE_SEASON_SQL = (
    f"WITH m AS ({RANK_MODEL_SQL}), r AS (SELECT DISTINCT request_id, coalesce(league_id, 135) AS league_id, "
    "coalesce(season, 2025) AS season FROM chat_requests WHERE command = 'simulate'), "
    "p AS (SELECT r.*, c.club_id, c.club_name AS name FROM r JOIN clubs c ON c.league_id = r.league_id "
    "AND c.in_current_season), "
    f"dr AS (SELECT *, {_draw_sql(SIMULATE_KEY, 1, 15, 780)} AS t, "
    f"CAST({_draw_sql(SIMULATE_KEY, 16, 8, 100)} AS INTEGER) AS goals_for, "
    f"CAST({_draw_sql(SIMULATE_KEY, 24, 8, 100)} AS INTEGER) AS goals_against FROM p), "
    "dw AS (SELECT *, CAST(floor((79 - sqrt(6241 - 8 * t)) / 2) AS INTEGER) AS win FROM dr), "
    "dd AS (SELECT *, CAST(t - (79 * win - win * win) / 2 AS INTEGER) AS draw FROM dw), "
    "l AS (SELECT *, CAST(38 - win - draw AS INTEGER) AS lose, CAST(3 * win + draw AS INTEGER) AS points FROM dd) "
    f"SELECT request_id, league_id, season, club_id, name, win, draw, lose, goals_for, goals_against, points, "
    f"{clamp('(' + prediction() + ')')} AS predicted_rank FROM l CROSS JOIN m")


# ---------------------------------------------------------------------------
# Feed documents and topic records, read with DuckDB's JSON functions.
# ---------------------------------------------------------------------------

def _json_int(doc: str, path: str, sql_type: str = "INTEGER") -> str:
    return (f"CASE WHEN json_type({doc}, '{path}') IN ('UBIGINT', 'BIGINT') "
            f"THEN TRY_CAST(json_extract_string({doc}, '{path}') AS {sql_type}) END")


def _trimmed(text: str) -> str:
    return f"regexp_replace({text}, '^\\s+|\\s+$', '', 'g')"


def _season(doc: str) -> str:
    s = f"trim(json_extract_string({doc}, '$.parameters.season'))"
    return f"CASE WHEN regexp_full_match({s}, '[0-9]+') THEN TRY_CAST({s} AS INTEGER) END"


def _entry_fields(e: str) -> str:
    rank = _json_int(e, "$.rank")
    return (f"{_trimmed(f'json_extract_string({e}, {chr(39)}$.team.name{chr(39)})')} AS name, "
            f"CASE WHEN {rank} <> 0 THEN {rank} END AS rank, "
            f"{_json_int(e, '$.points')} AS points, {_json_int(e, '$.all.played')} AS played, "
            f"{_json_int(e, '$.all.win')} AS win, {_json_int(e, '$.all.draw')} AS draw, "
            f"{_json_int(e, '$.all.lose')} AS lose, {_json_int(e, '$.all.goals.for')} AS goals_for, "
            f"{_json_int(e, '$.all.goals.against')} AS goals_against")


_FEED_TIME = ("CASE WHEN regexp_full_match(received_at, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}\\.\\d{3}Z') "
              "OR regexp_full_match(received_at, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') "
              "THEN TRY_CAST(replace(replace(received_at, 'T', ' '), 'Z', '') AS TIMESTAMP) END")

# One row per non-null entry of each group of each response element of POST documents.
FEED_ROWS_SQL = (
    "WITH f AS (SELECT fetch_id, received_at, body FROM feed_fetches "
    "WHERE method = 'POST' AND json_valid(body)), "
    f"h AS (SELECT fetch_id, {_FEED_TIME} AS received_at, {_season('body')} AS season, body FROM f), "
    "r AS (SELECT fetch_id, received_at, season, json_extract(body, '$.response[' || ri || ']') AS resp "
    "FROM h, range(CAST(CASE WHEN json_type(body, '$.response') = 'ARRAY' "
    "THEN json_array_length(body, '$.response') ELSE 0 END AS BIGINT)) t(ri)), "
    f"g AS (SELECT fetch_id, received_at, season, {_json_int('resp', '$.league.id', 'BIGINT')} AS league_id, "
    "gi, json_extract(resp, '$.league.standings[' || gi || ']') AS grp "
    "FROM r, range(CAST(CASE WHEN json_type(resp, '$.league.standings') = 'ARRAY' "
    "THEN json_array_length(resp, '$.league.standings') ELSE 0 END AS BIGINT)) t(gi)), "
    "e AS (SELECT fetch_id, received_at, season, league_id, gi, ei, json_extract(grp, '$[' || ei || ']') AS entry "
    "FROM g, range(CAST(CASE WHEN json_type(grp) = 'ARRAY' THEN json_array_length(grp) ELSE 0 END AS BIGINT)) t(ei)) "
    "SELECT fetch_id, CAST(gi + 1 AS INTEGER) AS group_no, CAST(ei + 1 AS INTEGER) AS position, "
    f"received_at, league_id, season, {_entry_fields('entry')} "
    "FROM e WHERE json_type(entry) <> 'NULL'")

_EVENT_TIME = ("CASE WHEN regexp_full_match(ts, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{3})?Z') "
               "THEN TRY_CAST(replace(replace(ts, 'T', ' '), 'Z', '') AS TIMESTAMP) END")

# Topic records holding a standing object, flattened.
EVENT_ROWS_SQL = (
    "WITH t AS (SELECT msg_partition, msg_offset, msg_time, decode(value) AS s FROM standing_events "
    "WHERE value IS NOT NULL), "
    "v AS (SELECT *, json_extract_string(s, '$.\"@timestamp\"') AS ts, "
    "json_extract(s, '$.response.league.standings') AS st FROM t "
    "WHERE json_valid(s) AND json_type(s, '$.response.league.standings') = 'OBJECT') "
    f"SELECT msg_partition, msg_offset, msg_time, {_EVENT_TIME} AS received_at, "
    f"{_json_int('s', '$.response.league.id', 'BIGINT')} AS league_id, {_season('s')} AS season, "
    f"{_entry_fields('st')} FROM v")

_SCORABLE = "name IS NOT NULL AND " + " AND ".join(f"{f} IS NOT NULL" for f in FEATURES)

INGEST_FEED_SQL = FEED_ROWS_SQL

FEED_QUALITY_SQL = (
    "WITH d AS (SELECT CAST(" + _FEED_TIME + " AS DATE) AS day, "
    "CASE WHEN method IS DISTINCT FROM 'POST' THEN 'not_post' "
    "WHEN NOT json_valid(body) THEN 'invalid_json' "
    "WHEN (json_type(body, '$.errors') = 'OBJECT' AND len(json_keys(body, '$.errors')) > 0) "
    "OR (json_type(body, '$.errors') = 'ARRAY' AND json_array_length(body, '$.errors') > 0) THEN 'api_error' "
    "WHEN json_type(body, '$.response') IS NULL OR json_type(body, '$.response') = 'NULL' "
    "OR (json_type(body, '$.response') = 'ARRAY' AND json_array_length(body, '$.response') = 0) "
    "THEN 'empty_response' ELSE 'ok' END AS status FROM feed_fetches) "
    "SELECT day, status, count(*) AS records FROM d GROUP BY ALL")

REJECT_EVENTS_SQL = (
    "WITH t AS (SELECT msg_partition, msg_offset, msg_time, value, decode(value) AS s FROM standing_events), "
    f"ok AS ({EVENT_ROWS_SQL}) "
    "SELECT t.msg_partition, t.msg_offset, t.msg_time, "
    "CASE WHEN t.value IS NULL THEN 'null_value' WHEN ok.msg_offset IS NULL THEN 'invalid_json' "
    "ELSE 'bad_field' END AS reason, t.s AS value_text "
    "FROM t LEFT JOIN ok USING (msg_partition, msg_offset) "
    f"WHERE ok.msg_offset IS NULL OR NOT ({' AND '.join('ok.' + c + ' IS NOT NULL' for c in ('name',) + FEATURES)})")

SCORED_EVENTS_SQL = (
    f"WITH m AS ({RANK_MODEL_SQL}), e AS ({EVENT_ROWS_SQL}) "
    f"SELECT msg_partition, msg_offset, received_at, league_id, season, name, rank, "
    f"{clamp('(' + prediction() + ')')} AS predicted_rank, goals_for, goals_against, win, draw, lose "
    f"FROM e CROSS JOIN m WHERE {_SCORABLE}")

COMPARE_RANKS_SQL = (
    f"WITH s AS ({SCORED_EVENTS_SQL}) SELECT msg_partition, msg_offset, league_id, season, name, rank, "
    "predicted_rank, predicted_rank - rank AS rank_error, abs(predicted_rank - rank) AS abs_error "
    "FROM s WHERE rank IS NOT NULL")

BACKFILL_SQL = (
    f"WITH m AS ({RANK_MODEL_SQL}), e AS ({FEED_ROWS_SQL}), s AS (SELECT e.*, {prediction()} AS raw_prediction "
    f"FROM e CROSS JOIN m WHERE {_SCORABLE}) "
    "SELECT fetch_id, group_no, position, received_at, league_id, season, name, rank, raw_prediction, "
    f"{clamp('raw_prediction')} AS predicted_rank FROM s")

FETCH_FRESHNESS_SQL = (
    f"WITH r AS (SELECT * FROM ({FEED_ROWS_SQL}) WHERE league_id IS NOT NULL AND season IS NOT NULL "
    "AND received_at IS NOT NULL), "
    "f AS (SELECT league_id, season, fetch_id, received_at, count(*) FILTER (WHERE group_no = 1) AS clubs, "
    "max(played) FILTER (WHERE group_no = 1) AS max_played FROM r GROUP BY ALL) "
    "SELECT league_id, season, count(*) AS fetches, min(received_at) AS first_at, max(received_at) AS last_at, "
    "arg_max(fetch_id, (received_at, fetch_id)) AS latest_fetch_id, "
    "arg_max(clubs, (received_at, fetch_id)) AS latest_clubs, "
    "arg_max(max_played, (received_at, fetch_id)) AS latest_max_played FROM f GROUP BY ALL")

_ANALYZE_TARGETS = (
    "SELECT request_id, received_at, coalesce(league_id, 135) AS league_id, "
    "CAST(unnest(CASE WHEN season IS NULL THEN range(2011, 2024) WHEN season BETWEEN 2011 AND 2023 "
    "THEN [season] ELSE [] END) AS INTEGER) AS season "
    "FROM (SELECT DISTINCT * FROM chat_requests WHERE command = 'analyze')")

ANALYZE_SEASONS_SQL = (
    f"WITH m AS ({RANK_MODEL_SQL}), rows AS ({FEED_ROWS_SQL}), t AS ({_ANALYZE_TARGETS}), "
    "heads AS (SELECT DISTINCT league_id, season, fetch_id, received_at FROM rows "
    "WHERE league_id IS NOT NULL AND season IS NOT NULL AND received_at IS NOT NULL), "
    "pick AS (SELECT t.request_id, t.league_id, t.season, h.fetch_id FROM t JOIN heads h "
    "ON h.league_id = t.league_id AND h.season = t.season AND h.received_at <= timezone('UTC', t.received_at) "
    "QUALIFY row_number() OVER (PARTITION BY t.request_id, t.season ORDER BY h.received_at DESC, h.fetch_id DESC) = 1) "
    "SELECT p.request_id, p.league_id, p.season, p.fetch_id, r.position, r.name, r.rank, "
    f"{clamp('(' + prediction() + ')')} AS predicted_rank, r.goals_for, r.goals_against, r.win, r.draw, r.lose "
    "FROM pick p JOIN rows r ON r.fetch_id = p.fetch_id AND r.league_id = p.league_id AND r.season = p.season "
    f"CROSS JOIN m WHERE r.group_no = 1 AND {' AND '.join('r.' + c + ' IS NOT NULL' for c in ('name',) + FEATURES)}")

MISSING_STANDINGS_SQL = (
    f"WITH rows AS ({FEED_ROWS_SQL}), t AS ({_ANALYZE_TARGETS}), "
    "c AS (SELECT league_id, season, min(received_at) AS covered_from FROM rows "
    "WHERE league_id IS NOT NULL AND season IS NOT NULL AND received_at IS NOT NULL GROUP BY ALL) "
    "SELECT t.league_id, t.season, count(DISTINCT t.request_id) AS requests, "
    "min(t.received_at) AS first_requested_at FROM t LEFT JOIN c USING (league_id, season) "
    "WHERE c.covered_from IS NULL OR c.covered_from > timezone('UTC', t.received_at) GROUP BY ALL")

_MERGEABLE = (f"SELECT * FROM ({FEED_ROWS_SQL}) WHERE group_no = 1 AND league_id IS NOT NULL "
              "AND season IS NOT NULL AND received_at IS NOT NULL AND name IS NOT NULL")

UPSERT_CURRENT_SQL = (
    f"WITH r AS ({_MERGEABLE}) SELECT league_id, season, name, fetch_id, received_at, rank, points, played, "
    "win, draw, lose, goals_for, goals_against FROM r QUALIFY row_number() OVER (PARTITION BY league_id, season, "
    "name ORDER BY received_at DESC, fetch_id DESC, position) = 1")

STANDING_VERSIONS_SQL = (
    f"WITH r AS ({_MERGEABLE}), o AS (SELECT *, lag(fetch_id) OVER w IS NULL "
    "OR rank IS DISTINCT FROM lag(rank) OVER w OR points IS DISTINCT FROM lag(points) OVER w "
    "OR played IS DISTINCT FROM lag(played) OVER w AS opens FROM r "
    "WINDOW w AS (PARTITION BY league_id, season, name ORDER BY received_at, fetch_id, position)) "
    "SELECT league_id, season, name, received_at AS valid_from, lead(received_at) OVER (PARTITION BY "
    "league_id, season, name ORDER BY received_at, fetch_id, position) AS valid_to, fetch_id, rank, points, played "
    "FROM o WHERE opens")

LATE_EVENT_SQL = (
    f"WITH e AS ({EVENT_ROWS_SQL}) SELECT league_id, CAST(timezone('UTC', msg_time) AS DATE) AS day, "
    "count(*) AS records, count(*) FILTER (WHERE (epoch_us(timezone('UTC', msg_time)) - epoch_us(received_at)) / 1e6 > 3600) "
    "AS late_records, max((epoch_us(timezone('UTC', msg_time)) - epoch_us(received_at)) / 1e6) AS max_lag_seconds "
    "FROM e WHERE received_at IS NOT NULL GROUP BY ALL")

EVENTS_PER_HOUR_SQL = (
    f"WITH e AS ({EVENT_ROWS_SQL}) SELECT date_trunc('hour', timezone('UTC', msg_time)) AS window_start, "
    "league_id, count(*) AS records, count(DISTINCT name) AS clubs FROM e GROUP BY ALL")

LEAGUE_LOAD_SQL = (
    f"WITH e AS ({EVENT_ROWS_SQL}), c AS (SELECT league_id, count(*) AS records FROM e GROUP BY ALL) "
    "SELECT league_id, records, records / sum(records) OVER () AS share, "
    "CAST(row_number() OVER (ORDER BY records DESC, league_id ASC NULLS LAST) AS INTEGER) AS load_rank FROM c")

DEDUP_REPLAYS_SQL = (
    "SELECT arg_min(msg_partition, (msg_time, msg_partition, msg_offset)) AS msg_partition, "
    "arg_min(msg_offset, (msg_time, msg_partition, msg_offset)) AS msg_offset, min(msg_time) AS msg_time, "
    "count(*) AS copies, max(msg_time) AS last_time FROM standing_events WHERE value IS NOT NULL GROUP BY value")

LATEST_PREDICTION_SQL = (
    f"WITH m AS ({RANK_MODEL_SQL}), e AS ({EVENT_ROWS_SQL}), s AS (SELECT e.*, "
    f"{clamp('(' + prediction() + ')')} AS predicted_rank FROM e CROSS JOIN m WHERE {_SCORABLE} "
    "AND league_id IS NOT NULL AND season IS NOT NULL) "
    "SELECT league_id, season, name, msg_partition, msg_offset, received_at, rank, predicted_rank, records "
    "FROM (SELECT *, count(*) OVER (PARTITION BY league_id, season, name) AS records, row_number() OVER "
    "(PARTITION BY league_id, season, name ORDER BY received_at DESC NULLS LAST, msg_time DESC, "
    "msg_partition DESC, msg_offset DESC) AS k FROM s) WHERE k = 1")

RANK_ERROR_BY_GAMES_PLAYED_SQL = (
    f"WITH m AS ({RANK_MODEL_SQL}), e AS ({EVENT_ROWS_SQL}), s AS (SELECT e.*, "
    f"{clamp('(' + prediction() + ')')} - rank AS err FROM e CROSS JOIN m WHERE {_SCORABLE} AND rank IS NOT NULL) "
    "SELECT played, count(*) AS rows, avg(abs(err)) AS mae, sqrt(avg(err * err)) AS rmse, avg(err) AS mean_error "
    "FROM s WHERE played IS NOT NULL GROUP BY ALL")

_FULL = ", ".join(f"{f} * l.games_per_club / played AS {f}" for f in FEATURES)

SEASON_PROJECTION_SQL = (
    f"WITH m AS ({RANK_MODEL_SQL}), cur AS ({UPSERT_CURRENT_SQL}), "
    "s AS (SELECT c.league_id, c.season, c.name, c.rank, c.played, c.points AS points_now, " + _FULL + " "
    "FROM cur c JOIN leagues l USING (league_id) WHERE c.played > 0 AND "
    + " AND ".join(f"c.{f} IS NOT NULL" for f in FEATURES) + "), "
    f"p AS (SELECT s.*, {prediction()} AS raw_prediction FROM s CROSS JOIN m) "
    "SELECT league_id, season, CAST(row_number() OVER (PARTITION BY league_id, season ORDER BY raw_prediction, name) AS INTEGER) "
    "AS predicted_position, name, rank, played, points_now AS points, raw_prediction, "
    f"{clamp('raw_prediction')} AS predicted_rank FROM p")

API_ERROR_SUMMARY_SQL = (
    "WITH d AS (SELECT " + _FEED_TIME + " AS got_at, body FROM feed_fetches WHERE method = 'POST' "
    "AND json_valid(body) AND json_type(body, '$.errors') = 'OBJECT'), "
    "k AS (SELECT got_at, body, unnest(json_keys(body, '$.errors')) AS error_field FROM d) "
    "SELECT error_field, count(*) AS records, "
    "count(DISTINCT json_extract_string(json_extract(body, '$.errors'), '$.\"' || error_field || '\"')) AS messages, "
    "min(got_at) AS first_at, max(got_at) AS last_at FROM k GROUP BY ALL")

CLUB_HISTORY_BY_ID_SQL = (
    "WITH raw AS (SELECT DISTINCT TRY_CAST(trim(season) AS INTEGER) AS season, league_id, name AS raw_name, "
    "rank, points, goals_for, goals_against, win, draw, lose FROM standing_history "
    "WHERE regexp_full_match(trim(season), '[0-9]+')), "
    "names AS (" + (SQL_DIR / "resolve_club_names.sql").read_text().split("\n", 1)[1] + "), "
    "m AS (SELECT r.*, n.club_id FROM raw r JOIN names n ON n.league_id = r.league_id "
    "AND n.raw_name = r.raw_name WHERE n.status = 'matched') "
    "SELECT m.club_id, c.league_id, c.club_name, count(DISTINCT m.season) AS seasons, min(m.rank) AS best_rank, "
    "max(m.rank) AS worst_rank, avg(m.rank) AS mean_rank, count(DISTINCT m.raw_name) AS spellings "
    "FROM m JOIN clubs c USING (club_id) GROUP BY m.club_id, c.league_id, c.club_name")

COMBINED_PREDICTION_FEED_SQL = (
    f"SELECT 'stream' AS source, league_id, season, name, rank, predicted_rank, win, draw, lose, goals_for, goals_against "
    f"FROM ({SCORED_EVENTS_SQL}) "
    f"UNION ALL SELECT 'analyze', league_id, season, name, rank, predicted_rank, win, draw, lose, goals_for, goals_against "
    f"FROM ({ANALYZE_SEASONS_SQL}) "
    f"UNION ALL SELECT 'predict', coalesce(r.league_id, 135), p.season, p.name, NULL, p.predicted_rank, p.win, p.draw, "
    f"p.lose, p.goals_for, p.goals_against FROM ({PREDICT_WHAT_IF_SQL}) p "
    "JOIN (SELECT DISTINCT request_id, league_id FROM chat_requests WHERE command = 'predict') r USING (request_id) "
    f"UNION ALL SELECT 'simulate', league_id, season, name, NULL, predicted_rank, win, draw, lose, goals_for, goals_against "
    f"FROM ({SIMULATE_SEASON_SQL})")

# --- Jobs that join the feed, the requests and the history ---

LIVE_FEED_SQL = (
    f"WITH m AS ({RANK_MODEL_SQL}), e AS ({FEED_ROWS_SQL}) "
    "SELECT fetch_id, group_no, position, received_at, league_id, season, name, rank, "
    f"{clamp('(' + prediction() + ')')} AS predicted_rank, goals_for, goals_against, win, draw, lose "
    f"FROM e CROSS JOIN m WHERE {_SCORABLE}")

CHAT_ANSWERS_SQL = (
    "SELECT 'analyze' AS command, request_id, season, CAST(position AS BIGINT) AS entry, league_id, name, rank, predicted_rank, "
    f"goals_for, goals_against, win, draw, lose FROM ({ANALYZE_SEASONS_SQL}) "
    "UNION ALL SELECT 'predict', p.request_id, p.season, 0, coalesce(r.league_id, 135), p.name, NULL, p.predicted_rank, "
    f"p.goals_for, p.goals_against, p.win, p.draw, p.lose FROM ({PREDICT_WHAT_IF_SQL}) p "
    "JOIN (SELECT DISTINCT request_id, league_id FROM chat_requests WHERE command = 'predict') r USING (request_id) "
    "UNION ALL SELECT 'simulate', request_id, season, club_id, league_id, name, NULL, predicted_rank, "
    f"goals_for, goals_against, win, draw, lose FROM ({SIMULATE_SEASON_SQL})")

# Days since 1970 from which lines count, and the lines that each day's model is fitted on.
_DAYS = "SELECT DISTINCT CAST(floor(epoch(msg_time) / 86400) AS INTEGER) AS day FROM standing_events"
_DAY_LINES = (
    "SELECT 0 AS since, rank, points, goals_for, goals_against, win, draw, lose FROM standing_history UNION ALL "
    "SELECT CAST(ceil(epoch(landed_at) / 86400) AS INTEGER), rank, points, goals_for, goals_against, win, draw, lose FROM history_additions")
_DAY_MODELS = least_squares_sql(f"SELECT d.day, l.* FROM ({_DAYS}) d JOIN ({_DAY_LINES}) l ON l.since <= d.day WHERE {complete()}",
                                group_cols=("day",))

REFITTED_SCORES_SQL = (
    f"WITH m AS ({_DAY_MODELS}), e AS (SELECT *, CAST(floor(epoch(msg_time) / 86400) AS INTEGER) AS day FROM ({EVENT_ROWS_SQL})) "
    "SELECT msg_partition, msg_offset, msg_time, league_id, season, name, rank, n AS training_rows, "
    f"{clamp('(' + prediction() + ')')} AS predicted_rank FROM e JOIN m USING (day) WHERE {_SCORABLE}")

_TRIMMED = "regexp_replace({}, '^\\s+|\\s+$', '', 'g')"
_SINGLE_NAMES = (
    "SELECT league_id, k, min(club_id) AS club_id FROM ("
    f"SELECT league_id, club_id, lower({_TRIMMED.format('club_name')}) AS k FROM clubs UNION "
    f"SELECT league_id, club_id, lower({_TRIMMED.format('short_name')}) FROM clubs) GROUP BY ALL HAVING count(DISTINCT club_id) = 1")
_FEATURES_KNOWN = " AND ".join(f"{f} IS NOT NULL" for f in FEATURES)
_KNOWN_CLUB = f"JOIN names c ON c.league_id = {{0}}.league_id AND c.k = lower({_TRIMMED.format('{0}.name')})"

FORECAST_SQL = (
    f"WITH m AS ({RANK_MODEL_SQL}), names AS ({_SINGLE_NAMES}), h AS (SELECT DISTINCT * FROM ({LOADED}) WHERE {_FEATURES_KNOWN}), "
    f"p AS (SELECT c.club_id, count(DISTINCT season) AS seasons, {', '.join(f'avg({f}) AS {f}' for f in FEATURES)} "
    f"FROM h {_KNOWN_CLUB.format('h')} GROUP BY c.club_id), "
    f"s AS (SELECT u.league_id, u.club_id, u.club_name AS name, coalesce(p.seasons, 0) AS seasons, p.points AS expected_points, "
    f"{prediction()} AS raw_prediction FROM clubs u LEFT JOIN p USING (club_id) CROSS JOIN m WHERE u.in_current_season) "
    "SELECT *, CAST(row_number() OVER (PARTITION BY league_id ORDER BY raw_prediction NULLS LAST, club_id) AS INTEGER) AS predicted_position FROM s")

HISTORY_LINES_SQL = (
    f"WITH names AS ({_SINGLE_NAMES}), r AS (SELECT * FROM ({FEED_ROWS_SQL}) WHERE group_no = 1 AND received_at IS NOT NULL), "
    "f AS (SELECT league_id, season, fetch_id FROM r JOIN leagues USING (league_id) WHERE season IS NOT NULL "
    "GROUP BY league_id, season, fetch_id, received_at HAVING bool_and(coalesce(played = games_per_club, false)) "
    "QUALIFY row_number() OVER (PARTITION BY league_id, season ORDER BY received_at DESC, fetch_id DESC) = 1), "
    f"t AS (SELECT r.*, c.club_id FROM r JOIN f USING (league_id, season, fetch_id) {_KNOWN_CLUB.format('r')} "
    f"WHERE rank IS NOT NULL AND {_FEATURES_KNOWN} QUALIFY row_number() OVER (PARTITION BY r.league_id, season, c.club_id ORDER BY position) = 1), "
    f"h AS (SELECT DISTINCT h.league_id, season, c.club_id FROM ({LOADED}) h {_KNOWN_CLUB.format('h')} WHERE {_FEATURES_KNOWN}) "
    "SELECT season, league_id, club_id, name, rank, points, goals_for, goals_against, win, draw, lose, fetch_id "
    "FROM t ANTI JOIN h USING (league_id, season, club_id)")

_FINAL_FETCHES = (
    "SELECT league_id, season, fetch_id FROM r JOIN leagues USING (league_id) WHERE season IS NOT NULL AND received_at IS NOT NULL "
    "GROUP BY league_id, season, fetch_id, received_at HAVING bool_and(coalesce(played = games_per_club, false)) "
    "QUALIFY row_number() OVER (PARTITION BY league_id, season ORDER BY received_at DESC, fetch_id DESC) = 1")
_COMPARED = ("rank", *FEATURES)

# Clubs of the last final tables beside their distinct history lines.
RECONCILE_SQL = f"""
WITH names AS ({_SINGLE_NAMES}), r AS (SELECT * FROM ({FEED_ROWS_SQL}) WHERE group_no = 1), f AS ({_FINAL_FETCHES}),
t AS (SELECT r.*, c.club_id FROM r JOIN f USING (league_id, season, fetch_id) {_KNOWN_CLUB.format("r")}
      QUALIFY row_number() OVER (PARTITION BY r.league_id, season, c.club_id ORDER BY position) = 1),
h AS (SELECT h.*, c.club_id FROM (SELECT DISTINCT * FROM ({LOADED})) h SEMI JOIN f USING (league_id, season) {_KNOWN_CLUB.format("h")}),
pairs AS (SELECT league_id, season, club_id, t.position IS NOT NULL AS landed, h.name IS NOT NULL AS known,
                 {", ".join(f"t.position IS NOT NULL AND h.name IS NOT NULL AND t.{c} IS NOT NULL AND t.{c} IS DISTINCT FROM h.{c} AS d_{c}" for c in _COMPARED)}
          FROM t FULL JOIN h USING (league_id, season, club_id)),
clubs_compared AS (SELECT league_id, season, club_id, bool_or(landed) AS landed, count(*) FILTER (WHERE known) AS history_lines,
                          list_filter([{", ".join(f"CASE WHEN bool_or(d_{c}) THEN '{c}' END" for c in _COMPARED)}], lambda x: x IS NOT NULL) AS differences
                   FROM pairs GROUP BY ALL)
SELECT league_id, season, club_id, fetch_id,
       CASE WHEN history_lines = 0 THEN 'only_feed' WHEN NOT landed THEN 'only_history'
            WHEN len(differences) > 0 THEN 'differs' ELSE 'same' END AS status, history_lines, differences
FROM clubs_compared JOIN f USING (league_id, season)"""

# Every earlier line of the league is compared with every latest standing.
SIMILAR_SEASONS_SQL = f"""
WITH r AS (SELECT * FROM ({FEED_ROWS_SQL}) WHERE group_no = 1), l AS ({FETCH_FRESHNESS_SQL}),
s AS (SELECT r.*, win + draw + lose AS games FROM r JOIN l ON r.league_id = l.league_id AND r.season = l.season AND fetch_id = latest_fetch_id
      WHERE {_FEATURES_KNOWN} AND win + draw + lose > 0),
h AS (SELECT DISTINCT *, win + draw + lose AS games FROM ({LOADED}) WHERE {_FEATURES_KNOWN} AND win + draw + lose > 0),
d AS (SELECT s.league_id, s.season, s.position, s.name, h.season AS past_season, h.name AS past_name, h.rank AS past_rank,
             round(sqrt({" + ".join(f"pow(s.{f} / s.games - h.{f} / h.games, 2)" for f in FEATURES)}), 9) AS distance
      FROM s JOIN h ON h.league_id = s.league_id AND h.season < s.season)
SELECT league_id, season, position, CAST(row_number() OVER (
         PARTITION BY league_id, season, position ORDER BY distance, past_season DESC, past_name, past_rank) AS INTEGER) AS place,
       name, past_season, past_name, past_rank, distance
FROM d QUALIFY place <= 5"""

RANK_ALERTS_SQL = f"""
WITH names AS ({_SINGLE_NAMES}), r AS (SELECT * FROM ({FEED_ROWS_SQL}) WHERE group_no = 1 AND received_at IS NOT NULL
                                       AND league_id IS NOT NULL AND season IS NOT NULL AND rank IS NOT NULL),
s AS (SELECT r.*, c.club_id FROM r {_KNOWN_CLUB.format("r")}
      QUALIFY row_number() OVER (PARTITION BY c.club_id, season, fetch_id ORDER BY position) = 1),
m AS (SELECT *, lag(rank) OVER (PARTITION BY club_id, season ORDER BY received_at, fetch_id) AS old_rank FROM s),
q AS (SELECT chat_id, received_at, coalesce(league_id, 135) AS league_id, club_name AS name FROM chat_requests WHERE command = 'predict'),
w AS (SELECT chat_id, c.club_id, min(received_at) AS followed_at FROM q {_KNOWN_CLUB.format("q")} GROUP BY ALL)
SELECT chat_id, club_id, season, fetch_id, club_name AS name, received_at AS moved_at, old_rank, rank AS new_rank
FROM m JOIN w USING (club_id) JOIN (SELECT club_id, club_name FROM clubs) USING (club_id)
WHERE old_rank <> rank AND followed_at <= received_at"""

# Ten bins of training values for each feature, and the live values of each week in them.
FEATURE_DRIFT_SQL = f"""
WITH train AS (
  UNPIVOT (SELECT {", ".join(FEATURES)} FROM standing_history WHERE {complete()})
  ON {", ".join(FEATURES)} INTO NAME feature VALUE v),
placed AS (SELECT *, row_number() OVER (PARTITION BY feature ORDER BY v) AS place,
                  count(*) OVER (PARTITION BY feature) AS n FROM train),
bounds AS (SELECT feature, k, v AS bound FROM placed, range(1, 10) r(k) WHERE place = (k * n + 9) // 10),
live AS (
  UNPIVOT (SELECT CAST(date_trunc('week', msg_time) AS DATE) AS week_start, {", ".join(FEATURES)}
           FROM ({EVENT_ROWS_SQL}) e WHERE league_id IS NOT NULL AND name IS NOT NULL AND {complete(label="win")})
  ON {", ".join(FEATURES)} INTO NAME feature VALUE v),
p AS (SELECT feature, bin, count(*) AS n FROM (
        SELECT feature, (SELECT count(*) FROM bounds b WHERE b.feature = t.feature AND b.bound < t.v) AS bin FROM train t)
      GROUP BY ALL),
q AS (SELECT week_start, feature, bin, count(*) AS n FROM (
        SELECT week_start, feature, (SELECT count(*) FROM bounds b WHERE b.feature = t.feature AND b.bound < t.v) AS bin FROM live t)
      GROUP BY ALL),
ends AS (SELECT feature, min(v) AS least, max(v) AS greatest, count(*) AS n FROM train GROUP BY feature),
weeks AS (SELECT week_start, feature, count(*) AS rows, avg(CAST(v < least OR v > greatest AS INT)) AS outside_share
          FROM live JOIN ends USING (feature) GROUP BY ALL),
shares AS (SELECT w.*, greatest(coalesce(p.n, 0) / e.n, 0.0001) AS p, greatest(coalesce(q.n, 0) / w.rows, 0.0001) AS q
           FROM weeks w JOIN ends e USING (feature) CROSS JOIN range(10) r(bin)
           LEFT JOIN p ON p.feature = w.feature AND p.bin = r.bin
           LEFT JOIN q ON q.feature = w.feature AND q.week_start = w.week_start AND q.bin = r.bin)
SELECT week_start, feature, rows, sum((q - p) * ln(q / p)) AS drift, outside_share FROM shares GROUP BY ALL"""

FEED_AND_EVENT_QUERIES = {
    "live_feed_predictions": LIVE_FEED_SQL,
    "serve_chat_commands": CHAT_ANSWERS_SQL,
    "streaming_rank_model_refresh": REFITTED_SCORES_SQL,
    "forecast_next_season": FORECAST_SQL,
    "history_lines_from_feed": HISTORY_LINES_SQL,
    "reconcile_history_with_feed": RECONCILE_SQL,
    "similar_past_seasons": SIMILAR_SEASONS_SQL,
    "club_rank_alerts": RANK_ALERTS_SQL,
    "api_error_summary": API_ERROR_SUMMARY_SQL,
    "club_history_by_id": CLUB_HISTORY_BY_ID_SQL,
    "combined_prediction_feed": COMBINED_PREDICTION_FEED_SQL,
    "score_request_stream": PREDICT_WHAT_IF_SQL,
    "season_projection": SEASON_PROJECTION_SQL,
    "ingest_standings_feed": INGEST_FEED_SQL,
    "ingest_standings_feed_stream": INGEST_FEED_SQL,
    "feed_quality_report": FEED_QUALITY_SQL,
    "score_standing_stream": SCORED_EVENTS_SQL,
    "backfill_feed_predictions": BACKFILL_SQL,
    "fetch_freshness": FETCH_FRESHNESS_SQL,
    "analyze_seasons": ANALYZE_SEASONS_SQL,
    "analyze_request_stream": ANALYZE_SEASONS_SQL,
    "missing_standings_for_requests": MISSING_STANDINGS_SQL,
    "upsert_current_standings": UPSERT_CURRENT_SQL,
    "standing_versions": STANDING_VERSIONS_SQL,
    "latest_prediction_per_club": LATEST_PREDICTION_SQL,
}


def reference_queries() -> dict[str, str]:
    """Job name to the SQL stating its result."""
    out = {path.stem: path.read_text() for path in sorted(SQL_DIR.glob("*.sql"))}
    out.update({
        "train_rank_model": RANK_MODEL_TERMS_SQL,
        "train_rank_model_five_features": FIVE_FEATURE_TERMS_SQL,
        "fit_rank_model_ridge": RIDGE_TERMS_SQL,
        "evaluate_rank_model": EVALUATE_SQL,
        "score_history_batch": SCORE_HISTORY_SQL,
        "predicted_table": PREDICTED_TABLE_SQL,
        "rank_error_by_league_season": RANK_ERROR_BY_LEAGUE_SEASON_SQL,
        "rank_error_by_position": RANK_ERROR_BY_POSITION_SQL,
        "biggest_surprises": BIGGEST_SURPRISES_SQL,
        "residual_outliers": RESIDUAL_OUTLIERS_SQL,
        "zone_accuracy": ZONE_ACCURACY_SQL,
        "season_rank_correlation": SEASON_RANK_CORRELATION_SQL,
        "holdout_rmse_by_season": HOLDOUT_RMSE_SQL,
        "cross_validated_rmse": CROSS_VALIDATED_RMSE_SQL,
        "random_prediction_distribution": RANDOM_PREDICTION_DISTRIBUTION_SQL,
        "predict_what_if": PREDICT_WHAT_IF_SQL,
        "simulate_season": SIMULATE_SEASON_SQL,
    })
    out.update(FEED_AND_EVENT_QUERIES)
    return out
