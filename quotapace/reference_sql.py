"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a complete query over the raw tables, registered as views
under their own names (``signups``, ``calendars`` ...). The SQL re-derives
every cleaning rule independently of the Spark code, so comparing the two
checks the cleaning, the period logic, the joins and the metrics. Reports
use their default parameters (reference date 2025-06-10).
"""

from __future__ import annotations

#: Unicode white space (RE2's \s is ASCII only).
_WS = r"[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_DM = r"(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?"
_ISO = r"(\d{4})-(\d{1,2})-(\d{1,2})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?"
_DEFAULT_AS_OF = "2025-06-10"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _key(x: str) -> str:
    return f"upper({_trim(f'coalesce({x}, {chr(39)}nan{chr(39)})')})"


def _lower_key(x: str) -> str:
    return f"replace(lower({_trim(f'coalesce({x}, {chr(39)}nan{chr(39)})')}), chr(160), ' ')"


def _ts_from(s: str, pattern: str, y: int, m: int, d: int) -> str:
    def g(i: int) -> str:
        return f"regexp_extract({s}, '^{pattern}$', {i})"

    return (f"CASE WHEN {g(y)} <> '0000' THEN "
            f"try_cast({g(y)} || '-' || lpad({g(m)}, 2, '0') || '-' || lpad({g(d)}, 2, '0') || ' ' "
            f"|| lpad(coalesce(nullif({g(4)}, ''), '0'), 2, '0') || ':' "
            f"|| coalesce(nullif({g(5)}, ''), '00') || ':' || coalesce(nullif({g(6)}, ''), '00') "
            f"AS TIMESTAMP) END")


def _event_ts(x: str) -> str:
    s = _trim(x)
    return (f"CASE WHEN regexp_full_match({s}, '{_DM}') THEN {_ts_from(s, _DM, 3, 2, 1)} "
            f"WHEN regexp_full_match({s}, '{_ISO}') THEN {_ts_from(s, _ISO, 1, 2, 3)} END")


def _cycle(ts: str) -> str:
    return f"CAST(date_trunc('month', CAST({ts} AS DATE) - INTERVAL 24 DAY) + INTERVAL 24 DAY AS DATE)"


def _dmy_date(t: str) -> str:
    p = r"(\d{1,2})/(\d{1,2})/(\d{4})"
    def g(i: int) -> str:
        return f"regexp_extract({t}, '^{p}$', {i})"

    return (f"CASE WHEN regexp_full_match({t}, '{p}') AND {g(3)} <> '0000' THEN try_cast({g(3)} "
            f"|| '-' || lpad({g(2)}, 2, '0') || '-' || lpad({g(1)}, 2, '0') AS DATE) END")


def _iso_date(t: str) -> str:
    p = r"(\d{4})-(\d{1,2})-(\d{1,2})"
    def g(i: int) -> str:
        return f"regexp_extract({t}, '^{p}$', {i})"

    return (f"CASE WHEN regexp_full_match({t}, '{p}') AND {g(1)} <> '0000' THEN try_cast({g(1)} "
            f"|| '-' || lpad({g(2)}, 2, '0') || '-' || lpad({g(3)}, 2, '0') AS DATE) END")


def _tokens(x: str) -> str:
    return (f"list_filter(list_transform(string_split(coalesce({x}, ''), ','), lambda t: {_trim('t')}), "
            f"lambda t: t <> '')")


def _strict_holidays(x: str) -> str:
    parsed = f"list_transform({_tokens(x)}, lambda t: {_dmy_date('t')})"
    return (f"CASE WHEN len(list_filter({parsed}, lambda p: p IS NULL)) = 0 THEN {parsed} "
            f"ELSE []::DATE[] END")


def _lenient_holidays(x: str) -> str:
    return f"list_filter(list_transform({_tokens(x)}, lambda t: {_dmy_date('t')}), lambda p: p IS NOT NULL)"


def _days(start: str, end: str, skip: str, exclude: str, hol: str) -> str:
    span = (f"CASE WHEN {start} <= {end} THEN list_transform(generate_series(CAST({start} AS TIMESTAMP), "
            f"CAST({end} AS TIMESTAMP), INTERVAL 1 DAY), lambda d: CAST(d AS DATE)) ELSE []::DATE[] END")
    return (f"list_filter({span}, lambda d: NOT (coalesce({skip}, false) AND dayofweek(d) = 0) "
            f"AND NOT (coalesce({exclude}, false) AND coalesce(list_contains({hol}, d), false)))")


def _numeric(x: str) -> str:
    s = _trim(x)
    return rf"CASE WHEN regexp_full_match({s}, '-?\d+(\.\d+)?') THEN CAST({s} AS DOUBLE) END"


def _nan_null(x: str) -> str:
    return f"CASE WHEN isnan({x}) THEN NULL ELSE {x} END"


_SALES_CLEAN = (
    "SELECT row_id, source_file, loaded_at, {ts} AS event_ts, {cyc} AS cycle_start, "
    "{city} AS city, {channel} AS channel, {region} AS region, {coord} AS coordinator, seller, "
    "{rev} AS revenue, volume, {vol} AS volume_num FROM (SELECT DISTINCT ON (row_id) * FROM {t})"
)


def _sales_clean(table: str) -> str:
    return _SALES_CLEAN.format(
        ts=_event_ts("event_date"), cyc=_cycle(_event_ts("event_date")), city=_key("city"),
        channel=_key("channel"), region=_key("region"), coord=_key("coordinator"),
        rev=_nan_null("revenue"), vol=_numeric("volume"), t=table)


def _prefix(as_of: str = _DEFAULT_AS_OF) -> str:
    """Clean views of every raw table, and the day counts in force on ``as_of``."""
    a = f"DATE '{as_of}'"
    return f"""
WITH
clean_signups AS ({_sales_clean('signups')}),
clean_activations AS ({_sales_clean('activations')}),
clean_cancellations AS (
  SELECT row_id, source_file, loaded_at, {_event_ts('event_date')} AS event_ts,
         {_cycle(_event_ts('event_date'))} AS cycle_start, {_key('city')} AS city,
         {_key('region')} AS region, {_key('coordinator')} AS coordinator,
         {_nan_null('volume')} AS volume
  FROM (SELECT DISTINCT ON (row_id) * FROM cancellations)),
signup_goals AS (
  SELECT row_id, {_key('city')} AS city,
         CASE WHEN {_key('channel')} = 'EXTERNO' THEN 'PAP' ELSE {_key('channel')} END AS channel,
         {_key('region')} AS region, {_key('coordinator')} AS coordinator,
         coalesce(target, 0) AS target FROM signup_targets),
activation_goals AS (
  SELECT row_id, {_key('city')} AS city,
         CASE WHEN {_key('channel')} = 'EXTERNO' THEN 'PAP' ELSE {_key('channel')} END AS channel,
         {_key('region')} AS region, {_key('coordinator')} AS coordinator,
         coalesce(target, 0) AS target FROM activation_targets),
calendar_days AS (
  SELECT *, {_days('start_date', 'end_date', 'skip_sundays', 'holiday_flag',
                   _strict_holidays('holidays'))} AS days
  FROM calendars),
day_counts AS (
  SELECT c.calendar_id,
         CASE WHEN c.calendar_id IS NULL THEN 1
              ELSE len(list_filter(c.days, lambda d: d < {a})) END AS E,
         CASE WHEN c.calendar_id IS NULL THEN 2 ELSE len(c.days) END AS T
  FROM (SELECT 1 AS one) o
  LEFT JOIN (SELECT * FROM calendar_days WHERE CAST(saved_at AS DATE) <= {a}
             ORDER BY calendar_id DESC LIMIT 1) c ON TRUE)
"""


_PREFIX = _prefix()

#: Sign-up keys of the daily matrix: as typed, in small letters.
_TYPED_SIGNUP_KEYS = (f"SELECT DISTINCT row_id, {_lower_key('channel')} AS channel, {_lower_key('region')} AS region, "
                      f"{_lower_key('coordinator')} AS coordinator FROM signups")


def city_report_sql(facts: str, goals: str, actual: str, as_of: str = _DEFAULT_AS_OF,
                    start: str = "2025-05-25", end: str = "2025-06-24") -> str:
    """A city report over ``facts`` and ``goals`` for a reference date and period."""
    return _prefix(as_of) + f""",
f AS (
  SELECT city, CASE WHEN channel = 'EXTERNO' THEN 'PAP' ELSE channel END AS channel,
         region, coordinator, seller, revenue, volume
  FROM {facts}
  WHERE event_ts BETWEEN TIMESTAMP '{start} 00:00:00' AND TIMESTAMP '{end} 00:00:00'),
agg AS (
  SELECT city, channel, region, coordinator, {actual} AS actual,
         coalesce(sum(revenue), 0) AS revenue, count(DISTINCT seller) AS sellers
  FROM f GROUP BY ALL),
r AS (
  SELECT g.row_id AS target_row_id, g.city, g.channel, g.region, g.coordinator, g.target,
         CAST(coalesce(a.actual, 0) AS BIGINT) AS actual, coalesce(a.revenue, 0) AS revenue,
         CAST(coalesce(a.sellers, 0) AS BIGINT) AS sellers, d.E, d.T
  FROM {goals} g LEFT JOIN agg a USING (city, channel, region, coordinator), day_counts d),
m AS (
  SELECT *, CASE WHEN E > 0 THEN actual / E * T END AS projection,
         revenue / CASE WHEN actual = 0 THEN 1 ELSE actual END AS avg_ticket,
         actual / CASE WHEN sellers = 0 THEN 1 ELSE sellers END AS productivity
  FROM r),
p AS (SELECT *, projection / CASE WHEN target = 0 THEN 1 ELSE target END * 100 AS attainment_pct
      FROM m)
SELECT target_row_id, city, channel, region, coordinator, target, actual, revenue, sellers,
       projection, attainment_pct, avg_ticket, productivity,
       round(productivity, 9) < round((SELECT avg(productivity) FROM p), 9) AS below_avg,
       CASE WHEN attainment_pct < 80 THEN 'red' WHEN attainment_pct < 100 THEN 'yellow'
            ELSE 'none' END AS alert
FROM p
"""


def city_totals_sql(report_sql: str, as_of: str = _DEFAULT_AS_OF) -> str:
    """The totals line over a city report statement."""
    return f"""
WITH rep AS ({report_sql}),
s AS (SELECT sum(target) AS tg, sum(actual) AS ac, sum(projection) AS pr, sum(revenue) AS rv,
             sum(sellers) AS sl FROM rep),
dc AS ({_prefix(as_of)} SELECT E, T FROM day_counts)
SELECT CAST(trunc(coalesce(tg, 0)) AS BIGINT) AS target, CAST(coalesce(ac, 0) AS BIGINT) AS actual,
       CASE WHEN E > 0 THEN CAST(trunc(coalesce(ac, 0) * T / E) AS BIGINT) END AS projection,
       CASE WHEN E > 0 THEN (CASE WHEN coalesce(tg, 0) > 0 THEN coalesce(pr, 0) / tg ELSE 0 END) * 100
       END AS attainment_pct,
       CASE WHEN coalesce(ac, 0) > 0 THEN rv / ac ELSE 0 END AS avg_ticket,
       CASE WHEN coalesce(sl, 0) > 0 THEN ac / sl ELSE 0 END AS productivity
FROM s, dc
"""


#: Sign-ups per target row with projection, ratios and bands.
SIGNUPS_BY_CITY_SQL = city_report_sql("clean_signups", "signup_goals", "count(*)")
#: Activations per target row, counting rows with a volume.
ACTIVATIONS_BY_CITY_SQL = city_report_sql("clean_activations", "activation_goals", "count(volume)")
#: Totals line of the sign-ups by city report.
SIGNUPS_BY_CITY_TOTALS_SQL = city_totals_sql(SIGNUPS_BY_CITY_SQL)
#: Totals line of the activations by city report.
ACTIVATIONS_BY_CITY_TOTALS_SQL = city_totals_sql(ACTIVATIONS_BY_CITY_SQL)


def seller_report_sql(facts: str, goal: float, as_of: str = _DEFAULT_AS_OF,
                      start: str = "2025-05-25", end: str = "2025-06-24") -> str:
    """A seller report over ``facts`` against a fixed goal, for a reference date and period."""
    return _prefix(as_of) + f""",
f AS (
  SELECT row_id, {_key('seller')} AS seller,
         CASE WHEN channel = 'EXTERNO' THEN 'PAP' ELSE channel END AS channel,
         region, coordinator, revenue
  FROM {facts}
  WHERE event_ts BETWEEN TIMESTAMP '{start} 00:00:00' AND TIMESTAMP '{end} 00:00:00'),
g AS (
  SELECT seller, channel, arg_min(region, row_id) AS region,
         arg_min(coordinator, row_id) AS coordinator, count(*) AS actual,
         coalesce(sum(revenue), 0) AS revenue
  FROM f GROUP BY seller, channel),
m AS (
  SELECT g.*, CAST({goal} AS DOUBLE) AS target,
         CASE WHEN d.E > 0 THEN g.actual / d.E * d.T END AS projection,
         g.revenue / g.actual AS avg_ticket, CAST(g.actual AS DOUBLE) AS productivity
  FROM g, day_counts d),
p AS (SELECT *, projection / {goal} * 100 AS attainment_pct FROM m)
SELECT seller, channel, region, coordinator, target, CAST(actual AS BIGINT) AS actual, revenue,
       projection, attainment_pct, avg_ticket, productivity,
       round(productivity, 9) < round((SELECT avg(productivity) FROM p), 9) AS below_avg,
       CASE WHEN attainment_pct < 80 THEN 'red' WHEN attainment_pct < 100 THEN 'yellow'
            ELSE 'none' END AS alert
FROM p
"""


#: Sign-ups per cleaned seller and channel against the fixed goal of 25.
SIGNUPS_BY_SELLER_SQL = seller_report_sql("clean_signups", 25.0)
#: Activations per cleaned seller and channel against the fixed goal of 22.
ACTIVATIONS_BY_SELLER_SQL = seller_report_sql("clean_activations", 22.0)

def cancellations_sql(as_of: str = _DEFAULT_AS_OF, start: str = "2025-05-25",
                      end: str = "2025-06-24") -> str:
    """Cancelled units per ceiling city for a reference date and period."""
    return _prefix(as_of) + f""",
lim AS (SELECT {_key('city')} AS city, coalesce(sum(target), 0) AS cancel_limit
        FROM cancel_limits GROUP BY 1),
act AS (SELECT city, coalesce(sum(volume), 0) AS actual FROM clean_cancellations
        WHERE event_ts BETWEEN TIMESTAMP '{start} 00:00:00' AND TIMESTAMP '{end} 00:00:00'
        GROUP BY city),
r AS (SELECT l.city, l.cancel_limit, coalesce(a.actual, 0) AS actual,
             CASE WHEN d.E > 0 THEN coalesce(a.actual, 0) / d.E * d.T END AS projection
      FROM lim l LEFT JOIN act a USING (city), day_counts d),
p AS (SELECT *, projection / CASE WHEN cancel_limit = 0 THEN 1 ELSE cancel_limit END * 100
             AS attainment_pct FROM r)
SELECT city, cancel_limit, actual, projection, attainment_pct,
       CASE WHEN attainment_pct > 119.99 THEN 'red' WHEN attainment_pct >= 100 THEN 'yellow'
            ELSE 'none' END AS alert
FROM p
"""


#: Cancelled units per ceiling city in the cycle containing the reference date.
CANCELLATIONS_BY_CITY_SQL = cancellations_sql()


#: Sign-up city report filter choices, from facts and targets.
SIGNUPS_FACETS_SQL = _PREFIX + """
SELECT DISTINCT dimension, value FROM (
  SELECT 'region' AS dimension, region AS value FROM clean_signups
  UNION ALL SELECT 'coordinator', coordinator FROM clean_signups
  UNION ALL SELECT 'channel', CASE WHEN channel = 'EXTERNO' THEN 'PAP' ELSE channel END
            FROM clean_signups
  UNION ALL SELECT 'region', region FROM signup_goals
  UNION ALL SELECT 'coordinator', coordinator FROM signup_goals
  UNION ALL SELECT 'channel', channel FROM signup_goals)
"""

#: Cancellation report filter choices, from the ceiling sheet only.
CANCELLATION_FACETS_SQL = f"""
SELECT DISTINCT dimension, value FROM (
  SELECT 'region' AS dimension, {_key('region')} AS value FROM cancel_limits
  UNION ALL SELECT 'coordinator', {_key('coordinator')} FROM cancel_limits)
"""

#: Clean sign-up rows, one per row_id.
INGEST_SIGNUPS_SQL = _PREFIX + "SELECT * FROM clean_signups"
#: Clean cancellation rows, one per row_id.
INGEST_CANCELLATIONS_SQL = _PREFIX + "SELECT * FROM clean_cancellations"

#: Ceiling per cleaned city.
LOAD_CANCEL_LIMITS_SQL = f"""
SELECT {_key('city')} AS city, coalesce(sum(target), 0) AS cancel_limit, count(*) AS rows
FROM cancel_limits GROUP BY 1
"""

#: Business-day counts and day list of every calendar, at its save date.
CALENDAR_SUMMARY_SQL = _PREFIX + """
SELECT calendar_id, len(days) AS total_days,
       len(list_filter(days, lambda d: d < CAST(saved_at AS DATE))) AS elapsed_days,
       len(days) - len(list_filter(days, lambda d: d < CAST(saved_at AS DATE))) AS remaining_days,
       list_transform(days, lambda d: strftime(d, '%Y-%m-%d')) AS day_list
FROM calendar_days
"""

_PREVIEW_DAYS = _days("s", "e", "skip_sundays_text = 'true'", "NOT coalesce(holiday_flag_text = 'true', false)",
                      _lenient_holidays("holidays"))

#: What-if calendar requests evaluated from their raw text.
CALENDAR_PREVIEW_SQL = f"""
WITH q AS (SELECT *, {_iso_date('start_text')} AS s, {_iso_date('end_text')} AS e,
                  CAST(requested_at AS DATE) AS a FROM calendar_previews),
d AS (SELECT *, CASE WHEN s IS NOT NULL AND e IS NOT NULL THEN {_PREVIEW_DAYS} END AS days FROM q)
SELECT preview_id, len(days) AS total_days, len(list_filter(days, lambda x: x < a)) AS elapsed_days,
       len(days) - len(list_filter(days, lambda x: x < a)) AS remaining_days,
       CASE WHEN days IS NULL THEN 'invalid dates' END AS error
FROM d
"""

#: Day counts reports use on the reference date.
REPORT_DAY_COUNTS_SQL = _PREFIX + """
SELECT calendar_id, E AS elapsed_days, T - E AS remaining_days, T AS total_days FROM day_counts
"""

#: Valid holiday dates per calendar with the strict verdict.
HOLIDAY_DATES_SQL = f"""
WITH t AS (SELECT calendar_id, list_transform({_tokens('holidays')}, lambda x: {_dmy_date('x')}) AS p
           FROM calendars)
SELECT DISTINCT calendar_id, unnest(list_filter(p, lambda x: x IS NOT NULL)) AS holiday,
       len(list_filter(p, lambda x: x IS NULL)) = 0 AS strict_ok
FROM t
"""

#: Default report windows and the containing cycle per request date.
REPORT_PERIODS_SQL = """
WITH q AS (SELECT preview_id, CAST(requested_at AS DATE) AS d FROM calendar_previews)
SELECT preview_id, d AS as_of,
       CAST(date_trunc('month', d) - INTERVAL 1 MONTH + INTERVAL 24 DAY AS DATE) AS window_start,
       CASE WHEN day(d) < 25 THEN CAST(date_trunc('month', d) + INTERVAL 23 DAY AS DATE)
            ELSE CAST(date_trunc('month', d) + INTERVAL 1 MONTH + INTERVAL 23 DAY AS DATE)
       END AS window_end,
       CAST(date_trunc('month', d - INTERVAL 24 DAY) + INTERVAL 24 DAY AS DATE) AS cycle_start,
       CAST(date_trunc('month', d - INTERVAL 24 DAY) + INTERVAL 1 MONTH + INTERVAL 23 DAY AS DATE)
         AS cycle_end
FROM q
"""

#: Sign-ups, activations, revenue and sellers per city, channel and cycle.
CITY_CYCLE_HISTORY_SQL = _PREFIX + """,
u AS (
  SELECT city, CASE WHEN channel = 'EXTERNO' THEN 'PAP' ELSE channel END AS channel, cycle_start,
         1 AS s, revenue, seller FROM clean_signups WHERE cycle_start IS NOT NULL
  UNION ALL
  SELECT city, CASE WHEN channel = 'EXTERNO' THEN 'PAP' ELSE channel END, cycle_start,
         0, NULL, NULL FROM clean_activations WHERE cycle_start IS NOT NULL)
SELECT city, channel, cycle_start, CAST(sum(s) AS BIGINT) AS signups,
       CAST(sum(1 - s) AS BIGINT) AS activations, coalesce(sum(revenue), 0) AS revenue,
       count(DISTINCT seller) AS sellers,
       CASE WHEN sum(s) > 0 THEN sum(1 - s) / sum(s) END AS activation_rate
FROM u GROUP BY ALL
"""

#: Rows loaded after their cycle closed, per source and cycle.
LATE_ROWS_BY_CYCLE_SQL = _PREFIX + """,
u AS (SELECT 'signups' AS source, * FROM (SELECT cycle_start, loaded_at, event_ts FROM clean_signups)
      UNION ALL SELECT 'activations', cycle_start, loaded_at, event_ts FROM clean_activations
      UNION ALL SELECT 'cancellations', cycle_start, loaded_at, event_ts FROM clean_cancellations)
SELECT source, cycle_start, CAST(cycle_start + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS cycle_end,
       count(*) AS rows,
       count(*) FILTER (WHERE CAST(loaded_at AS DATE) > cycle_start + INTERVAL 1 MONTH - INTERVAL 1 DAY)
         AS late_rows,
       max(datediff('day', CAST(event_ts AS DATE), CAST(loaded_at AS DATE))) AS max_delay_days
FROM u WHERE cycle_start IS NOT NULL GROUP BY source, cycle_start
"""

#: Cities whose sign-ups name several coordinators in one cycle.
COORDINATOR_CHANGES_SQL = _PREFIX + """
SELECT city, cycle_start, list_sort(list(DISTINCT coordinator)) AS coordinators, count(*) AS rows
FROM clean_signups WHERE cycle_start IS NOT NULL AND coordinator <> 'NAN'
GROUP BY city, cycle_start HAVING count(DISTINCT coordinator) >= 2
"""

#: Per city and cycle, rows counted at close and after late arrivals.
CYCLE_CLOSE_RESTATEMENT_SQL = _PREFIX + """,
g AS (SELECT city, cycle_start,
             count(*) FILTER (WHERE CAST(loaded_at AS DATE) <= cycle_start + INTERVAL 1 MONTH) AS at_close,
             count(*) AS final
      FROM clean_signups WHERE cycle_start IS NOT NULL GROUP BY city, cycle_start)
SELECT city, cycle_start, at_close, final, final - at_close AS restated,
       CASE WHEN at_close > 0 THEN (final - at_close) / at_close * 100 END AS restated_pct
FROM g
"""

#: Activations against cancelled units per city and cycle.
NET_ADDS_BY_CITY_CYCLE_SQL = _PREFIX + """,
u AS (SELECT city, cycle_start, 1 AS a, NULL::DOUBLE AS v FROM clean_activations
      WHERE cycle_start IS NOT NULL
      UNION ALL SELECT city, cycle_start, 0, volume FROM clean_cancellations
      WHERE cycle_start IS NOT NULL),
g AS (SELECT city, cycle_start, CAST(sum(a) AS BIGINT) AS activations,
             coalesce(sum(v), 0) AS cancelled FROM u GROUP BY city, cycle_start)
SELECT city, cycle_start, activations, cancelled, activations - cancelled AS net_adds,
       CASE WHEN activations > 0 THEN cancelled / activations END AS cancel_rate
FROM g
"""

#: Exact median and 90th percentile of revenue per channel and cycle.
REVENUE_PERCENTILES_BY_CHANNEL_SQL = _PREFIX + """
SELECT CASE WHEN channel = 'EXTERNO' THEN 'PAP' ELSE channel END AS channel, cycle_start,
       count(*) AS n, quantile_cont(revenue, 0.5) AS p50, quantile_cont(revenue, 0.9) AS p90
FROM clean_signups WHERE cycle_start IS NOT NULL AND revenue IS NOT NULL
GROUP BY 1, 2
"""

#: Raw rows, distinct row ids, repeats and re-exports per fact table.
DUPLICATE_ROWS_REPORT_SQL = """
WITH s AS (SELECT DISTINCT ON (row_id) * FROM signups),
a AS (SELECT DISTINCT ON (row_id) * FROM activations),
c AS (SELECT DISTINCT ON (row_id) * FROM cancellations),
counts AS (
  SELECT 'signups' AS source, (SELECT count(*) FROM signups) AS rows, (SELECT count(*) FROM s) AS d,
         (SELECT count(*) FROM (SELECT DISTINCT event_date, city, channel, region, coordinator,
                 seller, revenue, volume FROM s)) AS g
  UNION ALL
  SELECT 'activations', (SELECT count(*) FROM activations), (SELECT count(*) FROM a),
         (SELECT count(*) FROM (SELECT DISTINCT event_date, city, channel, region, coordinator,
                 seller, revenue, volume FROM a))
  UNION ALL
  SELECT 'cancellations', (SELECT count(*) FROM cancellations), (SELECT count(*) FROM c),
         (SELECT count(*) FROM (SELECT DISTINCT event_date, city, region, coordinator, volume FROM c)))
SELECT source, rows, d AS distinct_rows, rows - d AS exact_repeats, d - g AS reexports FROM counts
"""


def _title(x: str) -> str:
    return (f"array_to_string(list_transform(range(1, length({x}) + 1), lambda i: CASE WHEN i = 1 "
            f"OR NOT regexp_full_match(substr({x}, i - 1, 1), '\\p{{L}}') THEN upper(substr({x}, i, 1)) "
            f"ELSE lower(substr({x}, i, 1)) END), '')")


#: Every day of the default cycle per channel of kept sign-ups, plus the daily total line.
DAILY_SIGNUPS_BY_CHANNEL_SQL = _PREFIX + f""",
f AS (SELECT typed.channel, CAST(event_ts AS DATE) AS day, coalesce(volume_num, 0) AS v
      FROM clean_signups JOIN ({_TYPED_SIGNUP_KEYS}) typed USING (row_id)
      WHERE event_ts BETWEEN TIMESTAMP '2025-05-25 00:00:00' AND TIMESTAMP '2025-06-24 00:00:00'),
days AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2025-05-25', TIMESTAMP '2025-06-24',
                                             INTERVAL 1 DAY)) AS DATE) AS day),
ch AS (SELECT DISTINCT channel FROM f),
per AS (SELECT channel, day, sum(v) AS actual FROM f GROUP BY ALL),
tot AS (SELECT day, sum(v) AS actual FROM f GROUP BY day)
SELECT {_title('ch.channel')} AS channel, days.day, coalesce(per.actual, 0) AS actual
FROM ch CROSS JOIN days LEFT JOIN per ON per.channel = ch.channel AND per.day = days.day
UNION ALL
SELECT 'Total Realizado', days.day, coalesce(tot.actual, 0) FROM days LEFT JOIN tot USING (day)
"""

_ALIAS = "CASE WHEN channel = 'EXTERNO' THEN 'PAP' ELSE channel END"

#: Clean activation rows, one per row_id.
INGEST_ACTIVATIONS_SQL = _PREFIX + "SELECT * FROM clean_activations"

#: Both target sheets, cleaned and aliased.
LOAD_TARGETS_SQL = _PREFIX + """
SELECT 'signup' AS kind, row_id, city, channel, region, coordinator, target FROM signup_goals
UNION ALL
SELECT 'activation', row_id, city, channel, region, coordinator, target FROM activation_goals
"""

#: Activation city report filter choices, from facts and targets.
ACTIVATIONS_FACETS_SQL = _PREFIX + f"""
SELECT DISTINCT dimension, value FROM (
  SELECT 'region' AS dimension, region AS value FROM clean_activations
  UNION ALL SELECT 'coordinator', coordinator FROM clean_activations
  UNION ALL SELECT 'channel', {_ALIAS} FROM clean_activations
  UNION ALL SELECT 'region', region FROM activation_goals
  UNION ALL SELECT 'coordinator', coordinator FROM activation_goals
  UNION ALL SELECT 'channel', channel FROM activation_goals)
"""

#: Seller report filter choices per fact table.
SELLER_REPORT_FACETS_SQL = _PREFIX + f"""
SELECT DISTINCT source, dimension, value FROM (
  SELECT 'signups' AS source, 'region' AS dimension, region AS value FROM clean_signups
  UNION ALL SELECT 'signups', 'coordinator', coordinator FROM clean_signups
  UNION ALL SELECT 'signups', 'channel', {_ALIAS} FROM clean_signups
  UNION ALL SELECT 'activations', 'region', region FROM clean_activations
  UNION ALL SELECT 'activations', 'coordinator', coordinator FROM clean_activations
  UNION ALL SELECT 'activations', 'channel', {_ALIAS} FROM clean_activations)
"""

#: Daily matrix filter choices: lower-case keys of dated sign-ups.
DAILY_FACETS_SQL = _PREFIX + f""",
f AS (SELECT typed.* FROM clean_signups JOIN ({_TYPED_SIGNUP_KEYS}) typed USING (row_id)
      WHERE event_ts IS NOT NULL)
SELECT DISTINCT dimension, value FROM (
  SELECT 'region' AS dimension, region AS value FROM f
  UNION ALL SELECT 'coordinator', coordinator FROM f
  UNION ALL SELECT 'channel', channel FROM f)
"""

#: Seller spellings with the identity they belong to and its display name.
SELLER_IDENTITY_CLUSTERS_SQL = f"""
WITH cells AS (
  SELECT seller, count(*) AS n
  FROM (SELECT DISTINCT row_id, seller FROM signups UNION ALL SELECT DISTINCT row_id, seller FROM activations)
  WHERE seller IS NOT NULL GROUP BY seller),
names AS (
  SELECT DISTINCT seller, n, {_trim('name')} AS spelling
  FROM (SELECT seller, n, unnest(string_split(seller, '/')) AS name FROM cells)),
spellings AS (
  SELECT spelling, trim(regexp_replace(upper(strip_accents(spelling)), '{_WS}+', ' ', 'g')) AS seller_id,
         CAST(sum(n) AS BIGINT) AS rows,
         CAST(sum(CASE WHEN contains(seller, '/') THEN n ELSE 0 END) AS BIGINT) AS list_rows
  FROM names GROUP BY spelling)
SELECT spelling, seller_id,
       first_value(spelling) OVER (PARTITION BY seller_id ORDER BY rows DESC, spelling) AS display_name,
       rows, list_rows
FROM spellings WHERE seller_id <> ''
"""

#: First exported row's region and coordinator per cleaned seller and channel.
SELLER_FIRST_ATTRIBUTES_SQL = _PREFIX + f"""
SELECT {_key('seller')} AS seller, {_ALIAS} AS channel, min(row_id) AS first_row_id,
       arg_min(region, row_id) AS region, arg_min(coordinator, row_id) AS coordinator,
       count(*) AS rows
FROM clean_signups GROUP BY 1, 2
"""

#: Fact keys with no target row, per kind.
UNMATCHED_ACTUALS_SQL = _PREFIX + f""",
k AS (SELECT 'signup' AS kind, city, {_ALIAS} AS channel, region, coordinator, revenue
      FROM clean_signups
      UNION ALL SELECT 'activation', city, {_ALIAS}, region, coordinator, revenue
      FROM clean_activations),
g AS (SELECT 'signup' AS kind, city, channel, region, coordinator FROM signup_goals
      UNION ALL SELECT 'activation', city, channel, region, coordinator FROM activation_goals)
SELECT kind, city, channel, region, coordinator, count(*) AS rows,
       coalesce(sum(revenue), 0) AS revenue
FROM k WHERE NOT EXISTS (SELECT 1 FROM g WHERE g.kind = k.kind AND g.city = k.city
                         AND g.channel = k.channel AND g.region = k.region
                         AND g.coordinator = k.coordinator)
GROUP BY ALL
"""

#: Target rows whose key never occurs in the facts.
TARGETS_WITHOUT_ACTUALS_SQL = _PREFIX + f""",
k AS (SELECT DISTINCT 'signup' AS kind, city, {_ALIAS} AS channel, region, coordinator
      FROM clean_signups
      UNION SELECT DISTINCT 'activation', city, {_ALIAS}, region, coordinator FROM clean_activations),
g AS (SELECT 'signup' AS kind, * FROM signup_goals
      UNION ALL SELECT 'activation', * FROM activation_goals)
SELECT kind, row_id, city, channel, region, coordinator, target FROM g
WHERE NOT EXISTS (SELECT 1 FROM k WHERE g.kind = k.kind AND g.city = k.city
                  AND g.channel = k.channel AND g.region = k.region
                  AND g.coordinator = k.coordinator)
"""

#: Target keys carried by several sheet rows, per kind.
DUPLICATE_TARGET_KEYS_SQL = _PREFIX + f""",
g AS (SELECT 'signup' AS kind, s.*, upper({_trim('t.channel')}) AS raw_channel
      FROM signup_goals s JOIN signup_targets t USING (row_id)
      UNION ALL
      SELECT 'activation', s.*, upper({_trim('t.channel')})
      FROM activation_goals s JOIN activation_targets t USING (row_id))
SELECT kind, city, channel, region, coordinator, count(*) AS rows,
       list_sort(list(row_id)) AS row_ids, sum(target) AS target_sum,
       coalesce(bool_or(raw_channel = 'EXTERNO'), false) AND coalesce(bool_or(raw_channel = 'PAP'), false)
       AS raw_channels
FROM g GROUP BY ALL HAVING count(*) >= 2
"""

#: Cities with cancellations and no ceiling, or a ceiling and no cancellations.
CANCEL_LIMIT_COVERAGE_SQL = _PREFIX + f""",
l AS (SELECT {_key('city')} AS city, coalesce(sum(target), 0) AS cancel_limit
      FROM cancel_limits GROUP BY 1),
c AS (SELECT city, coalesce(sum(volume), 0) AS volume FROM clean_cancellations GROUP BY city)
SELECT coalesce(l.city, c.city) AS city, l.city IS NOT NULL AS has_limit,
       c.city IS NOT NULL AS has_cancellations, l.cancel_limit, coalesce(c.volume, 0) AS volume
FROM l FULL OUTER JOIN c ON l.city = c.city
"""

#: Business days of every cycle found in the sign-ups (no Sundays, no holidays).
CYCLE_BUSINESS_DAYS_SQL = _PREFIX + """,
c AS (SELECT DISTINCT cycle_start FROM clean_signups WHERE cycle_start IS NOT NULL),
d AS (SELECT cycle_start, CAST(cycle_start + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS cycle_end
      FROM c)
SELECT cycle_start, cycle_end,
       len(list_filter(generate_series(CAST(cycle_start AS TIMESTAMP), CAST(cycle_end AS TIMESTAMP),
                                       INTERVAL 1 DAY), lambda x: dayofweek(x) <> 0)) AS total_days,
       len(list_filter(generate_series(CAST(cycle_start AS TIMESTAMP), CAST(cycle_end AS TIMESTAMP),
                                       INTERVAL 1 DAY), lambda x: dayofweek(x) = 0)) AS sundays
FROM d
"""

#: One row per calendar and business day.
BUSINESS_DAY_TABLE_SQL = _PREFIX + """,
x AS (SELECT calendar_id, CAST(saved_at AS DATE) AS s, unnest(days) AS day,
             unnest(range(1, len(days) + 1)) AS ordinal FROM calendar_days)
SELECT calendar_id, day, day < s AS elapsed, ordinal FROM x
"""

#: The calendar saved last.
LATEST_CALENDAR_SQL = """
SELECT calendar_id, saved_at, start_date, end_date, skip_sundays, holiday_flag, holidays
FROM calendars ORDER BY calendar_id DESC LIMIT 1
"""

#: Final attainment of every sign-up target row in every cycle of the facts.
CYCLE_ATTAINMENT_HISTORY_SQL = _PREFIX + f""",
c AS (SELECT DISTINCT cycle_start FROM clean_signups WHERE cycle_start IS NOT NULL),
a AS (SELECT city, {_ALIAS} AS channel, region, coordinator, cycle_start, count(*) AS n
      FROM clean_signups WHERE cycle_start IS NOT NULL GROUP BY ALL),
r AS (SELECT g.row_id AS target_row_id, c.cycle_start, g.target, coalesce(a.n, 0) AS actual
      FROM signup_goals g CROSS JOIN c
      LEFT JOIN a ON a.city = g.city AND a.channel = g.channel AND a.region = g.region
                 AND a.coordinator = g.coordinator AND a.cycle_start = c.cycle_start),
p AS (SELECT *, actual / CASE WHEN target = 0 THEN 1 ELSE target END * 100 AS attainment_pct FROM r)
SELECT target_row_id, cycle_start, target, actual, attainment_pct,
       CASE WHEN attainment_pct < 80 THEN 'red' WHEN attainment_pct < 100 THEN 'yellow'
            ELSE 'none' END AS alert
FROM p
"""

#: Sign-ups per city and cycle, every cycle between the first and last, with growth.
CYCLE_OVER_CYCLE_GROWTH_SQL = _PREFIX + """,
n AS (SELECT city, cycle_start, count(*) AS s FROM clean_signups WHERE cycle_start IS NOT NULL
      GROUP BY ALL),
b AS (SELECT min(cycle_start) AS lo, max(cycle_start) AS hi FROM n),
m AS (SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP),
                                         INTERVAL 1 MONTH)) AS DATE) AS cycle_start FROM b),
g AS (SELECT c.city, m.cycle_start, coalesce(n.s, 0) AS signups
      FROM (SELECT DISTINCT city FROM n) c CROSS JOIN m
      LEFT JOIN n ON n.city = c.city AND n.cycle_start = m.cycle_start),
w AS (SELECT *, lag(signups) OVER (PARTITION BY city ORDER BY cycle_start) AS previous FROM g)
SELECT city, cycle_start, signups, previous, signups - previous AS change,
       CASE WHEN previous > 0 THEN (signups - previous) / previous * 100 END AS growth_pct
FROM w
"""

#: Sign-ups and revenue rolled up from city to coordinator, region and grand total.
COORDINATOR_ROLLUP_SQL = _PREFIX + """,
f AS (SELECT * FROM clean_signups
      WHERE event_ts BETWEEN TIMESTAMP '2025-05-25 00:00:00' AND TIMESTAMP '2025-06-24 00:00:00')
SELECT CAST(3 AS BIGINT) AS level, region, coordinator, city, count(*) AS rows,
       coalesce(sum(revenue), 0) AS revenue
FROM f GROUP BY region, coordinator, city
UNION ALL SELECT 2, region, coordinator, NULL, count(*), coalesce(sum(revenue), 0) FROM f
GROUP BY region, coordinator
UNION ALL SELECT 1, region, NULL, NULL, count(*), coalesce(sum(revenue), 0) FROM f GROUP BY region
UNION ALL SELECT 0, NULL, NULL, NULL, count(*), coalesce(sum(revenue), 0) FROM f
"""

#: Top ten sellers by sign-ups per cycle and channel, ties sharing a rank.
SELLER_RANKING_PER_CYCLE_SQL = _PREFIX + f""",
c AS (SELECT cycle_start, {_ALIAS} AS channel, {_key('seller')} AS seller, count(*) AS signups
      FROM clean_signups WHERE cycle_start IS NOT NULL AND {_key('seller')} <> 'NAN' GROUP BY ALL),
r AS (SELECT *, rank() OVER (PARTITION BY cycle_start, channel ORDER BY signups DESC) AS rank FROM c)
SELECT cycle_start, channel, seller, signups, rank FROM r WHERE rank <= 10
"""

#: Each seller's channel spread with the main channel.
SELLER_CHANNEL_MIX_SQL = _PREFIX + f""",
c AS (SELECT {_key('seller')} AS seller, {_ALIAS} AS channel, count(*) AS n FROM clean_signups
      WHERE {_key('seller')} <> 'NAN' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY seller ORDER BY n DESC, channel) AS k,
             sum(n) OVER (PARTITION BY seller) AS total,
             count(*) OVER (PARTITION BY seller) AS channels FROM c)
SELECT seller, CAST(total AS BIGINT) AS signups, channels, channel AS main_channel,
       n / total AS main_share
FROM r WHERE k = 1
"""

#: Sign-ups per coordinator and cycle against the sum of that coordinator's targets.
COORDINATOR_SCORECARD_SQL = _PREFIX + """,
c AS (SELECT DISTINCT cycle_start FROM clean_signups WHERE cycle_start IS NOT NULL),
t AS (SELECT coordinator, sum(target) AS target FROM signup_goals GROUP BY coordinator),
k AS (SELECT coordinator FROM t UNION
      SELECT coordinator FROM clean_signups),
a AS (SELECT coordinator, cycle_start, count(*) AS n FROM clean_signups
      WHERE cycle_start IS NOT NULL GROUP BY ALL),
r AS (SELECT k.coordinator, c.cycle_start, coalesce(t.target, 0) AS target,
             coalesce(a.n, 0) AS actual
      FROM k CROSS JOIN c LEFT JOIN t ON t.coordinator = k.coordinator
      LEFT JOIN a ON a.coordinator = k.coordinator AND a.cycle_start = c.cycle_start),
p AS (SELECT *, actual / CASE WHEN target = 0 THEN 1 ELSE target END * 100 AS attainment_pct FROM r)
SELECT coordinator, cycle_start, target, actual, attainment_pct,
       CASE WHEN attainment_pct < 80 THEN 'red' WHEN attainment_pct < 100 THEN 'yellow'
            ELSE 'none' END AS alert
FROM p
"""

#: Cumulative sign-ups and run-rate projection of each city on each business day of its cycles.
PACING_CURVE_DAILY_SQL = _PREFIX + """,
s AS (SELECT city, cycle_start, CAST(event_ts AS DATE) AS day FROM clean_signups
      WHERE cycle_start IS NOT NULL),
k AS (SELECT DISTINCT city, cycle_start FROM s),
d AS (SELECT city, cycle_start,
             CAST(unnest(generate_series(CAST(cycle_start AS TIMESTAMP),
                  CAST(cycle_start + INTERVAL 1 MONTH - INTERVAL 1 DAY AS TIMESTAMP),
                  INTERVAL 1 DAY)) AS DATE) AS day FROM k),
b AS (SELECT * FROM d WHERE dayofweek(day) <> 0),
t AS (SELECT city, cycle_start, count(*) AS total FROM b GROUP BY ALL),
x AS (SELECT b.city, b.cycle_start, b.day,
             (SELECT count(*) FROM s WHERE s.city = b.city AND s.cycle_start = b.cycle_start
              AND s.day <= b.day) AS cumulative,
             row_number() OVER (PARTITION BY b.city, b.cycle_start ORDER BY b.day) AS elapsed
      FROM b)
SELECT x.city, x.cycle_start, x.day, x.cumulative, x.elapsed, t.total,
       x.cumulative / x.elapsed * t.total AS projection
FROM x JOIN t USING (city, cycle_start)
"""

#: Undated fact rows of all three exports, with the reason.
QUARANTINED_FACT_ROWS_SQL = f"""
WITH u AS (SELECT 'signups' AS source, row_id, source_file, event_date FROM signups
           UNION ALL SELECT 'activations', row_id, source_file, event_date FROM activations
           UNION ALL SELECT 'cancellations', row_id, source_file, event_date FROM cancellations)
SELECT DISTINCT source, row_id, source_file, event_date,
       CASE WHEN event_date IS NULL OR {_trim('event_date')} = '' THEN 'missing'
            WHEN regexp_full_match({_trim('event_date')}, '{_DM}')
              OR regexp_full_match({_trim('event_date')}, '{_ISO}') THEN 'impossible'
            ELSE 'unreadable' END AS reason
FROM u WHERE ({_event_ts('event_date')}) IS NULL
"""

#: The sign-ups by city report over rows loaded by 2025-06-10 00:00.
AS_OF_LOAD_REPORT_SQL = city_report_sql("clean_signups", "signup_goals", "count(*)").replace(
    "FROM (SELECT DISTINCT ON (row_id) * FROM signups)",
    "FROM (SELECT DISTINCT ON (row_id) * FROM signups "
    "WHERE loaded_at <= TIMESTAMP '2025-06-10 00:00:00')", 1)

#: Sign-ups with re-exported copies removed, keeping each sale's first delivery.
DEDUPLICATE_REEXPORTS_SQL = """
WITH d AS (SELECT DISTINCT ON (row_id) * FROM signups),
r AS (SELECT *, row_number() OVER (PARTITION BY event_date, city, channel, region, coordinator,
                                   seller, revenue, volume ORDER BY loaded_at, row_id) AS k,
             count(*) OVER (PARTITION BY event_date, city, channel, region, coordinator,
                            seller, revenue, volume) AS copies
      FROM d)
SELECT row_id, source_file, loaded_at, event_date, city, channel, region, coordinator, seller,
       revenue, volume, copies FROM r WHERE k = 1
"""

#: Per export file: repeats, undated, unparsed, keyless and bad-volume rows.
DATE_QUALITY_BY_FILE_SQL = f"""
WITH raw AS (
  SELECT 'signups' AS source, row_id, source_file, event_date,
         city IS NULL OR channel IS NULL OR region IS NULL OR coordinator IS NULL AS null_key,
         volume IS NOT NULL AND ({_numeric('volume')}) IS NULL AS bad_volume FROM signups
  UNION ALL
  SELECT 'activations', row_id, source_file, event_date,
         city IS NULL OR channel IS NULL OR region IS NULL OR coordinator IS NULL,
         volume IS NOT NULL AND ({_numeric('volume')}) IS NULL FROM activations
  UNION ALL
  SELECT 'cancellations', row_id, source_file, event_date,
         city IS NULL OR region IS NULL OR coordinator IS NULL,
         volume IS NOT NULL AND isnan(volume) FROM cancellations),
n AS (SELECT source, source_file, count(*) AS rows FROM raw GROUP BY ALL),
d AS (SELECT DISTINCT ON (source, row_id) * FROM raw),
q AS (SELECT source, source_file, count(*) AS distinct_rows,
             count(*) FILTER (WHERE event_date IS NULL OR {_trim('event_date')} = '') AS missing_dates,
             count(*) FILTER (WHERE NOT (event_date IS NULL OR {_trim('event_date')} = '')
                              AND ({_event_ts('event_date')}) IS NULL) AS unparsed_dates,
             count(*) FILTER (WHERE null_key) AS null_keys,
             count(*) FILTER (WHERE bad_volume) AS bad_volume
      FROM d GROUP BY ALL)
SELECT source, source_file, rows, distinct_rows, missing_dates, unparsed_dates, null_keys,
       bad_volume FROM n JOIN q USING (source, source_file)
"""

#: Raw spellings behind each cleaned sign-up key.
KEY_SPELLING_AUDIT_SQL = f"""
WITH d AS (SELECT DISTINCT ON (row_id) * FROM signups),
u AS (SELECT 'city' AS dimension, city AS raw_value FROM d
      UNION ALL SELECT 'channel', channel FROM d
      UNION ALL SELECT 'region', region FROM d
      UNION ALL SELECT 'coordinator', coordinator FROM d),
c AS (SELECT dimension, raw_value, {_key('raw_value')} AS clean_value, count(*) AS rows
      FROM u GROUP BY ALL)
SELECT dimension, raw_value, clean_value, rows,
       count(*) OVER (PARTITION BY dimension, clean_value) AS spellings
FROM c
"""

def cancellation_totals_sql(report_sql: str, as_of: str = _DEFAULT_AS_OF) -> str:
    """The totals line over a cancellation report statement."""
    return f"""
WITH rep AS ({report_sql}),
s AS (SELECT sum(cancel_limit) AS lim, sum(actual) AS ac, sum(projection) AS pr FROM rep),
dc AS ({_prefix(as_of)} SELECT E, T FROM day_counts)
SELECT CAST(trunc(coalesce(lim, 0)) AS BIGINT) AS cancel_limit,
       CAST(trunc(coalesce(ac, 0)) AS BIGINT) AS actual,
       CASE WHEN E > 0 THEN CAST(trunc(coalesce(ac, 0) * T / E) AS BIGINT) END AS projection,
       CASE WHEN E > 0 THEN (CASE WHEN coalesce(lim, 0) > 0 THEN coalesce(pr, 0) / lim ELSE 0 END)
            * 100 END AS attainment_pct
FROM s, dc
"""


#: Cancelled units per ceiling city: the totals line.
CANCELLATIONS_TOTALS_SQL = cancellation_totals_sql(CANCELLATIONS_BY_CITY_SQL)


def seller_totals_sql(report_sql: str, goal: float, as_of: str = _DEFAULT_AS_OF) -> str:
    """The totals line over a seller report statement."""
    return f"""
WITH rep AS ({report_sql}),
s AS (SELECT count(*) AS n, sum(actual) AS ac, sum(projection) AS pr, sum(revenue) AS rv FROM rep),
dc AS ({_prefix(as_of)} SELECT E, T FROM day_counts)
SELECT CAST(trunc(n * {goal}) AS BIGINT) AS target, CAST(coalesce(ac, 0) AS BIGINT) AS actual,
       CASE WHEN E > 0 THEN CAST(trunc(coalesce(ac, 0) * T / E) AS BIGINT) END AS projection,
       CASE WHEN E > 0 THEN (CASE WHEN n > 0 THEN coalesce(pr, 0) / (n * {goal}) ELSE 0 END) * 100
       END AS attainment_pct,
       CASE WHEN coalesce(ac, 0) > 0 THEN rv / ac ELSE 0 END AS avg_ticket,
       CASE WHEN n > 0 THEN ac / n ELSE 0 END AS productivity
FROM s, dc
"""


#: Totals line of the sign-ups by seller report.
SIGNUPS_BY_SELLER_TOTALS_SQL = seller_totals_sql(SIGNUPS_BY_SELLER_SQL, 25.0)
#: Totals line of the activations by seller report.
ACTIVATIONS_BY_SELLER_TOTALS_SQL = seller_totals_sql(ACTIVATIONS_BY_SELLER_SQL, 22.0)

#: The merged sign-up table equals the clean ingest over the whole input.
MERGE_SIGNUPS_BY_ROW_ID_SQL = INGEST_SIGNUPS_SQL
#: The incrementally refreshed history equals the history over the whole input.
INCREMENTAL_CITY_CYCLE_REFRESH_SQL = CITY_CYCLE_HISTORY_SQL

#: Stored calendar versions: every input column and the fields a save derives.
SAVE_CALENDAR_SQL = _PREFIX + """
SELECT calendar_id, saved_at, start_date, end_date, skip_sundays, holiday_flag, holidays,
       len(days) AS total_days,
       len(list_filter(days, lambda d: d < CAST(saved_at AS DATE))) AS elapsed_days,
       len(days) - len(list_filter(days, lambda d: d < CAST(saved_at AS DATE))) AS remaining_days,
       list_transform(days, lambda d: strftime(d, '%Y-%m-%d')) AS day_list
FROM calendar_days
"""

#: City days far above the city's mean over every non-Sunday day of the twelve cycles.
DAILY_ANOMALIES_SQL = _PREFIX + """,
n AS (SELECT count(*) AS days FROM (
        SELECT unnest(generate_series(TIMESTAMP '2025-01-25', TIMESTAMP '2026-01-24',
                                      INTERVAL 1 DAY)) AS d) WHERE dayofweek(d) <> 0),
c AS (SELECT city, CAST(event_ts AS DATE) AS day, count(*) AS count FROM clean_signups
      WHERE event_ts IS NOT NULL
        AND CAST(event_ts AS DATE) BETWEEN DATE '2025-01-25' AND DATE '2026-01-24'
        AND dayofweek(CAST(event_ts AS DATE)) <> 0
      GROUP BY ALL),
s AS (SELECT city, sum(count) / (SELECT days FROM n) AS mean,
             CAST(sum(count * count) AS DOUBLE) AS s2 FROM c GROUP BY city),
st AS (SELECT city, mean, sqrt(greatest(s2 / (SELECT days FROM n) - mean * mean, 0)) AS std FROM s)
SELECT c.city, c.day, c.count, st.mean, st.std FROM c JOIN st USING (city)
WHERE c.count >= 5 AND c.count > st.mean + 3 * st.std
"""

#: One row per date that a saved calendar covers.
_MASTER_CALENDAR = """,
covered AS (SELECT calendar_id, CAST(unnest(generate_series(CAST(start_date AS TIMESTAMP), CAST(end_date AS TIMESTAMP),
                   INTERVAL 1 DAY)) AS DATE) AS day, days FROM calendar_days),
said AS (SELECT day, calendar_id, list_contains(days, day) AS open,
                first_value(list_contains(days, day)) OVER (PARTITION BY day ORDER BY calendar_id DESC) AS last FROM covered),
master AS (SELECT day, max(calendar_id) AS calendar_id, bool_or(last) AS business_day, count(*) AS calendars,
                  count(*) FILTER (open <> last) AS against FROM said GROUP BY day)
"""
MASTER_BUSINESS_CALENDAR_SQL = _PREFIX + _MASTER_CALENDAR + "SELECT * FROM master"

#: Sign-ups of the last ten business days per city and business day, and of the ten before.
CITY_MOMENTUM_SQL = _PREFIX + _MASTER_CALENDAR + """,
sold AS (SELECT city, CAST(event_ts AS DATE) AS day FROM clean_signups WHERE event_ts IS NOT NULL),
span AS (SELECT CAST(unnest(generate_series(CAST(min(day) AS TIMESTAMP), CAST(max(day) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
         FROM sold),
open_days AS (SELECT day, row_number() OVER (ORDER BY day) AS n FROM span LEFT JOIN master USING (day)
              WHERE coalesce(business_day, dayofweek(day) <> 0)),
placed AS (SELECT city, (SELECT min(n) FROM open_days o WHERE o.day >= s.day) AS n FROM sold s),
counts AS (SELECT city, n, count(*) AS c FROM placed GROUP BY ALL),
sums AS (SELECT a.city, o.day, o.n,
                (SELECT coalesce(sum(c), 0) FROM counts x WHERE x.city = a.city AND x.n BETWEEN o.n - 9 AND o.n) AS last_ten,
                (SELECT coalesce(sum(c), 0) FROM counts x WHERE x.city = a.city AND x.n BETWEEN o.n - 19 AND o.n - 10) AS previous_ten
         FROM (SELECT DISTINCT city FROM sold) a, open_days o)
SELECT city, day, CAST(CASE WHEN n >= 10 THEN last_ten END AS BIGINT) AS last_ten,
       CAST(CASE WHEN n >= 20 THEN previous_ten END AS BIGINT) AS previous_ten,
       CASE WHEN n >= 20 AND previous_ten > 0 THEN (last_ten - previous_ten) / previous_ten * 100 END AS change_pct
FROM sums
"""

#: Spells of selling days at most 14 days apart, per seller.
SELLER_ACTIVITY_SPELLS_SQL = _PREFIX + f""",
f AS (SELECT {_key('seller')} AS seller, CAST(event_ts AS DATE) AS day, revenue FROM clean_signups
      WHERE event_ts IS NOT NULL AND {_key('seller')} <> 'NAN'),
days AS (SELECT seller, day, lag(day) OVER (PARTITION BY seller ORDER BY day) AS previous FROM (SELECT DISTINCT seller, day FROM f)),
starts AS (SELECT seller, day AS spell_start, previous FROM days WHERE previous IS NULL OR day - previous > 14)
SELECT f.seller, spell_start, max(day) AS spell_end, count(DISTINCT day) AS selling_days, count(*) AS signups,
       coalesce(sum(revenue), 0) AS revenue, CAST(spell_start - any_value(previous) AS BIGINT) AS idle_before
FROM f ASOF JOIN starts s ON f.seller = s.seller AND f.day >= s.spell_start GROUP BY f.seller, spell_start
"""

#: Regions and coordinators that are missing, taken from the city's latest sale up to then.
REPAIR_MISSING_KEYS_SQL = _PREFIX + """,
facts AS (SELECT 'signups' AS source, row_id, city, event_ts, region, coordinator FROM clean_signups
          UNION ALL SELECT 'activations', row_id, city, event_ts, region, coordinator FROM clean_activations
          UNION ALL SELECT 'cancellations', row_id, city, event_ts, region, coordinator FROM clean_cancellations),
gaps AS (SELECT * FROM facts WHERE region IN ('NAN', '') OR coordinator IN ('NAN', '')),
regions AS (SELECT g.source, g.row_id, arg_max(f.row_id, (f.event_ts, f.row_id)) AS id, arg_max(f.region, (f.event_ts, f.row_id)) AS v
            FROM gaps g JOIN facts f ON f.source = g.source AND f.city = g.city AND f.event_ts <= g.event_ts
            WHERE g.city NOT IN ('NAN', '') AND g.region IN ('NAN', '') AND f.region NOT IN ('NAN', '') GROUP BY ALL),
people AS (SELECT g.source, g.row_id, arg_max(f.row_id, (f.event_ts, f.row_id)) AS id, arg_max(f.coordinator, (f.event_ts, f.row_id)) AS v
           FROM gaps g JOIN facts f ON f.source = g.source AND f.city = g.city AND f.event_ts <= g.event_ts
           WHERE g.city NOT IN ('NAN', '') AND g.coordinator IN ('NAN', '') AND f.coordinator NOT IN ('NAN', '') GROUP BY ALL)
SELECT g.source, g.row_id, g.city, g.event_ts,
       CASE WHEN g.region NOT IN ('NAN', '') THEN g.region ELSE coalesce(r.v, 'NAN') END AS region,
       CASE WHEN g.coordinator NOT IN ('NAN', '') THEN g.coordinator ELSE coalesce(p.v, 'NAN') END AS coordinator,
       r.id AS region_row_id, p.id AS coordinator_row_id
FROM gaps g LEFT JOIN regions r USING (source, row_id) LEFT JOIN people p USING (source, row_id)
"""
