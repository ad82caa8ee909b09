"""DuckDB SQL that states the results of the core queries independently of Spark.

Each constant is a complete query over views named after the input tables
(incident_records, indicator_sheets, ...). The tests run them in DuckDB and
compare the rows with the Spark jobs. They are slow single-node formulations
kept for checking, not an execution path.
"""

DECIMAL_RE = r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*"
INTEGER_RE = r"\s*[+-]?[0-9]+\s*"
ISO_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}"
US_RE = r"[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)"


def parsed_time(c: str) -> str:
    return (f"case when regexp_full_match({c}, '{ISO_RE}') then try_strptime({c}, '%Y-%m-%dT%H:%M:%S.%g') "
            f"when regexp_full_match({c}, '{US_RE}') then try_strptime({c}, '%m/%d/%Y %I:%M:%S %p') end")


def flag(c: str) -> str:
    return f"case lower({c}) when 'true' then true when 'false' then false end"


def area(c: str) -> str:
    return (f"case when regexp_full_match({c}, '{DECIMAL_RE}') "
            f"then try_cast(coalesce(nullif(regexp_extract({c}, '[+-]?[0-9]*'), ''), '0') as integer) end")


def dbl(c: str) -> str:
    return f"case when regexp_full_match({c}, '{DECIMAL_RE}') then try_cast(trim({c}) as double) end"


def code(c: str) -> str:
    return f"case when regexp_full_match({c}, '{INTEGER_RE}') then try_cast(trim({c}) as integer) end"


def contains_any(c: str, terms) -> str:
    return "coalesce(" + " or ".join(f"contains(upper({c}), '{t}')" for t in terms) + ", false)"


GUN = ("(" + contains_any("description", ("HANDGUN", "FIREARM", "RIFLE", "REVOLVER", "GUN", "SHOT", "SHOTS", "WEAPON"))
       + " or " + contains_any("primary_type", ("WEAPONS VIOLATION", "HOMICIDE", "BATTERY", "ASSAULT", "ROBBERY")) + ")")
HOMICIDE = "coalesce(upper(primary_type) = 'HOMICIDE', false)"
INJURY = ("(coalesce(upper(primary_type) = 'BATTERY', false) and "
          + contains_any("description", ("AGGRAVATED", "SHOOT", "SHOT", "HANDGUN", "FIREARM")) + ")")

LATEST_FIRST = """date desc, fetched_at desc,
    primary_type desc nulls last, description desc nulls last, location_description desc nulls last,
    arrest desc nulls last, domestic desc nulls last, beat desc nulls last, district desc nulls last,
    ward desc nulls last, community_area desc nulls last, latitude desc nulls last, longitude desc nulls last"""

CLEAN_CTE = f"""
parsed as (select *, {parsed_time('date')} as d from incident_records),
typed as (
  select cast(id as varchar) as id, d as date, fetched_at, primary_type, description, location_description,
    {flag('arrest')} as arrest, {flag('domestic')} as domestic,
    {code('beat')} as beat, {code('district')} as district, {code('ward')} as ward,
    {area('community_area')} as community_area, {dbl('latitude')} as latitude, {dbl('longitude')} as longitude
  from parsed where d is not null),
dedup_typed as (select * from typed qualify row_number() over (partition by id order by {LATEST_FIRST}) = 1),
dedup as (select * from parsed where d is not null
          qualify row_number() over (partition by id order by d desc, fetched_at desc, primary_type desc nulls last,
          description desc nulls last, arrest desc nulls last, community_area desc nulls last) = 1),
clean as (
  select id, date, primary_type, description, location_description, arrest, domestic, beat, district, ward,
    community_area, latitude, longitude,
    cast(year(date) as integer) as year, cast(month(date) as integer) as month, cast(day(date) as integer) as day,
    cast(hour(date) as integer) as hour, dayname(date) as day_of_week, cast(date_trunc('month', date) as date) as month_start,
    {GUN} as gun_related
  from dedup_typed),
flagged as (select * from clean where gun_related)"""

INDICATOR_NAMES = ("percent_households_below_poverty", "percent_aged_16_unemployed",
                   "percent_aged_25_without_high_school_diploma", "percent_aged_under_18_or_over_64",
                   "percent_of_housing_crowded", "per_capita_income", "hardship_index")

INDICATORS_CTE = """
sheet as (select body from indicator_sheets order by fetched_at desc, sheet_id desc limit 1),
sheet_lines as (select unnest(l) as line, unnest(range(1, len(l) + 1)) as pos
                from (select string_split(replace(body, chr(13), ''), chr(10)) as l from sheet)),
sheet_fields as (select pos, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) as f
                 from sheet_lines where trim(line) <> ''),
sheet_header as (select list_transform(f, lambda x: replace(lower(trim(replace(regexp_replace(x, '^"|"$', '', 'g'),
                 '""', '"'))), ' ', '_')) as h from sheet_fields where pos = 1),
sheet_rows as (select list_transform(f, lambda x: nullif(replace(regexp_replace(x, '^"|"$', '', 'g'), '""', '"'), ''))
               as f from sheet_fields where pos > 1),
indicators as (
  select * from (
    select {area_expr} as community_area, f[list_position(h, 'community_area_name')] as community_area_name,
    {indicator_exprs}
    from sheet_rows, sheet_header) where community_area is not null)""".format(
    area_expr=area("f[list_position(h, 'community_area_number')]"),
    indicator_exprs=",\n    ".join(f"{dbl(f'f[list_position(h, {chr(39)}{n}{chr(39)})]')} as {n}" for n in INDICATOR_NAMES),
)

MONTHLY_CTE = f"""
monthly as (
  select community_area, month_start, count(id) as incident_count,
    count(*) filter (where arrest) as arrests, count(*) filter (where domestic) as domestic,
    count(*) filter (where {HOMICIDE}) as fatalities, count(*) filter (where {INJURY}) as injuries
  from clean where gun_related and community_area is not null group by community_area, month_start)"""

JOINED_CTE = """
joined as (select m.*, i.community_area_name, {cols} from monthly m left join indicators i using (community_area))""".format(
    cols=", ".join(f"i.{n}" for n in INDICATOR_NAMES))

PANEL_CTE = JOINED_CTE + """,
panel as (select *, {z} from joined)""".format(
    z=",\n ".join(f"({n} - avg({n}) over ()) / (stddev_samp({n}) over () + 1e-9) as z_{n}" for n in INDICATOR_NAMES))


def _with(*ctes: str) -> str:
    return "with " + ",".join(ctes)


BASE = _with(CLEAN_CTE)
PANEL_BASE = _with(CLEAN_CTE, INDICATORS_CTE, MONTHLY_CTE, PANEL_CTE)

CLEAN_INCIDENTS = BASE + "\nselect * from clean"
FILTER_GUN_RELATED = BASE + "\nselect * from flagged"
PARSE_EVENT_TIME = f"select id, date as raw, {parsed_time('date')} as date, fetched_at from incident_records where {parsed_time('date')} is not null"
NORMALIZE_BOOLEANS = f"select id, arrest as arrest_raw, {flag('arrest')} as arrest, domestic as domestic_raw, {flag('domestic')} as domestic from incident_records"
FLAG_GUN_RELATED = f"select id, primary_type, description, {GUN} as gun_related from incident_records"
FLAG_SEVERITY = f"select id, primary_type, description, {HOMICIDE} as is_homicide, {INJURY} as is_injury from incident_records"
VALID_AREA_ROWS = f"select * from (select id, community_area as area_raw, {area('community_area')} as community_area from incident_records) where community_area is not null"
VALID_GEO_POINTS = f"select * from (select id, {dbl('latitude')} as latitude, {dbl('longitude')} as longitude, fetched_at from incident_records) where latitude is not null and longitude is not null"
CALENDAR_FEATURES = BASE + """
select id, d as date, cast(year(d) as integer) as year, cast(month(d) as integer) as month, cast(day(d) as integer) as day,
 cast(hour(d) as integer) as hour, dayname(d) as day_of_week, cast(date_trunc('month', d) as date) as month_start
from parsed where d is not null"""
DEDUP_LATEST = BASE + "\nselect id, d as date, fetched_at, primary_type, description, arrest, community_area from dedup"
CAP_ROWS = BASE + "\nselect id, d as date, fetched_at from parsed where d is not null order by d, id nulls last, fetched_at limit 250000"
MONTHLY_AREA_METRICS = _with(CLEAN_CTE, MONTHLY_CTE) + "\nselect * from monthly"
MONTHLY_TREND = BASE + "\nselect month_start, count(*) as count from flagged group by month_start order by month_start"
COUNTS_BY_HOUR = BASE + "\nselect hour, count(*) as count from flagged group by hour"
COUNTS_BY_WEEKDAY = BASE + "\nselect day_of_week, count(*) as count from flagged group by day_of_week"
INCIDENT_SUMMARY = BASE + """
select count(*) as total_incidents, count(*) filter (where arrest) as arrests, count(*) filter (where domestic) as domestic,
 max(month_start) as latest_month from flagged"""
DISTINCT_TYPES = BASE + "\nselect distinct primary_type from flagged where primary_type is not null"
TOP_INCIDENT_TYPES = BASE + """
select primary_type, count, cast(row_number() over (order by count desc, primary_type) as integer) as rank from (
 select primary_type, count(*) as count from flagged where primary_type is not null group by primary_type)
order by count desc, primary_type limit 20"""
RECENT_TREND = BASE + """
select * from (select month_start, count(*) as count from flagged group by month_start order by month_start desc limit 6)
order by month_start"""
HOTSPOT_DENSITY = BASE + """
select lat_cell, lon_cell, (lat_cell + 0.5::double) * 0.01::double as center_lat, (lon_cell + 0.5::double) * 0.01::double as center_lon, count(*) as count
from (select cast(floor(latitude / 0.01) as bigint) as lat_cell, cast(floor(longitude / 0.01) as bigint) as lon_cell
      from flagged where latitude is not null and longitude is not null) group by lat_cell, lon_cell"""
SCAN_INDICATORS = _with(INDICATORS_CTE) + "\nselect * from indicators"
JOIN_INDICATORS = _with(CLEAN_CTE, INDICATORS_CTE, MONTHLY_CTE, JOINED_CTE) + "\nselect * from joined"
AREA_MONTH_PANEL = PANEL_BASE + "\nselect * from panel"
INDICATOR_ZSCORES = _with(CLEAN_CTE, INDICATORS_CTE, MONTHLY_CTE, JOINED_CTE) + "\n" + " union all ".join(
    f"select '{n}' as indicator, count({n}) as n, avg({n}) as mean, stddev_samp({n}) as stddev from joined"
    for n in INDICATOR_NAMES)
AREA_TOTALS = PANEL_BASE + "\nselect community_area, cast(sum(incident_count) as bigint) as incident_count from panel group by community_area"
KPI_TOTALS = PANEL_BASE + """
select cast(sum(incident_count) as bigint) as total_incidents, cast(sum(injuries) as bigint) as total_injuries,
 cast(sum(fatalities) as bigint) as total_fatalities, cast(sum(arrests) as bigint) as total_arrests,
 cast(sum(domestic) as bigint) as total_domestic,
 cast(sum(incident_count) filter (where month_start = (select max(month_start) from panel)) as bigint) as last_month_incidents
from panel having count(*) > 0"""
LATEST_MONTH_SLICE = PANEL_BASE + """
select community_area, month_start, incident_count from panel where month_start = (select max(month_start) from panel)"""
LATEST_ROW_PER_AREA = PANEL_BASE + """
select community_area, month_start, incident_count from panel
qualify row_number() over (partition by community_area order by month_start desc) = 1"""
COUNT_BASED_RISK = PANEL_BASE + """,
latest as (select community_area, month_start, incident_count from panel
           qualify row_number() over (partition by community_area order by month_start desc) = 1)
select *, incident_count / (select case when max(incident_count) = 0 then 1 else max(incident_count) end from latest)
 as risk_score from latest"""
REDUCTION_SCENARIO = PANEL_BASE + """,
rows as (select community_area, month_start, incident_count, incident_count * (1 - 0 / 100.0) as adjusted_incidents
         from panel where month_start = (select max(month_start) from panel))
select *, adjusted_incidents / (select case when max(adjusted_incidents) = 0 then 1 else max(adjusted_incidents) end from rows)
 as adjusted_risk from rows"""
HIGH_RISK_LABEL = PANEL_BASE + """,
t as (select quantile_cont(incident_count, 0.75) as threshold from panel)
select community_area, month_start, incident_count, threshold, cast(incident_count >= threshold as integer) as high_risk
from panel, t"""
LAG_FEATURES = PANEL_BASE + """
select community_area, month_start, incident_count,
 coalesce(lag(incident_count, 1) over w, 0) as incident_count_lag1, coalesce(lag(incident_count, 2) over w, 0) as incident_count_lag2
from panel window w as (partition by community_area order by month_start)"""
AREA_DOMAIN = PANEL_BASE + """
select community_area from flagged where community_area is not null union select community_area from panel"""
DEFAULT_MONTH_WINDOW = PANEL_BASE + """
select greatest(min(month_start), cast(max(month_start) - interval 11 month as date)) as window_start,
 max(month_start) as window_end from panel"""

VIEWS_BASE = PANEL_BASE + """,
span as (select greatest(min(month_start), cast(max(month_start) - interval 11 month as date)) as first_month,
  max(month_start) as last_month from panel),
windows as (select r.*, date_trunc('month', coalesce(range_start, first_month)) as lo,
  last_day(coalesce(range_end, last_month)) as hi from view_requests r, span
  where coalesce(range_start <= range_end, true)),
selected as (select w.request_id, w.reduction_pct, p.* from windows w join panel p
  on p.month_start between w.lo and w.hi and (len(w.areas) = 0 or list_contains(w.areas, p.community_area))),
selected_latest as (select *, max(incident_count * (1 - coalesce(reduction_pct, 0) / 100.0::double)) over (partition by request_id) as largest
  from (select * from selected qualify month_start = max(month_start) over (partition by request_id))),
selected_incidents as (select w.request_id, w.map_mode, f.* from windows w join flagged f
  on f.month_start between w.lo and w.hi and (len(w.types) = 0 or list_contains(w.types, f.primary_type))
  and (len(w.areas) = 0 or list_contains(w.areas, f.community_area)))"""
DASHBOARD_VIEW_KPIS = VIEWS_BASE + """
select request_id, cast(sum(incident_count) as bigint) as total_incidents, cast(sum(injuries) as bigint) as total_injuries,
 cast(sum(fatalities) as bigint) as total_fatalities, cast(sum(arrests) as bigint) as total_arrests,
 cast(sum(domestic) as bigint) as total_domestic,
 (select cast(sum(l.incident_count) as bigint) from selected_latest l where l.request_id = s.request_id) as last_month_incidents
from selected s group by request_id"""
DASHBOARD_VIEW_SCENARIO = VIEWS_BASE + """
select request_id, community_area, month_start, incident_count,
 incident_count * (1 - coalesce(reduction_pct, 0) / 100.0::double) as adjusted_incidents,
 adjusted_incidents / (case when largest = 0 then 1 else largest end) as adjusted_risk from selected_latest"""
DASHBOARD_VIEW_TREND = VIEWS_BASE + """
select request_id, month_start, count(*) as count from selected_incidents group by request_id, month_start"""
DASHBOARD_VIEW_HOTSPOTS = VIEWS_BASE + """
select request_id, lat_cell, lon_cell, (lat_cell + 0.5::double) * 0.01::double as center_lat,
 (lon_cell + 0.5::double) * 0.01::double as center_lon, count(*) as count
from (select request_id, cast(floor(latitude / 0.01) as bigint) as lat_cell, cast(floor(longitude / 0.01) as bigint) as lon_cell
      from selected_incidents where latitude is not null and longitude is not null) group by request_id, lat_cell, lon_cell"""
DASHBOARD_VIEW_TOP_TYPES = VIEWS_BASE + """
select request_id, primary_type, count(*) as count,
 cast(row_number() over (partition by request_id order by count(*) desc, primary_type) as integer) as rank
from selected_incidents where primary_type is not null group by request_id, primary_type qualify rank <= 20"""
DASHBOARD_VIEW_POINTS = VIEWS_BASE + """
select request_id, id, latitude, longitude from selected_incidents
where map_mode is distinct from 'Tile (OSM)' and latitude is not null and longitude is not null"""
DASHBOARD_FILTER_OPTIONS = VIEWS_BASE + """
select (select list(distinct primary_type order by primary_type) from flagged where primary_type is not null) as type_options,
 (select list(distinct community_area order by community_area) from flagged where community_area is not null) as area_options,
 first_month as default_start, last_month as default_end from span"""

EMERGING_HOTSPOTS = BASE + """,
points as (select cast(floor(latitude / 0.01) as bigint) as lat_cell, cast(floor(longitude / 0.01) as bigint) as lon_cell,
  date_diff('month', month_start, (select max(month_start) from flagged)) as age
  from flagged where latitude is not null and longitude is not null),
cells as (select lat_cell, lon_cell, count(*) filter (where age < 12) as recent_count,
  count(*) filter (where age >= 12) as earlier_count from points where age < 24 group by lat_cell, lon_cell)
select *, recent_count - earlier_count as change, cast(row_number() over (
 order by recent_count - earlier_count desc, recent_count desc, lat_cell, lon_cell) as integer) as rank from cells"""
DASHBOARD_VIEW_AREA_MAP = VIEWS_BASE + """,
features as (select unnest(json_extract_string(body, '$.features[*].properties.area_numbe')) as area
  from (select body from boundary_documents order by fetched_at desc, doc_id desc limit 1))
select request_id, community_area, cast(sum(incident_count) as bigint) as incident_count from selected
where community_area in (select cast(area as integer) from features where area is not null) group by request_id, community_area"""
EXPLORATION_TABLES = PANEL_BASE + """,
cells as (select cast(floor(latitude / 0.01) as bigint) as y, cast(floor(longitude / 0.01) as bigint) as x
  from flagged where latitude is not null and longitude is not null)
select 'trend' as chart, strftime(month_start, '%Y-%m-%d') as bucket, count(*) as count from flagged group by all
union all (select 'type', primary_type, count(*) from flagged where primary_type is not null group by all
  order by count(*) desc, primary_type limit 20)
union all select 'hour', cast(hour as varchar), count(*) from flagged group by all
union all select 'weekday', day_of_week, count(*) from flagged group by all
union all select 'hotspot', y || ':' || x, count(*) from cells group by all
union all select 'area_total', cast(community_area as varchar), cast(sum(incident_count) as bigint) from panel group by all"""
UNION_BATCHES = "select * from incident_records union all by name select * from bulk_export_rows"
NEAR_REPEAT_INCIDENTS = BASE + """,
points as (select id, community_area, date, radians(latitude) as lat, radians(longitude) as lon
  from flagged where latitude is not null and longitude is not null)
select a.id, a.community_area, a.date, count(*) as predecessors, max(b.date) as last_before
from points a join points b on b.date < a.date and b.date >= a.date - interval 14 day
where 2 * 6371008.8 * asin(sqrt(pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2))) <= 400
group by a.id, a.community_area, a.date"""
INTAKE_RECONCILIATION = BASE + f""",
versions as (select *, row_number() over (partition by id order by {LATEST_FIRST}) as version from typed),
outcomes as (
  select fetched_at, 'unreadable_date' as outcome from parsed where d is null
  union all
  select fetched_at, case when version > 1 then 'superseded' when not {GUN} then 'not_gun_related'
    when community_area is null then 'no_area' when id is null then 'no_id' else 'counted' end from versions)
select cast(fetched_at as date) as delivered_on, outcome, count(*) as row_count from outcomes group by all"""
COUNT_MATURITY_BY_DELIVERY = BASE + f""",
deliveries as (select distinct cast(date_trunc('month', fetched_at) as date) as as_of_month from incident_records),
winners as (select as_of_month, t.* from deliveries join typed t on date_trunc('month', t.fetched_at) <= as_of_month
  qualify row_number() over (partition by as_of_month, id order by {LATEST_FIRST}) = 1),
counts as (select as_of_month, cast(date_trunc('month', date) as date) as month_start, count(*) as count
  from winners where {GUN} group by all),
final as (select month_start, count as total from counts where as_of_month = (select max(as_of_month) from deliveries))
select as_of_month, month_start, count, count / total as completeness from counts left join final using (month_start)"""
FILTER_MONTH_RANGE = PANEL_BASE + """
select community_area, month_start, incident_count from panel where month_start between '2023-01-01' and '2023-06-30'"""
FILTER_TYPES_AREAS = BASE + """
select id, primary_type, community_area, month_start from flagged
where primary_type in ('BATTERY', 'ROBBERY') and community_area in (25, 8, 43)"""
FIRST_AVAILABLE_SOURCE = BASE + """
select id, date, primary_type, description, arrest, domestic, community_area, latitude, longitude, month_start, gun_related,
 2 as source from clean"""

US_TIME = "try_strptime({}, '%m/%d/%Y %I:%M:%S %p')"
SHORT_FLAG = "case when lower({0}) in ('true', 't') then true when lower({0}) in ('false', 'f') then false end"
MERGE_BULK_EXPORT = BASE + f""",
bulk as (select cast(case_number as varchar) as id, {US_TIME.format('date')} as date, primary_type, description,
    location_description, {SHORT_FLAG.format('arrest')} as arrest, {SHORT_FLAG.format('domestic')} as domestic,
    {code('beat')} as beat, {code('district')} as district, {code('ward')} as ward, {area('community_area')} as community_area,
    {dbl('latitude')} as latitude, {dbl('longitude')} as longitude,
    epoch_us({US_TIME.format('updated_on')}) as fetched_at, 'bulk' as source
  from bulk_export_rows where regexp_full_match(date, '{US_RE}')),
merged as (select * from (select * replace (epoch_us(fetched_at) as fetched_at), 'feed' as source from typed
    union all by name select * from bulk where date is not null)
  qualify row_number() over (partition by id order by date desc, fetched_at desc nulls last, source desc,
    {LATEST_FIRST.partition(',')[2].partition(',')[2]}) = 1)
select id, date, primary_type, description, location_description, arrest, domestic, beat, district, ward,
    community_area, latitude, longitude,
    cast(year(date) as integer) as year, cast(month(date) as integer) as month, cast(day(date) as integer) as day,
    cast(hour(date) as integer) as hour, dayname(date) as day_of_week, cast(date_trunc('month', date) as date) as month_start,
    {GUN} as gun_related, source from merged"""

ON_MAP = """
points as (select latitude as lat, longitude as lon from flagged where abs(latitude) < 90 and longitude is not null),
placed as (select {0} * (lon + 180) / 360 as x, {0} * (1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2 as y from points),
pixels as (select cast(floor(x) as bigint) as x, cast(floor(y) as bigint) as y, count(*) as n from placed
  where x >= 0 and y >= 0 and x < {0} and y < {0} group by all)"""
SMOOTHED_HOTSPOTS = BASE + "," + ON_MAP.format(512 * 2**9) + """,
moves as (select a.d as dx, b.d as dy, exp(-0.045 * (a.d * a.d + b.d * b.d)) as weight
  from range(-10, 11) a(d), range(-10, 11) b(d)),
surface as (select x + dx as pixel_x, y + dy as pixel_y, sum(n * weight) as density from pixels, moves group by all)
select *, density / (select max(density) from surface) as relative from surface
where pixel_x between 0 and 262143 and pixel_y between 0 and 262143"""
ZOOM_LEVEL_HOTSPOTS = BASE.replace("with ", "with recursive ", 1) + "," + ON_MAP.format(2**18) + """,
tiles as (select cast(z as integer) as zoom, x >> (18 - z) as tile_x, y >> (18 - z) as tile_y, cast(sum(n) as bigint) as count
  from pixels, range(9, 19) t(z) group by all),
reached as (select * from tiles where zoom = 9 union all
  select t.* from tiles t join reached r on t.zoom = r.zoom + 1 and t.tile_x >> 1 = r.tile_x and t.tile_y >> 1 = r.tile_y
  where r.count > 100)
select *, count > 100 and zoom < 18 as split from reached"""
ESTIMATE_INCOMPLETE_MONTHS = BASE + f""",
final as (select month_start, count(*) as final_count from flagged group by all),
now as (select max(month_start) as v from final),
moments as (select cast(m as date) as as_of from now, unnest(generate_series(
  (select least(min(month_start), min(cast(fetched_at as date))) from final, incident_records)::timestamp, v, interval 1 month)) t(m)),
ends as (select distinct cast(date_trunc('month', as_of) as date) as as_of from moments),
winners as (select as_of, t.* from ends join typed t on date_trunc('month', t.fetched_at) <= as_of
  qualify row_number() over (partition by as_of, id order by {LATEST_FIRST}) = 1),
known as (select cast(date_trunc('month', date) as date) as m, datediff('month', date_trunc('month', date), as_of) as d, count(*) as n
  from winners where {GUN} and date_trunc('month', date) <= as_of group by all),
growth as (select a.d, coalesce(sum(b.n), 0) / sum(a.n) as g from known a left join known b on a.m = b.m and b.d = a.d + 1, now
  where a.m + to_months(cast(a.d + 1 as integer)) <= v group by a.d),
latest as (select m as month_start, n as known_count, d from known, now where m + to_months(cast(d as integer)) = v),
factors as (select month_start, known_count, coalesce(product(g), 1) as factor from latest left join growth on growth.d >= latest.d group by all)
select month_start, known_count, factor, known_count * factor as estimate, final_count from factors left join final using (month_start)"""
CONTENT = ("date, primary_type, description, location_description, arrest, domestic, beat, district, ward, "
           "community_area, latitude, longitude")
INCIDENT_HISTORY = BASE + f""",
moments as (select distinct id, fetched_at as valid_from from typed),
states as (select m.valid_from, t.* from moments m join typed t on t.id is not distinct from m.id and t.fetched_at <= m.valid_from
  qualify row_number() over (partition by m.id, m.valid_from order by {LATEST_FIRST}) = 1),
changes as (select *, row({CONTENT}) as content from states
  qualify row_number() over (partition by id order by valid_from) = 1
    or content is distinct from lag(content) over (partition by id order by valid_from))
select id, valid_from, lead(valid_from) over (partition by id order by valid_from) as valid_to, {CONTENT},
  cast(year(date) as integer) as year, cast(month(date) as integer) as month, cast(day(date) as integer) as day,
  cast(hour(date) as integer) as hour, dayname(date) as day_of_week, cast(date_trunc('month', date) as date) as month_start,
  {GUN} as gun_related from changes"""
# Without the risk rank, which a model gives.
AREA_BRIEFINGS = _with(CLEAN_CTE, MONTHLY_CTE) + """,
last as (select max(month_start) as m from monthly),
year as (select f.*, cast(floor(latitude / 0.01) as bigint) as y, cast(floor(longitude / 0.01) as bigint) as x
  from flagged f, last where month_start > m - interval 12 months),
sums as (select community_area,
    coalesce(sum(incident_count) filter (where month_start > m - interval 12 months), 0) as incidents,
    coalesce(sum(incident_count) filter (where month_start <= m - interval 12 months and month_start > m - interval 24 months), 0) as incidents_before,
    coalesce(sum(arrests) filter (where month_start > m - interval 12 months), 0) as arrests,
    coalesce(sum(domestic) filter (where month_start > m - interval 12 months), 0) as domestic,
    coalesce(sum(fatalities) filter (where month_start > m - interval 12 months), 0) as fatalities,
    coalesce(sum(injuries) filter (where month_start > m - interval 12 months), 0) as injuries
  from monthly, last group by community_area)
select s.*,
  (select primary_type from year y where y.community_area = s.community_area and primary_type is not null
    group by primary_type order by count(*) desc, primary_type limit 1) as top_type,
  (select day_of_week from year y where y.community_area = s.community_area group by day_of_week order by count(*) desc, day_of_week limit 1) as busiest_day,
  (select hour from year y where y.community_area = s.community_area group by hour order by count(*) desc, hour limit 1) as busiest_hour,
  (select y.y from year y where y.community_area = s.community_area and y.y is not null and y.x is not null
    group by y.y, y.x order by count(*) desc, y.y, y.x limit 1) as lat_cell,
  (select y.x from year y where y.community_area = s.community_area and y.y is not null and y.x is not null
    group by y.y, y.x order by count(*) desc, y.y, y.x limit 1) as lon_cell
from sums s"""

QUERIES = {
    "incident_history": INCIDENT_HISTORY,
    "smoothed_hotspots": SMOOTHED_HOTSPOTS,
    "zoom_level_hotspots": ZOOM_LEVEL_HOTSPOTS,
    "estimate_incomplete_months": ESTIMATE_INCOMPLETE_MONTHS,
    "merge_bulk_export": MERGE_BULK_EXPORT,
    "emerging_hotspots": EMERGING_HOTSPOTS,
    "dashboard_view_area_map": DASHBOARD_VIEW_AREA_MAP,
    "exploration_tables": EXPLORATION_TABLES,
    "union_batches": UNION_BATCHES,
    "near_repeat_incidents": NEAR_REPEAT_INCIDENTS,
    "intake_reconciliation": INTAKE_RECONCILIATION,
    "count_maturity_by_delivery": COUNT_MATURITY_BY_DELIVERY,
    "filter_month_range": FILTER_MONTH_RANGE,
    "filter_types_areas": FILTER_TYPES_AREAS,
    "first_available_source": FIRST_AVAILABLE_SOURCE,
    "scan_stage_csv": CLEAN_INCIDENTS,
    "write_stage_table": AREA_MONTH_PANEL,
    "dashboard_view_kpis": DASHBOARD_VIEW_KPIS,
    "dashboard_view_scenario": DASHBOARD_VIEW_SCENARIO,
    "dashboard_view_trend": DASHBOARD_VIEW_TREND,
    "dashboard_view_hotspots": DASHBOARD_VIEW_HOTSPOTS,
    "dashboard_view_top_types": DASHBOARD_VIEW_TOP_TYPES,
    "dashboard_view_points": DASHBOARD_VIEW_POINTS,
    "dashboard_filter_options": DASHBOARD_FILTER_OPTIONS,
    "parse_event_time": PARSE_EVENT_TIME,
    "normalize_booleans": NORMALIZE_BOOLEANS,
    "calendar_features": CALENDAR_FEATURES,
    "flag_gun_related": FLAG_GUN_RELATED,
    "flag_severity": FLAG_SEVERITY,
    "valid_area_rows": VALID_AREA_ROWS,
    "valid_geo_points": VALID_GEO_POINTS,
    "dedup_latest": DEDUP_LATEST,
    "clean_incidents": CLEAN_INCIDENTS,
    "filter_gun_related": FILTER_GUN_RELATED,
    "cap_rows": CAP_ROWS,
    "monthly_area_metrics": MONTHLY_AREA_METRICS,
    "monthly_trend": MONTHLY_TREND,
    "counts_by_hour": COUNTS_BY_HOUR,
    "counts_by_weekday": COUNTS_BY_WEEKDAY,
    "incident_summary": INCIDENT_SUMMARY,
    "distinct_types": DISTINCT_TYPES,
    "top_incident_types": TOP_INCIDENT_TYPES,
    "recent_trend": RECENT_TREND,
    "hotspot_density": HOTSPOT_DENSITY,
    "scan_indicators": SCAN_INDICATORS,
    "join_indicators": JOIN_INDICATORS,
    "area_month_panel": AREA_MONTH_PANEL,
    "indicator_zscores": INDICATOR_ZSCORES,
    "area_totals": AREA_TOTALS,
    "kpi_totals": KPI_TOTALS,
    "latest_month_slice": LATEST_MONTH_SLICE,
    "latest_row_per_area": LATEST_ROW_PER_AREA,
    "count_based_risk": COUNT_BASED_RISK,
    "reduction_scenario": REDUCTION_SCENARIO,
    "high_risk_label": HIGH_RISK_LABEL,
    "lag_features": LAG_FEATURES,
    "area_domain": AREA_DOMAIN,
    "default_month_window": DEFAULT_MONTH_WINDOW,
}
