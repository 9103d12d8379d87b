"""Reference SQL (DuckDB dialect) for the commute and comparables jobs, used by the tests.

Route replies are read with DuckDB's JSON functions; rentals come from the rent
ingest reference SQL.
"""

from roofline.plans.ingest_sql import RENT_BASE

_ROUTES = r""",
parsed AS (
  SELECT request_key, kind, dest_name, fetched_at, body,
         json_valid(body) AS valid
  FROM route_responses
),
typed AS (
  SELECT *,
    CASE WHEN valid THEN json_type(body, '$.status') END AS st_type,
    CASE WHEN valid THEN json_extract_string(body, '$.status') END AS st,
    CASE WHEN valid THEN json_extract_string(body, '$.geocodes[0].location') END AS loc,
    CASE WHEN valid THEN json_extract_string(body, CASE WHEN kind = 'transit' THEN '$.route.transits[0].duration' ELSE '$.route.paths[0].duration' END) END AS dur,
    CASE WHEN valid THEN json_extract_string(body, CASE WHEN kind = 'transit' THEN '$.route.transits[0].distance' ELSE '$.route.paths[0].distance' END) END AS dist,
    CASE WHEN valid THEN json_extract(body, '$.route.transits[0].walking_distance') IS NOT NULL END AS has_walk,
    CASE WHEN valid THEN json_extract_string(body, '$.route.transits[0].walking_distance') END AS walk
  FROM parsed
),
checked AS (
  SELECT *,
    coalesce(valid AND st_type = 'VARCHAR' AND st = '1' AND CASE
      WHEN kind = 'geocode' THEN regexp_full_match(loc, '\s*-?[0-9]+(\.[0-9]+)?\s*,\s*-?[0-9]+(\.[0-9]+)?\s*')
      ELSE regexp_full_match(dur, '\s*-?[0-9]+(\.0*)?\s*') AND regexp_full_match(dist, '\s*-?[0-9]+(\.0*)?\s*')
           AND (kind <> 'transit' OR NOT has_walk OR regexp_full_match(walk, '\s*-?[0-9]+(\.0*)?\s*'))
    END, false) AS ok
  FROM typed
),
routes AS (
  SELECT request_key, kind, dest_name, fetched_at, ok,
         CASE WHEN ok AND kind = 'geocode' THEN loc END AS location,
         CASE WHEN ok AND kind = 'geocode' THEN CAST(trim(split_part(loc, ',', 1)) AS DOUBLE) END AS lng,
         CASE WHEN ok AND kind = 'geocode' THEN CAST(trim(split_part(loc, ',', 2)) AS DOUBLE) END AS lat,
         CASE WHEN ok AND kind <> 'geocode' THEN CAST(floor(CAST(dur AS DOUBLE) / 60) AS INTEGER) END AS minutes,
         CASE WHEN ok AND kind <> 'geocode' THEN CAST(CAST(dist AS DOUBLE) AS INTEGER) END AS distance_m,
         CASE WHEN ok AND kind = 'transit' THEN CASE WHEN has_walk THEN CAST(CAST(walk AS DOUBLE) AS INTEGER) ELSE 0 END END AS walking_m
  FROM checked
)
"""

_COMMUTE = _ROUTES + r""",
tuples AS (
  SELECT DISTINCT community, community_id, region, biz_circle FROM rental
  WHERE status = 1 AND community IS NOT NULL AND community <> ''
),
geo AS (
  SELECT request_key, arg_max(location, fetched_at) AS location, arg_max(lng, fetched_at) AS lng,
         arg_max(lat, fetched_at) AS lat
  FROM routes WHERE ok AND kind = 'geocode' GROUP BY request_key
),
tr AS (
  SELECT request_key, dest_name, arg_max(minutes, fetched_at) AS minutes,
         arg_max(distance_m, fetched_at) AS distance_m, arg_max(walking_m, fetched_at) AS walking_m
  FROM routes WHERE ok AND kind = 'transit' GROUP BY request_key, dest_name
),
enriched AS (
  SELECT t.community, tr.dest_name, t.community_id, tr.minutes AS transit_minutes,
         tr.distance_m AS transit_distance, tr.walking_m AS walking_distance, g.lng, g.lat,
         row_number() OVER (PARTITION BY t.community, tr.dest_name
           ORDER BY t.community_id NULLS FIRST, t.region NULLS FIRST, t.biz_circle NULLS FIRST) AS rn
  FROM tuples t
  JOIN geo g ON g.request_key = '北京市' || coalesce(t.region, '') || coalesce(t.biz_circle, '') || t.community
  JOIN tr ON tr.request_key = g.location
  WHERE tr.dest_name IN ('太平桥站', '科创园东门')
),
commute AS (
  SELECT community, dest_name, community_id, transit_minutes, transit_distance, walking_distance, lng, lat
  FROM enriched WHERE rn = 1
)
"""

PARSE_ROUTES = RENT_BASE + _ROUTES + r"""
SELECT request_key, kind, dest_name, fetched_at, ok, location, lng, lat, minutes, distance_m, walking_m
FROM routes
"""

COMMUTE_TABLE = RENT_BASE + _COMMUTE + "SELECT * FROM commute"

COMMUTE_ENRICH = RENT_BASE + _COMMUTE + "SELECT * FROM commute WHERE dest_name = '太平桥站'"

UNCACHED_COMMUNITIES = RENT_BASE + _COMMUTE + "SELECT * FROM tuples"

COMMUTE_COMMUNITIES = RENT_BASE + _COMMUTE + r"""
SELECT c.community, c.community_id, c.transit_minutes, count(DISTINCT r.house_id) AS listing_count,
       min(r.rent_price) AS min_rent, avg(r.rent_price) AS avg_rent
FROM commute c JOIN rental r ON r.community = c.community AND r.status = 1
WHERE c.dest_name = '太平桥站' AND c.transit_minutes <= 60
GROUP BY c.community, c.community_id, c.transit_minutes
"""

_SCORES = _COMMUTE + r""",
cm AS (
  SELECT community_id, arg_min(transit_minutes, community) AS transit_min
  FROM commute WHERE dest_name = '太平桥站' AND transit_minutes <= 45 AND community_id IS NOT NULL
  GROUP BY community_id
),
parts AS (
  SELECT r.house_id, r.community, r.region, r.biz_circle, r.rent_price, r.area, r.layout, r.decoration,
         r.floor_info, r.orientation, r.title, cm.transit_min,
         greatest(0, 40 - (r.rent_price - 2000) / 2500 * 40) AS ps,
         greatest(0, 30 - cm.transit_min / 45 * 30) AS cs,
         CASE WHEN coalesce(r.area, 0) = 0 THEN {area_default} ELSE least(15, r.area / 60 * 15) END AS ars,
         CASE r.decoration WHEN '精装' THEN 15 WHEN '简装' THEN 10 WHEN '毛坯' THEN 3 ELSE 8 END AS ds
  FROM rental r JOIN cm ON cm.community_id = r.community_id
  WHERE r.status = 1 AND r.rent_type = '整租' AND r.layout LIKE '%1室%' AND r.rent_price <= 4500
    AND r.region IN ('东城区', '西城区', '海淀区', '朝阳区', '丰台区', '石景山区')
),
scored AS (
  SELECT house_id, community, region, biz_circle, rent_price, area, layout, decoration, floor_info,
         orientation, title, transit_min,
         round_even(ps, 1) AS price_score, round_even(cs, 1) AS commute_score,
         round_even(ars, 1) AS area_score, round_even(ds, 1) AS deco_score,
         round_even(ps + cs + ars + ds, 1) AS total_score
  FROM parts
)
"""

COMMUTE_SCORES = RENT_BASE + _SCORES.replace("{area_default}", "8.0") + "SELECT * FROM scored"

COMMUTE_RANKING = RENT_BASE + _SCORES.replace("{area_default}", "8.0") + r"""
SELECT CAST(row_number() OVER (ORDER BY total_score DESC, house_id) AS INTEGER) AS rank, house_id, total_score,
       community, region, rent_price, transit_min,
       CASE WHEN total_score >= 70 THEN 'high' WHEN total_score >= 50 THEN 'mid' ELSE 'low' END AS score_band,
       CASE WHEN transit_min <= 30 THEN 'short' WHEN transit_min <= 40 THEN 'medium' ELSE 'long' END AS commute_band
FROM scored ORDER BY total_score DESC, house_id LIMIT 200
"""

BEST_PER_COMMUNITY = RENT_BASE + _SCORES.replace("{area_default}", "7.5") + r"""
, best AS (
  SELECT *, row_number() OVER (PARTITION BY community ORDER BY total_score DESC, house_id) AS rn FROM scored
)
SELECT community, house_id, region, rent_price, area, transit_min, total_score
FROM best WHERE rn = 1 ORDER BY total_score DESC, community LIMIT 100
"""

CANDIDATE_DISTRIBUTION = RENT_BASE + _SCORES.replace("{area_default}", "8.0") + r"""
SELECT region, count(*) AS candidates FROM scored GROUP BY region
"""

MARKET_COMPARABLES = RENT_BASE + r""",
base AS (SELECT * FROM rental WHERE status = 1 AND rent_price > 0 AND area > 0),
grouped AS (
  SELECT community, left(layout, 2) AS layout_prefix, avg(rent_price / area) AS u,
         avg(CAST(rent_price AS DECIMAL(24, 6))) AS p, avg(CAST(area AS DECIMAL(24, 6))) AS a, count(*) AS n
  FROM base WHERE length(layout) >= 2 GROUP BY community, left(layout, 2)
  UNION ALL
  SELECT community, '' AS layout_prefix, avg(rent_price / area), avg(CAST(rent_price AS DECIMAL(24, 6))),
         avg(CAST(area AS DECIMAL(24, 6))), count(*)
  FROM base GROUP BY community
)
SELECT community, layout_prefix, round_even(u, 1) AS avg_unit_price, CAST(round_even(p, 0) AS DOUBLE) AS avg_price,
       CAST(round_even(a, 1) AS DOUBLE) AS avg_area, n AS count
FROM grouped
"""

SEARCH_COMMUNITIES = RENT_BASE + r"""
SELECT DISTINCT community, community_id, region, biz_circle FROM rental
WHERE status = 1 AND community IS NOT NULL AND community <> '' AND community ILIKE '%花园%'
ORDER BY community NULLS FIRST, community_id NULLS FIRST, region NULLS FIRST, biz_circle NULLS FIRST
LIMIT 20
"""

MERGE_WATCHLIST = r"""
WITH e AS (
  SELECT *, regexp_replace(community, '^[\s\x{3000}]+|[\s\x{3000}]+$', '', 'g') AS key
  FROM watchlist_changes WHERE op IN ('add', 'update', 'delete')
),
o AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY changed_at, change_id) AS ord
  FROM e WHERE key IS NOT NULL AND key <> ''
),
ld AS (SELECT key, max(ord) FILTER (WHERE op = 'delete') AS del FROM o GROUP BY key),
live AS (SELECT o.* FROM o JOIN ld USING (key) WHERE del IS NULL OR ord > del),
cr AS (SELECT key, min(ord) FILTER (WHERE op = 'add') AS addo FROM live GROUP BY key),
life AS (
  SELECT l.*, cr.addo,
         CASE WHEN json_valid(criteria_json) AND json_type(criteria_json) = 'OBJECT'
              THEN json_transform(criteria_json, '"MAP(VARCHAR, VARCHAR)"')
              ELSE MAP {} END AS crit
  FROM live l JOIN cr USING (key) WHERE cr.addo IS NOT NULL AND l.ord >= cr.addo
)
SELECT key AS community,
       arg_max(community_id, ord) FILTER (WHERE op = 'add' AND community_id IS NOT NULL) AS community_id,
       arg_max(region, ord) FILTER (WHERE region IS NOT NULL) AS region,
       arg_max(biz_circle, ord) FILTER (WHERE biz_circle IS NOT NULL) AS biz_circle,
       coalesce(arg_max(is_active, ord) FILTER (WHERE op = 'update' AND is_active IS NOT NULL), true) AS is_active,
       arg_max(crit, ord) FILTER (WHERE op = 'add') AS filter_criteria,
       CAST(min(changed_at) FILTER (WHERE ord = addo) AS DATE) AS added_date,
       arg_max(notes, ord) FILTER (WHERE notes IS NOT NULL) AS notes
FROM life GROUP BY key
"""
