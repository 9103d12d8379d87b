"""Reference SQL (DuckDB dialect) for the ingest jobs, used by the tests as an oracle.

Each constant computes the same rows as the job of the same name, over the input
tables registered as views under their own names. They are written directly from
the table definitions, row by row, without the Spark plans' shortcuts.
"""

SALE_BASE = r"""
WITH valid AS (
  SELECT run_id, seq, observed_at, record_date, house_id, title,
         coalesce(region, '') AS region, coalesce(biz_circle, '') AS biz_circle,
         coalesce(community, '') AS community, community_id, coalesce(layout, '') AS layout,
         coalesce(area, 0) AS area, coalesce(price, 0) AS price, coalesce(unit_price, 0) AS unit_price,
         coalesce(orientation, '') AS orientation, coalesce(decoration, '') AS decoration,
         coalesce(floor_info, '') AS floor_info, coalesce(building_type, '') AS building_type,
         build_year, coalesce(address_raw, '') AS address_raw,
         coalesce(update_time, record_date) AS update_time
  FROM sale_observations
  WHERE house_id IS NOT NULL AND house_id <> '' AND title IS NOT NULL
),
marker AS (
  SELECT run_id, region, arg_max_null(ok, emitted_at) AS ok
  FROM crawl_markers WHERE kind = 'sale' GROUP BY run_id, region
),
okrun AS (
  SELECT DISTINCT coalesce(region, '') AS region,
         CAST(strptime(regexp_extract(run_id, '(\d{8})', 1), '%Y%m%d') AS DATE) AS run_date
  FROM marker WHERE ok
),
latest AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY house_id ORDER BY record_date DESC, seq DESC) = 1
),
span AS (
  SELECT house_id, min(record_date) AS f, max(record_date) AS l FROM valid GROUP BY house_id
),
listing AS (
  SELECT v.house_id, v.title, v.region, v.biz_circle, v.community, v.community_id, v.layout,
         v.area, v.price, v.unit_price, v.orientation, v.decoration, v.floor_info,
         v.building_type, v.build_year, v.address_raw,
         s.f AS first_seen_date, s.l AS last_seen_date, v.update_time AS last_update_date,
         CASE WHEN EXISTS (SELECT 1 FROM okrun o WHERE o.region = v.region AND o.run_date > s.l)
              THEN 0 ELSE 1 END AS status
  FROM latest v JOIN span s USING (house_id)
),
sight AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY run_id, house_id ORDER BY seq DESC) = 1
),
prevs AS (
  SELECT *, lag(record_date) OVER w AS pd, lag(region) OVER w AS pr, lag(price) OVER w AS pp
  FROM sight WINDOW w AS (PARTITION BY house_id ORDER BY record_date)
),
emitted AS (
  SELECT p.*,
         CASE WHEN pd IS NULL THEN 'new'
              WHEN EXISTS (SELECT 1 FROM okrun o WHERE o.region = p.pr
                           AND o.run_date > p.pd AND o.run_date < p.record_date) THEN 'relisted'
              WHEN price <> pp THEN 'changed' END AS reason
  FROM prevs p
),
hist AS (
  SELECT house_id, record_date, price, unit_price FROM emitted WHERE reason IS NOT NULL
)
"""

SALE_INGEST = SALE_BASE + "SELECT * FROM listing"

SALE_HISTORY = SALE_BASE + "SELECT * FROM hist"

CAPTURE_CHANGES = SALE_BASE + r"""
SELECT house_id, record_date, price, unit_price,
       CASE WHEN reason = 'changed' THEN pp END AS previous_price, reason
FROM emitted
WHERE reason IS NOT NULL AND record_date = (SELECT max(record_date) FROM valid)
"""

LATEST_PRICES = SALE_BASE + r"""
SELECT l.house_id,
       coalesce((SELECT arg_max(h.price, h.record_date) FROM hist h WHERE h.house_id = l.house_id),
                l.price) AS last_price
FROM listing l WHERE status = 1
"""

DEDUP_LATEST = SALE_BASE + r"""
SELECT run_id, seq, record_date, house_id, title, region, community, community_id, area, price,
       unit_price
FROM sight
"""

NORMALIZE_OBSERVATIONS = SALE_BASE + "SELECT * FROM valid"

SALE_SNAPSHOTS = SALE_BASE + r"""
, q AS (SELECT *, (price <> 0 AND unit_price <> 0 AND area <> 0) AS ok FROM valid)
SELECT record_date, region,
       CAST(count(*) FILTER (WHERE ok) AS INTEGER) AS total_listings,
       coalesce(avg(unit_price) FILTER (WHERE ok), 0) AS avg_unit_price,
       coalesce(median(unit_price) FILTER (WHERE ok), 0) AS median_unit_price,
       coalesce(sum(price) FILTER (WHERE ok) / sum(area) FILTER (WHERE ok), 0) AS weighted_avg_price,
       coalesce(sum(price) FILTER (WHERE ok) / sum(area) FILTER (WHERE ok), 0) * 10000
         AS weighted_avg_price_yuan
FROM q GROUP BY record_date, region
"""

RENT_CTES = r"""
rvalid AS (
  SELECT run_id, seq, observed_at, record_date, house_id, community_id, title,
         coalesce(region, '') AS region, coalesce(biz_circle, '') AS biz_circle,
         coalesce(community, '') AS community, coalesce(layout, '') AS layout,
         coalesce(area, 0) AS area, coalesce(rent_price, 0) AS rent_price,
         coalesce(rent_type, '整租') AS rent_type, coalesce(orientation, '') AS orientation,
         coalesce(decoration, '') AS decoration, coalesce(floor_info, '') AS floor_info
  FROM rent_observations
  WHERE house_id IS NOT NULL AND house_id <> '' AND title IS NOT NULL
),
rmarker AS (
  SELECT run_id, region, arg_max_null(ok, emitted_at) AS ok
  FROM crawl_markers WHERE kind = 'rent' GROUP BY run_id, region
),
rokrun AS (
  SELECT DISTINCT coalesce(region, '') AS region,
         CAST(strptime(regexp_extract(run_id, '(\d{8})', 1), '%Y%m%d') AS DATE) AS run_date
  FROM rmarker WHERE ok
),
rlatest AS (
  SELECT * FROM rvalid
  QUALIFY row_number() OVER (PARTITION BY house_id ORDER BY record_date DESC, seq DESC) = 1
),
rspan AS (
  SELECT house_id, min(record_date) AS f, max(record_date) AS l FROM rvalid GROUP BY house_id
),
rental AS (
  SELECT v.house_id, v.community_id, v.title, v.region, v.biz_circle, v.community, v.layout,
         v.area, v.rent_price, v.rent_type, v.orientation, v.decoration, v.floor_info,
         s.f AS first_seen_date, s.l AS last_seen_date,
         CASE WHEN EXISTS (SELECT 1 FROM rokrun o WHERE o.region = v.region AND o.run_date > s.l)
              THEN 0 ELSE 1 END AS status,
         false AS detail_scraped
  FROM rlatest v JOIN rspan s USING (house_id)
),
rsight AS (
  SELECT * FROM rvalid
  QUALIFY row_number() OVER (PARTITION BY run_id, house_id ORDER BY seq DESC) = 1
),
rprevs AS (
  SELECT *, lag(record_date) OVER w AS pd, lag(region) OVER w AS pr, lag(rent_price) OVER w AS pp
  FROM rsight WINDOW w AS (PARTITION BY house_id ORDER BY record_date)
),
rhist AS (
  SELECT house_id, record_date, rent_price FROM rprevs p
  WHERE pd IS NULL OR rent_price <> pp
     OR EXISTS (SELECT 1 FROM rokrun o WHERE o.region = p.pr
                AND o.run_date > p.pd AND o.run_date < p.record_date)
)
"""

RENT_BASE = "WITH " + RENT_CTES

# Sale and rent tables together, for reports that read both.
SALE_RENT_BASE = SALE_BASE + ",\n" + RENT_CTES

RENT_INGEST = RENT_BASE + "SELECT * FROM rental"

RENT_HISTORY = RENT_BASE + "SELECT * FROM rhist"

RENT_SNAPSHOTS = RENT_BASE + r"""
, q AS (SELECT *, (rent_type = '整租' AND rent_price >= 100 AND area > 0) AS ok FROM rvalid)
SELECT record_date, region,
       CAST(count(*) FILTER (WHERE ok) AS INTEGER) AS total_rentals,
       coalesce(avg(rent_price) FILTER (WHERE ok), 0) AS avg_rent_price,
       coalesce(median(rent_price) FILTER (WHERE ok), 0) AS median_rent_price,
       coalesce(avg(rent_price / area) FILTER (WHERE ok), 0) AS avg_unit_rent
FROM q GROUP BY record_date, region
"""

TABLE_SCAN = SALE_BASE + r"""
SELECT house_id, title, region, biz_circle, community, layout, area, price, unit_price,
       first_seen_date, last_seen_date, status
FROM listing
"""
