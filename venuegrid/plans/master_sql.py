"""SQL restatements (DuckDB) for the master merge queries.

Each constant restates one query over the stored tables by name
(place_listings, web_listings, market_listings, contact_log); tests compare
the Spark plans with them.
"""

from __future__ import annotations

from venuegrid import sqlexpr as S


def _conformed(include_smart: bool = False) -> str:
    market_profiles = "('supermarket', 'smart')" if include_smart else "('supermarket')"
    return f"""
SELECT name, category, neighborhood, full_address, phone,
       {S.decimal('rating')} AS rating, {S.whole('review_count')} AS review_count,
       website AS website_url, google_maps_url, links_on_site,
       'Google Maps / SerpApi' AS source, {S.iso_ts('scraped_at')} AS scraped_at,
       'place_listings' AS source_table, run_id, hood_idx, page, pos
FROM place_listings
UNION ALL
SELECT name, category, neighborhood, address AS full_address, phone,
       {S.decimal('rating')} AS rating, CAST(NULL AS BIGINT) AS review_count,
       url AS website_url, CAST(NULL AS VARCHAR) AS google_maps_url, links_on_site,
       'Brave Search API' AS source, {S.iso_ts('scraped_at')} AS scraped_at,
       'web_listings' AS source_table, run_id, hood_idx, page, pos
FROM web_listings
UNION ALL
SELECT name, category, neighborhood, address AS full_address, phone,
       {S.decimal('rating')} AS rating, CAST(NULL AS BIGINT) AS review_count,
       url AS website_url, google_maps_url, links_on_site,
       'Brave Search API' AS source, {S.iso_ts('scraped_at')} AS scraped_at,
       'market_listings' AS source_table, run_id, hood_idx, page, pos
FROM market_listings WHERE profile IN {market_profiles}
"""


CONFORM_SCHEMA_SQL = _conformed()
UNION_SOURCES_SQL = _conformed()

_CLEANED = f"""
SELECT {S.sentinel_clean('name')} AS name, {S.sentinel_clean('category')} AS category,
       {S.sentinel_clean('neighborhood')} AS neighborhood,
       {S.sentinel_clean('full_address')} AS full_address, {S.sentinel_clean('phone')} AS phone,
       rating, review_count, {S.sentinel_clean('website_url')} AS website_url, google_maps_url,
       {S.sentinel_clean('links_on_site')} AS links_on_site, source, scraped_at,
       source_table, run_id, hood_idx, page, pos
FROM ({CONFORM_SCHEMA_SQL}) u
WHERE NOT {S.reference_site('website_url')}
"""

DROP_REFERENCE_SITES_SQL = f"""
SELECT source_table, run_id, hood_idx, page, pos, website_url
FROM ({CONFORM_SCHEMA_SQL}) u WHERE NOT {S.reference_site('website_url')}
"""

NULL_SENTINELS_SQL = f"""
SELECT source_table, run_id, hood_idx, page, pos,
       {S.sentinel_clean('name')} AS name, {S.sentinel_clean('category')} AS category,
       {S.sentinel_clean('neighborhood')} AS neighborhood,
       {S.sentinel_clean('full_address')} AS full_address, {S.sentinel_clean('phone')} AS phone,
       {S.sentinel_clean('website_url')} AS website_url,
       {S.sentinel_clean('links_on_site')} AS links_on_site
FROM ({CONFORM_SCHEMA_SQL}) u
"""

RESOLVE_NEIGHBORHOOD_SQL = f"""
SELECT source_table, run_id, hood_idx, page, pos,
       {S.resolve_hood('neighborhood', 'full_address', 'name')} AS neighborhood
FROM ({NULL_SENTINELS_SQL}) c
"""

_INPUTS = f"""
SELECT name, category, {S.resolve_hood('neighborhood', 'full_address', 'name')} AS neighborhood,
       full_address, phone, rating, review_count, website_url, google_maps_url, links_on_site,
       source, scraped_at, source_table, run_id, hood_idx, page, pos
FROM ({_CLEANED}) c WHERE name IS NOT NULL
"""

_WINNERS = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, lower(name) AS name_key,
         row_number() OVER (PARTITION BY lower(name), neighborhood
           ORDER BY scraped_at DESC NULLS LAST, source, source_table, run_id, hood_idx, page, pos) AS rn
  FROM ({_INPUTS}) i
) WHERE rn = 1
"""

DEDUP_LATEST_SQL = f"""
SELECT name_key, neighborhood, name, source, source_table, run_id, hood_idx, page, pos,
       scraped_at, rating
FROM ({_WINNERS}) w
"""

MASTER_DIRECTORY_SQL = f"""
SELECT name, category, neighborhood, full_address, phone, rating, review_count, website_url,
       google_maps_url, links_on_site, source, scraped_at,
       CAST(rank() OVER (ORDER BY neighborhood ASC NULLS LAST, category ASC NULLS LAST,
                         rating DESC NULLS LAST, name ASC NULLS LAST) AS BIGINT) AS rank
FROM ({_WINNERS}) w
"""

DIRECTORY_ORDER_SQL = f"""
SELECT name, neighborhood, category, rating, rank FROM ({MASTER_DIRECTORY_SQL}) m
"""

CATEGORY_COUNTS_SQL = f"""
SELECT category, rows, CAST(row_number() OVER (ORDER BY rows DESC, category) AS BIGINT) AS rank
FROM (SELECT category, CAST(count(*) AS BIGINT) AS rows FROM ({_WINNERS}) w
      WHERE category IS NOT NULL GROUP BY category
      ORDER BY rows DESC, category LIMIT 10) t
"""

MASTER_NEIGHBORHOOD_REPORT_SQL = f"""
SELECT neighborhood, venues, CAST(row_number() OVER (ORDER BY venues DESC, neighborhood) AS BIGINT) AS rank
FROM (SELECT neighborhood, CAST(count(*) AS BIGINT) AS venues FROM ({_WINNERS}) w
      GROUP BY neighborhood ORDER BY venues DESC, neighborhood LIMIT 15) t
"""

MERGE_AUDIT_SQL = f"""
SELECT (SELECT CAST(count(*) AS BIGINT) FROM ({CONFORM_SCHEMA_SQL}) u) AS raw_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM ({_INPUTS}) i)
         - (SELECT CAST(count(*) AS BIGINT) FROM ({_WINNERS}) w) AS duplicates_dropped,
       (SELECT CAST(count(*) AS BIGINT) FROM ({_WINNERS}) w) AS final_rows
"""

_LOG_PHONES = f"""
SELECT DISTINCT {S.trim_ws('line')} AS phone FROM contact_log WHERE {S.trim_ws('line')} <> ''
"""

NEIGHBORHOOD_CONTACT_COVERAGE_SQL = f"""
SELECT neighborhood, CAST(count(*) AS BIGINT) AS venues,
       CAST(count(*) FILTER (WHERE starts_with(website_url, 'http')) AS BIGINT) AS with_website,
       CAST(count(p) AS BIGINT) AS valid_phone,
       CAST(count(*) FILTER (WHERE p IS NOT NULL AND p NOT IN (SELECT phone FROM ({_LOG_PHONES}) l)) AS BIGINT)
         AS uncontacted
FROM (SELECT *, {S.normalize_phone('phone')} AS p FROM ({_WINNERS}) w) m
GROUP BY neighborhood
"""
