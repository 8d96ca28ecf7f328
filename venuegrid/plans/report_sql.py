"""SQL restatements (DuckDB) for the listing reports."""

from __future__ import annotations

from venuegrid import sqlexpr as S
from venuegrid.constants import BLOCKLISTS, WS_CHARS

def _has_text(c: str) -> str:
    return "coalesce(regexp_matches(" + c + ", " + S.q(f"[^{WS_CHARS}]") + "), false)"


def _coverage(table: str, url: str, maps: str | None) -> str:
    maps_expr = f"CAST(count(*) FILTER (WHERE {_has_text(maps)}) AS BIGINT)" if maps else "CAST(NULL AS BIGINT)"
    return f"""
SELECT '{table}' AS source_table, entity_type, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE {S.decimal('rating')} IS NOT NULL) AS BIGINT) AS with_rating,
       CAST(count(*) FILTER (WHERE {_has_text('phone')}) AS BIGINT) AS with_phone,
       CAST(count(*) FILTER (WHERE coalesce(starts_with({url}, 'http'), false)) AS BIGINT) AS with_website,
       {maps_expr} AS with_maps_link
FROM {table} GROUP BY entity_type
"""


COVERAGE_SUMMARY_SQL = (
    _coverage("place_listings", "website", "google_maps_url")
    + " UNION ALL " + _coverage("web_listings", "url", None)
    + " UNION ALL " + _coverage("market_listings", "url", "google_maps_url")
)

NEIGHBORHOOD_COUNTS_SQL = """
SELECT source_table, neighborhood, rows,
       CAST(row_number() OVER (PARTITION BY source_table ORDER BY rows DESC, neighborhood) AS BIGINT) AS rank
FROM (
  SELECT source_table, neighborhood, CAST(count(*) AS BIGINT) AS rows FROM (
    SELECT 'place_listings' AS source_table, neighborhood FROM place_listings
    UNION ALL SELECT 'web_listings', neighborhood FROM web_listings
    UNION ALL SELECT 'market_listings', neighborhood FROM market_listings
  ) a WHERE neighborhood IS NOT NULL AND neighborhood <> '' GROUP BY ALL
) g
"""

CATEGORY_TAG_COUNTS_SQL = f"""
SELECT entity_type, tag, rows, rank FROM (
  SELECT entity_type, tag, rows,
         CAST(row_number() OVER (PARTITION BY entity_type ORDER BY rows DESC, tag) AS BIGINT) AS rank
  FROM (
    SELECT entity_type, tag, CAST(count(*) AS BIGINT) AS rows FROM (
      SELECT entity_type, {S.trim_ws('t')} AS tag
      FROM (SELECT entity_type, unnest(string_split(category, ',')) AS t FROM place_listings
            WHERE category IS NOT NULL) x
    ) y WHERE tag <> '' GROUP BY ALL
  ) g
) r WHERE rank <= 8
"""


def _pending(url: str, blocklist=None) -> str:
    cond = f"coalesce(starts_with({url}, 'http'), false) AND coalesce(links_on_site = '', true)"
    if blocklist:
        cond += f" AND NOT {S.blocked(url, blocklist)}"
    return f"({cond})"


_MARKET_PENDING = (
    f"(CASE WHEN profile = 'supermarket' THEN {_pending('url', BLOCKLISTS['supermarket'])} "
    f"WHEN profile = 'smart' THEN {_pending('url', BLOCKLISTS['smart'])} ELSE false END)"
)

ENRICHMENT_BACKLOG_SQL = f"""
SELECT 'place_listings' AS source_table,
       CAST(count(*) FILTER (WHERE {_pending('website')}) AS BIGINT) AS pending,
       CAST(count(*) FILTER (WHERE NOT {_pending('website')}) AS BIGINT) AS skipped
FROM place_listings
UNION ALL
SELECT 'web_listings', CAST(count(*) FILTER (WHERE {_pending('url', BLOCKLISTS['web'])}) AS BIGINT),
       CAST(count(*) FILTER (WHERE NOT {_pending('url', BLOCKLISTS['web'])}) AS BIGINT)
FROM web_listings
UNION ALL
SELECT 'market_listings', CAST(count(*) FILTER (WHERE {_MARKET_PENDING}) AS BIGINT),
       CAST(count(*) FILTER (WHERE NOT {_MARKET_PENDING}) AS BIGINT)
FROM market_listings
"""

PENDING_LINKS_SQL = f"""
SELECT 'place_listings' AS source_table, run_id, hood_idx, page, pos, website AS url
FROM place_listings WHERE {_pending('website')}
UNION ALL
SELECT 'web_listings', run_id, hood_idx, page, pos, url FROM web_listings
WHERE {_pending('url', BLOCKLISTS['web'])}
UNION ALL
SELECT 'market_listings', run_id, hood_idx, page, pos, url FROM market_listings WHERE {_MARKET_PENDING}
"""

APPROX_TOP_HOSTS_SQL = f"""
SELECT host, CAST(count(*) AS BIGINT) AS rows FROM (
  SELECT {S.url_host('url')} AS host FROM web_listings
  UNION ALL SELECT {S.url_host('url')} FROM market_listings
) h WHERE host IS NOT NULL GROUP BY host ORDER BY rows DESC, host LIMIT 20
"""
