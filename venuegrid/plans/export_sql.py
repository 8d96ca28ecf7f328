"""SQL restatements (DuckDB) for the export queries: what a read back must return."""

from __future__ import annotations

from venuegrid.plans.master_sql import MASTER_DIRECTORY_SQL

_WEB_COLUMNS = (
    "run_id", "hood_idx", "page", "pos", "entity_type", "name", "url", "description", "category",
    "neighborhood", "address", "phone", "rating", "links_on_site", "query_type", "scraped_at",
)

WRITE_CSV_SQL = "SELECT " + ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in _WEB_COLUMNS) + " FROM web_listings"

WRITE_JSON_SQL = """
SELECT run_id, hood_idx, page, pos, profile, entity_type, name, url, description, category, neighborhood,
       address, phone, rating, google_maps_url, links_on_site, scraped_at
FROM market_listings
"""

WRITE_BY_TYPE_SQL = """
SELECT entity_type, run_id, hood_idx, page, pos, name, phone, website, scraped_at
FROM place_listings WHERE entity_type <> 'cafes' OR name IS NOT NULL
"""

DIRECTORY_BY_TYPE_EXPORT_SQL = f"SELECT category, name, neighborhood, rank FROM ({MASTER_DIRECTORY_SQL}) m"
