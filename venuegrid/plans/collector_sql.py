"""SQL restatements (DuckDB) for the response, parsing and stored-listing queries."""

from __future__ import annotations

from venuegrid import sqlexpr as S
from venuegrid.constants import BLOCKLISTS, MAPS_URL, WS
from venuegrid.plans.contact_sql import SLUG_LABELS_SQL

_OBJ = "CASE WHEN try(json_type(body)) = 'OBJECT' AND regexp_matches(body, " + S.q(f"(?s)^{WS}*\\{{.*\\}}{WS}*$") + ") THEN CAST(body AS JSON) END"


def _str(e: str, field: str) -> str:
    return f"CASE WHEN json_type({e}, '$.{field}') = 'VARCHAR' THEN json_extract_string({e}, '$.{field}') END"


def _dbl(e: str, field: str) -> str:
    return (f"CASE WHEN json_type({e}, '$.{field}') IN ('DOUBLE', 'UBIGINT', 'BIGINT') "
            f"THEN CAST(json_extract({e}, '$.{field}') AS DOUBLE) END")


def _int(e: str, field: str) -> str:
    return (f"CASE WHEN json_type({e}, '$.{field}') IN ('UBIGINT', 'BIGINT') "
            f"THEN CAST(json_extract({e}, '$.{field}') AS BIGINT) END")


def _str_list(e: str, field: str) -> str:
    return (f"CASE WHEN json_type({e}, '$.{field}') = 'ARRAY' "
            f"THEN json_extract_string({e}, '$.{field}[*]') END")


def _arr_len(j: str, path: str) -> str:
    return f"(CASE WHEN json_type({j}, '{path}') = 'ARRAY' THEN json_array_length({j}, '{path}') ELSE 0 END)"


_DISTINCT = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, hood_idx, page) AS _c FROM search_responses) d
WHERE _c = 1
"""

_PAGES = f"""
SELECT run_id, profile, entity_type, neighborhood, hood_idx, query, page, status,
       {S.utc('fetched_at')} AS fetched_at, body, {_OBJ} AS j
FROM ({_DISTINCT}) d
"""

READ_PLACE_RESPONSES_SQL = f"""
WITH p AS (SELECT * FROM ({_PAGES}) x WHERE profile = 'places' AND status = 200 AND j IS NOT NULL),
e AS (
  SELECT p.*, CAST(t.pos AS INTEGER) AS pos, json_extract(j, '$.local_results[' || t.pos || ']') AS r
  FROM p, range(CAST({_arr_len('j', '$.local_results')} AS BIGINT)) t(pos)
)
SELECT run_id, entity_type, neighborhood, hood_idx, query, page, pos, fetched_at,
       coalesce(json_type(j, '$.serpapi_pagination.next') = 'VARCHAR'
                AND json_extract_string(j, '$.serpapi_pagination.next') <> '', false) AS has_next,
       {_str('r', 'title')} AS title, {_str_list('r', 'types')} AS types, {_str('r', 'type')} AS type,
       {_str('r', 'address')} AS address, {_dbl('r', 'rating')} AS rating, {_int('r', 'reviews')} AS reviews,
       {_str('r', 'phone')} AS phone, {_str('r', 'website')} AS website, {_str('r', 'link')} AS link
FROM e
"""

READ_WEB_RESPONSES_SQL = f"""
WITH p AS (SELECT * FROM ({_PAGES}) x
           WHERE profile IN ('web', 'supermarket', 'smart') AND status = 200 AND j IS NOT NULL),
e AS (
  SELECT p.*, CAST(t.pos AS INTEGER) AS pos, CAST({_arr_len('j', '$.web.results')} AS INTEGER) AS page_results,
         json_extract(j, '$.web.results[' || t.pos || ']') AS r
  FROM p, range(CAST({_arr_len('j', '$.web.results')} AS BIGINT)) t(pos)
)
SELECT run_id, profile, entity_type, neighborhood, hood_idx, query, page, pos, page_results, fetched_at,
       {_str('r', 'title')} AS title, {_str('r', 'url')} AS url, {_str('r', 'description')} AS description,
       {_str_list('r', 'extra_snippets')} AS extra_snippets
FROM e
"""

_PAGE_META = f"""
SELECT run_id, hood_idx, page, profile,
       (status <> 200 OR j IS NULL OR n = 0) AS bad,
       CASE WHEN profile = 'places'
            THEN NOT coalesce(json_type(j, '$.serpapi_pagination.next') = 'VARCHAR'
                              AND json_extract_string(j, '$.serpapi_pagination.next') <> '', false)
            ELSE n < 20 END AS last
FROM (SELECT *, CASE WHEN profile = 'places' THEN {_arr_len('j', '$.local_results')}
                     ELSE {_arr_len('j', '$.web.results')} END AS n
      FROM ({_PAGES}) x) m
"""

PAGE_CUTOFF_SQL = f"""
WITH m AS ({_PAGE_META})
SELECT run_id, hood_idx, page, profile,
       (page >= 0 AND NOT bad AND (profile = 'places' OR page < 10)
        AND (SELECT count(*) FROM m m2 WHERE m2.run_id = m.run_id AND m2.hood_idx = m.hood_idx
             AND m2.page >= 0 AND m2.page < m.page AND NOT m2.bad AND NOT m2.last) = m.page) AS counted
FROM m
"""

QUARANTINE_RESPONSES_SQL = f"""
SELECT run_id, hood_idx, page, profile,
       CASE WHEN _c > 1 THEN 'duplicate'
            WHEN status <> 200 THEN 'error_status'
            WHEN body IS NULL THEN 'null_body'
            WHEN j IS NULL THEN 'bad_json'
            WHEN (CASE WHEN profile = 'places' THEN {_arr_len('j', '$.local_results')}
                       ELSE {_arr_len('j', '$.web.results')} END) = 0 THEN 'no_results'
            ELSE 'ok' END AS reason
FROM (SELECT *, {_OBJ} AS j FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, hood_idx, page) AS _c FROM search_responses) d) q
"""

_SNIPPET = f"""
SELECT *, NULLIF(
  coalesce(CASE WHEN profile IN ('supermarket', 'smart') THEN {S.clean_text('description')} ELSE description END, '')
  || coalesce(array_to_string(list_transform(coalesce(extra_snippets, []),
        lambda s: ' ' || coalesce(CASE WHEN profile IN ('supermarket', 'smart') THEN {S.clean_text('s')} ELSE s END, '')), ''), ''),
  '') AS snippet
FROM ({READ_WEB_RESPONSES_SQL}) w
"""

SNIPPET_TEXT_SQL = f"SELECT run_id, hood_idx, page, pos, profile, snippet AS text FROM ({_SNIPPET}) s"
EXTRACT_PHONE_SQL = f"SELECT run_id, hood_idx, page, pos, {S.phone_of('snippet')} AS phone FROM ({_SNIPPET}) s"
EXTRACT_RATING_SQL = f"SELECT run_id, hood_idx, page, pos, {S.rating_of('snippet')} AS rating FROM ({_SNIPPET}) s"
EXTRACT_ADDRESS_SQL = f"""
SELECT run_id, hood_idx, page, pos,
       CASE WHEN profile IN ('supermarket', 'smart') THEN {S.address_of('snippet', True)}
            ELSE {S.address_of('snippet', False)} END AS address
FROM ({_SNIPPET}) s
"""

_HOOD = (
    "NULLIF(" + S.trim_ws(
        "CASE WHEN len(string_split(address, ',')) >= 2 "
        "THEN string_split(address, ',')[len(string_split(address, ',')) - 1] "
        "ELSE string_split(address, ',')[1] END"
    ) + ", '')"
)

ADDRESS_NEIGHBORHOOD_SQL = f"""
SELECT run_id, hood_idx, page, pos, {_HOOD} AS neighborhood FROM ({READ_PLACE_RESPONSES_SQL}) p
"""

PARSE_PLACES_SQL = f"""
SELECT run_id, hood_idx, page, pos, entity_type, NULLIF(title, '') AS name,
       NULLIF(CASE WHEN len(types) >= 1 THEN array_to_string(types, ', ') ELSE type END, '') AS category,
       {_HOOD} AS neighborhood, NULLIF(address, '') AS full_address, rating, reviews AS review_count,
       NULLIF(phone, '') AS phone, NULLIF(website, '') AS website, CAST(NULL AS VARCHAR) AS links_on_site,
       NULLIF(link, '') AS google_maps_url, fetched_at AS scraped_at
FROM ({READ_PLACE_RESPONSES_SQL}) p
"""

_BLOCKED = (
    f"CASE WHEN profile = 'web' THEN {S.blocked('url', BLOCKLISTS['web'])} "
    f"WHEN profile = 'supermarket' THEN {S.blocked('url', BLOCKLISTS['supermarket'])} "
    f"WHEN profile = 'smart' THEN {S.blocked('url', BLOCKLISTS['smart'])} ELSE false END"
)

DROP_AGGREGATORS_SQL = f"""
SELECT run_id, hood_idx, page, pos, profile, url, {S.url_host('url')} AS host
FROM ({READ_WEB_RESPONSES_SQL}) w WHERE NOT ({_BLOCKED})
"""

_STORED_WEB_KEYS = f"""
SELECT DISTINCT entity_type, NULLIF({S.trim_ws('url')}, '') AS k FROM web_listings
WHERE NULLIF({S.trim_ws('url')}, '') IS NOT NULL
"""

NEW_LISTINGS_SQL = f"""
SELECT run_id, hood_idx, page, pos, entity_type, url FROM (
  SELECT *, NULLIF({S.trim_ws('url')}, '') AS k FROM ({READ_WEB_RESPONSES_SQL}) w
  WHERE profile = 'web' AND NOT {S.blocked('url', BLOCKLISTS['web'])}
) i
WHERE k IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ({_STORED_WEB_KEYS}) s WHERE s.entity_type = i.entity_type AND s.k = i.k)
"""

_KEYED_STORED = f"""
SELECT 'place_listings' AS source_table, CAST(NULL AS VARCHAR) AS profile, entity_type, run_id, hood_idx, page, pos,
       NULLIF({S.trim_ws('name')}, '') AS key, name AS stored_name FROM place_listings
UNION ALL
SELECT 'web_listings', NULL, entity_type, run_id, hood_idx, page, pos, NULLIF({S.trim_ws('url')}, ''), name FROM web_listings
UNION ALL
SELECT 'market_listings', profile, entity_type, run_id, hood_idx, page, pos, NULLIF({S.trim_ws('url')}, ''), name
FROM market_listings
"""

REQUIRE_KEY_SQL = f"""
SELECT source_table, run_id, hood_idx, page, pos, key FROM ({_KEYED_STORED}) k WHERE key IS NOT NULL
"""

DEDUP_FIRST_SEEN_SQL = f"""
SELECT source_table, profile, entity_type, key, run_id, hood_idx, page, pos, stored_name FROM (
  SELECT *, row_number() OVER (PARTITION BY source_table, profile, entity_type, key
                               ORDER BY run_id, hood_idx, page, pos) AS rn
  FROM ({_KEYED_STORED}) k WHERE key IS NOT NULL
) WHERE rn = 1
"""


def _stored(table: str, url: str, review: bool) -> str:
    rc = S.whole("review_count") if review else "CAST(NULL AS BIGINT)"
    return f"""
SELECT '{table}' AS source_table, run_id, hood_idx, page, pos, entity_type, NULLIF(name, '') AS name,
       NULLIF({url}, '') AS url, {S.decimal('rating')} AS rating, {rc} AS review_count,
       {S.iso_ts('scraped_at')} AS scraped_at
FROM {table}
"""


READ_STORED_LISTINGS_SQL = (
    _stored("place_listings", "website", True)
    + " UNION ALL " + _stored("web_listings", "url", False)
    + " UNION ALL " + _stored("market_listings", "url", False)
)


def _category(label: str) -> str:
    stem = "regexp_replace(entity_type, 's+$', '')"
    web = f"upper({stem}[1:1]) || lower({stem}[2:])"
    words = "replace(entity_type, '_', ' ')"
    smart = f"coalesce({S.title_case(label)}, {S.title_case(words)})"
    return (f"CASE WHEN profile = 'web' THEN {web} WHEN profile = 'supermarket' THEN 'Supermarket' "
            f"WHEN profile = 'smart' THEN {smart} END")


CATEGORY_LABEL_SQL = f"""
SELECT profile, entity_type, {_category('l.label')} AS category
FROM (SELECT DISTINCT profile, entity_type FROM search_responses
      WHERE profile IN ('web', 'supermarket', 'smart')) d
LEFT JOIN ({SLUG_LABELS_SQL}) l ON l.slug = d.entity_type
"""

_CLEANS = "profile IN ('supermarket', 'smart')"

PARSE_WEB_RESULTS_SQL = f"""
SELECT run_id, hood_idx, page, pos, profile, entity_type, name, url, description, category, neighborhood,
       address, phone, rating,
       CASE WHEN {_CLEANS} THEN {S.q(MAPS_URL)} || {S.form_encode("coalesce(name, '') || ' ' || coalesce(neighborhood, '') || ' Addis Ababa Ethiopia'")} END
         AS google_maps_url,
       fetched_at AS scraped_at
FROM (
  SELECT s.run_id, s.hood_idx, s.page, s.pos, s.profile, s.entity_type, s.neighborhood, s.fetched_at,
         CASE WHEN {_CLEANS} THEN {S.clean_text('title')} ELSE NULLIF({S.trim_ws('title')}, '') END AS name,
         NULLIF(url, '') AS url,
         CASE WHEN {_CLEANS} THEN {S.clean_text('description')} ELSE NULLIF(description, '') END AS description,
         {_category('l.label')} AS category,
         CASE WHEN {_CLEANS} THEN {S.address_of('snippet', True)} ELSE {S.address_of('snippet', False)} END AS address,
         {S.phone_of('snippet')} AS phone,
         {S.rating_of('snippet')} AS rating
  FROM ({_SNIPPET}) s LEFT JOIN ({SLUG_LABELS_SQL}) l ON l.slug = s.entity_type
) p
"""

_FIRST_NEW_WEB = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY entity_type, k ORDER BY run_id, hood_idx, page, pos) AS rn
  FROM (SELECT *, NULLIF({S.trim_ws('url')}, '') AS k FROM ({READ_WEB_RESPONSES_SQL}) w
        WHERE profile = 'web' AND NOT {S.blocked('url', BLOCKLISTS['web'])}) i
  WHERE k IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM ({_STORED_WEB_KEYS}) s WHERE s.entity_type = i.entity_type AND s.k = i.k)
) WHERE rn = 1
"""

RESUME_MERGE_SQL = f"""
SELECT entity_type, url, run_id, hood_idx, page, pos, false AS is_new FROM web_listings
UNION ALL
SELECT entity_type, url, run_id, hood_idx, page, pos, true AS is_new FROM ({_FIRST_NEW_WEB}) f
"""

_COUNTED = f"SELECT run_id, hood_idx, page FROM ({PAGE_CUTOFF_SQL}) c WHERE counted"

_STORED_KEYS = f"""
SELECT DISTINCT 'places' AS profile, entity_type, NULLIF({S.trim_ws('name')}, '') AS k FROM place_listings
UNION ALL SELECT DISTINCT 'web', entity_type, NULLIF({S.trim_ws('url')}, '') FROM web_listings
UNION ALL SELECT DISTINCT profile, entity_type, NULLIF({S.trim_ws('url')}, '') FROM market_listings
"""

_CANDIDATES = f"""
SELECT 'places' AS profile, entity_type, run_id, hood_idx, page, pos, NULLIF({S.trim_ws('title')}, '') AS k
FROM ({READ_PLACE_RESPONSES_SQL}) p
UNION ALL
SELECT profile, entity_type, run_id, hood_idx, page, pos, NULLIF({S.trim_ws('url')}, '') AS k
FROM ({READ_WEB_RESPONSES_SQL}) w WHERE NOT ({_BLOCKED})
"""

_NEW_PER_PAGE = f"""
SELECT profile, run_id, hood_idx, page, CAST(count(*) AS BIGINT) AS new_results FROM (
  SELECT *, row_number() OVER (PARTITION BY profile, entity_type, k ORDER BY run_id, hood_idx, page, pos) AS rn
  FROM ({_CANDIDATES}) c
  WHERE k IS NOT NULL
    AND (run_id, hood_idx, page) IN (SELECT (run_id, hood_idx, page) FROM ({_COUNTED}) x)
    AND NOT EXISTS (SELECT 1 FROM ({_STORED_KEYS}) s
                    WHERE s.profile = c.profile AND s.entity_type = c.entity_type AND s.k = c.k)
) f WHERE rn = 1 GROUP BY ALL
"""

PAGE_YIELD_SQL = f"""
SELECT m.run_id, m.hood_idx, m.page, m.profile, m.query, CAST(m.n AS BIGINT) AS raw_results,
       CAST(coalesce(y.new_results, 0) AS BIGINT) AS new_results
FROM (
  SELECT run_id, hood_idx, page, profile, query,
         CASE WHEN profile = 'places' THEN {_arr_len('j', '$.local_results')} ELSE {_arr_len('j', '$.web.results')} END AS n
  FROM ({_PAGES}) x
) m
JOIN ({_COUNTED}) c USING (run_id, hood_idx, page)
LEFT JOIN ({_NEW_PER_PAGE}) y USING (run_id, hood_idx, page, profile)
"""


def _typed_stored(table: str, columns, profile: str | None) -> str:
    typed = {"rating": S.decimal("rating"), "review_count": S.whole("review_count"), "scraped_at": S.iso_ts("scraped_at")}
    cols = ", ".join(f"{typed[c]} AS {c}" if c in typed else f"NULLIF({c}, '') AS {c}" for c in columns)
    where = f" WHERE profile = '{profile}'" if profile else ""
    return f"SELECT {cols}, run_id, hood_idx, page, pos, false AS is_new FROM {table}{where}"


_PLACE_OUT = ("entity_type", "name", "category", "neighborhood", "full_address", "rating", "review_count",
              "phone", "website", "links_on_site", "google_maps_url", "scraped_at")
_WEB_OUT = ("entity_type", "name", "url", "description", "category", "neighborhood", "address", "phone",
            "rating", "links_on_site", "query_type", "scraped_at")
_MARKET_OUT = ("entity_type", "name", "url", "description", "category", "neighborhood", "address", "phone",
               "rating", "google_maps_url", "links_on_site", "scraped_at")


def _new_rows(parsed: str, key: str, stored_keys: str) -> str:
    return f"""
SELECT * EXCLUDE (rn, k) FROM (
  SELECT *, row_number() OVER (PARTITION BY entity_type, k ORDER BY run_id, hood_idx, page, pos) AS rn
  FROM (SELECT *, NULLIF({S.trim_ws(key)}, '') AS k FROM ({parsed}) x) i
  WHERE k IS NOT NULL
    AND (run_id, hood_idx, page) IN (SELECT (run_id, hood_idx, page) FROM ({_COUNTED}) c)
    AND NOT EXISTS (SELECT 1 FROM ({stored_keys}) s WHERE s.entity_type = i.entity_type AND s.k = i.k)
) WHERE rn = 1
"""


def _ingest_sql(profile: str) -> str:
    from venuegrid.plans.link_sql import enriched

    if profile == "places":
        parsed = PARSE_PLACES_SQL
        stored_keys = f"SELECT DISTINCT entity_type, NULLIF({S.trim_ws('name')}, '') AS k FROM place_listings"
        new = _new_rows(parsed, "name", stored_keys)
        cols = _PLACE_OUT
        new_sel = ", ".join(cols) + ", run_id, hood_idx, page, pos, true AS is_new"
        stored = _typed_stored("place_listings", cols, None)
        return f"SELECT {', '.join(cols)}, run_id, hood_idx, page, pos, is_new FROM (" + enriched(
            f"{stored} UNION ALL SELECT {new_sel} FROM ({new}) n", "website", None, "all_links") + ") e"
    table = "web_listings" if profile == "web" else "market_listings"
    where = "" if profile == "web" else f" WHERE profile = '{profile}'"
    stored_keys = f"SELECT DISTINCT entity_type, NULLIF({S.trim_ws('url')}, '') AS k FROM {table}{where}"
    parsed = f"SELECT * FROM ({PARSE_WEB_RESULTS_SQL}) p WHERE profile = '{profile}' AND NOT {S.blocked('url', BLOCKLISTS[profile])}"
    new = _new_rows(parsed, "url", stored_keys)
    cols = _WEB_OUT if profile == "web" else _MARKET_OUT
    extra = {"query_type": "entity_type", "links_on_site": "CAST(NULL AS VARCHAR)"}
    new_sel = ", ".join(f"{extra[c]} AS {c}" if c in extra else c for c in cols) + ", run_id, hood_idx, page, pos, true AS is_new"
    stored = _typed_stored(table, cols, None if profile == "web" else profile)
    pick = {"web": "all_links", "supermarket": "supermarket_links", "smart": "smart_links"}[profile]
    return f"SELECT {', '.join(cols)}, run_id, hood_idx, page, pos, is_new FROM (" + enriched(
        f"{stored} UNION ALL SELECT {new_sel} FROM ({new}) n", "url", BLOCKLISTS[profile], pick) + ") e"


PLACES_INGEST_SQL = _ingest_sql("places")
WEB_INGEST_SQL = _ingest_sql("web")
SUPERMARKET_INGEST_SQL = _ingest_sql("supermarket")
SMART_INGEST_SQL = _ingest_sql("smart")
