"""SQL restatements (DuckDB) for the link harvesting queries."""

from __future__ import annotations

from venuegrid import sqlexpr as S
from venuegrid.constants import BLOCKLISTS, SOCIAL_RULES

_HIDDEN = (
    r"(?is)<!--.*?(?:-->|$)"
    r"|<script\b.*?(?:</script[^>]*>|$)"
    r"|<style\b.*?(?:</style[^>]*>|$)"
)
# The href of an <a> tag; the attribute name must follow a separator.
_HREF = (
    r"(?i)<a[\t\n\f\r /](?:[^>]*?[\t\n\f\r \"'/])?href[\t\n\f\r ]*=[\t\n\f\r ]*"
    r"(\"[^\"]*\"|'[^']*'|[^\t\n\f\r >]+)"
)
_ENTITIES = (("&quot;", '"'), ("&#39;", "'"), ("&#x27;", "'"), ("&apos;", "'"),
             ("&lt;", "<"), ("&gt;", ">"), ("&#47;", "/"), ("&amp;", "&"))


def _decode(v: str) -> str:
    for ent, ch in _ENTITIES:
        v = f"replace({v}, {S.q(ent)}, {S.q(ch)})"
    return v


_UNQUOTE = "CASE WHEN h[1:1] IN ('\"', '''') THEN h[2:length(h) - 1] ELSE h END"

_PAGE_HREFS = f"""
SELECT page_url, list_transform(
         regexp_extract_all(regexp_replace(html, {S.q(_HIDDEN)}, '', 'g'), {S.q(_HREF)}, 1),
         lambda h: {S.trim_ws(_decode(_UNQUOTE))}) AS hrefs,
       lower(regexp_extract(page_url, '^([A-Za-z][A-Za-z0-9+.\\-]*):', 1)) AS scheme,
       regexp_extract(page_url, '^(?:[A-Za-z][A-Za-z0-9+.\\-]*:)?//([^/?#]*)', 1) AS auth
FROM site_pages WHERE status = 200 AND coalesce(html <> '', false)
"""

_PATH = "regexp_extract(x, '^([^?#]*)', 1)"
_TAIL = (
    "(CASE WHEN regexp_extract(x, '^[^?#]*\\?([^#]*)', 1) <> '' "
    "THEN '?' || regexp_extract(x, '^[^?#]*\\?([^#]*)', 1) ELSE '' END"
    " || CASE WHEN regexp_extract(x, '^[^#]*#(.*)$', 1) <> '' "
    "THEN '#' || regexp_extract(x, '^[^#]*#(.*)$', 1) ELSE '' END)"
)
# Dot segments resolved over the path's segments, the resolved path kept as text.
_RESOLVED = (
    f"list_reduce(['']  || string_split({_PATH}, '/')[2:], lambda acc, seg: "
    "CASE WHEN seg = '..' THEN coalesce(regexp_extract(acc, '^(.*)/[^/]*$', 1), '') "
    "WHEN seg = '.' THEN acc ELSE acc || '/' || seg END)"
)
_LAST = f"string_split({_PATH}, '/')[-1]"
_DOTTED = (
    f"(CASE WHEN {_LAST} IN ('.', '..') AND len(string_split({_PATH}, '/')) > 1 "
    f"THEN {_RESOLVED} || '/' ELSE {_RESOLVED} END)"
)
_ABS_PATH = f"(CASE WHEN starts_with({_DOTTED}, '/') THEN {_DOTTED} ELSE '/' || {_DOTTED} END)"

_LINK = (
    "CASE WHEN starts_with(x, 'http') THEN x "
    f"WHEN starts_with(x, '//') THEN scheme || '://' || regexp_extract({_PATH}, '^//([^/]*)', 1) "
    f"|| regexp_extract({_PATH}, '^//[^/]*(.*)$', 1) || {_TAIL} "
    f"WHEN starts_with(x, '/') THEN scheme || '://' || auth || {_ABS_PATH} || {_TAIL} END"
)

_PAGE_LINKS = f"""
SELECT page_url, list_filter(list_transform(hrefs, lambda x: {_LINK}), lambda l: l IS NOT NULL) AS anchors
FROM ({_PAGE_HREFS}) p
"""

EXTRACT_LINKS_SQL = f"SELECT page_url, unnest(anchors) AS link FROM ({_PAGE_LINKS}) p"


def _social(domains, k: int) -> str:
    cond = " OR ".join(f"contains(lower(l), {S.q(d)})" for d in domains)
    social = f"list_filter(s, lambda l: {cond})"
    return f"(CASE WHEN len({social}) > 0 THEN {social} ELSE s[1:{k}] END)"


_SETS = f"""
SELECT sp.page_url, list_sort(list_distinct(coalesce(pl.anchors, []))) AS s
FROM site_pages sp LEFT JOIN ({_PAGE_LINKS}) pl USING (page_url)
"""

LINK_SETS_SQL = f"""
SELECT page_url, CASE WHEN len(s) > 0 THEN array_to_string(s, ' | ') END AS links,
       CAST(len(s) AS BIGINT) AS n_links
FROM ({_SETS}) x
"""

_SM = SOCIAL_RULES["supermarket"]
_ST = SOCIAL_RULES["smart"]

SOCIAL_LINKS_SQL = f"""
SELECT page_url,
       CASE WHEN len(s) > 0 THEN array_to_string({_social(*_SM)}, ' | ') END AS supermarket_links,
       CASE WHEN len(s) > 0 THEN array_to_string({_social(*_ST)}, ' | ') END AS smart_links
FROM ({_SETS}) x
"""

ATTACH_LINKS_SQL = f"""
SELECT p.run_id, p.hood_idx, p.page, p.pos, p.website,
       CASE WHEN coalesce(starts_with(p.website, 'http'), false) AND coalesce(p.links_on_site = '', true)
            THEN ls.links ELSE NULLIF(p.links_on_site, '') END AS links_on_site
FROM place_listings p LEFT JOIN ({LINK_SETS_SQL}) ls ON ls.page_url = p.website
"""

_HARVESTED = f"""
SELECT page_url, CASE WHEN len(s) > 0 THEN array_to_string(s, ' | ') END AS all_links,
       CASE WHEN len(s) > 0 THEN array_to_string({_social(*_SM)}, ' | ') END AS supermarket_links,
       CASE WHEN len(s) > 0 THEN array_to_string({_social(*_ST)}, ' | ') END AS smart_links
FROM ({_SETS}) x
"""


def _pending(url: str, blocklist) -> str:
    cond = f"coalesce(starts_with({url}, 'http'), false) AND coalesce(links_on_site = '', true)"
    if blocklist:
        cond += f" AND NOT {S.blocked(url, blocklist)}"
    return f"({cond})"


def enriched(rows_sql: str, url: str, blocklist, pick: str) -> str:
    """Rows with links filled for pending rows from the harvested page links."""
    pending = _pending(url, blocklist)
    return f"""
SELECT r.* EXCLUDE (links_on_site),
       CASE WHEN {pending} THEN h.{pick} ELSE NULLIF(r.links_on_site, '') END AS links_on_site,
       ({pending} AND h.{pick} IS NOT NULL) AS filled
FROM ({rows_sql}) r LEFT JOIN ({_HARVESTED}) h ON {pending} AND h.page_url = r.{url}
"""


def _enrichment_part(table: str, url: str, blocklist, pick: str, where: str = "") -> str:
    rows = f"SELECT run_id, hood_idx, page, pos, {url}, links_on_site FROM {table}{where}"
    return (f"SELECT '{table}' AS source_table, run_id, hood_idx, page, pos, {url} AS url, links_on_site, filled "
            f"FROM ({enriched(rows, url, blocklist, pick)}) e")


LINK_ENRICHMENT_SQL = " UNION ALL ".join([
    _enrichment_part("place_listings", "website", None, "all_links"),
    _enrichment_part("web_listings", "url", BLOCKLISTS["web"], "all_links"),
    _enrichment_part("market_listings", "url", BLOCKLISTS["supermarket"], "supermarket_links",
                     " WHERE profile = 'supermarket'"),
    _enrichment_part("market_listings", "url", BLOCKLISTS["smart"], "smart_links", " WHERE profile = 'smart'"),
    "SELECT 'market_listings', run_id, hood_idx, page, pos, url, NULLIF(links_on_site, ''), false "
    "FROM market_listings WHERE profile IS NULL OR profile NOT IN ('supermarket', 'smart')",
])
