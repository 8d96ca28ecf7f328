"""Plain-Python restatements of the collector rules, for checking the Spark jobs.

They walk pages one by one the way a collector paginates, so they share no
code or approach with the set-based Spark plans.
"""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq

from venuegrid.constants import BLOCKLISTS

AUTHORITY = re.compile(r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)")


def host_of(url):
    if url is None:
        return None
    m = AUTHORITY.match(url)
    if not m:
        return None
    h = m.group(1).lower().lstrip("w.")
    return h or None


def blocked(url, profile):
    h = host_of(url)
    return h is not None and any(e in h for e in BLOCKLISTS[profile])


def _body(text):
    if text is None:
        return None
    try:
        v = json.loads(text)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def _results(body, profile):
    if body is None:
        return []
    if profile == "places":
        r = body.get("local_results")
    else:
        web = body.get("web")
        r = web.get("results") if isinstance(web, dict) else None
    return r if isinstance(r, list) else []


def counted_results(root, profiles):
    """(profile, entity_type, neighborhood, arrival, result) of every counted page."""
    rows = pq.read_table(f"{root}/search_responses.parquet").to_pylist()
    pages = {}
    for r in rows:
        if r["profile"] in profiles:
            pages.setdefault((r["run_id"], r["hood_idx"], r["page"]), r)
    queries = {}
    for (run, hood, page), r in pages.items():
        queries.setdefault((run, hood), {})[page] = r
    out = []
    for (run, hood), by_page in queries.items():
        page = 0
        while page in by_page:
            r = by_page[page]
            profile = r["profile"]
            if profile != "places" and page >= 10:
                break
            body = _body(r["body"]) if r["status"] == 200 else None
            results = _results(body, profile)
            if not results:
                break
            for pos, res in enumerate(results):
                out.append((profile, r["entity_type"], r["neighborhood"], (run, hood, page, pos), res))
            if profile == "places":
                nxt = (body.get("serpapi_pagination") or {}).get("next")
                if not (isinstance(nxt, str) and nxt):
                    break
            elif len(results) < 20:
                break
            page += 1
    return out


def first_new_rows(root, profile, stored_table, refresh=False):
    """Arrival and key of every new listing a collector adds, first seen per key."""
    key_field = "title" if profile == "places" else "url"
    stored_keys = set()
    if not refresh:
        stored_col = "name" if profile == "places" else "url"
        for s in pq.read_table(f"{root}/{stored_table}.parquet").to_pylist():
            if stored_table == "market_listings" and s["profile"] != profile:
                continue
            k = (s[stored_col] or "").strip()
            if k:
                stored_keys.add((s["entity_type"], k))
    best = {}
    for prof, et, _hood, arrival, res in counted_results(root, (profile,)):
        if prof != "places" and blocked(res.get("url"), prof):
            continue
        raw = res.get(key_field)
        k = raw.strip() if isinstance(raw, str) else ""
        if not k or (et, k) in stored_keys:
            continue
        if (et, k) not in best or arrival < best[(et, k)]:
            best[(et, k)] = arrival
    return {(et, k): a for (et, k), a in best.items()}
