"""DuckDB expression builders for the SQL restatements kept beside each query.

A SQL restatement gives a query's rules in plain SQL over the stored
tables, so tests can compare the Spark plan with an independent statement of
the same rules. These helpers keep the repeated expressions (cleaning,
title case, number and time parsing) identical across those statements.
"""

from __future__ import annotations

from collections.abc import Sequence

from venuegrid.constants import (
    ADDRESS_RE,
    AUTHORITY_RE,
    CASE_RUN_RE,
    DECIMAL_RE,
    GAZETTEER,
    ISO_TS_RE,
    NULL_SENTINELS,
    PHONE_RE,
    RATING_RE,
    REFERENCE_SITES,
    TAG_RE,
    WS,
)


def q(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


def nullif_empty(x: str) -> str:
    return f"NULLIF({x}, '')"


def trim_ws(x: str) -> str:
    return f"regexp_replace({x}, {q('^' + WS + '+|' + WS + '+$')}, '', 'g')"


def clean_text(x: str) -> str:
    no_tags = f"regexp_replace({x}, {q(TAG_RE)}, '', 'g')"
    collapsed = f"regexp_replace({no_tags}, {q(WS + '+')}, ' ', 'g')"
    return nullif_empty(f"regexp_replace({collapsed}, '^ | $', '', 'g')")


def sentinel_clean(x: str) -> str:
    c = clean_text(x)
    sentinels = ", ".join(q(s) for s in NULL_SENTINELS)
    return f"CASE WHEN {c} IN ({sentinels}) THEN NULL ELSE {c} END"


def title_case(x: str) -> str:
    cased = r"^[\p{Lu}\p{Ll}\p{Lt}]"
    return (
        f"CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_transform("
        f"regexp_extract_all({x}, {q(CASE_RUN_RE)}), "
        f"lambda r: CASE WHEN regexp_matches(r, {q(cased)}) "
        f"THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') END"
    )


def decimal(x: str) -> str:
    t = trim_ws(x)
    return f"CASE WHEN regexp_matches({t}, {q(DECIMAL_RE)}) THEN TRY_CAST({t} AS DOUBLE) END"


def whole(x: str) -> str:
    d = decimal(x)
    return f"CASE WHEN {d} = floor({d}) THEN TRY_CAST({d} AS BIGINT) END"


def iso_ts(x: str) -> str:
    return (
        f"CASE WHEN regexp_matches({x}, {q(ISO_TS_RE)}) "
        f"THEN CAST(TRY_CAST({x} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END"
    )


def utc(x: str) -> str:
    """A stored instant as a naive UTC timestamp."""
    return f"CAST({x} AT TIME ZONE 'UTC' AS TIMESTAMP)"


def url_host(x: str) -> str:
    auth = f"lower(regexp_extract({x}, {q(AUTHORITY_RE)}, 1))"
    return nullif_empty(f"regexp_replace({auth}, '^[w.]+', '')")


def contains_any(x: str, entries: Sequence[str]) -> str:
    return "(" + " OR ".join(f"contains({x}, {q(e)})" for e in entries) + ")"


def blocked(url: str, entries: Sequence[str]) -> str:
    return f"coalesce({contains_any(url_host(url), entries)}, false)"


def reference_site(x: str) -> str:
    pat = "(?i)" + "|".join(s.replace(".", "[^\\n]") for s in REFERENCE_SITES)
    return f"regexp_matches(coalesce({x}, ''), {q(pat)})"


def gazetteer_hit(text: str) -> str:
    whens = " ".join(f"WHEN contains({text}, {q(g)}) THEN {q(g)}" for g in GAZETTEER)
    return f"CASE {whens} END"


def resolve_hood(hood: str, address: str, name: str) -> str:
    h = f"lower({hood})"
    text = f"(coalesce(lower({address}), '') || ' ' || coalesce(lower({name}), ''))"
    gaz = ", ".join(q(g) for g in GAZETTEER)
    generic = (
        f"({h} IS NULL OR {h} = '' OR {h} = 'nan' OR contains({h}, 'addis') "
        f"OR contains({h}, 'ethiopia') OR regexp_matches({h}, '^[0-9]+$') OR length({h}) <= 2)"
    )
    return (
        f"CASE WHEN {h} IN ({gaz}) THEN {title_case(h)} "
        f"WHEN {gazetteer_hit(text)} IS NOT NULL THEN {title_case(gazetteer_hit(text))} "
        f"WHEN {generic} THEN 'Unknown/Other' ELSE {title_case(h)} END"
    )


def phone_of(text: str) -> str:
    return nullif_empty(trim_ws(f"regexp_extract({text}, {q(PHONE_RE)}, 0)"))


def rating_of(text: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({text}, {q(RATING_RE)}, 1), '') AS DOUBLE)"


def address_of(text: str, clean: bool) -> str:
    g = f"regexp_extract({text}, {q(ADDRESS_RE)}, 1)"
    return clean_text(g) if clean else nullif_empty(trim_ws(g))


def normalize_phone(x: str) -> str:
    compact = f"replace(replace({x}, ' ', ''), '-', '')"
    fixed = f"CASE WHEN starts_with({compact}, '09') THEN '+251' || {compact}[2:] ELSE {compact} END"
    return (
        f"CASE WHEN {trim_ws(x)} <> '' AND starts_with({fixed}, '+251') THEN {fixed} END"
    )


def form_encode(x: str) -> str:
    """quote_plus: letters, digits, '_.-~' stay; space is '+'; other bytes %XX."""
    return f"replace(url_encode({x}), '%20', '+')"


def percent_encode(x: str) -> str:
    """quote with '/' kept: letters, digits, '_.-~/' stay; other bytes %XX."""
    return f"replace(url_encode({x}), '%2F', '/')"
