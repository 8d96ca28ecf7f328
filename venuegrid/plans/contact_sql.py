"""SQL restatements (DuckDB) for the contact, outreach and field queries."""

from __future__ import annotations

from venuegrid import sqlexpr as S
from venuegrid.constants import (
    CHAT_URL,
    DEFAULT_CONTACT_NAME,
    DEFAULT_GREETING,
    DEFAULT_TEMPLATE,
    MAPS_URL,
    NAME_PLACEHOLDER,
    WS,
)

READ_CONTACT_LOG_SQL = f"""
SELECT DISTINCT {S.trim_ws('line')} AS phone FROM contact_log WHERE {S.trim_ws('line')} <> ''
"""

NORMALIZE_PHONE_SQL = f"""
SELECT row_no, {S.normalize_phone('phone')} AS phone FROM campaign_contacts
"""

_FIRST_PART = "split_part(name, '|', 1)"
_DISPLAY = (
    f"CASE WHEN name IS NULL THEN {S.q(DEFAULT_CONTACT_NAME)} "
    f"ELSE {S.nullif_empty(S.trim_ws(_FIRST_PART))} END"
)

DISPLAY_NAME_SQL = f"""
SELECT row_no, {_DISPLAY} AS display_name FROM campaign_contacts
"""

TITLE_CASE_SQL = f"""
SELECT row_no, {S.title_case('name')} AS title FROM campaign_contacts
"""

_CONTACTABLE = f"""
SELECT row_no, name, p AS phone FROM (
  SELECT row_no, name, {S.normalize_phone('phone')} AS p FROM campaign_contacts
) c WHERE p IS NOT NULL
"""

CONTACTABLE_SQL = f"SELECT row_no, phone FROM ({_CONTACTABLE}) c"

SUPPRESS_CONTACTED_SQL = f"""
SELECT row_no, phone FROM ({_CONTACTABLE}) c
WHERE phone NOT IN (SELECT phone FROM ({READ_CONTACT_LOG_SQL}) l)
"""


def _rendered(src: str) -> str:
    message = (
        f"({S.q(DEFAULT_GREETING + ' ')} || replace({S.q(DEFAULT_TEMPLATE)}, {S.q(NAME_PLACEHOLDER)}, "
        f"coalesce({_DISPLAY}, '')))"
    )
    return f"""
SELECT row_no, phone, {_DISPLAY} AS display_name, {message} AS message,
       {S.q(CHAT_URL)} || phone || '&text=' || {S.percent_encode(message)} AS chat_url
FROM ({src}) s
"""


RENDER_MESSAGE_SQL = f"SELECT row_no, phone, message, chat_url FROM ({_rendered(_CONTACTABLE)}) r"

_FIRST_FRESH = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY phone ORDER BY row_no) AS rn
  FROM ({_CONTACTABLE}) c WHERE phone NOT IN (SELECT phone FROM ({READ_CONTACT_LOG_SQL}) l)
) WHERE rn = 1
"""

OUTREACH_LIST_SQL = f"""
SELECT row_no, phone, display_name, message, chat_url FROM ({_rendered(_FIRST_FRESH)}) r
"""

OUTREACH_TALLY_SQL = f"""
WITH j AS (
  SELECT row_no, p,
         p IS NOT NULL AND p IN (SELECT phone FROM ({READ_CONTACT_LOG_SQL}) l) AS logged
  FROM (SELECT row_no, {S.normalize_phone('phone')} AS p FROM campaign_contacts) c
), r AS (
  SELECT CASE WHEN p IS NULL THEN 'invalid_phone'
              WHEN logged THEN 'already_contacted'
              WHEN row_number() OVER (PARTITION BY p ORDER BY row_no) > 1 THEN 'repeat_phone'
              ELSE 'eligible' END AS reason
  FROM j
)
SELECT k.reason, CAST(count(r.reason) AS BIGINT) AS rows
FROM (VALUES ('eligible'), ('invalid_phone'), ('already_contacted'), ('repeat_phone')) k(reason)
LEFT JOIN r ON r.reason = k.reason GROUP BY k.reason
"""

APPEND_CONTACT_LOG_SQL = f"""
SELECT line, false AS is_new FROM contact_log
UNION ALL
SELECT DISTINCT regexp_replace(phone, {S.q(WS + '+')}, '', 'g') AS line, true AS is_new
FROM delivery_receipts
WHERE lower({S.trim_ws('status')}) = 'sent'
  AND regexp_replace(phone, {S.q(WS + '+')}, '', 'g') <> ''
  AND regexp_replace(phone, {S.q(WS + '+')}, '', 'g') NOT IN (SELECT phone FROM ({READ_CONTACT_LOG_SQL}) l)
"""

CLEAN_TEXT_SQL = f"""
SELECT run_id, hood_idx, page, pos, {S.clean_text('name')} AS clean_name,
       {S.clean_text('description')} AS clean_description
FROM web_listings
"""

COERCE_RATING_SQL = f"""
SELECT run_id, hood_idx, page, pos, {S.decimal('rating')} AS rating FROM web_listings
"""

URL_HOST_SQL = f"""
SELECT run_id, hood_idx, page, pos, url, {S.url_host('url')} AS host FROM web_listings
"""

MAPS_LINK_SQL = f"""
SELECT run_id, hood_idx, page, pos,
       {S.q(MAPS_URL)} || {S.form_encode("coalesce(name, '') || ' ' || coalesce(neighborhood, '') || ' Addis Ababa Ethiopia'")} AS link
FROM market_listings
"""

_UTC = S.utc("fetched_at")

STAMP_SCRAPED_AT_SQL = f"""
SELECT run_id, hood_idx, page,
       strftime({_UTC}, '%Y-%m-%dT%H:%M:%S')
         || CASE WHEN microsecond({_UTC}) % 1000000 <> 0
                 THEN '.' || lpad(CAST(microsecond({_UTC}) % 1000000 AS VARCHAR), 6, '0') ELSE '' END
         || '+00:00' AS scraped_at_text,
       {_UTC} AS round_trip
FROM (SELECT DISTINCT run_id, hood_idx, page, fetched_at FROM search_responses) r
"""

NORMALIZE_TERMS_SQL = f"""
SELECT term_id, raw_input AS corrected, NULLIF(lower({S.trim_ws('raw_input')}), '') AS label,
       NULLIF(regexp_replace(regexp_replace(lower({S.trim_ws('raw_input')}), '[^a-z0-9]+', '_', 'g'),
                             '^_+|_+$', '', 'g'), '') AS slug,
       true AS is_valid
FROM search_terms
"""

_REPLY_TEXT = (
    "regexp_replace(regexp_replace("
    + S.trim_ws("try(json_extract_string(reply, '$.candidates[0].content.parts[0].text'))")
    + ", '^```[a-z]*\\n?', ''), '[` \\n]+$', '')"
)
_OBJECT_SHAPE = S.q(f"(?s)^{WS}*\\{{.*\\}}{WS}*$")

_REPLIES = f"""
SELECT term_id, raw_input, requested_at, o,
       coalesce(json_type(o, '$.label') = 'VARCHAR' AND json_type(o, '$.slug') = 'VARCHAR', false) AS usable
FROM (
  SELECT *, CASE WHEN try(json_type(t)) = 'OBJECT' AND regexp_matches(t, {_OBJECT_SHAPE})
                 THEN CAST(t AS JSON) END AS o
  FROM (SELECT *, {_REPLY_TEXT} AS t FROM search_terms) s
) p
"""

_LOCAL_LABEL = f"NULLIF(lower({S.trim_ws('raw_input')}), '')"
_LOCAL_SLUG = (
    f"NULLIF(regexp_replace(regexp_replace(lower({S.trim_ws('raw_input')}), '[^a-z0-9]+', '_', 'g'), "
    "'^_+|_+$', '', 'g'), '')"
)
_MODEL_VALID = (
    "CASE WHEN json_type(o, '$.is_valid') IS NULL THEN true "
    "WHEN json_type(o, '$.is_valid') = 'BOOLEAN' THEN CAST(json_extract(o, '$.is_valid') AS BOOLEAN) "
    "ELSE coalesce(TRY_CAST(json_extract_string(o, '$.is_valid') AS BOOLEAN), false) END"
)

PARSE_TERM_REPLIES_SQL = f"""
SELECT term_id,
       CASE WHEN usable THEN json_extract_string(o, '$.corrected') ELSE raw_input END AS corrected,
       CASE WHEN usable THEN json_extract_string(o, '$.label') ELSE {_LOCAL_LABEL} END AS label,
       CASE WHEN usable THEN json_extract_string(o, '$.slug') ELSE {_LOCAL_SLUG} END AS slug,
       CASE WHEN usable THEN {_MODEL_VALID} ELSE true END AS is_valid,
       CASE WHEN usable THEN json_extract_string(o, '$.message') END AS message,
       usable AS from_model
FROM ({_REPLIES}) r
"""

SLUG_LABELS_SQL = f"""
SELECT slug, arg_max(label, (requested_at, term_id)) AS label FROM (
  SELECT p.*, t.requested_at FROM ({PARSE_TERM_REPLIES_SQL}) p JOIN search_terms t USING (term_id)
) v WHERE is_valid AND slug IS NOT NULL GROUP BY slug
"""
