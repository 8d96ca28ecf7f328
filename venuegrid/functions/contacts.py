"""Contact column functions: phone normalisation, display names and messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from venuegrid.constants import (
    CHAT_URL,
    DEFAULT_CONTACT_NAME,
    NAME_PLACEHOLDER,
    PHONE_PREFIX,
)
from venuegrid.functions.text import _col, blank_to_null, trim_ws
from venuegrid.functions.urls import percent_encode


def normalize_phone(raw: Column | str) -> Column:
    """Normalise a raw phone to the national '+251...' form, else null.

    Spaces and hyphens are removed and a leading '09' becomes '+2519'. Only a
    result that starts with '+251' is kept; there is no length check.
    """
    r = _col(raw)
    compact = F.translate(r, " -", "")
    local = F.when(compact.startswith("09"), F.concat(F.lit(PHONE_PREFIX), F.substring(compact, 2, 1 << 30)))
    fixed = F.coalesce(local, compact)
    return F.when(
        trim_ws(r) != "",
        F.when(fixed.startswith(PHONE_PREFIX), fixed),
    )


def display_name(name: Column | str) -> Column:
    """Business name up to the first '|', trimmed; null names read 'Business Owner'."""
    n = _col(name)
    short = blank_to_null(trim_ws(F.substring_index(n, "|", 1)))
    return F.when(n.isNull(), F.lit(DEFAULT_CONTACT_NAME)).otherwise(short)


def render_message(display: Column | str, template: str, greeting: str) -> Column:
    """Greeting, a space, then the template with each name placeholder filled."""
    body = F.replace(F.lit(template), F.lit(NAME_PLACEHOLDER), F.coalesce(_col(display), F.lit("")))
    return F.concat(F.lit(greeting + " "), body)


def chat_url(phone: Column | str, message: Column | str) -> Column:
    """Chat link for a phone with the message percent-encoded."""
    return F.concat(F.lit(CHAT_URL), _col(phone), F.lit("&text="), percent_encode(message))
