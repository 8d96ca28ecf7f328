"""URL column functions: hosts, blocklist tests and link encoding."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from venuegrid.constants import AUTHORITY_RE, MAPS_URL
from venuegrid.functions.text import _col, blank_to_null


def url_host(url: Column | str) -> Column:
    """Lower-cased authority of a URL with every leading 'w' and '.' removed.

    This is the host the blocklists test: port and user info stay, and
    'www.wikipedia.org' becomes 'ikipedia.org'. A URL without '//' after its
    optional scheme gives null.
    """
    authority = F.lower(F.regexp_extract(_col(url), AUTHORITY_RE, 1))
    return blank_to_null(_ltrim_chars(authority, "w."))


def _ltrim_chars(c: Column, chars: str) -> Column:
    """Remove every leading character found in ``chars``."""
    escaped = "".join("\\" + ch if ch in r"\^]-[" else ch for ch in chars)
    return F.regexp_replace(c, f"^[{escaped}]+", "")


def contains_any(text: Column, entries: Sequence[str]) -> Column:
    """True when ``text`` contains any entry as a plain substring; null text gives null.

    One pattern for all entries, so ``text`` is computed once.
    """
    return text.rlike("|".join(map(re.escape, entries))) if entries else F.lit(False)


def host_blocked(url: Column | str, blocklist: Sequence[str]) -> Column:
    """True when the URL's host contains a blocklist entry; a null host is never blocked."""
    return F.coalesce(contains_any(url_host(url), blocklist), F.lit(False))


def form_encode(c: Column | str) -> Column:
    """Percent-encode as an HTML form does: a space becomes '+'.

    Letters, digits and '_', '.', '-', '~' stay; every other UTF-8 byte is
    written as '%XX' with upper-case hex digits.
    """
    e = F.url_encode(_col(c))
    return F.replace(F.replace(e, F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def percent_encode(c: Column | str) -> Column:
    """Percent-encode a URL component, keeping '/' and writing a space as '%20'."""
    e = form_encode(c)
    return F.replace(F.replace(e, F.lit("+"), F.lit("%20")), F.lit("%2F"), F.lit("/"))


def maps_link(name: Column | str, neighborhood: Column | str) -> Column:
    """Map search link for '{name} {neighborhood} Addis Ababa Ethiopia'; null parts read as ''."""
    q = F.concat(
        F.coalesce(_col(name), F.lit("")),
        F.lit(" "),
        F.coalesce(_col(neighborhood), F.lit("")),
        F.lit(" Addis Ababa Ethiopia"),
    )
    return F.concat(F.lit(MAPS_URL), form_encode(q))
