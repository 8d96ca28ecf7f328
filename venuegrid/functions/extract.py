"""Field extraction from search snippets and map addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from venuegrid.constants import ADDRESS_RE, PHONE_RE, RATING_RE
from venuegrid.functions.text import _col, blank_to_null, clean_text, trim_ws


def snippet_text(description: Column | str, snippets: Column | str, clean: Column | bool) -> Column:
    """The text searched for phones, ratings and addresses.

    The description, then each extra snippet in order, joined by single spaces.
    Null parts read as ''; a null snippet list adds nothing. With ``clean`` each
    part first passes through ``clean_text``. The title is never included.
    """
    clean_c = F.lit(clean) if isinstance(clean, bool) else clean

    def part(x: Column) -> Column:
        return F.coalesce(F.when(clean_c, clean_text(x)).otherwise(x), F.lit(""))

    parts = F.concat(
        F.array(part(_col(description))),
        F.coalesce(F.transform(_col(snippets), part), F.array().cast("array<string>")),
    )
    return blank_to_null(F.array_join(parts, " "))


def extract_phone(text: Column | str) -> Column:
    """The first phone-like number in the text, trimmed (greedy, as collected)."""
    m = F.regexp_extract(_col(text), PHONE_RE, 0)
    return blank_to_null(trim_ws(m))


def extract_rating(text: Column | str) -> Column:
    """The number of the first rating phrase ('4.5 stars', '4.5/5', ...); no range check."""
    return blank_to_null(F.regexp_extract(_col(text), RATING_RE, 1)).try_cast("double")


def extract_address(text: Column | str, clean: Column | bool = False) -> Column:
    """The address after an 'address' or 'location' label.

    Trimmed, or passed through ``clean_text`` when ``clean`` is true.
    """
    clean_c = F.lit(clean) if isinstance(clean, bool) else clean
    g = F.regexp_extract(_col(text), ADDRESS_RE, 1)
    return blank_to_null(F.when(clean_c, clean_text(g)).otherwise(trim_ws(g)))


def address_neighborhood(address: Column | str) -> Column:
    """The second-to-last comma segment of a maps address, or the only segment."""
    parts = F.split(_col(address), ",")
    n = F.size(parts)
    pick = F.when(n >= 2, F.try_element_at(parts, n - 1)).otherwise(F.try_element_at(parts, F.lit(1)))
    return blank_to_null(trim_ws(pick))
