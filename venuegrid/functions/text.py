"""Text column functions: whitespace, markup, casing, numbers and times.

All are built-in Spark expressions (``Column -> Column``), so they run inside
whole-stage code generation and never start a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuegrid.constants import CASE_RUN_RE, DECIMAL_RE, ISO_TS_RE, TAG_RE, WS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (Spark's trim only drops spaces)."""
    return F.regexp_replace(_col(c), f"^{WS}+|{WS}+$", "")


def blank_to_null(c: Column | str) -> Column:
    """Turn an empty string into null; other values pass unchanged."""
    return F.nullif(_col(c), F.lit(""))


def clean_text_or_empty(c: Column | str) -> Column:
    """``clean_text`` without the final empty-to-null step."""
    no_tags = F.regexp_replace(_col(c), TAG_RE, "")
    collapsed = F.regexp_replace(no_tags, f"{WS}+", " ")
    # Every whitespace run is now one space, so trimming spaces trims all.
    return F.trim(collapsed)


def clean_text(c: Column | str) -> Column:
    """Delete markup tags, collapse whitespace runs to one space and trim.

    Character entities stay encoded; an empty result is null. To clean many
    columns of a DataFrame prefer ``clean_columns``, which evaluates each
    cleaning once.
    """
    return blank_to_null(clean_text_or_empty(c))


def clean_columns(df: DataFrame, columns, null_texts=()) -> DataFrame:
    """Clean text columns in place; empty results and ``null_texts`` become null.

    The cleaning runs in one projection and the null tests in the next, so
    each regular expression is evaluated once per value (a test and a value
    built from the same expression in one projection would evaluate it twice).
    """
    cleaned = df.withColumns({c: clean_text_or_empty(c) for c in columns})
    drop = ("",) + tuple(null_texts)
    return cleaned.withColumns({c: F.when(~F.col(c).isin(*drop), F.col(c)) for c in columns})


# Characters a final-sigma test looks through (Unicode Case_Ignorable): marks,
# format and modifier characters, and the apostrophes, dots and colons that
# may sit inside a word.
CASE_IGNORABLE = (
    "['.:\\u00B7\\u0387\\u055F\\u05F4\\u2018\\u2019\\u2024\\u2027\\uFE13\\uFE52\\uFE55"
    "\\uFF07\\uFF0E\\uFF1A\\p{Mn}\\p{Me}\\p{Cf}\\p{Lm}\\p{Sk}]"
)


def title_case(c: Column | str) -> Column:
    """Title-case like Python's ``str.title``.

    A cased letter that follows another cased letter is lower-cased; any other
    cased letter is title-cased. Uncased characters (digits, apostrophes,
    hyphens, Ethiopic script) are unchanged. A capital sigma lower-cases to
    the final form only at the end of a word, judged on the whole text.
    """
    x = _col(c)
    runs = F.regexp_extract_all(x, F.lit(CASE_RUN_RE), 0)
    cased = r"^[\p{Lu}\p{Ll}\p{Lt}]"
    n = F.size(runs)

    def fix_run(r: Column, i: Column) -> Column:
        titled = F.initcap(r)
        # Lower-casing one run alone sees its end as the end of the word; a
        # sigma there is not final when only case-ignorable characters stand
        # between it and the next cased letter.
        medial = (
            r.endswith("Σ") & (F.length(r) > 1) & (i + 2 < n)
            & F.coalesce(F.try_element_at(runs, i + 2).rlike(f"^{CASE_IGNORABLE}+$"), F.lit(False))
        )
        fixed = F.when(medial, F.concat(F.substring(titled, F.lit(1), F.length(titled) - 1), F.lit("σ"))).otherwise(titled)
        return F.when(r.rlike(cased), fixed).otherwise(r)

    by_runs = F.array_join(F.transform(runs, fix_run), "")
    # initcap title-cases after spaces only; it agrees with the rule above
    # unless a cased letter follows an uncased character other than a space.
    needs_runs = x.rlike(r"[^\p{Lu}\p{Ll}\p{Lt} ][\p{Lu}\p{Ll}\p{Lt}]")
    return F.when(needs_runs, by_runs).otherwise(F.initcap(x))


def parse_decimal(c: Column | str) -> Column:
    """Read text as a decimal number after trimming; anything else is null.

    Accepts an optional sign, digits with an optional fraction and an optional
    exponent. 'nan', 'inf', '4,5' and '4.5 stars' give null. One regular
    expression both checks the form and strips the surrounding whitespace;
    its empty result on a mismatch casts to null.
    """
    number = DECIMAL_RE[1:-1]
    return F.regexp_extract(_col(c), f"^{WS}*({number}){WS}*$", 1).try_cast("double")


def parse_whole(c: Column | str) -> Column:
    """Read text as a whole number: '12.0' gives 12, '12.5' gives null."""
    d = parse_decimal(c)
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def parse_iso_ts(c: Column | str) -> Column:
    """Read ISO-8601 text with 'T', optional fraction and offset as a UTC instant."""
    t = _col(c)
    return F.when(t.rlike(ISO_TS_RE), t.try_cast("timestamp"))


def iso_utc_text(ts: Column | str) -> Column:
    """Format an instant as 'YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00' in UTC.

    The fraction is written only when the microseconds are not zero, which is
    how Python's ``datetime.isoformat`` writes it.
    """
    t = _col(ts)
    wall = F.to_utc_timestamp(t, F.current_timezone())
    micros = F.unix_micros(t) % F.lit(1_000_000)
    frac = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
    return F.when(
        t.isNotNull(),
        F.concat(
            F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss"),
            F.coalesce(frac, F.lit("")),
            F.lit("+00:00"),
        ),
    )
