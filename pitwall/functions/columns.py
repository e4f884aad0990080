"""Scalar column transforms shared by the jobs.

Every function returns a ``Column`` built from native Spark functions, so it stays inside
whole-stage code generation; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def seconds_from_micros(col: Column | str) -> Column:
    """A duration in integer microseconds as float seconds; NULL stays NULL."""
    return _c(col).cast("double") / F.lit(float(MICROS_PER_SECOND))


_UNIT_MICROS = {"ns": 0.001, "us": 1.0, "ms": 1_000.0, "s": 1_000_000.0}


def duration_seconds(col: Column | str, unit: str = "us") -> Column:
    """An integer count of ``unit`` (ns, us, ms, s) as float seconds; NULL stays NULL.

    Text durations go through :func:`duration_text_seconds` and day-time intervals
    through :func:`interval_seconds`.
    """
    return _c(col).cast("double") * F.lit(_UNIT_MICROS[unit]) / F.lit(float(MICROS_PER_SECOND))


def interval_seconds(col: Column | str) -> Column:
    """A day-time interval as float seconds, exact to the microsecond."""
    return F.unix_micros(F.timestamp_seconds(F.lit(0)) + _c(col)).cast("double") / F.lit(float(MICROS_PER_SECOND))


def duration_text_seconds(col: Column | str) -> Column:
    """A duration text ``[D days ]HH:MM:SS[.f]`` as seconds; anything else is NULL."""
    c = _c(col)
    pattern = r"^\s*(?:(\d+) days? )?(\d+):(\d{2}):(\d{2}(?:\.\d+)?)\s*$"
    ok = c.rlike(pattern)
    days = F.coalesce(F.regexp_extract(c, pattern, 1).try_cast("double"), F.lit(0.0))
    hh = F.regexp_extract(c, pattern, 2).try_cast("double")
    mm = F.regexp_extract(c, pattern, 3).try_cast("double")
    ss = F.regexp_extract(c, pattern, 4).try_cast("double")
    total = days * 86400.0 + hh * 3600.0 + mm * 60.0 + ss
    return F.when(ok, total)


def round_half_even(col: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, ties to even, on the scaled value (``rint(x*10^n)/10^n``)."""
    scale = float(10 ** digits)
    return F.rint(_c(col) * F.lit(scale)) / F.lit(scale)


def mean_half_even(col: Column | str, digits: int) -> Column:
    """Mean of a column of exact short decimals (flags, scores), rounded half to even.

    The average is taken in decimal arithmetic, so a mean that lies exactly halfway is
    recognised as a tie, whatever order the partial sums arrive in.
    """
    exact = F.avg(_c(col).cast("decimal(20,10)"))
    return F.bround(exact, digits).cast("double")


def strip_text(col: Column | str) -> Column:
    """Remove leading and trailing whitespace of any kind (tabs, newlines, Unicode spaces)."""
    return F.regexp_replace(_c(col), r"(?U)^\s+|\s+$", "")


def location_slug(col: Column | str) -> Column:
    """File-safe slug: each run of non-word characters becomes ``_``; outer ``_`` are trimmed.

    Word characters follow Unicode, so accented letters stay as they are.
    """
    runs = F.regexp_replace(_c(col), r"(?U)\W+", "_")
    return F.regexp_replace(runs, r"^_+|_+$", "")


# A dated recording folder: /YYYY/YYYY-MM-DD_Name/
_DATED_FOLDER = r"/\d{4}/\d{4}-\d{2}-\d{2}_([^/]+)/"


def grand_prix_from_url(col: Column | str) -> Column:
    """Race name from the dated folder of a recording URL, ``_`` as spaces; else ``Unknown GP``.

    Percent escapes are kept as they are.
    """
    c = _c(col)
    name = F.regexp_extract(c, _DATED_FOLDER, 1)
    found = c.rlike(_DATED_FOLDER)
    return F.when(found, F.translate(name, "_", " ")).otherwise(F.lit("Unknown GP"))


# ISO-8601 instant with a zone: date, 'T' or space, time with optional fraction, then Z or an offset.
_ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})$"


def iso_instant(col: Column | str) -> Column:
    """ISO-8601 text with ``Z`` or a numeric offset as a timestamp (an instant); else NULL."""
    c = _c(col)
    return F.when(c.rlike(_ISO_INSTANT), F.try_to_timestamp(c))


def local_date_part(col: Column | str, part: str) -> Column:
    """Year or month of the text's own leading date, before any zone conversion.

    Only text that parses as an ISO-8601 instant yields a value.
    """
    c = _c(col)
    group = {"year": 1, "month": 2}[part]
    value = F.regexp_extract(c, r"^(\d{4})-(\d{2})-\d{2}", group).try_cast("int")
    return F.when(iso_instant(c).isNotNull(), value)


# A lap or sector time: "M:S" with one colon, or a plain decimal number.
_DECIMAL = r"[+-]?(?:\d+\.?\d*|\.\d+)"
_MINUTES_SECONDS = rf"^(\d+):({_DECIMAL})$"
_PLAIN_SECONDS = rf"^{_DECIMAL}$"


def lap_time_seconds(col: Column | str) -> Column:
    """``M:SS.fff`` or plain seconds as float seconds; empty, malformed or two-colon text is NULL."""
    c = _c(col)
    minutes = F.regexp_extract(c, _MINUTES_SECONDS, 1).try_cast("double")
    secs = F.regexp_extract(c, _MINUTES_SECONDS, 2).try_cast("double")
    return (
        F.when(c.rlike(_MINUTES_SECONDS), minutes * 60.0 + secs)
        .when(c.rlike(_PLAIN_SECONDS), c.try_cast("double"))
    )


def ascii_only(col: Column | str) -> Column:
    """Delete every character outside U+0000..U+007F."""
    return F.regexp_replace(_c(col), r"[^\x00-\x7F]", "")


def life_score(polarity: Column | str, likes: Column | str) -> Column:
    """0.7 of sentiment on a 0-10 scale plus 0.3 of log-likes clipped to 1..10, to one decimal."""
    s = _c(polarity)
    n = F.coalesce(_c(likes), F.lit(0)).cast("double")
    sentiment = (s + 1.0) / 2.0 * 10.0
    engagement = F.least(F.lit(10.0), F.greatest(F.lit(1.0), F.log1p(n) / 2.0))
    return round_half_even(0.7 * sentiment + 0.3 * engagement, 1)


def bool_as_int(col: Column | str) -> Column:
    """True as 1; false and NULL as 0."""
    return F.coalesce(_c(col), F.lit(False)).cast("int")
