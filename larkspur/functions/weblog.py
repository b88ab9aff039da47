"""Parsing combined-format web access-log lines.

A line is ``ip client user [date] "request" status bytes "referrer" "agent"``. The address
is an optional dotted quad; host names and IPv6 addresses do not match. The whole line must
match; lines that do not are rejected by the callers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOG_FIELDS = ["ip", "client", "user", "date_time", "request", "status", "bytes",
              "referrer", "agent"]

# Whole-line pattern of a combined-format access-log line, nine capture groups in the
# order of LOG_FIELDS. (?d) makes '.' stop only at '\n', so '\n' can never occur inside a
# captured field and is safe as the field separator below.
LOG_PATTERN = (r'(?d)\A(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})? (\S+) (\S+) (\[.+?\]) '
               r'"(.*?)" (\d{3}) (\S+) "(.*?)" "(.*?)"\z')

_JOINED_GROUPS = "\n".join(f"${i}" for i in range(1, 10))

# English month abbreviations, January first, as written in log dates.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Canonical bracketed date: two-digit day, English month, four-digit year, clock, zone.
_DATE_PATTERN = (r"(?s)\A\[(\d{2})/(" + "|".join(MONTHS)
                 + r")/(\d{4}):(\d{2}):(\d{2}):(\d{2}) .*\z")


def rewrite_line(value: Column) -> Column:
    """The nine captured fields joined by newlines; a line that does not match in full
    comes back unchanged (a matching line never does, as it holds no newline)."""
    return F.regexp_replace(value, LOG_PATTERN, _JOINED_GROUPS)


def log_parts(value: Column) -> Column:
    """Array of the nine captured fields, or null when the line does not match in full."""
    rewritten = rewrite_line(value)
    return F.when(rewritten != value, F.split(rewritten, "\n", -1))


def log_fields(parts: Column) -> list[Column]:
    """The nine named string fields from :func:`log_parts`; an absent address is null."""
    cols = []
    for i, name in enumerate(LOG_FIELDS):
        c = F.get(parts, i)
        if name == "ip":
            c = F.nullif(c, F.lit(""))
        cols.append(c.alias(name))
    return cols


def log_time(date_time: Column) -> Column:
    """Event time from ``[dd/Mon/yyyy:HH:mm:ss zone]`` read as a UTC instant with the zone
    discarded. Null unless the text is a real, canonically written date and time.

    One regex pass rewrites a canonical date into ``year|month|day|hour|minute|second``;
    ``try_make_timestamp`` then rejects impossible dates such as 31 February."""
    rewritten = F.regexp_replace(date_time, _DATE_PATTERN, "$3|$2|$1|$4|$5|$6")
    p = F.split(rewritten, r"\|", -1)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.get(p, 1)).cast("int")
    hour, minute, second = (F.get(p, i).cast("int") for i in (3, 4, 5))
    valid_clock = (hour <= 23) & (minute <= 59) & (second <= 59)
    ts = F.try_make_timestamp(F.get(p, 0).cast("int"), month, F.get(p, 2).cast("int"),
                              hour, minute, second, F.lit("UTC"))
    return F.when((rewritten != date_time) & valid_clock, ts)


def request_url_strict(request: Column) -> Column:
    """Path of a request written exactly as ``method path protocol`` (trailing spaces
    ignored); null for any other shape."""
    parts = F.split(F.rtrim(request), " ", -1)
    return F.when(F.size(parts) == 3, F.get(parts, 1))


def request_url_lenient(request: Column) -> Column:
    """Second space-separated part of the request, or ``[error]`` when there is none."""
    stripped = F.rtrim(request)
    parts = F.split(stripped, " ", -1)
    return F.coalesce(F.when(stripped != "", F.get(parts, 1)), F.lit("[error]"))


def status_class(status: Column) -> Column:
    """'Success' for 200-299, 'Failure' for 500-599, 'Other' for everything else."""
    return (F.when(status.between(200, 299), "Success")
            .when(status.between(500, 599), "Failure")
            .otherwise("Other"))
