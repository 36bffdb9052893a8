"""Text, phone, money, size, duration and time formats as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the shop's front end treats it: ASCII blanks and controls, the
# no-break space, the Unicode space separators, line and paragraph separators and
# the byte-order mark. Spark's own \s and trim() miss several of these.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r \\u00A0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000\\uFEFF]")

# The same white space as a Python string, for tests and plain-Python checks.
WHITESPACE_CHARS = ("\t\n\x0b\f\r \u00a0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
                    + "\u2028\u2029\u202f\u205f\u3000\ufeff")

# Accepted mobile numbers: optional +95, 95 or 0, then 9, then 8 or 9 digits, nothing after.
PHONE_PATTERN = "^(?:\\+95|95|0)?9[0-9]{8,9}\\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blank(c: Column | str) -> Column:
    """Remove leading and trailing white space (including no-break and Unicode spaces)."""
    return F.regexp_replace(_col(c), f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def is_blank(c: Column | str) -> Column:
    """True for null or for text made only of white space."""
    c = _col(c)
    return c.isNull() | (strip_blank(c) == "")


def clean_text(c: Column | str) -> Column:
    """Trim and collapse inner white-space runs to one space; null gives ''."""
    return F.coalesce(F.regexp_replace(strip_blank(c), f"{WHITESPACE_CLASS}+", " "), F.lit(""))


def truncate_text(c: Column | str, max_length: int = 100) -> Column:
    """Text unchanged up to ``max_length`` code points, else its head plus '...'; null gives ''."""
    c = _col(c)
    cut = F.concat(F.substring(c, 1, max(max_length - 3, 0)), F.lit("..."))
    return F.coalesce(F.when(F.length(c) <= max_length, c).otherwise(cut), F.lit(""))


def preview_text(c: Column | str, length: int = 50) -> Column:
    """First ``length`` code points plus '...' when longer; null stays null."""
    c = _col(c)
    return F.when(F.length(c) > length, F.concat(F.substring(c, 1, length), F.lit("..."))).otherwise(c)


def normalize_phone(c: Column | str) -> Column:
    """Rewrite a phone number to the +95 form; numbers the rules do not cover stay as given."""
    c = _col(c)
    d = F.regexp_replace(c, "[^0-9]", "")
    out = (F.when(d.startswith("95"), F.concat(F.lit("+"), d))
           .when(d.startswith("09"), F.concat(F.lit("+95"), F.substring(d, 2, 1 << 30)))
           .when(d.startswith("9") & (F.length(d) == 10), F.concat(F.lit("+95"), d))
           .otherwise(c))
    return F.coalesce(out, F.lit(""))


def phone_is_valid(c: Column | str) -> Column:
    return _col(c).rlike(PHONE_PATTERN)


def format_mmk(c: Column | str) -> Column:
    """Money as text: grouped digits, up to three decimals without trailing zeros, then ' MMK'."""
    c = _col(c)
    text = F.call_function("format_number", F.round(c, 3), F.lit("#,##0.###"))
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.concat(text, F.lit(" MMK")))


def format_grouped(c: Column | str) -> Column:
    """Grouped digits with up to three decimals, without a currency suffix."""
    return F.call_function("format_number", F.round(_col(c), 3), F.lit("#,##0.###"))


def format_local_time(c: Column | str, zone: str = "Asia/Yangon") -> Column:
    """'January 6, 2024 at 12:30 AM' in the shop's local time zone."""
    return F.date_format(F.from_utc_timestamp(_col(c), zone), "MMMM d, yyyy 'at' h:mm a")


def readable_bytes(c: Column | str) -> Column:
    """Size in base 1024 with at most two decimals and Bytes, KB, MB or GB."""
    b = _col(c).cast("double")
    exp = F.least(F.floor(F.log(1024.0, b)), F.lit(3)).cast("int")
    unit = F.element_at(F.array(*[F.lit(u) for u in ("Bytes", "KB", "MB", "GB")]), exp + 1)
    value = F.call_function("format_number",
                            F.round(b / F.pow(F.lit(1024.0), exp), 2), F.lit("0.##"))
    return (F.when(b.isNull(), F.lit(None).cast("string"))
            .when(b <= 0, F.lit("0 Bytes"))
            .otherwise(F.concat(value, F.lit(" "), unit)))


def readable_duration(c: Column | str) -> Column:
    """Milliseconds as 'Nd Nh Nm', 'Nh Nm' or 'Nm Ns' by the largest non-zero unit."""
    ms = _col(c)
    s = F.floor(ms / 1000)
    m = F.floor(s / 60)
    h = F.floor(m / 60)
    d = F.floor(h / 24)
    return (F.when(ms.isNull(), F.lit(None).cast("string"))
            .when(d > 0, F.format_string("%dd %dh %dm", d, h % 24, m % 60))
            .when(h > 0, F.format_string("%dh %dm", h, m % 60))
            .otherwise(F.format_string("%dm %ds", m, s % 60)))
