"""Scalar column expressions.

Each function returns a Column made of Spark built-ins, so it runs inside
whole-stage code generation and never leaves the JVM.
"""

from pyspark.sql import Column, functions as F

# Amounts are compared as decimals with two places, as the provider sends them.
AMOUNT_TYPE = "decimal(18,2)"

# Characters stripped around airport codes typed into the search form:
# space, tab and no-break space.
FORM_BLANKS = "[ \\t\\u00a0]"

LOWER_ASCII = "abcdefghijklmnopqrstuvwxyz"
UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_label(price="price") -> Column:
    """Amount directly followed by currency (``99.00EUR``); null if either is null."""
    p = _col(price)
    return F.concat(p.getField("grandTotal"), p.getField("currency"))


def amount(price="price") -> Column:
    """grandTotal as a decimal number, null when it is not a number."""
    return _col(price).getField("grandTotal").try_cast(AMOUNT_TYPE)


def all_segments(itineraries="itineraries") -> Column:
    """Every segment entry of an offer, in itinerary then segment order.

    Null itineraries or null segment lists add nothing; a null segment element is
    kept, as it still counts as a leg. ``array_compact`` runs before ``flatten``
    because ``flatten`` returns null as soon as one inner array is null.
    """
    its = _col(itineraries)
    return F.flatten(F.array_compact(F.transform(its, lambda i: i.getField("segments"))))


def segment_count(segments: Column) -> Column:
    """Number of segment entries, 0 for a null list."""
    return F.coalesce(F.array_size(segments), F.lit(0))


def first_carrier(segments: Column) -> Column:
    """Operating carrier of the first segment entry; null if that entry is null."""
    return F.get(segments, 0).getField("operating").getField("carrierCode")


def cell_text(c) -> Column:
    """A value as the result table prints it: its text, or ``null``."""
    return F.coalesce(_col(c).cast("string"), F.lit("null"))


def sort_key(c) -> Column:
    """Text sort key of a result cell: lower-cased cell text."""
    return F.lower(cell_text(c))


def form_code(c) -> Column:
    """Airport code typed into the form: blanks trimmed, a-z upper-cased.

    Only ASCII letters change case, so full-width or accented letters stay as
    typed and later fail validation.
    """
    trimmed = F.regexp_replace(_col(c), f"^{FORM_BLANKS}+|{FORM_BLANKS}+$", "")
    return F.translate(trimmed, LOWER_ASCII, UPPER_ASCII)


def form_date(c) -> Column:
    """Date typed into the form: exactly YYYY-MM-DD naming a real day, else null."""
    text = F.trim(_col(c))
    return F.when(text.rlike("\\A[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"),
                  F.try_to_date(text, "yyyy-MM-dd"))


def is_local_datetime(c) -> Column:
    """True when the text has the form YYYY-MM-DDTHH:MM:SS."""
    return _col(c).rlike("\\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\\z")


def path_value(path, name: str) -> Column:
    """Value of a ``name=value`` folder in a file path, null when absent."""
    return F.nullif(F.regexp_extract(_col(path), f"(?:^|/){name}=([^/]*)/", 1), F.lit(""))
