"""Reading typed values out of feed records held as VARIANT.

Feed records arrive as JSON whose fields may be missing, JSON null, text,
numbers, booleans or nested objects. A VARIANT keeps that distinction (a JSON
null is ``VOID``, a missing field is SQL NULL), which a struct schema would
lose. Every function here returns a Column and runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.schemas import MONEY

# Feed timestamps are cut to this many characters before parsing.
TIMESTAMP_CHARS = 19

# JSON kind by the first three letters of a VARIANT's schema text.
KIND_BY_PREFIX = {"OBJ": "object", "ARR": "array", "STR": "string", "BOO": "boolean", "VOI": "null"}


def field(record: Column, path: str) -> Column:
    """The VARIANT at ``path`` (``$.a.b``); SQL NULL when it is missing."""
    return F.variant_get(record, path, "variant")


def json_kind(value: Column) -> Column:
    """JSON type of a VARIANT: object, array, string, number, boolean or null.

    SQL NULL (a missing value) stays NULL.
    """
    # The type name starts the schema text (OBJECT<...>, ARRAY<...>, STRING,
    # BOOLEAN, VOID); every other type read from JSON is numeric.
    head = F.substring(F.schema_of_variant(value), 1, 3)
    by_prefix = F.create_map(*[F.lit(x) for pair in KIND_BY_PREFIX.items() for x in pair])
    kind = F.coalesce(by_prefix[head], F.lit("number"))
    return F.when(value.isNotNull(), kind)


def as_text(value: Column) -> Column:
    """The value as text: strings unchanged, numbers as their JSON digits.

    JSON null and a missing value give NULL.
    """
    return F.try_variant_get(value, "$", "string")


def is_present(value: Column) -> Column:
    """True when the field exists, even if it holds JSON null."""
    return value.isNotNull()


def is_blank(value: Column, kind: Column | None = None) -> Column:
    """Missing, JSON null, or the empty string."""
    kind = json_kind(value) if kind is None else kind
    return value.isNull() | (kind == "null") | ((kind == "string") & (as_text(value) == ""))


def timestamp_from_text(text: Column) -> Column:
    """Wall-clock timestamp from feed text; NULL when the text is not a date.

    Keeps the first 19 characters and reads every ``T`` among them as a space,
    so fractions and zone offsets are cut off, never applied:
    ``2024-03-05T10:20:30.987+03:00`` gives ``2024-03-05 10:20:30``. What
    remains must be ``yyyy-MM-dd`` (midnight) or ``yyyy-MM-dd HH:mm:ss`` with a
    real calendar date.
    """
    head = F.replace(F.substring(text, 1, TIMESTAMP_CHARS), F.lit("T"), F.lit(" "))
    shaped = head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z")
    return F.when(shaped, head.try_cast("timestamp_ntz"))


def parse_timestamp(value: Column, kind: Column | None = None) -> tuple[Column, Column]:
    """(timestamp, ok) for a feed timestamp field.

    Missing, JSON null or empty text give (NULL, true). Text that is not a
    valid date or date-time, or a value that is not text, gives (NULL, false).
    ``kind`` may pass an already computed ``json_kind(value)``.
    """
    kind = json_kind(value) if kind is None else kind
    text = F.when(kind == "string", as_text(value))
    parsed = timestamp_from_text(text)
    blank = is_blank(value, kind)
    ok = blank | ((kind == "string") & parsed.isNotNull())
    return F.when(~blank, parsed), ok


def parse_amount(value: Column, zero_as_null: bool = True, kind: Column | None = None) -> tuple[Column, Column]:
    """(amount, ok) for the feed's payment_amount, as DECIMAL(18,2).

    JSON null, missing, empty text, ``false`` and, with ``zero_as_null``, a
    number equal to zero give (NULL, true); the text ``"0"`` is an amount of
    0.00. Numbers, and text trimmed of spaces (exponent form allowed), are
    rounded half up to two places. Text that is no decimal number (``12,30``),
    ``true``, objects and arrays give (NULL, false).
    """
    kind = json_kind(value) if kind is None else kind
    text = as_text(value)
    as_double = F.try_variant_get(value, "$", "double")
    zero_number = (kind == "number") & (as_double == 0)
    is_false = (kind == "boolean") & (text == "false")
    empty_text = (kind == "string") & (text == "")
    blank = value.isNull() | (kind == "null") | is_false | empty_text
    if zero_as_null:
        blank = blank | zero_number
    # Numbers are rounded once, from their full text.
    amount = F.when(kind.isin("string", "number"), F.trim(text).try_cast(MONEY))
    ok = blank | (((kind == "string") | (kind == "number")) & amount.isNotNull())
    return F.when(~blank, amount), ok


def parse_status(value: Column, kind: Column | None = None) -> tuple[Column, Column]:
    """(status, ok) for order_status.

    An integral number (``1``, ``1.0``, ``1e7``) or the text of an integer is read as INT; JSON null or
    a missing field gives (NULL, true); anything else gives (NULL, false).
    """
    kind = json_kind(value) if kind is None else kind
    text = as_text(value)
    plain = F.when(text.rlike(r"^-?[0-9]+(\.0+)?\z"), F.substring_index(text, ".", 1).try_cast("int"))
    # Large numbers with an exponent keep one in their text; small ones do not.
    value_of = F.when(text.rlike("[eE]"), text.try_cast("double"))
    from_number = F.when(
        kind == "number", F.coalesce(plain, F.when(value_of == F.floor(value_of), value_of.try_cast("int")))
    )
    from_text = F.when(kind == "string", text.try_cast("int"))
    status = F.coalesce(from_number, from_text)
    blank = value.isNull() | (kind == "null")
    return status, blank | status.isNotNull()


def responsible_username(record: Column) -> Column:
    """``responsible_user.username`` when responsible_user is an object with that key.

    Text, numbers, JSON null, a missing field or an object without
    ``username`` give NULL.
    """
    return F.try_variant_get(record, "$.responsible_user.username", "string")
