"""Column expressions for receipt files: extensions, paths, hosts and checksums."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Extension given to a receipt whose URL path has none.
DEFAULT_EXTENSION = ".dat"

# Folder and file name pieces of a stored receipt:
# <base>/<customer_code>_receipts/<partner_order_id>_receipt<extension>
CUSTOMER_FOLDER_SUFFIX = "_receipts"
RECEIPT_FILE_INFIX = "_receipt"
# Folder name used for orders without a customer code.
NULL_CUSTOMER_NAME = "None"

# The path part of a URL: after an optional scheme and //authority, before ? or #.
_URL_PATH = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)"
# The host of a URL: after scheme:// and optional user info, before port or path.
_URL_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^@/?#]*@)?([^:/?#]*)"


def url_extension(url: Column) -> Column:
    """File extension for a receipt downloaded from ``url``.

    Takes the URL path, keeps what follows its last ``/`` and precedes its first
    ``;``, and drops leading dots. If a dot remains, the result is a dot plus
    the text after the last dot (case kept, possibly empty); otherwise, and for a
    NULL or empty URL, it is ``.dat``.
    """
    path = F.regexp_extract(url, _URL_PATH, 1)
    segment = F.substring_index(F.substring_index(path, "/", -1), ";", 1)
    name = F.regexp_replace(segment, r"^\.+", "")
    ext = F.concat(F.lit("."), F.substring_index(name, ".", -1))
    return F.when(url.isNull() | (url == ""), F.lit(DEFAULT_EXTENSION)).when(
        name.contains("."), ext
    ).otherwise(F.lit(DEFAULT_EXTENSION))


def url_host(url: Column) -> Column:
    """Lower-cased host of ``url``; NULL when the URL has no scheme and authority."""
    host = F.regexp_extract(url, _URL_HOST, 1)
    return F.when(host != "", F.lower(host))


def is_unsafe_name(name: Column) -> Column:
    """True when a value would leave its folder as a path component.

    A slash or backslash anywhere, or exactly ``.`` or ``..``. NULL is safe
    (it becomes the text ``None``).
    """
    return F.coalesce(
        name.contains("/") | name.contains("\\") | name.isin(".", ".."), F.lit(False)
    )


def is_unsafe_receipt(customer_code: Column, partner_order_id: Column) -> Column:
    return is_unsafe_name(customer_code) | is_unsafe_name(partner_order_id)


def receipt_relative_path(customer_code: Column, partner_order_id: Column, url: Column) -> Column:
    """``<customer>_receipts/<order>_receipt<ext>``; NULL when a part is unsafe."""
    rel = F.concat(
        F.coalesce(customer_code, F.lit(NULL_CUSTOMER_NAME)),
        F.lit(CUSTOMER_FOLDER_SUFFIX + "/"),
        partner_order_id,
        F.lit(RECEIPT_FILE_INFIX),
        url_extension(url),
    )
    return F.when(~is_unsafe_receipt(customer_code, partner_order_id), rel)


def receipt_path(base_dir: str, customer_code: Column, partner_order_id: Column, url: Column) -> Column:
    """Absolute path of an order's receipt under ``base_dir``; values are not escaped."""
    base = base_dir.rstrip("/")
    return F.concat(F.lit(base + "/"), receipt_relative_path(customer_code, partner_order_id, url))


def stored_extension(path: Column) -> Column:
    """The text after the last ``_receipt`` in a stored receipt path."""
    return F.substring_index(path, RECEIPT_FILE_INFIX, -1)


def content_md5(content: Column) -> Column:
    """Lower-case hex MD5 of a binary body; NULL stays NULL."""
    return F.md5(content)


def added_at(now: dt.datetime | None = None) -> Column:
    """The local wall-clock time of a batch, whole seconds, as TIMESTAMP_NTZ.

    Fixed once per batch on the driver so every row of the batch, and any
    retried task, records the same value.
    """
    moment = (now or dt.datetime.now()).replace(microsecond=0, tzinfo=None)
    # As text: a Python time would be shifted between the machine's and the session's zone.
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")
