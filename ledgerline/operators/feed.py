"""From landed API responses to validated, flat order records.

A response (``snapshot``) is one row ``(snapshot_id, request_id, fetched_at,
http_status, body)``; its body should be a JSON array of nested order records.
The same snapshot may be landed more than once as identical rows, so every
operator here first keeps one row per ``snapshot_id``.

Parsing happens once, into a VARIANT, and each array element becomes one row
keyed by ``(snapshot_id, pos)``. Arrival order of records is that pair
ascending: a larger snapshot landed later, and within a response the array
position decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import json_values as J
from ledgerline.schemas import ORDER_COLUMNS

HTTP_OK = 200

# Reasons an element or response is kept out of the order table, in the order
# they are checked.
REJECT_REASONS = ["bad_body", "not_object", "bad_object", "bad_status", "bad_amount", "bad_timestamp"]

# Nested objects a record may carry; when present they must be JSON objects.
NESTED_OBJECTS = ["partner", "payment_details", "additional_info"]

# Where each order column comes from in a feed record (JSON path).
ORDER_FIELD_PATHS = {
    "partner_order_id": "$.order_id",
    "transaction_id": "$.internal_id",
    "status": "$.order_status",
    "customer_code": "$.customer_code",
    "aboutorder_info1": "$.aboutorder_info1",
    "aboutorder_info2": "$.aboutorder_info2",
    "aboutorder_info3": "$.aboutorder_info3",
    "aboutorder_info4": "$.aboutorder_info4",
    "aboutorder_info5": "$.aboutorder_info5",
    "document_url": "$.additional_info.document_url",
    "aboutorder_info6": "$.additional_info.aboutorder_info6",
    "aboutorder_info7": "$.additional_info.aboutorder_info7",
    "partner_id": "$.partner.internal_id",
    "aboutpartner_info1": "$.partner.aboutpartner_info1",
    "aboutpartner_info2": "$.partner.aboutpartner_info2",
    "aboutpartner_info3": "$.partner.aboutpartner_info3",
    "payment_method_id": "$.payment_details.internal_id",
    "aboutpayment_info1": "$.payment_details.aboutpayment_info1",
    "aboutpayment_info2": "$.payment_details.aboutpayment_info2",
    "created_at": "$.created_at",
    "updated_at": "$.updated_at",
    "payment_amount": "$.payment_amount",
    "responsible_user_username": "$.responsible_user.username",
}


# Ids of responses landed more than once that are looked up by value.
MOST_REPEATED = 10_000
# Up to so many responses are dealt out evenly before they are parsed.
FEW_RESPONSES = 1_000

# Put behind a body before parsing it, to see whether the body is one value.
END_MARKER = "end of response"


def distinct_snapshots(
    snapshots: DataFrame, most_repeated: int = MOST_REPEATED, few_responses: int = FEW_RESPONSES
) -> DataFrame:
    """One row per snapshot_id.

    Landed copies of a response are identical rows. Which ids repeat is found from the
    id column alone; only those rows are then compared whole, so bodies that landed once
    are not shuffled. Should more than ``most_repeated`` ids repeat, all rows are compared.
    A landing of few responses often lies in one file: it is dealt out to all cores, as
    parsing costs far more than moving it.
    """
    per_id = snapshots.groupBy("snapshot_id").agg(F.count("*").alias("copies"))
    total, repeated = per_id.agg(F.sum("copies"), F.count_if(F.col("copies") > 1)).first()
    if repeated > most_repeated:
        return snapshots.dropDuplicates()
    if repeated:
        ids = [row[0] for row in per_id.where("copies > 1").select("snapshot_id").collect()]
        copied = F.coalesce(F.col("snapshot_id").isin(ids), F.lit(False))
        distinct = snapshots.where(~copied).unionByName(snapshots.where(copied).dropDuplicates())
    else:
        distinct = snapshots
    if (total or 0) <= few_responses:
        return distinct.repartition(snapshots.sparkSession.sparkContext.defaultParallelism)
    return distinct


def _closed(body: Column) -> Column:
    """The body as first of two array elements, closed by a marker; see ``_elements``."""
    closed = F.concat(F.lit("["), body, F.lit(f',"{END_MARKER}"]'))
    return F.try_parse_json(closed).try_cast("array<variant>")


def _elements(closed: Column) -> Column:
    """The body as ARRAY<VARIANT>; NULL unless all of it is one JSON array.

    JSON parsing stops after the first complete value and would pass over any text
    behind it. Only when the body is a single value is the marker its one neighbour.
    """
    complete = (F.size(closed) == 2) & (F.try_variant_get(closed[1], "$", "string") == END_MARKER)
    return F.when(complete, closed[0].try_cast("array<variant>"))


def parse_snapshots(snapshots: DataFrame) -> DataFrame:
    """Distinct snapshots with ``elements`` (ARRAY<VARIANT>) and ``loadable``.

    ``loadable`` is true for a 200 answer whose body is a complete JSON array
    (an empty one included); a NULL, cut-off or non-array body, or any other
    status, is not loadable. A bad response never fails the read.
    """
    closed = distinct_snapshots(snapshots).withColumn("_closed", _closed(F.col("body")))
    parsed = closed.withColumn("elements", _elements(F.col("_closed"))).drop("_closed")
    return parsed.withColumn(
        "loadable", F.coalesce((F.col("http_status") == HTTP_OK) & F.col("elements").isNotNull(), F.lit(False))
    )


def read_snapshots(snapshots: DataFrame) -> DataFrame:
    """Landed responses and whether each can be loaded."""
    return parse_snapshots(snapshots).select(
        "snapshot_id", "request_id", F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"),
        "http_status", "loadable"
    )


def snapshot_counts(snapshots: DataFrame) -> DataFrame:
    """Elements per response when its body is a complete JSON array, whatever the status."""
    return parse_snapshots(snapshots).select(
        "snapshot_id", F.size("elements").cast("int").alias("n_elements")
    ).withColumn("n_elements", F.when(F.col("n_elements") >= 0, F.col("n_elements")))


def explode_elements(snapshots: DataFrame) -> DataFrame:
    """One row ``(snapshot_id, pos, record)`` per element of every loadable response."""
    return (
        parse_snapshots(snapshots)
        .filter("loadable")
        .select("snapshot_id", F.posexplode("elements").alias("pos", "record"))
    )


def _order_id_text(record: Column) -> Column:
    return J.as_text(J.field(record, "$.order_id"))


def explode_records(snapshots: DataFrame) -> DataFrame:
    """Every element with its JSON kind and order_id as text (NULL for non-objects)."""
    elements = explode_elements(snapshots)
    kind = J.json_kind(F.col("record"))
    return elements.select(
        "snapshot_id",
        F.col("pos").cast("int").alias("pos"),
        kind.alias("kind"),
        F.when(kind == "object", _order_id_text(F.col("record"))).alias("order_id"),
    )


def classify_elements(elements: DataFrame) -> DataFrame:
    """Attach to each element its class and, for valid records, the 23 order columns.

    ``element_class`` is ``valid``, ``keyless`` (an object whose order_id is
    missing or JSON null: skipped, never rejected) or ``rejected`` with the
    first applicable ``reason``. A ``fetched_at`` of the elements is kept.

    The work is split into three projections (fields and their JSON kinds,
    then parsed values, then the decision) so each value is inspected once and
    every step stays small enough for whole-stage code generation.
    """
    rec = F.col("record")
    has_bad_body = "bad_body" in elements.columns
    fetch_time = [c for c in ("fetched_at",) if c in elements.columns]
    checked = {"order_status": "$.order_status", "payment_amount": "$.payment_amount",
               "created_at": "$.created_at", "updated_at": "$.updated_at",
               **{name: f"$.{name}" for name in NESTED_OBJECTS}}
    text_columns = {
        name: path for name, path in ORDER_FIELD_PATHS.items()
        if name not in ("partner_order_id", "status", "created_at", "updated_at", "payment_amount",
                        "responsible_user_username")
    }

    # 1. Pull out the fields that need checking, each once, with their JSON kinds.
    fields = elements.select(
        "snapshot_id",
        "pos",
        *fetch_time,
        (F.col("bad_body") if has_bad_body else F.lit(False)).alias("bad_body"),
        J.json_kind(rec).alias("_kind"),
        _order_id_text(rec).alias("partner_order_id"),
        *[J.field(rec, path).alias(f"_v_{name}") for name, path in checked.items()],
        *[F.try_variant_get(rec, path, "string").alias(name) for name, path in text_columns.items()],
        J.responsible_username(rec).alias("responsible_user_username"),
    )
    kinds = fields.select(
        "*", *[J.json_kind(F.col(f"_v_{name}")).alias(f"_k_{name}") for name in checked]
    )

    # 2. Parse the typed values.
    def v(name):
        return F.col(f"_v_{name}")

    def k(name):
        return F.col(f"_k_{name}")

    status, status_ok = J.parse_status(v("order_status"), k("order_status"))
    amount, amount_ok = J.parse_amount(v("payment_amount"), kind=k("payment_amount"))
    created, created_ok = J.parse_timestamp(v("created_at"), k("created_at"))
    updated, updated_ok = J.parse_timestamp(v("updated_at"), k("updated_at"))
    bad_object = F.lit(False)
    for name in NESTED_OBJECTS:
        bad_object = bad_object | (v(name).isNotNull() & (k(name) != "object"))
    parsed = kinds.select(
        "snapshot_id", "pos", *fetch_time, "bad_body", "_kind",
        *[c for c in ORDER_COLUMNS if c in fields.columns],
        status.alias("status"), status_ok.alias("_status_ok"),
        amount.alias("payment_amount"), amount_ok.alias("_amount_ok"),
        created.alias("created_at"), updated.alias("updated_at"),
        (created_ok & updated_ok).alias("_ts_ok"),
        bad_object.alias("_bad_object"),
    )

    # 3. Decide.
    is_object = F.col("_kind") == "object"
    keyless = F.col("partner_order_id").isNull()
    bad_body = F.col("bad_body")
    reason = (
        F.when(bad_body, F.lit("bad_body"))
        .when(~is_object, F.lit("not_object"))
        .when(keyless, F.lit(None).cast("string"))
        .when(F.col("_bad_object"), F.lit("bad_object"))
        .when(~F.col("_status_ok"), F.lit("bad_status"))
        .when(~F.col("_amount_ok"), F.lit("bad_amount"))
        .when(~F.col("_ts_ok"), F.lit("bad_timestamp"))
    )
    element_class = (
        F.when(bad_body | ~is_object, F.lit("rejected"))
        .when(keyless, F.lit("keyless"))
        .when(reason.isNotNull(), F.lit("rejected"))
        .otherwise(F.lit("valid"))
    )
    return parsed.select(
        "snapshot_id",
        F.when(~bad_body, F.col("pos").cast("int")).alias("pos"),
        *fetch_time,
        element_class.alias("element_class"),
        reason.alias("reason"),
        *[F.when(is_object, F.col(c)).alias(c) for c in ORDER_COLUMNS],
    )


def feed_records(snapshots: DataFrame) -> DataFrame:
    """Every element of every 200 response, classified (see ``classify_elements``).

    A 200 response whose body is not a complete JSON array gives one rejected
    row with ``pos`` NULL and reason ``bad_body``, so one pass over the bodies
    yields both the loadable records and the rejected responses.
    """
    answered = parse_snapshots(snapshots).where(F.col("http_status") == HTTP_OK)
    bad_body = F.col("elements").isNull()
    placeholder = F.array(F.lit(None).cast("variant"))
    exploded = answered.select(
        "snapshot_id",
        F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"),
        bad_body.alias("bad_body"),
        F.posexplode(F.when(bad_body, placeholder).otherwise(F.col("elements"))).alias("pos", "record"),
    )
    return classify_elements(exploded)


def drop_keyless(snapshots: DataFrame) -> DataFrame:
    """Object elements that carry an order key; no other check is made."""
    elements = explode_elements(snapshots)
    rec = F.col("record")
    key = _order_id_text(rec)
    return elements.select(
        "snapshot_id", F.col("pos").cast("int").alias("pos"), key.alias("partner_order_id")
    ).where((J.json_kind(rec) == "object") & F.col("partner_order_id").isNotNull())


def valid_records(records: DataFrame) -> DataFrame:
    """The records of ``feed_records`` that can be loaded."""
    return records.where(F.col("element_class") == "valid")


def flatten_orders(records: DataFrame) -> DataFrame:
    """Valid records as flat order rows keyed by (snapshot_id, pos)."""
    return valid_records(records).select("snapshot_id", "pos", *ORDER_COLUMNS)


def split_invalid(records: DataFrame) -> DataFrame:
    """Rejected responses and elements of ``feed_records``, each with its reason.

    A 200 response whose body is not a complete JSON array has one row with
    ``pos`` NULL and reason ``bad_body``; rejected elements have one row each.
    """
    return records.where(F.col("element_class") == "rejected").select("snapshot_id", "pos", "reason")


def reject_on_error(records: DataFrame) -> DataFrame:
    """All-or-nothing loading: fail the whole batch on the first rejected element."""
    return records.withColumn(
        "element_class",
        F.when(
            F.col("element_class") == "rejected",
            F.raise_error(F.concat(F.lit("rejected feed element: "), F.col("reason"))),
        ).otherwise(F.col("element_class")),
    )


def element_values(snapshots: DataFrame, field_name: str) -> DataFrame:
    """``(snapshot_id, pos, value)`` for keyed object elements where ``field_name`` is present."""
    elements = explode_elements(snapshots)
    rec = F.col("record")
    value = J.field(rec, f"$.{field_name}")
    return elements.where((J.json_kind(rec) == "object") & _order_id_text(rec).isNotNull()).select(
        "snapshot_id", F.col("pos").cast("int").alias("pos"), value.alias("value")
    ).where(F.col("value").isNotNull())


def parse_timestamp_fields(snapshots: DataFrame) -> DataFrame:
    """created_at and updated_at of keyed records, parsed, with whether parsing succeeded."""
    parts = []
    for name in ("created_at", "updated_at"):
        vals = element_values(snapshots, name)
        ts, ok = J.parse_timestamp(F.col("value"))
        parts.append(vals.select("snapshot_id", "pos", F.lit(name).alias("field"), ts.alias("value"), ok.alias("ok")))
    return parts[0].unionByName(parts[1])


def parse_amount_field(snapshots: DataFrame) -> DataFrame:
    """payment_amount of keyed records as money, with whether parsing succeeded."""
    vals = element_values(snapshots, "payment_amount")
    amount, ok = J.parse_amount(F.col("value"))
    return vals.select("snapshot_id", "pos", amount.alias("amount"), ok.alias("ok"))


def responsible_usernames(snapshots: DataFrame) -> DataFrame:
    """The responsible user's name of every keyed object element (NULL when not an object)."""
    elements = explode_elements(snapshots)
    rec = F.col("record")
    return elements.where((J.json_kind(rec) == "object") & _order_id_text(rec).isNotNull()).select(
        "snapshot_id", F.col("pos").cast("int").alias("pos"), J.responsible_username(rec).alias("username")
    )
