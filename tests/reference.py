"""A plain-Python statement of what the jobs compute, used as the expected result.

It reads the tables with pyarrow and the JSON bodies with the standard ``json``
module, and follows the rules of each job one row at a time. It shares no code
with the library.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

CENT = Decimal("0.01")
MAX_MONEY = Decimal(10) ** 16
ORDER_COLUMNS = [
    "partner_order_id", "transaction_id", "status", "customer_code",
    "aboutorder_info1", "aboutorder_info2", "aboutorder_info3", "aboutorder_info4", "aboutorder_info5",
    "document_url", "aboutorder_info6", "aboutorder_info7",
    "partner_id", "aboutpartner_info1", "aboutpartner_info2", "aboutpartner_info3",
    "payment_method_id", "aboutpayment_info1", "aboutpayment_info2",
    "created_at", "updated_at", "payment_amount", "responsible_user_username",
]
VALUE_COLUMNS = ORDER_COLUMNS[1:]


def rows(root: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def kind(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, int):
        return str(v)
    return json.dumps(v)


def snapshots(root: str) -> list[dict]:
    seen = {}
    for r in rows(root, "feed_snapshots"):
        seen.setdefault(r["snapshot_id"], r)
    return [seen[k] for k in sorted(seen)]


def body_array(body):
    if body is None:
        return None
    try:
        value = json.loads(body)
    except ValueError:
        return None
    return value if isinstance(value, list) else None


_TS = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?")


def parse_ts(v):
    """(value, ok) for a feed timestamp field that is present."""
    if v is None or v == "":
        return None, True
    if not isinstance(v, str):
        return None, False
    head = v[:19].replace("T", " ")
    if not _TS.fullmatch(head):
        return None, False
    try:
        fmt = "%Y-%m-%d %H:%M:%S" if len(head) > 10 else "%Y-%m-%d"
        return dt.datetime.strptime(head, fmt), True
    except ValueError:
        return None, False


def parse_amount(v):
    """(amount, ok) for a payment_amount that is present."""
    if v is None or v is False or v == "":
        return None, True
    if v is True or isinstance(v, (dict, list)):
        return None, False
    if isinstance(v, (int, float)):
        if v == 0:
            return None, True
        d = Decimal(repr(v)) if isinstance(v, float) else Decimal(v)
    else:
        s = v.strip(" ")
        if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", s):
            return None, False
        try:
            d = Decimal(s)
        except InvalidOperation:
            return None, False
    q = d.quantize(CENT, rounding=ROUND_HALF_UP)
    if abs(q) >= MAX_MONEY:
        return None, False
    return q, True


def parse_status(v, present: bool):
    if not present or v is None:
        return None, True
    if isinstance(v, bool):
        return None, False
    if isinstance(v, int):
        return (v, True) if -(2**31) <= v < 2**31 else (None, False)
    if isinstance(v, float):
        return (int(v), True) if v == int(v) else (None, False)
    if isinstance(v, str):
        s = v.strip()
        if re.fullmatch(r"[+-]?[0-9]+", s) and -(2**31) <= int(s) < 2**31:
            return int(s), True
        return None, False
    return None, False


def classify(rec):
    """('valid' | 'keyless' | 'rejected', reason, order row or None)."""
    if not isinstance(rec, dict):
        return "rejected", "not_object", None
    if rec.get("order_id") is None:
        return "keyless", None, None
    for name in ("partner", "payment_details", "additional_info"):
        if name in rec and not isinstance(rec[name], dict):
            return "rejected", "bad_object", None
    status, ok = parse_status(rec.get("order_status"), "order_status" in rec)
    if not ok:
        return "rejected", "bad_status", None
    amount, ok = parse_amount(rec.get("payment_amount")) if "payment_amount" in rec else (None, True)
    if not ok:
        return "rejected", "bad_amount", None
    created, ok1 = parse_ts(rec.get("created_at"))
    updated, ok2 = parse_ts(rec.get("updated_at"))
    if not (ok1 and ok2):
        return "rejected", "bad_timestamp", None
    partner = rec.get("partner") or {}
    pay = rec.get("payment_details") or {}
    info = rec.get("additional_info") or {}
    ru = rec.get("responsible_user")
    row = {
        "partner_order_id": text(rec["order_id"]),
        "transaction_id": text(rec.get("internal_id")),
        "status": status,
        "customer_code": text(rec.get("customer_code")),
        **{f"aboutorder_info{i}": text(rec.get(f"aboutorder_info{i}")) for i in range(1, 6)},
        "document_url": text(info.get("document_url")),
        "aboutorder_info6": text(info.get("aboutorder_info6")),
        "aboutorder_info7": text(info.get("aboutorder_info7")),
        "partner_id": text(partner.get("internal_id")),
        **{f"aboutpartner_info{i}": text(partner.get(f"aboutpartner_info{i}")) for i in range(1, 4)},
        "payment_method_id": text(pay.get("internal_id")),
        **{f"aboutpayment_info{i}": text(pay.get(f"aboutpayment_info{i}")) for i in range(1, 3)},
        "created_at": created,
        "updated_at": updated,
        "payment_amount": amount,
        "responsible_user_username": text(ru["username"]) if isinstance(ru, dict) and "username" in ru else None,
    }
    return "valid", None, row


def feed(root: str):
    """(elements, rejects, valid) where elements are (snapshot_id, pos, record)."""
    elements, rejects, valid = [], [], []
    for s in snapshots(root):
        if s["http_status"] != 200:
            continue
        arr = body_array(s["body"])
        if arr is None:
            rejects.append((s["snapshot_id"], None, "bad_body"))
            continue
        for pos, rec in enumerate(arr):
            elements.append((s["snapshot_id"], pos, rec))
            cls, reason, row = classify(rec)
            if cls == "rejected":
                rejects.append((s["snapshot_id"], pos, reason))
            elif cls == "valid":
                valid.append({"snapshot_id": s["snapshot_id"], "pos": pos, **row})
    return elements, rejects, valid


def latest(valid: list[dict]) -> dict[str, dict]:
    out = {}
    for r in sorted(valid, key=lambda r: (r["snapshot_id"], r["pos"])):
        out[r["partner_order_id"]] = r
    return out


def merged_orders(root: str) -> dict[str, dict]:
    table = {r["partner_order_id"]: r for r in rows(root, "order_state")}
    _, _, valid = feed(root)
    for key, r in latest(valid).items():
        table[key] = {c: r[c] for c in ORDER_COLUMNS}
    return table


def summary(orders) -> dict:
    groups = defaultdict(list)
    for o in orders:
        groups[o["customer_code"]].append(o)
    out = {}
    for code, os_ in groups.items():
        done = [o for o in os_ if o["status"] == 1]
        amounts = [o["payment_amount"] for o in done if o["payment_amount"] is not None]
        upd = [o["updated_at"] for o in done if o["updated_at"] is not None]
        cre = [o["created_at"] for o in os_ if o["created_at"] is not None]
        out[code] = (
            len(done), len(os_), max(upd) if upd else None, max(cre) if cre else None,
            min(amounts) if amounts else None, max(amounts) if amounts else None,
            float(sum(amounts)) / len(amounts) if amounts else None,
        )
    return out


def is_unsafe(v) -> bool:
    return v is not None and ("/" in v or "\\" in v or v in (".", ".."))


def url_extension(url) -> str:
    if not url:
        return ".dat"
    m = re.match(r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)", url)
    seg = m.group(1).rsplit("/", 1)[-1].split(";", 1)[0].lstrip(".")
    return "." + seg.rsplit(".", 1)[1] if "." in seg else ".dat"


def pending(orders, ledger_rows) -> list[dict]:
    have = {r["partner_order_id"] for r in ledger_rows}
    return [o for o in orders if o["partner_order_id"] not in have]


def answers(root: str) -> dict:
    out = {}
    for r in rows(root, "receipt_responses"):
        out.setdefault((r["document_url"], r["attempt"]), r)
    return out


def outcome(order, ans: dict, cycle: int):
    """(outcome, http_status, content, error) of one work row in ``cycle``."""
    if is_unsafe(order["customer_code"]) or is_unsafe(order["partner_order_id"]):
        return "unsafe_path", None, None, None
    if not order["document_url"]:
        return "missing_url", None, None, None
    a = ans.get((order["document_url"], cycle))
    if a is None:
        return "no_answer", None, None, None
    if a["http_status"] is None:
        return "no_answer", None, None, a["error"]
    if a["http_status"] == 200:
        return "ok", 200, a["content"], a["error"]
    return "http_error", a["http_status"], None, a["error"]


def receipt_path(order, base="/srv/receipts"):
    if is_unsafe(order["customer_code"]) or is_unsafe(order["partner_order_id"]):
        return None
    customer = "None" if order["customer_code"] is None else order["customer_code"]
    return f"{base}/{customer}_receipts/{order['partner_order_id']}_receipt{url_extension(order['document_url'])}"


def settle(orders, ledger_rows, ans: dict) -> dict:
    """partner_order_id -> (cycle, receipt_path, md5_hash, final_state)."""
    import hashlib

    work = pending(orders, ledger_rows)
    result = {o["partner_order_id"]: (None, None, None, "failing") for o in work}
    attempts = {a for (_, a) in ans}
    cycle = 1
    while True:
        left = []
        for o in work:
            out = outcome(o, ans, cycle)
            if out[0] == "ok":
                result[o["partner_order_id"]] = (
                    cycle, receipt_path(o), None if out[2] is None else hashlib.md5(out[2]).hexdigest(), "stored",
                )
            else:
                left.append(o)
        work = left
        if cycle not in attempts:
            break
        cycle += 1
    return result
