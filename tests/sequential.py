"""A row-by-row replay of the change feed, for comparison with the Spark job.

It applies statements one at a time exactly as the rules state them: every row is
tested against the state before its statement, and a harvest takes the last row
that could apply. It is only meant for small test tables.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal
from itertools import groupby

FACTORS = {"bushels": Decimal("1"), "tonnes": Decimal("36.7437"), "hundredweight": Decimal("1.667"),
           "kilograms": Decimal("0.0367437")}
REQUIRED = ["field_id", "crop_type_id", "harvest_date", "quantity", "unit_type"]
ORDER = ["statement_id", "field_id", "harvest_date", "crop_type_id", "quantity", "unit_type",
         "moisture_content", "grade_code", "created_date"]
ROW = ["harvest_id", *ORDER[1:]]


def yield_of(q, u):
    f = FACTORS.get(u.rstrip(" ").lower(), Decimal(1)) if u is not None else Decimal(1)
    return (q * f).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def _sort_key(r):
    return tuple((0, 0) if r[c] is None else (1, r[c].encode() if isinstance(r[c], str) else r[c]) for c in ORDER)


def _refusal(r, present, field_ids, crop_ids):
    op = r["op"]
    if op not in ("INSERT", "UPDATE", "DELETE"):
        return "bad_op"
    if (op == "INSERT") == present:
        return "key_present" if present else "key_absent"
    if op == "DELETE":
        return None
    if any(r[c] is None for c in REQUIRED):
        return "null_column"
    if r["field_id"] not in field_ids:
        return "unknown_field"
    return "unknown_crop" if r["crop_type_id"] not in crop_ids else None


def replay(harvests: list[dict], changes: list[dict], field_ids: set, crop_ids: set, up_to=None):
    """Returns (snapshot by key, audit rows, rejects)."""
    state = {h["harvest_id"]: dict(h) for h in harvests}
    uniq = {tuple(sorted(c.items(), key=lambda kv: kv[0])): c for c in changes}
    rows = [dict(c) for c in uniq.values()]
    keys = [k for k in state] + [r["harvest_id"] for r in rows if r["harvest_id"] is not None]
    floor = max(keys, default=0)
    keyless = sorted([r for r in rows if r["op"] == "INSERT" and r["harvest_id"] is None], key=_sort_key)
    for i, r in enumerate(keyless):
        r["harvest_id"] = floor + 1 + i
    rows.sort(key=lambda r: (_sort_key(r)[0], r["op"] or "", *_sort_key(r)[1:], r["changed_by"] or "", r["changed_at"]))
    audit, rejects = [], []
    for statement, group in groupby(rows, key=lambda r: r["statement_id"]):
        if up_to is not None and statement > up_to:
            break
        last = {}
        for r in group:
            reason = _refusal(r, r["harvest_id"] is not None and r["harvest_id"] in state, field_ids, crop_ids)
            if reason:
                rejects.append((statement, r["harvest_id"], r["op"], reason))
            else:
                last[r["harvest_id"]] = r
        for k, r in last.items():
            old = state.pop(k, None)
            if r["op"] != "DELETE":
                state[k] = {c: r[c] for c in ROW} | {"yield_bushels": yield_of(r["quantity"], r["unit_type"])}
            audit.append((statement, k, r["op"], old, state.get(k)))
    return state, audit, rejects
