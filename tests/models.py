"""Row-at-a-time models used to check the set-based jobs.

These loop over plain Python rows in log order, exactly as the write
semantics are stated, so they are slow but obviously right.
"""

from __future__ import annotations

from recordkit.schemas import PROFILE_TEXT_COLUMNS

TEXT = PROFILE_TEXT_COLUMNS
OPS = {"insert", "update", "delete_id", "delete_email"}


def _too_long(row, limit=255):
    return any(row.get(c) is not None and len(row[c]) > limit for c in TEXT)


def replay_changes(profiles, changes, high_water):
    """Apply change rows (dicts) in seq order; returns (table, outcomes, inserts)."""
    table = {p["employee_id"]: {c: p[c] for c in TEXT} for p in profiles}
    outcomes = {}
    inserts = 0
    for ch in sorted(changes, key=lambda r: r["seq"]):
        op = ch["op"]
        seq = ch["seq"]
        if (
            op not in OPS
            or (op in ("update", "delete_id") and ch["employee_id"] is None)
            or (op in ("update", "delete_email") and ch["key_email"] is None)
            or _too_long(ch)
        ):
            outcomes[seq] = (op, "rejected", False, 0)
            continue
        if op == "insert":
            inserts += 1
            table[high_water + inserts] = {c: ch[c] for c in TEXT}
            outcomes[seq] = (op, "applied", True, 1)
        elif op == "update":
            key = ch["employee_id"]
            if key in table:
                row = {c: ch[c] for c in TEXT}
                row["employee_email"] = ch["key_email"]
                table[key] = row
                outcomes[seq] = (op, "applied", True, 1)
            else:
                outcomes[seq] = (op, "not_found", False, 0)
        elif op == "delete_id":
            if table.pop(ch["employee_id"], None) is not None:
                outcomes[seq] = (op, "applied", True, 1)
            else:
                outcomes[seq] = (op, "not_found", False, 0)
        else:
            target = ch["key_email"].lower()
            gone = [k for k, r in table.items() if r["employee_email"] is not None and r["employee_email"].lower() == target]
            for k in gone:
                del table[k]
            outcomes[seq] = (op, "applied", True, len(gone)) if gone else (op, "not_found", False, 0)
    return table, outcomes, inserts


KNOWN = ["employee_id"] + TEXT


def decode_body(body):
    """(fields, malformed) for a JSON body, by the decoding rules, in plain Python."""
    import json

    empty = dict.fromkeys(KNOWN)
    if body is None:
        return empty, False
    try:
        obj = json.loads(body, object_pairs_hook=_no_duplicates)
    except ValueError:
        return empty, True
    if not isinstance(obj, dict):
        return empty, True
    if any(isinstance(obj.get(k), (dict, list)) for k in KNOWN):
        return empty, True
    eid = obj.get("employee_id")
    if eid is not None and (isinstance(eid, bool) or not isinstance(eid, int)):
        return empty, True
    out = {"employee_id": eid}
    for k in TEXT:
        v = obj.get(k)
        out[k] = None if v is None else ("true" if v is True else "false" if v is False else str(v))
    return out, False


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def distinct_requests(bodies):
    seen = {}
    for b in bodies:
        seen.setdefault(b["body_id"], b)
    return sorted(seen.values(), key=lambda b: (b["received_at"], b["body_id"]))


def requests_as_changes(bodies):
    """The request log as change rows in arrival order (seq = 1, 2, ...)."""
    ops = {"save-profile": "insert", "update-profile": "update", "delete-profile": "delete_email"}
    changes = []
    for i, b in enumerate(distinct_requests(bodies), start=1):
        fields, bad = decode_body(b["body"])
        op = ops.get(b["endpoint"]) if not bad else "malformed"
        ch = dict(fields, seq=i, op=op, key_email=b["path_value"], body_id=b["body_id"], endpoint=b["endpoint"])
        changes.append(ch)
    return changes


def apply_forms(profiles, forms, high_water):
    table = {p["employee_id"]: {c: p[c] for c in TEXT} for p in profiles}
    fields = ["Title", "Username", "Gender", "DateOfBirth", "Address", "State", "Country", "maritalStatus",
              "qualification", "exp", "skills", "certificate", "pan", "mobile_number", "language", "email"]
    inserts = 0
    for f in sorted(forms, key=lambda r: (r["submitted_at"], r["submission_id"])):
        row = {c: f[x] for c, x in zip(TEXT, fields)}
        if _too_long(row):
            continue
        if f["employee_id"] is None:
            inserts += 1
            table[high_water + inserts] = row
        elif f["employee_id"] in table:
            table[f["employee_id"]] = row
    return table, inserts


def apply_edits(profiles, edits):
    targets = {}
    for p in profiles:
        if p["employee_email"] is not None:
            k = p["employee_email"].lower()
            targets[k] = max(targets.get(k, p["employee_id"]), p["employee_id"])
    table = {p["employee_id"]: {c: p[c] for c in TEXT} for p in profiles}
    outcomes = {}
    for e in sorted(edits, key=lambda r: r["seq"]):
        patch = e["patch"] or {}
        if any(v is not None and len(v) > 255 for v in patch.values()):
            outcomes[e["seq"]] = ("rejected", None)
            continue
        target = targets.get(e["key_email"].lower()) if e["key_email"] is not None else None
        if target is None:
            outcomes[e["seq"]] = ("not_found", None)
            continue
        outcomes[e["seq"]] = ("applied", target)
        for k, v in patch.items():
            if k in TEXT:
                table[target][k] = v
    return table, outcomes


NUMBER = __import__("re").compile(r"^-?[0-9]+([.][0-9]+)?$")


def terms_of(text):
    import re

    words = re.findall(r'"[^"]+"|[^ ]+', (text or "").lower())
    return [w[1:-1] if len(w) >= 2 and w[0] == '"' and w[-1] == '"' else w for w in words]


def listing_page(rows, key, cells, text, column, descending, page, size):
    """Keys on one page of a listing, by the listing rules, in plain Python."""
    shown = [{**{c: (r[c] if r[c] is not None else "") for c in cells}, key: r[key]} for r in rows]
    is_number = all(r[column] == "" or NUMBER.match(r[column]) for r in shown)
    terms = [t for t in terms_of(text) if t]
    kept = [r for r in shown if all(t in "  ".join(r[c].strip() for c in cells).lower() for t in terms)]

    def value(r):
        cell = r[column]
        if is_number:
            return (1, float(cell)) if NUMBER.match(cell) else (0, 0.0)
        return (1, cell.lower())

    kept.sort(key=lambda r: r[key])
    kept.sort(key=value, reverse=descending)
    if page < 0 or size == 0 or size < -1 or (size == -1 and page > 0):
        return []
    chosen = kept if size == -1 else kept[page * size:(page + 1) * size]
    start = 0 if size == -1 else page * size
    return [(start + i + 1, r[key]) for i, r in enumerate(chosen)]


def version_history(profiles, changes, high_water):
    """Every version (key, from_seq, to_seq, removed, 16 columns) of a row-at-a-time replay."""
    current = {p["employee_id"]: (-1, {c: p[c] for c in TEXT}) for p in profiles}
    done = []
    inserts = 0

    def close(key, seq, removed):
        start, row = current.pop(key)
        done.append((key, start, seq, removed, tuple(row[c] for c in TEXT)))

    for ch in sorted(changes, key=lambda r: r["seq"]):
        op, seq = ch["op"], ch["seq"]
        if (
            op not in OPS
            or (op in ("update", "delete_id") and ch["employee_id"] is None)
            or (op in ("update", "delete_email") and ch["key_email"] is None)
            or _too_long(ch)
        ):
            continue
        if op == "insert":
            inserts += 1
            current[high_water + inserts] = (seq, {c: ch[c] for c in TEXT})
        elif op == "update" and ch["employee_id"] in current:
            close(ch["employee_id"], seq, False)
            row = {c: ch[c] for c in TEXT}
            row["employee_email"] = ch["key_email"]
            current[ch["employee_id"]] = (seq, row)
        elif op == "delete_id" and ch["employee_id"] in current:
            close(ch["employee_id"], seq, True)
        elif op == "delete_email":
            target = ch["key_email"].lower()
            for k in [k for k, (_, r) in current.items() if r["employee_email"] is not None and r["employee_email"].lower() == target]:
                close(k, seq, True)
    for key, (start, row) in current.items():
        done.append((key, start, None, False, tuple(row[c] for c in TEXT)))
    return sorted(done, key=repr)
