"""A plain-Python statement of the landed-page rules, used as a test oracle.

It walks pages one request at a time with the json module, the way a serial
loader would, so the Spark plans can be checked against it row by row.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from boheom import catalog as C

NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
MISSING = object()
BIG = 2 ** 63


def loads(text):
    try:
        return json.loads(text, parse_float=Decimal)
    except (ValueError, TypeError):
        return None


def number_text(v):
    """(kind, text): 'blank', 'text' or 'invalid'."""
    if v is MISSING or v is None:
        return "blank", None
    if isinstance(v, bool) or isinstance(v, (dict, list)):
        return "invalid", None
    if isinstance(v, str):
        if v in ("", "-"):
            return "blank", None
        return "text", v
    return "text", str(v)


def to_decimal(text):
    t = text.replace(",", "").strip()
    if not NUMBER.match(t):
        return None
    try:
        return Decimal(t)
    except InvalidOperation:
        return None


def conv_int(v):
    kind, text = number_text(v)
    if kind == "blank":
        return 0, True
    if kind == "invalid":
        return None, False
    d = to_decimal(text)
    if d is None:
        return None, False
    i = int(d)
    if not -BIG <= i < BIG:
        return None, False
    return i, True


def conv_ratio(v):
    kind, text = number_text(v)
    if kind == "blank":
        return Decimal("0.0000"), True
    if kind == "invalid":
        return None, False
    d = to_decimal(text)
    if d is None:
        return None, False
    q = d.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    if abs(q) >= Decimal(1000000):
        return None, False
    return q, True


def kpi_text(v):
    if v is MISSING or v is None or v is False:
        return ""
    if v is True:
        return "True"
    if isinstance(v, str):
        return v
    if isinstance(v, int):
        return "" if v == 0 else str(v)
    if isinstance(v, Decimal):
        f = float(v)
        return "" if f == 0 else repr(f)
    return json.dumps(v)


class Page:
    def __init__(self, row: dict):
        self.row = row
        self.page_id, self.request_id = row["page_id"], row["request_id"]
        self.dataset, self.bas_ym, self.page_no = row["dataset"], row["bas_ym"], row["page_no"]
        self.fetched_at = row["fetched_at"]
        doc = loads(row["payload"])
        self.bad_json = doc is None
        resp = doc.get("response") if isinstance(doc, dict) else None
        body = resp.get("body") if isinstance(resp, dict) else None
        self.ok = isinstance(body, dict)
        header = resp.get("header") if isinstance(resp, dict) else None
        code = header.get("resultCode", None) if isinstance(header, dict) else None
        self.result_code = None if code is None or isinstance(code, (dict, list)) else (
            str(code).lower() if isinstance(code, bool) else str(code))
        tables = body.get("tableList") if self.ok else None
        tables = tables if isinstance(tables, list) else None
        self.table_count = (len(tables) if tables is not None else 0) if self.ok else None
        titles = []
        for t in tables or []:
            title = t.get("title") if isinstance(t, dict) else None
            titles.append("" if title is None else (title if isinstance(title, str) else json.dumps(title)))
        self.available_titles = ", ".join(titles) if self.ok else None
        wanted = C.DATASETS[self.dataset].title if self.dataset in C.DATASETS else None
        self.table_index = None
        if self.ok and tables is not None:
            if wanted is None:
                self.table_index = 0 if tables else None
            elif wanted in titles:
                self.table_index = titles.index(wanted)
        sel = tables[self.table_index] if self.table_index is not None else None
        self.total = 0
        self.items_state = None
        self.items = []
        if isinstance(sel, dict):
            tc = sel.get("totalCount")
            try:
                self.total = int(tc) if tc is not None else 0
            except (ValueError, TypeError):
                self.total = 0
            if "items" not in sel:
                self.items_state = "missing"
            elif isinstance(sel["items"], dict):
                self.items_state = "object"
                item = sel["items"].get("item", [])
                self.items = item if isinstance(item, list) else ([item] if isinstance(item, dict) else [])
                if not isinstance(item, (list, dict)):
                    self.items_state = "bad"
            else:
                self.items_state = "bad"
        spec = C.DATASETS.get(self.dataset)
        self.bad_value = False
        if spec is not None:
            for it in self.items:
                d = it if isinstance(it, dict) else {}
                if any(not conv_int(d.get(f, MISSING))[1] for f in spec.sources_of(C.INT)) or \
                        any(not conv_ratio(d.get(f, MISSING))[1] for f in spec.sources_of(C.RATIO)):
                    self.bad_value = True
                    break
        if self.bad_json:
            self.problem = "bad_json"
        elif not self.ok:
            self.problem = "no_body"
        elif self.table_index is None:
            self.problem = "no_title"
        elif self.items_state == "bad":
            self.problem = "bad_items"
        elif self.bad_value:
            self.problem = "bad_value"
        else:
            self.problem = None

    @property
    def bad(self):
        return self.problem in ("bad_json", "no_body", "no_title", "bad_items")


class Request:
    def __init__(self, pages: list[Page]):
        self.request_id = pages[0].request_id
        self.dataset, self.bas_ym = pages[0].dataset, pages[0].bas_ym
        self.time = min(p.fetched_at for p in pages)
        by_no = defaultdict(list)
        for p in pages:
            if p.page_no is not None and p.page_no >= 1:
                by_no[p.page_no].append(p)
        self.chosen = {n: min(ps, key=lambda p: (p.fetched_at, p.page_id)) for n, ps in by_no.items()}
        self.status, self.stop, self.kept = "incomplete", None, None
        self.walked: list[Page] = []
        expected, running = 1, 0
        for n in sorted(self.chosen):
            if n != expected:
                break
            p = self.chosen[n]
            self.walked.append(p)
            if p.bad:
                self.status = "failed"
                break
            running += len(p.items)
            if len(p.items) == 0 or running >= p.total:
                self.status, self.stop, self.kept = "complete", n, running
                break
            expected += 1
        self.valid = self.status == "complete" and not any(p.bad_value for p in self.walked)
        self.reason, self.reason_page = None, None
        if not self.valid:
            for p in self.walked:
                if p.problem is not None:
                    self.reason, self.reason_page = p.problem, p.page_no
                    break
            else:
                self.reason, self.reason_page = "incomplete", len(self.walked) + 1

    def kept_pages(self):
        return self.walked if self.status == "complete" else []


def build(rows: list[dict]):
    pages = [Page(r) for r in rows]
    by_req = defaultdict(list)
    for p in pages:
        by_req[p.request_id].append(p)
    reqs = {rid: Request(ps) for rid, ps in by_req.items()
            if any(p.page_no is not None and p.page_no >= 1 for p in ps)}
    groups = defaultdict(list)
    for r in reqs.values():
        groups[(r.dataset, r.bas_ym)].append(r)
    effective = {}
    for key, rs in groups.items():
        valid = [r for r in rs if r.valid]
        best = max(valid, key=lambda r: (r.time, r.request_id)) if valid else None
        effective[key] = (best, len(rs), len(valid))
    return pages, reqs, effective
