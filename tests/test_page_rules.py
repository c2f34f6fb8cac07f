"""Spark page jobs against the plain-Python statement of the rules (tests/page_rules.py)."""

import json
import os
import tempfile
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from boheom import catalog as C
from boheom.plans import loads, pages, stored_loads
from boheom.plans import warehouse as W
from boheom.sources.page_store import PageStore
from boheom.sources.warehouse import Warehouse
from tests import page_rules as R

FOLDERS = ["odd", "sf0.01"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, data_root):
    source = os.path.join(data_root, request.param)
    rows = pq.read_table(os.path.join(source, "api_pages.parquet")).to_pylist()
    return source, R.build(rows)


def canon(x):
    """JSON value with numbers compared by value (138.0 equals 138)."""
    if isinstance(x, bool) or x is None or isinstance(x, str):
        return x
    if isinstance(x, (int, Decimal)):
        return "#" + format(Decimal(x).normalize(), "f")
    if isinstance(x, dict):
        return {k: canon(v) for k, v in x.items()}
    if isinstance(x, list):
        return [canon(v) for v in x]
    return x


def same(actual, expected):
    key = lambda t: tuple((x is None, str(x)) for x in t)
    a, b = sorted(actual, key=key), sorted(expected, key=key)
    assert len(a) == len(b), (len(a), len(b))
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, diff[:3]


def test_envelopes(spark, case):
    source, (pgs, _, _) = case
    got = [tuple(r) for r in pages.parse_page_envelopes(spark, source).collect()]
    same(got, [(p.page_id, p.ok, p.result_code, p.table_count) for p in pgs])


def test_titled_tables(spark, case):
    source, (pgs, _, _) = case
    got = [tuple(r) for r in pages.select_titled_tables(spark, source).collect()]
    same(got, [(p.page_id, p.table_index, p.available_titles) for p in pgs if p.ok])


def test_explode_items(spark, case):
    source, (pgs, _, _) = case
    got = [(r.page_id, r.item_pos, json.dumps(canon(R.loads(r.item)), sort_keys=True))
           for r in pages.explode_page_items(spark, source).collect()]
    exp = [(p.page_id, i, json.dumps(canon(it), sort_keys=True))
           for p in pgs if p.table_index is not None for i, it in enumerate(p.items)]
    same(got, exp)


def test_cut_pages(spark, case):
    source, (_, reqs, _) = case
    got = [tuple(r) for r in pages.cut_pages_at_total(spark, source).collect()]
    same(got, [(r.request_id, r.status, r.stop, r.kept) for r in reqs.values()])


def test_effective_requests(spark, case):
    source, (_, _, eff) = case
    got = [tuple(r) for r in pages.choose_effective_requests(spark, source).collect()]
    same(got, [(k[0], k[1], best.request_id if best else None, n, v) for k, (best, n, v) in eff.items()])


def test_quarantine(spark, case):
    source, (_, reqs, _) = case
    got = [tuple(r) for r in pages.quarantine_failed_requests(spark, source).collect()]
    same(got, [(r.request_id, r.dataset, r.bas_ym, r.reason, r.reason_page)
               for r in reqs.values() if not r.valid])


def test_reconcile(spark, case):
    source, (_, _, eff) = case
    got = [tuple(r) for r in pages.reconcile_item_counts(spark, source).collect()]
    exp = []
    for (ds, ym), (best, _, _) in eff.items():
        if best is None:
            continue
        first = best.chosen.get(1)
        exp.append((ds, ym, best.request_id, first.total if first and first.table_index is not None else 0,
                    best.kept, sum(len(p.items) for p in best.chosen.values()),
                    sum(1 for n in best.chosen if n > best.stop)))
    same(got, exp)


def _kept_items(reqs, datasets=None):
    for r in reqs.values():
        if datasets is not None and r.dataset not in datasets:
            continue
        for p in r.kept_pages():
            for i, it in enumerate(p.items):
                yield r, p, i, (it if isinstance(it, dict) else {})


def test_field_inventory(spark, case):
    source, (_, reqs, _) = case
    counts = {}
    for r, _, _, it in _kept_items(reqs):
        for k, v in it.items():
            c = counts.setdefault((r.dataset, k), [0, 0, 0, 0, 0])
            c[0] += 1
            c[1] += v is None
            c[2] += isinstance(v, str) and v in ("", "-")
            c[3] += isinstance(v, (int, Decimal)) and not isinstance(v, bool)
            c[4] += isinstance(v, str) and v not in ("", "-")
    got = [tuple(r) for r in pages.item_field_inventory(spark, source).collect()]
    same(got, [(k[0], k[1], *v) for k, v in counts.items()])


def test_item_integers(spark, case):
    source, (_, reqs, _) = case
    exp = []
    for r, p, i, it in _kept_items(reqs):
        for f in C.DATASETS[r.dataset].sources_of(C.INT):
            exp.append((p.page_id, i, f, *R.conv_int(it.get(f, R.MISSING))))
    got = [tuple(r) for r in pages.parse_item_integers(spark, source).collect()]
    same(got, exp)


def test_item_ratios(spark, case):
    source, (_, reqs, _) = case
    finance = {"getLifeInsuCompFinaInfo", "getNonlInsuCompFinaInfo"}
    exp = [(p.page_id, i, *R.conv_ratio(it.get("astSmryStfnpsAcitCmpsRto", R.MISSING)))
           for r, p, i, it in _kept_items(reqs, finance)]
    got = [tuple(r) for r in pages.parse_item_ratios(spark, source).collect()]
    same(got, exp)


def test_kpi_text(spark, case):
    source, (_, reqs, _) = case
    exp = [(p.page_id, i, R.kpi_text(it.get("cpaqItemValCtt", R.MISSING)))
           for r, p, i, it in _kept_items(reqs, {"getNonlInsuCompKeyManaIndi"})]
    got = [tuple(r) for r in pages.kpi_value_text(spark, source).collect()]
    same(got, exp)


def _expected_rows(reqs, eff, operation):
    spec = C.DATASETS[operation]
    table = C.TABLES[spec.table]
    out = []
    for (ds, ym), (best, _, _) in eff.items():
        if ds != operation or best is None:
            continue
        dk = None
        if len(ym) == 6 and ym.isdigit() and 1 <= int(ym[4:]) <= 12:
            import calendar
            y, m = int(ym[:4]), int(ym[4:])
            dk = f"{y:04d}{m:02d}{calendar.monthrange(y, m)[1]:02d}"
        for p in best.kept_pages():
            for it in p.items:
                d = it if isinstance(it, dict) else {}
                row = {"date_key": dk}
                for f in spec.fields:
                    v = d.get(f.source, R.MISSING) if f.kind != C.CONST else None
                    if f.kind == C.CONST:
                        row[f.target] = f.source
                    elif f.kind == C.TEXT:
                        row[f.target] = None if v is R.MISSING or v is None else (
                            v if isinstance(v, str) else str(v))
                    elif f.kind == C.INT:
                        row[f.target] = R.conv_int(v)[0]
                    elif f.kind == C.RATIO:
                        row[f.target] = R.conv_ratio(v)[0]
                    else:
                        row[f.target] = R.kpi_text(v)
                out.append(tuple(row[c] for c in table.column_names if c not in ("id", "created_at")))
    return out


def test_loads_write_the_kept_items(spark, case):
    source, (pgs, reqs, eff) = case
    root = tempfile.mkdtemp(prefix="boheom-wh-")
    report = stored_loads.load_all_datasets(spark, source, root)
    same([tuple(r) for r in report.collect()],
         [(ds, ym, C.DATASETS[ds].table, best.request_id if best else None,
           best.kept if best else 0, "loaded" if best else "kept_old") for (ds, ym), (best, _, _) in eff.items()])
    wh = Warehouse(spark, root)
    for operation, spec in C.DATASETS.items():
        cols = [c for c in C.TABLES[spec.table].column_names if c not in ("id", "created_at")]
        loaded = [W.period_key(ym) for (ds, ym), (best, _, _) in eff.items() if ds == operation and best]
        got = wh.read(spec.table, loaded).select("id", *cols).collect()
        same([tuple(r)[1:] for r in got], _expected_rows(reqs, eff, operation))
        ids = [r.id for r in got]
        assert not ids or len(set(ids)) == len(ids) == max(ids) - min(ids) + 1
    # A second run parses no page and replaces no period.
    batches, seqs = PageStore(wh).batches(), [wh.manifest(t)["seq"] for t in C.ALL_FACTS]
    assert PageStore(wh).pages().count() == len(pgs)
    stored_loads.load_all_datasets(spark, source, root)
    assert (PageStore(wh).batches(), [wh.manifest(t)["seq"] for t in C.ALL_FACTS]) == (batches, seqs)


def test_surrogate_ids_continue_each_table(spark, case, data_root):
    source, (_, _, eff) = case
    df = loads.assign_surrogate_ids(spark, source)
    per = {r.table_name: (r.lo, r.hi, r.n, r.d) for r in df.groupBy("table_name").agg(
        F.min("id").alias("lo"), F.max("id").alias("hi"), F.count("*").alias("n"),
        F.countDistinct("id").alias("d")).collect()}
    for table, (lo, hi, n, d) in per.items():
        assert n == d == hi - lo + 1
        if table in C.COMPANY_FACTS:
            stored = pq.read_table(os.path.join(source, f"{table}.parquet"), columns=["id"]).column("id")
            assert lo == max(stored.to_pylist() or [0]) + 1
        else:
            assert lo == 1
    expected_n = {}
    for (ds, _), (best, _, _) in eff.items():
        if best is not None and best.kept:
            t = C.DATASETS[ds].table
            expected_n[t] = expected_n.get(t, 0) + best.kept
    assert {t: v[2] for t, v in per.items()} == expected_n
