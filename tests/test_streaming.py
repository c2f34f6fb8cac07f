"""Streams give the batch results whatever the arrival order and batching, across restarts."""

import os
import random
import tempfile

import pyarrow.parquet as pq
import pytest

from boheom import catalog as C
from boheom.plans import facts, stored_loads
from boheom.plans import warehouse as W
from boheom.sources.page_store import PageStore
from boheom.streaming import landed_pages, quality_counts


def split_into_files(table, folder, parts, seed):
    """Land the given rows as ``parts`` files in a shuffled order (an arrival order for the test)."""
    os.makedirs(folder, exist_ok=True)
    idx = list(range(table.num_rows))
    random.Random(seed).shuffle(idx)
    chunks = [idx[i::parts] for i in range(parts)]
    paths = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.take(sorted(chunk)), path)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def sorted_rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def test_landed_pages_stream_equals_batch_load_across_restart(spark, odd):
    work = tempfile.mkdtemp(prefix="boheom-stream-")
    table = pq.read_table(os.path.join(odd, "api_pages.parquet"))
    staging = os.path.join(work, "staging")
    files = split_into_files(table, staging, 6, seed=7)
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    wh = W.create_warehouse(spark, os.path.join(work, "wh"))
    checkpoint = os.path.join(work, "checkpoint")
    for f in files[:3]:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    landed_pages.start(spark, landing, wh, checkpoint, maxFilesPerTrigger=1).awaitTermination()
    assert not wh.fs.exists(f"{wh.root}/_quarantine")  # the others may still arrive
    for f in files[3:]:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    landed_pages.start(spark, landing, wh, checkpoint, maxFilesPerTrigger=1).awaitTermination()
    root = os.path.join(work, "batch")
    assert sorted_rows(landed_pages.report(wh)) == sorted_rows(stored_loads.load_all_datasets(spark, odd, root))
    assert PageStore(wh).pages().count() == table.num_rows
    at_once = W.Warehouse(spark, root)
    for t in C.ALL_FACTS:
        keys = [W.period_key(ym) for ym in at_once.loads(t)]
        assert sorted_rows(wh.read(t), ("id", "created_at")) == sorted_rows(at_once.read(t, keys), ("id", "created_at")), t


def test_quality_count_stream_equals_batch_checks(spark, odd):
    work = tempfile.mkdtemp(prefix="boheom-qstream-")
    landing = {}
    for t in C.COMPANY_FACTS:
        landing[t] = os.path.join(work, "in", t)
        split_into_files(pq.read_table(os.path.join(odd, f"{t}.parquet")), landing[t], 3, seed=3)
    base = os.path.join(work, "out")
    for q in quality_counts.start(spark, landing, base, os.path.join(work, "ck"), max_files_per_trigger=1):
        q.awaitTermination()
    assert len(os.listdir(os.path.join(base, "nulls"))) > 1
    got = sorted_rows(quality_counts.counts(spark, base))
    nulls = [("null", r.table_name, r.column_name, r.null_count)
             for r in facts.check_required_columns(spark, odd).collect()]
    dups = [("duplicate", r.table_name, None, r.duplicate_groups)
            for r in facts.check_duplicate_keys(spark, odd).collect()]
    assert got == sorted(nulls + dups, key=str)
