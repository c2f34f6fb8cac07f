"""Landed pages of a warehouse as typed rows, each parsed once.

Every batch of new pages is written to a folder of its own, which counts once
Spark has marked it as complete. So a stop costs the unfinished batch, and pages
of finished ones are known by their id and never parsed again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boheom.operators.loading import typed_pages
from boheom.session import cut_lineage
from boheom.sources.warehouse import Warehouse

PAGE_SCHEMA = ("page_id bigint, request_id bigint, dataset string, bas_ym string, page_no int, "
               "num_of_rows int, fetched_at timestamp_ntz, payload string")
#: Most ids of new pages that are broadcast (a few bytes each); more are joined by exchange.
BROADCAST_IDS = 1_000_000


class PageStore:
    def __init__(self, wh: Warehouse):
        self.spark, self.fs, self.base = wh.spark, wh.fs, f"{wh.root}/_pages"

    def batches(self) -> list[str]:
        """Folders of the complete batches."""
        folders = [f"{self.base}/{name}" for name in sorted(self.fs.list_names(self.base))]
        return [folder for folder in folders if self.fs.exists(f"{folder}/_SUCCESS")]

    def pages(self) -> DataFrame:
        """All pages (see ``typed_pages``). Reading page-level columns only leaves the items on disk."""
        folders = self.batches()
        return self.spark.read.parquet(*folders) if folders else typed_pages(self.spark.createDataFrame([], PAGE_SCHEMA))

    def add(self, pages: DataFrame) -> None:
        """Parse and keep those of ``pages`` whose id isn't known yet."""
        if self.batches():
            new = cut_lineage(pages.select("page_id").join(self.pages().select("page_id"), "page_id", "left_anti"))
            count = new.count()
            if not count:
                return
            pages = pages.join(F.broadcast(new) if count <= BROADCAST_IDS else new, "page_id", "left_semi")
        typed_pages(pages).write.parquet(f"{self.base}/batch={uuid.uuid4().hex}")
