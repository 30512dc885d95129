"""Links between pages, from the order in which visitors open them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.session import materialize


def page_sequence_edges(visits: DataFrame, user: str, page: str, order: list[str]) -> DataFrame:
    """Distinct (src, dst): a page and the one the same user opened next.

    Visits are sorted over the whole cluster by user and ``order``, so the visits of
    one user may span many tasks. Each task links its own visits and hands on its
    first and last one; these few rows close the gaps between tasks.
    """
    keys = [F.col(user), *map(F.col, order)]
    sorted_visits = visits.repartitionByRange(*keys).sortWithinPartitions(*keys).select(F.col(user).alias("user"), F.col(page).alias("page"))
    schema = "task int, user string, src string, dst string"

    def rows(task, users, src, dst) -> pa.RecordBatch:
        task, users = pa.array([task] * len(src), pa.int32()), users if users is not None else pa.nulls(len(src), pa.string())
        return pa.RecordBatch.from_arrays([task, users, src, dst], names=["task", "user", "src", "dst"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, before = TaskContext.get().partitionId(), None
        one, none = lambda x: x.cast(pa.string()), pa.nulls(1, pa.string())
        for batch in batches:
            if not batch.num_rows:
                continue
            if before is None:
                yield rows(task, one(batch["user"][:1]), none, one(batch["page"][:1]))
            else:
                batch = pa.Table.from_batches([before, batch]).combine_chunks().to_batches()[0]
            same = pc.equal(batch["user"][1:], batch["user"][:-1])
            yield rows(None, None, batch["page"][:-1].filter(same), batch["page"][1:].filter(same))
            before = batch.slice(batch.num_rows - 1)
        if before is not None:
            yield rows(task, one(before["user"]), one(before["page"]), none)

    found = materialize(sorted_visits.mapInArrow(run, schema).distinct())
    ends = found.where("task IS NOT NULL")  # two rows per task: its first visit, then its last
    last = Window.orderBy("task", F.col("src").isNotNull())
    gaps = ends.select("user", "dst", F.lag("user").over(last).alias("last_user"), F.lag("src").over(last).alias("src"))
    gaps = gaps.where("dst IS NOT NULL AND user = last_user").select("src", "dst")
    return found.where("task IS NULL").select("src", "dst").unionByName(gaps).distinct()
