"""The united history, daily publishing and as-of verdicts, against plain Python."""

import collections
import datetime as dt
import os

from logward.plans import jobs, stages
from logward.schemas import REQUEST_KEY


def _by_key(rows):
    return {tuple(r[c] for c in REQUEST_KEY): r for r in rows}


def test_backfill_leaves_one_copy_at_one_path(spark, data_root):
    folder = f"{data_root}/sf0.001"
    paths, counts = set(), set()
    for _ in range(2):
        rows = jobs.score_log_backfill(spark, folder)
        paths |= {os.path.dirname(f).split("/event_day=")[0] for f in rows.inputFiles()}
        counts.add(spark.read.parquet(*paths).count())
    assert len(paths) == 1 and counts == {stages.published(spark, folder).count()}
