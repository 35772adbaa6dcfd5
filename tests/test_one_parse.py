"""Jobs with several outputs read and parse the dump once."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from linkrank.plans.ingest import ingest_dump
from linkrank.plans.pipelines import rank_as_of, rank_latest
from linkrank.streaming.dump_ingest import append_positions_once, read_revisions
from tests.fixtures import golden_records


def _appended(records, revisions, quarantine):
    append_positions_once(records, revisions, quarantine)
    return read_revisions(records.sparkSession, revisions)


JOBS = {
    "rank_as_of": lambda records, out: rank_as_of(records, "2008-01-01", 2, f"{out}/ranks", f"{out}/quarantine"),
    "rank_latest": lambda records, out: rank_latest(records, 2, f"{out}/ranks", f"{out}/quarantine", f"{out}/lists", f"{out}/rounds"),
    "ingest_dump": lambda records, out: ingest_dump(records, f"{out}/revisions", f"{out}/quarantine", f"{out}/stats"),
    "append_positions_once": lambda records, out: _appended(records, f"{out}/revisions", f"{out}/quarantine"),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_each_record_is_read_once(spark, tmp_path, name):
    read = spark.sparkContext.accumulator(0)

    def count(values: pd.Series) -> pd.Series:
        read.add(len(values))
        return values

    records = golden_records(spark)
    counted = records.withColumn("value", F.pandas_udf(count, "string")("value"))
    JOBS[name](counted, str(tmp_path / name)).collect()
    assert read.value == records.count()
