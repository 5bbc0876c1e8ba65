"""Stored tables: complete versions only, earlier results stay readable, shares stay within bounds."""

import pytest
from pyspark.sql import functions as F

from geoweave.plans import analyses, layer_jobs
from geoweave.sources.store import read_table, table_exists, table_path, write_table


def test_a_stopped_write_loses_nothing(spark):
    write_table(spark.range(5), "kept")
    # Made up for the test: files of a write that never finished.
    spark.range(2).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{table_path(spark, 'kept')}/version-99999999999999999999-stopped")
    assert read_table(spark, "kept").count() == 5
    assert not table_exists(spark, "never_written")


def test_earlier_rows_stay_readable_and_a_table_may_replace_itself(spark):
    first = write_table(spark.range(3), "grows")
    second = write_table(first.union(spark.range(10, 12)), "grows")
    assert (first.count(), second.count(), read_table(spark, "grows").count()) == (3, 5, 5)
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), "grows", mode="errorifexists")


def test_upsert_keeps_every_block_when_run_again(spark, sf001):
    once = layer_jobs.cut_block_upsert(spark, sf001)
    again = layer_jobs.cut_block_upsert(spark, sf001)
    assert once.exceptAll(again).isEmpty() and once.count() == again.count()


@pytest.mark.parametrize(("query", "part", "whole"), [
    (analyses.cut_block_self_overlaps, "SHARE_OF_SMALLER", None),
    (analyses.tenure_habitat_conflicts, "TENURE_SHARE", None),
    (analyses.woodlot_deferral_coverage, "DEFERRED_HA", "WDLT_HA"),
])
def test_shares_never_exceed_the_whole(spark, sf001, query, part, whole):
    rows = query(spark, sf001)
    assert not rows.isEmpty()
    assert rows.where(F.col(part) > (F.col(whole) if whole else 1)).isEmpty()
