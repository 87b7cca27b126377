"""Test snapshots, merge tables and the catalog."""

from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from prepkit.sources import catalog, files
from prepkit.sources.merge_table import MergeTable
from prepkit.workspace import settings
from tests.support import FORCE_SHUFFLE_SETTINGS, get_final_plan, collect_sorted_rows


def make_failing_df(spark):
    """Return a DataFrame whose last partition raises an error, to simulate a partial write."""
    return spark.range(40, numPartitions=4).selectExpr(
        "if(id < 39, id, raise_error('stop')) AS id"
    )


def fail_on_source_read():
    raise AssertionError("the source must not be read")


@pytest.fixture
def totals(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    return MergeTable(
        spark, str(tmp_path), "id bigint, n bigint", sum_by_id, max_parts=2
    )


def get_scanned_parts(merge_table: MergeTable) -> set[str]:
    return {Path(file).parents[1].name for file in merge_table.read().inputFiles()}


def with_unit_count(df):
    return df.selectExpr("id", "1L AS n")


def test_merge_is_exactly_once_across_failures_replays_and_compaction(spark, totals):
    assert totals.read().count() == 0
    for batch_id in range(4):
        if batch_id in (1, 2):
            with pytest.raises(Exception, match="stop"):
                totals.merge(with_unit_count(make_failing_df(spark)), batch_id)
            assert not totals.has(batch_id)
        totals.merge(with_unit_count(spark.range(batch_id + 1)), batch_id)
        totals.merge(with_unit_count(spark.range(99)), batch_id)
    totals.merge(with_unit_count(spark.range(99)), 1)
    assert collect_sorted_rows(totals.read()) == [(0, 4), (1, 3), (2, 2), (3, 1)]
    assert collect_sorted_rows(totals.read(as_of=1)) == [(0, 2), (1, 1)]
    assert len(get_scanned_parts(totals)) <= 2


def test_merge_rejects_out_of_order_batch(spark, totals):
    totals.merge(with_unit_count(spark.range(1)), 5)
    with pytest.raises(ValueError, match="too late"):
        totals.merge(with_unit_count(spark.range(1)), 4)


def test_small_batches_are_appended_without_rewriting_large_table(spark, tmp_path):
    log = MergeTable(spark, str(tmp_path), "id bigint", max_parts=3)
    log.merge(spark.range(100_000), 0)
    for batch_id in range(2, 8):
        log.merge(spark.range(1), batch_id)
        assert len(get_scanned_parts(log)) <= 3
    assert "000000000000-since-0" in get_scanned_parts(log)
    assert [log.read(as_of).count() for as_of in (1, 4, None)] == [
        100_000,
        100_003,
        100_006,
    ]
    log.merge(spark.range(1), 8, rewrite=True)
    assert (get_scanned_parts(log), log.read().count()) == (
        {"000000000008-since-0"},
        100_007,
    )


def test_superseded_history_is_not_listed_but_stays_readable(spark, tmp_path):
    log = MergeTable(spark, str(tmp_path), "id bigint")
    dir_size = MergeTable.shelf_batches
    batch_ids = [0, dir_size + 1, 2 * dir_size, 3 * dir_size + 5, 4 * dir_size]
    for batch_id in batch_ids:
        log.merge(
            spark.range(batch_id, batch_id + 1),
            batch_id,
            rewrite=batch_id == batch_ids[3],
        )
    with patch.object(files, "list_names", wraps=files.list_names) as list_names_spy:
        assert collect_sorted_rows(log.read()) == list(zip(batch_ids))
    listed = [Path(call.args[1]).name for call in list_names_spy.call_args_list]
    assert [int(name[5:]) for name in listed if name.startswith("from-")] == [
        4 * dir_size,
        3 * dir_size,
    ]
    log.merge(spark.range(9), batch_ids[1])
    assert collect_sorted_rows(log.read(as_of=3 * dir_size)) == list(zip(batch_ids[:3]))
    assert log.has(batch_ids[1]) and not log.has(dir_size)


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10**6, True), (10, False)])
def test_lookup_is_broadcast_only_if_small(
    spark, sample_dir, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(catalog, "BROADCAST_FILE_BYTES", limit)
    homes_df = catalog.read_table(
        spark, sample_dir, catalog.PROPERTIES, ["storytypeid"]
    )
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        joined_df = homes_df.join(
            catalog.read_lookup(spark, sample_dir, "storytype"), "storytypeid"
        )
        assert ("BroadcastHashJoin" in get_final_plan(joined_df)) == is_broadcast
