"""Test the property jobs' outputs, including behavior that cannot be expressed in SQL."""

from datetime import date, datetime

import pytest

from prepkit.functions.columns import MissingColumnError
from prepkit.plans import wrangling
from prepkit.plans.acquisition import acquire_properties
from prepkit.plans.exploration import run_exploration
from prepkit.plans.refresh import LastSales
from prepkit.sources.catalog import SCHEMAS, TRANSACTIONS, to_ddl
from tests.plans.checks import assert_exact_split, assert_scaled_by_train
from tests.support import assert_same_table, collect_sorted_rows, run_sql, to_pandas


@pytest.fixture(scope="module")
def snapshot_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("acquired"))


@pytest.fixture(scope="module")
def job(spark, awkward_dir, snapshot_dir):
    return wrangling.run_property_job(spark, awkward_dir, snapshot_dir)


def test_complete_homes_are_split_and_scaled(job, awkward_dir):
    homes_df = job.side_by_side()
    expected = run_sql(awkward_dir, "FROM $complete_homes")
    assert_same_table(homes_df.select(*wrangling.PREPARED_COLUMNS), expected)
    homes_pdf = to_pandas(homes_df)
    assert_exact_split(homes_pdf.split)
    assert len(job.scaler.ranges) == 14
    assert_scaled_by_train(homes_pdf, list(job.scaler.ranges))


def test_job_outputs_full_table_profile_and_raw_and_scaled_splits(job, awkward_dir):
    tables = job.tables()
    assert_same_table(tables["full"], run_sql(awkward_dir, "FROM $prepare_properties"))
    profile_sql = """
        WITH profiled AS (SELECT row_number() OVER () AS record, * EXCLUDE (id)
                          FROM $prepare_properties)
        FROM $table_profile"""
    assert_same_table(tables["profile"], run_sql(awkward_dir, profile_sql))
    for name, num_rows, num_cols in tables["split_shapes"].collect():
        raw = to_pandas(tables[name])
        scaled = to_pandas(tables[f"{name}_scaled"])
        assert raw.shape == scaled.shape == (num_rows, num_cols)
        assert scaled.logerror.equals(raw.logerror)
    area = to_pandas(tables["train_scaled"]).area
    assert (area.min(), area.max()) == (0, 1)


@pytest.mark.usefixtures("job")
def test_rerun_reads_snapshot_without_source_tables(
    spark, awkward_dir, snapshot_dir, tmp_path
):
    snapshot_df = acquire_properties(spark, str(tmp_path / "no-sources"), snapshot_dir)
    assert_same_table(snapshot_df, run_sql(awkward_dir, "FROM $acquire_properties"))


@pytest.mark.usefixtures("job")
def test_prepare_homes_requires_only_columns_it_uses(spark, awkward_dir, snapshot_dir):
    acquired_df = acquire_properties(spark, awkward_dir, snapshot_dir)
    prepared_df = wrangling.prepare_homes(acquired_df.drop("roomcnt", "parcelid"))
    assert tuple(prepared_df.columns) == wrangling.PREPARED_COLUMNS
    for required_col in ("yearbuilt", "lotsizesquarefeet"):
        with pytest.raises(MissingColumnError, match=required_col):
            wrangling.prepare_homes(acquired_df.drop(required_col))


def test_basic_property_job_matches_pandas(spark, awkward_dir):
    homes = run_sql(awkward_dir, "FROM $acquire_properties ORDER BY id").to_pandas()
    homes = homes.loc[:, homes.count() >= round(0.64 * len(homes))]
    homes = homes[homes.count(axis=1) >= round(0.75 * homes.shape[1])]
    type_id_cols = [
        "buildingqualitytypeid",
        "heatingorsystemtypeid",
        "propertylandusetypeid",
    ]
    homes = homes.drop(columns=["parcelid", *type_id_cols], errors="ignore").dropna()
    homes = homes[~homes.drop(columns="id").duplicated()]
    expected = homes.astype({"yearbuilt": str, "censustractandblock": str})

    job = wrangling.run_basic_property_job(spark, awkward_dir)
    assert job.full.columns == list(expected)
    assert collect_sorted_rows(job.full) == sorted(
        expected.itertuples(index=False, name=None)
    )
    assert_exact_split(to_pandas(job.split.rows).split)
    assert not {"id", "logerror", "yearbuilt"} & set(job.scaler.ranges)


def test_train_only_exploration_populates_every_table(spark, awkward_dir, job):
    exploration = run_exploration(spark, awkward_dir, train_only=True)
    assert collect_sorted_rows(exploration.homes) == collect_sorted_rows(
        job.split.train
    )
    tables = {name: to_pandas(df) for name, df in exploration.tables().items()}
    assert not [name for name, pdf in tables.items() if pdf.empty]
    num_homes, num_outliers = tables["outliers_removed"].iloc[0]
    assert 0 < num_outliers == num_homes - len(tables["trimmed"])
    for name in (
        "error_by_home_size",
        "error_by_county_bedrooms",
        "age_trends",
        "error_boxes",
    ):
        assert tables[name].n.sum() == num_homes - num_outliers
    ages = tables["trimmed"].age
    assert (
        tables["error_by_age_band"].n.sum()
        == ages.between(0, 100, inclusive="right").sum()
    )


def test_audit_counts_homes_per_county(spark, sample_dir):
    audit = wrangling.run_acquisition_audit(spark, sample_dir)
    expected_sql = """
        SELECT fips, count(*) AS num_rows FROM $acquire_properties
        WHERE fips IS NOT NULL GROUP BY fips"""
    assert_same_table(audit.rows_per_fips(), run_sql(sample_dir, expected_sql))


def test_merge_applies_inserts_updates_and_deletes_idempotently(spark, table, tmp_path):
    def make_batch(*sales):
        rows = [
            (n, parcel, 0.1, date(*day), datetime(2018, 6, 1))
            for n, parcel, day in sales
        ]
        return table(rows, to_ddl(SCHEMAS[TRANSACTIONS]))

    may = (2017, 5, 1)
    june = (2017, 6, 1)
    next_year = (2018, 1, 1)
    target = LastSales.open(spark, str(tmp_path))
    target.merge(
        make_batch(
            (1, 1, may), (2, 2, may), (3, 3, june), (4, 4, next_year), (5, 5, may)
        ),
        0,
    )
    late_arrivals = [(8, 3, may), (9, 4, may), (5, 5, may)]
    updates_df = make_batch(
        (6, 1, june), (7, 2, next_year), (10, 6, may), *late_arrivals
    )
    for _ in range(2):
        LastSales.open(spark, str(tmp_path)).merge(updates_df, 1)
    assert collect_sorted_rows(target.changes(0, 1)) == [
        (1, "update", date(*june), 1, 6),
        (2, "delete", None, 0, None),
        (3, "same", date(*june), 1, 3),
        (5, "update", date(*may), 2, 5),
        (6, "insert", date(*may), 1, 10),
    ]
