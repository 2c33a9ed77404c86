"""Test job side effects: caching, validation, logging and writing output."""

import inspect
import logging

import pytest

from tablewright.cli import discover_jobs
from tablewright.operators.profiling import describe
from tablewright.plans import (
    acquisition,
    cleaning,
    deliveries,
    profiles,
    screening,
    segmentation,
    shaping,
    sql,
    valuation,
)
from tablewright.sources.catalog import PROPERTIES, SALES, read_table
from tablewright.sources.versions import get_output_folder
from tests.support import (
    assert_matches_sql,
    assert_rows,
    with_read_counter,
    get_physical_plan,
    run_reference_query,
)


def test_cleaning_resumes_from_cache_and_logs_row_counts(
    spark, rough_dir, tmp_path, caplog
):
    acquisition.acquire_property_sales(spark, rough_dir, cache_dir=tmp_path / "cache")
    with caplog.at_level(logging.INFO, "tablewright"):
        homes = cleaning.clean_properties(
            spark, tmp_path / "no tables here", cache_dir=tmp_path / "cache"
        )
    assert_matches_sql(homes, rough_dir, sql.build_query("clean_properties"))
    row_counts = (
        run_reference_query(rough_dir, "cleaning_funnel").set_index("stage").rows_left
    )
    assert "cache hit" in caplog.text
    assert (
        f"{row_counts.acquired - row_counts.distinct} rows of the extract repeat"
        in caplog.text
    )
    assert (
        f"{row_counts.plausible} rows before, {row_counts.within_fences} after"
        in caplog.text
    )


def test_strict_cleaning_raises_on_duplicates_and_writes_nothing(
    spark, rough_dir, tmp_path
):
    with pytest.raises(cleaning.RepeatedRowsError):
        cleaning.prepare_for_modeling(
            spark, rough_dir, output_dir=tmp_path, strict=True
        )
    assert not list(tmp_path.iterdir())


def test_cleaning_error_names_missing_column(spark, tiny_dir):
    with pytest.raises(ValueError, match="lot_area"):
        cleaning.clean_extract(
            acquisition.PropertySources.read(spark, tiny_dir).extract().drop("lot_area")
        )


def test_upsert_keeps_latest_sales_regardless_of_batch_order(
    spark, rough_dir, tmp_path
):
    sales = read_table(spark, rough_dir, SALES)
    for batch_id, condition in enumerate(
        [">= '2017-07'", "< '2017-07'", ">= '2017-07'"]
    ):
        batch_path = str(tmp_path / f"delivery{batch_id}")
        sales.where(f"transactiondate {condition}").write.parquet(batch_path)
        merged = deliveries.merge_new_sales(
            spark, rough_dir, delivery=batch_path, output_dir=tmp_path
        )
    extract_sql = sql.build_query("acquire_property_sales")
    assert_matches_sql(
        merged, rough_dir, f"SELECT {', '.join(merged.columns)} FROM ({extract_sql})"
    )


def test_table_summary_writes_first_rows_and_column_types(spark, tiny_dir, tmp_path):
    profiles.table_summary(spark, tiny_dir, output_dir=tmp_path)
    first_rows = get_output_folder(spark, tmp_path, "first_rows").read()
    assert_matches_sql(
        first_rows,
        tiny_dir,
        f"FROM ({sql.build_query('clean_properties')}) ORDER BY 1, logerror LIMIT 3",
    )
    expected_types = [
        (name, position, dtype)
        for position, (name, dtype) in enumerate(first_rows.dtypes)
    ]
    assert_rows(
        get_output_folder(spark, tmp_path, "column_types").read(), expected_types
    )


def test_wrangle_customers_filters_by_customer_id(spark, tiny_dir):
    customer_id = int(
        run_reference_query(tiny_dir, "wrangle_customers").customer_id.max()
    )
    expected_sql = f"FROM ({sql.build_query('wrangle_customers')}) WHERE customer_id = {customer_id}"
    assert_matches_sql(
        screening.wrangle_customers(spark, tiny_dir, customer_id=customer_id),
        tiny_dir,
        expected_sql,
    )


@pytest.mark.parametrize("job", [shaping.sort_rows, profiles.row_nulls])
def test_output_rows_are_sorted(spark, sample_dir, job):
    assert [row.parcelid for row in job(spark, sample_dir).collect()] == list(
        run_reference_query(sample_dir, job.__name__).parcelid
    )


def test_predicate_pushdown_and_column_pruning(spark, tiny_dir):
    assert "GreaterThanOrEqual(transactiondate,2017" in get_physical_plan(
        acquisition.latest_per_key(spark, tiny_dir)
    )
    assert "ReadSchema: struct<parcelid:bigint,fips:double>" in get_physical_plan(
        shaping.recode(spark, tiny_dir)
    )


def test_rerun_with_same_output_dir_uses_new_data(
    spark, tiny_dir, sample_dir, tmp_path
):
    for data_dir in (tiny_dir, sample_dir):
        customers = run_reference_query(data_dir, "mall_customers").dropna(
            subset=["age", "annual_income"]
        )
        assert segmentation.segment_customers(
            spark, data_dir, output_dir=tmp_path
        ).count() == len(customers)
        predictions = valuation.predict_property_values(
            spark, data_dir, output_dir=tmp_path
        )
        assert predictions.count() == len(
            run_reference_query(data_dir, "clean_properties")
        )
    assert (
        get_output_folder(spark, tmp_path, "predictions").read().count()
        == predictions.count()
    )


def test_jobs_with_cache_dir_support_refresh(spark, tiny_dir, empty_dir, tmp_path):
    job_params = [inspect.signature(job).parameters for job in discover_jobs().values()]
    assert all("refresh" in params for params in job_params if "cache_dir" in params)
    acquisition.acquire_property_sales(spark, empty_dir, cache_dir=tmp_path)
    assert (
        cleaning.cleaning_funnel(spark, tiny_dir, cache_dir=tmp_path).first().rows_left
        == 0
    )
    assert (
        cleaning.cleaning_funnel(spark, tiny_dir, cache_dir=tmp_path, refresh=True)
        .first()
        .rows_left
        > 0
    )


def test_sales_are_scanned_twice_for_extract_and_once_for_upsert(
    spark, tiny_dir, tmp_path, no_broadcasts
):
    properties = read_table(spark, tiny_dir, PROPERTIES)
    sales, get_scan_count = with_read_counter(read_table(spark, tiny_dir, SALES))
    acquisition.PropertySources(sales, properties, {}).extract().collect()
    assert get_scan_count() == 2
    deliveries.upsert_delivery(
        deliveries.get_sales_table(spark, tmp_path), sales, properties
    )
    assert get_scan_count() == 3


def test_describe_scans_table_twice(spark, tiny_dir):
    properties, get_scan_count = with_read_counter(
        read_table(spark, tiny_dir, PROPERTIES)
    )
    describe(properties).collect()
    assert get_scan_count() == 2
