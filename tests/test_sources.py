"""Source helpers that need no data: schema checks and reader arguments."""

import pytest

from orderlake.sources.jdbc import jdbc_scan
from orderlake.sources.schema import SchemaValidationError, check_columns, require_columns


def test_schema_check_reports_missing_and_extra_columns_by_exact_name(spark):
    df = spark.createDataFrame([(1, "x", "y")], "customer_id bigint, Email string, note string")
    report = check_columns("crm_customers", df, ["customer_id", "email", "last_modified"])
    assert report.missing_columns == ["email", "last_modified"]
    assert report.extra_columns == ["Email", "note"]
    assert report.status == "FAIL"
    with pytest.raises(SchemaValidationError):
        require_columns("crm_customers", df, ["email"])
    assert require_columns("crm_customers", df, ["customer_id"]).status == "PASS"


def test_partitioned_jdbc_read_needs_bounds(spark):
    with pytest.raises(ValueError):
        jdbc_scan(spark, "jdbc:none://nowhere", "t", partition_column="id")
