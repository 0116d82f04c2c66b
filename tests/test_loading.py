"""Types of undeclared tables, damaged files and positions; all rows are made up for the test."""

import os

import pyarrow.parquet as pq
from tidyshop.sources.load import load_undeclared_tables, read_csv_table
from tidyshop.sources.schemas import RAW_SCHEMAS

COLUMNS = {
    "whole": (["007", " -5 ", "", "9223372036854775807"], "bigint"),
    "beyond": (["1", "9223372036854775808", "2.5", "3"], "string"),
    "decimal": (["1", "2.50", "-.5e-3", "inf"], "double"),
    "suffix": (["1d", "2f", "3", "4"], "string"),
    "word": (["1", "2", "x", "3"], "string"),
    "truth": (["True", "FALSE", "NA", "false"], "boolean"),
    "yes": (["yes", "no", "yes", "no"], "string"),
    "day": (["2020-01-01", "2020-01-02", "", ""], "string"),
    "none": (["", "NA", "nan", "NULL"], "double"),
}


def test_types_fit_all_values(spark, tmp_path):
    lines = [",".join(COLUMNS), *(",".join(v[i] for v, _ in COLUMNS.values()) for i in range(4))]
    (tmp_path / "t.csv").write_text("\n".join(lines))
    found = {r.column_name: r for r in load_undeclared_tables(spark, {"t": str(tmp_path / "t.csv")}, str(tmp_path / "out")).collect()}
    assert {c: r.data_type for c, r in found.items()} == {c: kind for c, (_, kind) in COLUMNS.items()}
    assert (found["none"].filled, found["day"].filled, found["truth"].row_count) == (0, 2, 4)
    written = spark.read.parquet(str(tmp_path / "out" / "t"))
    assert {f.name: f.dataType.simpleString() for f in written.schema} == {c: kind for c, (_, kind) in COLUMNS.items()}
    assert [r.whole for r in written.collect()] == [7, -5, None, 2**63 - 1]


def test_positions_follow_file_order_across_splits(spark, tmp_path):
    (tmp_path / "many.csv").write_text("n,pad\n" + "\n".join(f"{i},{'x' * 40}" for i in range(40_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        rows = read_csv_table(spark, str(tmp_path / "many.csv"), RAW_SCHEMAS["sellers"], multi_line=False)
        assert rows.rdd.getNumPartitions() > 4
        assert rows.where("_ord <> CAST(n AS bigint)").count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
