import itertools
import math
from datetime import date

import pytest

from churnloom.sources.csv_files import (
    read_csv,
    read_csv_export,
    write_csv_file,
    write_csv_shards,
)
from churnloom.storage import files
from churnloom.storage.workspace import create_local_dataframe
from tests.helpers import assert_same_rows, read_csv_records, settings

# Synthetic strings that stress CSV quoting, escaping and null handling.
EDGE_CASE_TEXTS = [
    *(
        "".join(chars)
        for length in (1, 2, 3)
        for chars in itertools.product('a ,"\\\n\r\t#', repeat=length)
    ),
    "",
    "NA",
    "null",
    "男性 😀",
    "x" * 50_000,
]


@pytest.mark.parametrize(
    "write, name", [(write_csv_file, "all.csv"), (write_csv_shards, "shards")]
)
def test_round_trip_preserves_text(spark, tmp_path, write, name):
    records = [(text, number, text) for number, text in enumerate(EDGE_CASE_TEXTS)]
    df = create_local_dataframe(
        spark, records, "first string, number bigint, last string"
    ).repartition(3)
    write(df, str(tmp_path / "new" / name))
    assert_same_rows(
        read_csv_export(spark, str(tmp_path / "new" / name), df.schema), records
    )
    python_records = read_csv_records(tmp_path / "new" / name)
    assert_same_rows(
        [(row["first"], int(row["number"]), row["last"]) for row in python_records],
        records,
    )


def test_round_trip_preserves_numbers_and_dates_and_maps_missing_to_null(
    spark, tmp_path
):
    records = [
        (2**63 - 1, 0.1 + 0.2, date(17, 3, 22), "a"),
        (-1, 5e-324, date(1582, 10, 10), "b"),
        (0, 1e22, None, ""),
    ]
    df = create_local_dataframe(
        spark,
        [*records, (None, math.nan, None, None)],
        "whole bigint, real double, day date, text string",
    )
    write_csv_shards(df, str(tmp_path / "shards"))
    assert_same_rows(
        read_csv_export(spark, str(tmp_path / "shards"), df.schema),
        [*records, (None,) * 4],
        tolerance=0,
    )


def test_overwrite_removes_previous_output(spark, tmp_path):
    for df in (spark.range(100, numPartitions=5), spark.range(2, numPartitions=1)):
        write_csv_shards(df, str(tmp_path / "shards"))
        write_csv_file(df, str(tmp_path / "all.csv"))
    assert (tmp_path / "all.csv").read_text() == "id\n0\n1\n"
    assert [shard.read_text() for shard in (tmp_path / "shards").glob("*.csv")] == [
        "id\n0\n1\n"
    ]
    assert sorted(path.name for path in tmp_path.glob("[!.]*")) == ["all.csv", "shards"]


@pytest.mark.parametrize("joins_files", [True, False])
def test_single_file_writes_header_and_overwrites_with_or_without_concat(
    spark, tmp_path, monkeypatch, joins_files
):
    monkeypatch.setattr(files, "can_concatenate", lambda *_: joins_files)
    path = str(tmp_path / "all.csv")
    df = spark.range(1000, numPartitions=5)
    write_csv_file(spark.range(0), path)
    assert (tmp_path / "all.csv").read_text() == "id\n"
    write_csv_file(df, path)
    assert_same_rows(read_csv_export(spark, path, df.schema), df)


def test_sharded_write_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_csv_shards(spark.range(1), str(target))
    assert (tmp_path / "notes.txt").read_text() == "mine"


@pytest.mark.parametrize("index_name", ["", '""'])
def test_infers_schema_and_drops_index_column(spark, tmp_path, index_name):
    (tmp_path / "table.csv").write_text(
        f"{index_name},key,count,share\r\n0,a,1,0.5\r\n1,b,,1\r\n"
    )
    df = read_csv(spark, str(tmp_path / "table.csv"))
    assert df.dtypes == [("key", "string"), ("count", "int"), ("share", "double")]
    assert_same_rows(df, [("a", 1, 0.5), ("b", None, 1.0)])


@pytest.mark.parametrize("text", ["many", "1.5"])
def test_non_integer_value_in_bigint_column_raises(spark, tmp_path, text):
    (tmp_path / "table.csv").write_text(f"count\n1\nNA\n{text}\n")
    with pytest.raises(
        Exception, match=f"Column count must be bigint, but holds: {text}"
    ):
        read_csv(spark, str(tmp_path / "table.csv"), {"count": "bigint"}).collect()


def test_mismatched_shard_headers_raise(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), {"a": "bigint", "b": "bigint"}).collect()


@pytest.fixture
def every_file_is_large(spark):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 5000}):
        yield


@pytest.mark.parametrize("text", ['one ""line""', "three\n\nlines"])
def test_large_file_is_read_into_multiple_partitions(
    spark, tmp_path, every_file_is_large, text
):
    lines = [",number,text", *(f'0,{number},"{text}"' for number in range(1000))]
    (tmp_path / "table.csv").write_bytes("\r\n".join(lines).encode())
    df = read_csv(spark, str(tmp_path / "table.csv"), {"number": "bigint"})
    assert df.rdd.getNumPartitions() > 1
    assert_same_rows(df, [(number, text.replace('""', '"')) for number in range(1000)])


def test_large_single_file_round_trip_preserves_text(
    spark, tmp_path, every_file_is_large
):
    records = [
        (text, number / 7, date(2017, 3, 31), text)
        for number, text in enumerate([*EDGE_CASE_TEXTS, None])
    ]
    df = create_local_dataframe(
        spark, records, "first string, share double, day date, last string"
    )
    path = str(tmp_path / "a folder" / "all.csv")
    write_csv_file(df, path)
    assert_same_rows(read_csv_export(spark, path, df.schema), records, tolerance=0)
    with pytest.raises(ValueError, match="does not conform"):
        read_csv_export(spark, path, df.withColumnRenamed("day", "night").schema)


@pytest.mark.parametrize("block_bytes", [16, 1 << 20])
@pytest.mark.parametrize(
    "lines",
    [
        ['a,1,5" x', "b,2,male", 'c,3,6" y'],
        ['a,1,"5" x', "b,2,male"],
        ['a,1,"never closed', "b,2,male"],
        ["a,1", "b,2,male"],
    ],
)
def test_malformed_record_raises_same_error_regardless_of_split_size(
    spark, tmp_path, lines, block_bytes
):
    (tmp_path / "table.csv").write_text(
        "\n".join(["msno,bd,gender", "z,0,female", *lines])
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        with pytest.raises(ValueError, match="Line 3 of table.csv"):
            read_csv(spark, str(tmp_path / "table.csv"), {"bd": "bigint"})
