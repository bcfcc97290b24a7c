"""Tests for reading delivered CSV files. The malformed records are synthetic."""

from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from doclabel.execution import create_local_dataframe
from doclabel.sources import archives, csv_files
from tests.odd_tables import format_csv_record
from tests.support import assert_same_rows, rows_of


def write_csv_folder(path, *texts) -> str:
    for index, text in enumerate(texts):
        (path / f"{index}.csv").write_bytes(text.encode())
    return str(path)


def test_quoting_and_nulls_with_inferred_schema(spark, tmp_path):
    write_csv_folder(
        tmp_path, 'id,a.x,"b,`c"\n1,"x ""q"", y","l1\nl2"\n2,,""\n3," ",z\\\n'
    )
    df = csv_files.read_csv(spark, str(tmp_path / "0.csv"))
    assert df.dtypes == [("id", "int"), ("a.x", "string"), ("b,`c", "string")]
    assert_same_rows(df, [(1, 'x "q", y', "l1\nl2"), (2, None, None), (3, " ", "z\\")])


def test_header_names_match_spark_csv_reader(spark, tmp_path):
    folder = write_csv_folder(tmp_path, "\ufeffid,,Tag,tag\r\n1,2,3,4\r\n")
    assert (
        csv_files.read_header(spark, folder)
        == spark.read.csv(folder, header=True).columns
    )


def test_invalid_values_become_null_without_dropping_record(spark, tmp_path):
    lines = [
        "id,score,at",
        "1,n/a,2024-09-29 02:30:00",
        "1.5,1e3,unknown",
        "3",
        "4,.5,,extra",
    ]
    schema = StructType.fromDDL("id bigint, score double, at timestamp_ntz")
    dst_gap_timestamp = datetime(2024, 9, 29, 2, 30)
    assert_same_rows(
        csv_files.read_csv(
            spark, write_csv_folder(tmp_path, "\r\n".join(lines)), schema
        ),
        [
            (1, None, dst_gap_timestamp),
            (None, 1e3, None),
            (3, None, None),
            (4, 0.5, None),
        ],
    )


FIELDS = st.none() | st.text(" ,\"\n\t\\#'aé🙂", min_size=1, max_size=6)
LINE_ENDS = st.sampled_from(["\n", "\r\n", "\n\n", "\r\n\r\n"])


@settings(max_examples=15, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(LINE_ENDS, st.tuples(FIELDS, FIELDS, FIELDS)),
        min_size=30,
        max_size=30,
    )
)
def test_records_round_trip_with_mixed_line_endings(spark, tmp_path_factory, lines):
    text = "a,b,c" + "".join(end + format_csv_record(fields) for end, fields in lines)
    folder = write_csv_folder(tmp_path_factory.mktemp("csv"), text)
    df = csv_files.read_csv(spark, folder, csv_files.build_string_schema("abc"))
    assert_same_rows(df, [fields for _, fields in lines])


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_skips_empty_lines_before_multiline_header(spark, tmp_path, end):
    folder = write_csv_folder(
        tmp_path, end.join([*[""] * 7, 'n,"two\nlines"', "1,x", "", ""])
    )
    df = csv_files.read_csv(spark, folder)
    assert df.dtypes == [("n", "int"), ("two\nlines", "string")]
    assert rows_of(df) == [(1, "x")]


@pytest.mark.parametrize(
    ("first", "second", "data_type"),
    [
        ("1", "-2147483648", "int"),
        ("1", "2147483648", "bigint"),
        ("2147483648", "0.5", "double"),
        ("", "2024-01-01 00:00:00", "timestamp"),
        ("2024-01-01 00:00:00", "2024-13-01 00:00:00", "string"),
        ("2024-01-01 00:00:00", "7", "string"),
        ("1.5", "1d", "string"),
        ("", "", "string"),
    ],
)
def test_infers_common_type_across_files(spark, tmp_path, first, second, data_type):
    folder = write_csv_folder(
        tmp_path, f"k,v\r\nx,{first}\r\n", f"k,v\nx,{second}", "k,v\n", ""
    )
    assert_same_rows(
        csv_files.infer_column_types(spark, folder),
        [(1, "k", "string"), (2, "v", data_type)],
    )


def test_unpacking_writes_one_file_per_row_incrementally(spark, tmp_path):
    def read_part_files(folder):
        return {file: file.read_bytes().decode() for file in folder.rglob("part-*.txt")}

    archive_df = create_local_dataframe(
        spark, [(1, "a\r\né"), (2, "a"), (-3, "a")], "id bigint, text string"
    )
    archives.unpack_files(archive_df.coalesce(1), "text", str(tmp_path / "flat"))
    assert sorted(read_part_files(tmp_path / "flat").values()) == [
        "a\n",
        "a\n",
        "a\r\né\n",
    ]

    inbox = archives.Inbox(spark, tmp_path / "inbox")
    inbox.deliver(archive_df.filter("id <> 1"), "text", "id")
    initial_files = read_part_files(tmp_path / "inbox")
    inbox.deliver(archive_df, "text", "id")
    assert initial_files.items() < read_part_files(tmp_path / "inbox").items()
    text_by_name = {
        file.name: text for file, text in read_part_files(tmp_path / "inbox").items()
    }
    delivered_rows = [
        (file_id, text_by_name.pop(name)[:-1])
        for file_id, name in rows_of(inbox.manifest())
    ]
    assert_same_rows(delivered_rows, archive_df)
    assert not text_by_name
