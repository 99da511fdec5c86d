"""Tests for reading, profiling and loading CSV files. The malformed records are synthetic."""

import csv
import io
import random

import pytest
from pyspark.sql.functions import col, spark_partition_id

from storefront.functions.csv_fields import count_null_fields
from storefront.plans import landing
from storefront.quality import csv_profile
from storefront.sources.csv_files import parse_csv_records, read_csv_records
from tests.helpers import (
    assert_matches_sql_spec,
    assert_same_rows,
    get_physical_plan,
    make_raw_df,
    make_csv_record_rows,
    collect_rows,
    settings,
    write_files,
    write_tables,
)

HEADER = "id,name,latitude,longitude"
CENTERS_PATH = "raw/distribution_centers/a.csv"

VALID_RECORDS = {
    '1,"a,b",1.5,-2': (1, "a,b", 1.5, -2.0),
    '2,NULL,null,"NULL"': (2, None, None, None),
    "3,,,": (3, None, None, None),
    '4,"",2e1,.5': (4, "", 20.0, 0.5),
    '5,"two\nlines", 3 ,"4"': (5, "two\nlines", 3.0, 4.0),
    "+6,Null,1,1": (6, "Null", 1.0, 1.0),
    '7,"q ""x"" q",1,1': (7, 'q "x" q', 1.0, 1.0),
    '8, 32" \\wide ,1,1': (8, ' 32" \\wide ', 1.0, 1.0),
    f'{2**63 - 1},"a,,NULL,b",1,': (2**63 - 1, "a,,NULL,b", 1.0, None),
}
REJECTED_RECORDS = {
    "5,short": ("field_count", None),
    "x,long,1,2,": ("field_count", None),
    "": ("field_count", None),
    "1.0,a,1,1": ("bad_number", "id"),
    f"{2**63},a,1,1": ("bad_number", "id"),
    '1,a,"",x': ("bad_number", "latitude"),
    "1,a,NaN,1": ("bad_number", "latitude"),
    '1,a,1,"12,50"': ("bad_number", "longitude"),
    "1,a,1,1d": ("bad_number", "longitude"),
    HEADER: ("bad_number", "id"),
}


def make_csv_records_df(spark, files):
    return make_raw_df(spark, "csv_records", make_csv_record_rows(files))


def test_reads_records_across_file_splits(spark, tmp_path, any_size):
    rng = random.Random(5)
    records = []
    for i in range(400):
        fields = [
            "".join(rng.choices('ab,"\n é', k=rng.randrange(9))) for _ in range(3)
        ]
        buffer = io.StringIO()
        csv.writer(buffer).writerow([i, *fields])
        records.append(buffer.getvalue().removesuffix("\r\n"))
    files = {"big.csv": records, "sub folder/crlf+1%.csv": records[:5]}
    folder = write_files(
        tmp_path / "in box",
        {
            "big.csv": "\n".join(records),
            "sub folder/crlf+1%.csv": "\r\n".join(records[:5]) + "\r\n",
            "empty.csv": "",
            "notes.txt": "no CSV",
        },
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        result = collect_rows(read_csv_records(spark, folder))
    assert_same_rows(
        result, [(*row.values(), False) for row in make_csv_record_rows(files)]
    )


@pytest.mark.parametrize("split_bytes", [23, 10_000])
def test_folder_reader_and_text_parser_match_sql_spec_on_random_quoting(
    spark, tmp_path, split_bytes
):
    rng = random.Random(2)
    fragments = [*'a,,"""\n\n\r\ufeff', "\r\n", ',"', '"\n', "\u00e9\u2028"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(50)]
    texts += [
        "",
        "\n",
        "\ufeff",
        "\ufeff\r\n",
        '\ufeff"a"\r',
        '"a\n"\r',
        '"' + "ab\n" * 40 + '"',
    ]
    files = {f"{i}.csv": text for i, text in enumerate(texts)}
    rows = [{"file_path": path, "body": body} for path, body in files.items()]
    data_dir = write_tables(tmp_path / "tables", csv_files=rows)

    unsplit_df = parse_csv_records(make_raw_df(spark, "csv_files", rows))
    assert_matches_sql_spec(unsplit_df, "csv_folder_records", data_dir)
    split_df = parse_csv_records(make_raw_df(spark, "csv_files", rows), split_bytes)
    assert_matches_sql_spec(split_df, "csv_folder_records", data_dir)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        folder_df = read_csv_records(spark, write_files(tmp_path / "in", files))
        assert_matches_sql_spec(folder_df, "csv_folder_records", data_dir)


def test_large_body_is_split_across_partitions_and_preserves_bytes(spark):
    lines = [b"%d,\xff\xc3\xa9,%s" % (i, b"x" * 1000) for i in range(6000)]
    files_df = spark.createDataFrame(
        [("a.csv", b"\n".join(lines))], "file_path string, body binary"
    )
    records_df = parse_csv_records(
        files_df.withColumn("body", col("body").cast("string"))
    )
    result_df = records_df.select(
        "record_no", col("record_text").cast("binary"), spark_partition_id()
    )
    record_numbers, texts, partition_ids = zip(*sorted(result_df.collect()))
    assert list(zip(record_numbers, texts)) == list(enumerate(lines, 1))
    assert len(set(partition_ids)) > 1


def test_unclosed_quote_rejects_only_one_record_without_shuffle(
    spark, warehouse, tmp_path
):
    lines = [HEADER, *(f"{i},name,1,2" for i in range(1000))]
    lines[10] = '9,"name,1,2'
    folder = write_files(tmp_path / "in", {CENTERS_PATH: "\n".join(lines)})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        assert "Exchange" not in get_physical_plan(read_csv_records(spark, folder))
        report_df = landing.load_csv_folder(folder, warehouse, ["distribution_centers"])
    assert collect_rows(report_df, "rows_loaded", "rows_rejected") == [(999, 1)]
    quarantined = collect_rows(
        warehouse.read(landing.CSV_QUARANTINE), "reason", "record_text"
    )
    assert quarantined == [("broken_quote", lines[10])]


def test_loads_valid_records_and_quarantines_invalid_records(warehouse, tmp_path):
    files = {
        CENTERS_PATH: "\n".join(["﻿any,header", *VALID_RECORDS, *REJECTED_RECORDS]),
        "raw/users.csv": "only a header",
        "raw/coupons/a.csv": "code\nA",
        "raw/users_old/a.csv": "id\n1",
    }
    folder = write_files(tmp_path / "in", files)
    for _ in range(2):
        report_df = landing.load_csv_folder(folder, warehouse)

    assert_same_rows(
        collect_rows(warehouse.read("raw_distribution_centers")),
        list(VALID_RECORDS.values()),
    )
    assert_same_rows(
        collect_rows(
            warehouse.read(landing.CSV_QUARANTINE),
            "record_text",
            "reason",
            "column_name",
        ),
        [(text, *rejection) for text, rejection in REJECTED_RECORDS.items()],
    )
    assert_same_rows(
        collect_rows(report_df),
        [
            (CENTERS_PATH, "distribution_centers", 19, 9, 10, 7),
            ("raw/users.csv", "users", 0, 0, 0, 0),
        ],
    )
    assert warehouse.read("raw_events").count() == 0


def test_record_validation_matches_per_field_checks(spark):
    null_values = ["", "NULL", '"null"']
    integers = ["7", " -7 ", '"+7"', "0" * 20 + "7", str(-(2**63))]
    decimals = ["7.", '" .5e-3"', str(2**63)]
    strings = ['""', "Null", " NULL", '7"', "7 7", "1e", '"7,"', '",,"', '"a"",null,"']
    rng = random.Random(11)
    expected = {}
    for _ in range(600):
        field_count = rng.choice([3, 4, 4, 4, 5])
        fields = rng.choices(null_values + integers + decimals + strings, k=field_count)
        if len(fields) != 4:
            reason = "field_count"
        elif fields[0] in decimals + strings or set(fields[2:]) & set(strings):
            reason = "bad_number"
        else:
            reason = None
        expected[",".join(fields)] = (
            reason,
            sum(field in null_values for field in fields),
        )

    validated_df = landing.validate_records(
        make_csv_records_df(spark, {CENTERS_PATH: [HEADER, *expected]})
    )
    actual = collect_rows(
        validated_df, "record_text", "reason", count_null_fields("record_text")
    )
    assert {row[0]: row[1:] for row in actual} == {HEADER: (None, 0), **expected}


def test_partial_load_preserves_quarantined_records_of_other_datasets(spark, warehouse):
    records_df = make_csv_records_df(
        spark, {CENTERS_PATH: [HEADER, "bad"], "raw/users/a.csv": ["id", "bad"]}
    )
    landing.load_records(records_df, warehouse, ["distribution_centers"])
    landing.load_records(records_df, warehouse, ["users"])
    assert warehouse.read(landing.CSV_QUARANTINE).count() == 2


def test_long_quoted_field_is_not_truncated(spark):
    name = 'a "long", name\n' * 20_000
    record = '1,"' + name.replace('"', '""') + '",1,1'
    validated_df = landing.validate_records(
        make_csv_records_df(spark, {CENTERS_PATH: [HEADER, record]})
    )
    assert collect_rows(
        landing.cast_accepted_records(validated_df, "distribution_centers"), "name"
    ) == [(name,)]


def test_infers_column_types(spark):
    cases = [
        (["", "NA", "n/a", "NaN", " none "], "null"),
        (["TRUE", "false", "null"], "boolean"),
        (["+5", " 1_000 ", '"7"'], "integer"),
        (["1", "2.5", "1e3", "-inf", "5.", "1_0.0_1"], "float"),
        (["13/01/2024", "01/13/2024", "2024-2-9"], "date"),
        (["2024-01-01", "2024-01-01 10:00:00", "2025-11-7T8:00:00.5"], "datetime"),
        ([" 2024-01-01\t", '"\u00a013/01/2024 "', " "], "date"),
        (["true", "1"], "string"),
        (["2024-01-01", "5"], "string"),
        (["2024-01-01 10:00:00+00:00"], "string"),
        (["2024-01-01 25:00:00"], "string"),
        (["2023-02-29"], "string"),
        (["13/13/2024"], "string"),
        (["1__0"], "string"),
    ]
    files = {f"{n:02d}.csv": ["﻿value", *values] for n, (values, _) in enumerate(cases)}
    profile_df = csv_profile.profile_records(make_csv_records_df(spark, files)).orderBy(
        "file_path"
    )
    assert collect_rows(profile_df, "column_name", "inferred_type") == [
        ("value", dtype) for _, dtype in cases
    ]


def test_type_inference_includes_last_record_of_long_file(spark, any_size):
    records = ["a,b,c,d", *["1,1,word,"] * 300, "1.5,word,1,true"]
    profile_df = csv_profile.profile_records(
        make_csv_records_df(spark, {"long.csv": records}), record_limit=0
    )
    types = dict(collect_rows(profile_df, "column_name", "inferred_type"))
    assert types == {"a": "float", "b": "string", "c": "string", "d": "boolean"}


@pytest.mark.parametrize(
    ("options", "types"),
    [
        ({}, ["string", "null"]),
        ({"record_limit": 2}, ["integer", "null"]),
        ({"recursive": True}, ["string", "null", "float"]),
    ],
)
def test_profile_folder_respects_options(spark, tmp_path, options, types):
    files = {"a.csv": "x,y\n1\n2,,extra\nword", "empty.csv": "", "sub/b.csv": "z\n1.5"}
    profile_df = csv_profile.profile_folder(
        spark, write_files(tmp_path, files), **options
    )
    assert [row.inferred_type for row in profile_df.collect()] == types
    assert profile_df.first().records_skipped == ("record_limit" in options)


def test_detects_header_drift(spark):
    files = {
        CENTERS_PATH: ['﻿"ID", Name ,latitude,longitude'],
        "raw/distribution_centers/b.csv": ['id,"title",latitude'],
        "raw/distribution_centers/c.csv": [f"{HEADER},"],
    }
    assert_same_rows(
        collect_rows(
            csv_profile.detect_header_drift(make_csv_records_df(spark, files)).drop(
                "file_path", "dataset"
            )
        ),
        [
            (2, "name", "title", "renamed"),
            (4, "longitude", None, "missing"),
            (5, None, "", "extra"),
        ],
    )
