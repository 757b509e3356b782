"""Tests for writing, reading and validating CSV datasets. All malformed files are synthetic."""

import csv

import pytest
from pyspark.errors import PySparkException
from payloom.schemas import EMPLOYEES, PAY_PERIODS
from payloom.session import settings
from payloom.sources import csv_files
from payloom.sources.csv_files import UnreadableFileError, read_dataset, write_dataset
from tests.comparison import assert_rows
from tests.sample_data import BYTE_ORDER_MARK, employee

PERIOD_HEADER = ",".join(PAY_PERIODS.columns)

EDGE_CASE_TEXTS = [
    "Vell, Jr.",
    'Bo "B"',
    '"',
    '""',
    '",',
    "back\\",
    '\\"',
    " padded ",
    " ",
    "\t",
    "#first",
    "NA",
    "タタフ\U0001d508",
    "long" * 5000,
]
LINE_BREAKS = ["two\nlines", "two\r\nlines", "two\rlines", "\n"]


@pytest.fixture(params=["128m", "250"], ids=["whole files", "split files"])
def any_split(request, spark):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": request.param}):
        yield


def read_periods(spark, csv_dir, *lines):
    (csv_dir / "pay_periods.csv").write_text("\n".join(lines), "utf-8")
    return read_dataset(spark, str(csv_dir), PAY_PERIODS)


@pytest.mark.usefixtures("any_split")
@pytest.mark.parametrize(
    "texts",
    [EDGE_CASE_TEXTS, EDGE_CASE_TEXTS + LINE_BREAKS],
    ids=["one line", "several"],
)
def test_export_round_trip_is_lossless(spark, frames, tmp_path, texts):
    records = [
        employee(text, last_name=text, created_at=text, salary_usd=0.1 + 0.2)
        for text in texts
    ]
    employees = frames.raw(
        "employees", [*records, employee() | dict.fromkeys(EMPLOYEES.columns)]
    )
    assert write_dataset(employees, str(tmp_path), EMPLOYEES) == len(records) + 1
    result = read_dataset(spark, str(tmp_path), EMPLOYEES, markers_are_null=False)
    assert_rows(result, employees.drop("_loaded_at"))


def test_export_writes_standard_csv_and_overwrites_previous_output(frames, tmp_path):
    texts = EDGE_CASE_TEXTS + LINE_BREAKS
    write_dataset(
        frames.raw("employees", [employee("earlier")]), str(tmp_path), EMPLOYEES
    )
    write_dataset(
        frames.raw("employees", list(map(employee, texts))), str(tmp_path), EMPLOYEES
    )
    ids = []
    for part_file in (tmp_path / "employees.csv").glob("part-*"):
        with part_file.open(newline="", encoding="utf-8") as file:
            ids += [record["employee_id"] for record in csv.DictReader(file)]
    assert sorted(ids) == sorted(texts)


@pytest.mark.usefixtures("any_split")
def test_columns_are_resolved_by_name_and_short_rows_are_null_padded(spark, tmp_path):
    header = "period_month,note,period_id,period_start,period_end,pay_date,period_year"
    assert_rows(
        read_periods(spark, tmp_path, header, "3,x,PP1"),
        [("PP1", None, None, None, None, 3)],
    )


@pytest.mark.usefixtures("any_split")
@pytest.mark.parametrize(
    ("lines", "complaint"),
    [
        (["PP1,,,,2024,1,surplus"], "Too many fields"),
        (["PP1,,,,soon,1"], "period_year"),
        (['"BAD'], "Broken quoting"),
        (['"BAD', "PP2", '"PP3",,,,,'], "Broken quoting"),
        (['"BAD', "PP2", '"BAD'], "Broken quoting"),
        (['"PP1"x,,,,2024,1,surplus'], "Broken quoting"),
        ([PERIOD_HEADER], "header, once"),
    ],
)
def test_malformed_line_raises_error_with_file_name(spark, tmp_path, lines, complaint):
    valid_lines = ["PP9,,,,2024,9"] * 40
    with pytest.raises(
        (PySparkException, UnreadableFileError), match=complaint
    ) as exc_info:
        read_periods(
            spark, tmp_path, PERIOD_HEADER, *valid_lines, *lines, *valid_lines
        ).collect()
    assert "pay_periods.csv" in str(exc_info.value)


def test_field_count_is_validated_when_all_columns_are_pruned(spark, tmp_path):
    with pytest.raises(PySparkException, match="Too many fields"):
        read_periods(spark, tmp_path, PERIOD_HEADER, "PP1,,,,2024,1,surplus").count()


def test_quoted_record_exceeding_size_limit_is_rejected(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "MAX_RECORD_BYTES", 100)
    with pytest.raises(UnreadableFileError, match="Broken quoting"):
        read_periods(
            spark, tmp_path, PERIOD_HEADER, '"PP1', *["PP9,,,,2024,9"] * 40, 'PP2"'
        )


def test_header_mismatch_raises_error_with_part_file_name(spark, tmp_path):
    (dataset_dir := tmp_path / "pay_periods.csv").mkdir()
    (dataset_dir / "first").write_text(f"{PERIOD_HEADER}\nPP1,,,,2024,1")
    (dataset_dir / "second").write_text(",".join(reversed(PAY_PERIODS.columns)))
    with pytest.raises(UnreadableFileError, match="second"):
        read_dataset(spark, str(tmp_path), PAY_PERIODS)


@pytest.mark.usefixtures("any_split")
@pytest.mark.parametrize(("header_end", "row_end"), [("", "\r"), ("\r", "")])
def test_mixed_line_endings_are_accepted_and_blank_lines_are_skipped(
    spark, tmp_path, header_end, row_end
):
    lines = [f"PP1,,,,2024,NA{row_end}", "  "] * 40
    result = read_periods(spark, tmp_path, PERIOD_HEADER + header_end, *lines)
    assert_rows(result, [("PP1", None, None, None, 2024, None)] * 40)


def test_multiline_csv_is_read_into_multiple_partitions(spark, tmp_path):
    ids = [f"{number}\n\n{PERIOD_HEADER}\r\n" for number in range(200)]
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "2000",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, small_split_conf):
        result = read_periods(
            spark, tmp_path, PERIOD_HEADER, *(f'"{text}",,,,2024,1' for text in ids)
        )
        assert_rows(result.select("period_id"), [(text,) for text in ids])
        assert result.selectExpr("spark_partition_id()").distinct().count() > 1


@pytest.mark.usefixtures("any_split")
def test_byte_order_mark_and_crlf_line_endings_are_stripped(spark, tmp_path):
    result = read_periods(
        spark,
        tmp_path,
        f"{BYTE_ORDER_MARK}{PERIOD_HEADER}\r",
        "\r",
        "PP1,,,,2024,1\r",
        "",
    )
    assert_rows(result, [("PP1", None, None, None, 2024, 1)])


def test_integers_with_decimal_point_are_accepted(spark, tmp_path):
    result = read_periods(spark, tmp_path, PERIOD_HEADER, "PP1,,,,2024.0,1.0")
    assert_rows(result, [("PP1", None, None, None, 2024, 1)])


def test_missing_column_raises_error_with_column_name(spark, tmp_path):
    with pytest.raises(ValueError, match="no column period_month"):
        read_periods(spark, tmp_path, PERIOD_HEADER.removesuffix(",period_month"))


@pytest.mark.usefixtures("any_split")
def test_unclosed_quote_is_rejected_before_lines_are_materialized(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        csv_files, "Workspace", lambda _: pytest.fail("The lines were stored")
    )
    with pytest.raises(
        UnreadableFileError, match="pay_periods.csv: a quote is not closed"
    ):
        read_periods(
            spark, tmp_path, PERIOD_HEADER, '"two\nlines"', *["PP0001"] * 100, '"BAD'
        )
