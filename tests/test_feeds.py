"""Test the feed jobs against a reference parser built on Python's csv and json modules. All feeds are synthetic."""

import csv
import gzip
import io
import json
import math
import re
from dataclasses import dataclass
from datetime import datetime

import pytest

from tallylake.feeds import jobs
from tallylake.feeds.records import (
    summarize_records_by_file,
    select_feed_files,
    read_folder_records,
    read_records,
)
from tallylake.feeds.schemas import ACCOUNT_SCHEMA
from tallylake.sources.formats import FormatOptions
from tests.support import (
    as_dicts,
    assert_same_rows,
    make_df,
    get_test_data_dir,
    run_duckdb,
)

DECIMAL = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


class RawJsonNumber(str):
    """A JSON number preserved as its original text."""


@dataclass
class Feed:
    path: str
    file_format: str
    names: list[str]
    good: list[dict]
    bad: int


def parse_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            text,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=reject_constant,
        )
    except ValueError:
        return None


def reference_parse_feed(path, content):
    suffix = path.rpartition(".")[2].lower()
    file_format = {
        "json": "json",
        "jsonl": "jsonl",
        "ndjson": "jsonl",
        "tsv": "tsv",
    }.get(suffix, "csv")
    if file_format in ("csv", "tsv"):
        reader = csv.reader(
            io.StringIO(content, newline=""),
            delimiter="\t" if file_format == "tsv" else ",",
        )
        header, *rows = [row for row in reader if row] or [[]]
        valid = [
            {name: value or None for name, value in zip(header, row)}
            for row in rows
            if len(row) == len(header)
        ]
        return Feed(path, file_format, sorted(header), valid, len(rows) - len(valid))
    if file_format == "jsonl":
        records = [parse_json(line) for line in re.split("\r?\n", content) if line]
    else:
        records = parse_json(content or "[]")
        records = records if isinstance(records, list) else [None]
    valid = [record for record in records if isinstance(record, dict)]
    return Feed(
        path,
        file_format,
        sorted({name for record in valid for name in record}),
        valid,
        len(records) - len(valid),
    )


def to_integer(text):
    return (
        int(text)
        if re.fullmatch(r"[+-]?\d+", text) and -(2**63) <= int(text) < 2**63
        else None
    )


def to_float(text):
    return (
        float(text)
        if re.fullmatch(DECIMAL, text) and math.isfinite(float(text))
        else None
    )


def to_boolean(text):
    return {"true": True, "false": False}.get(text.lower())


def to_timestamp(text):
    try:
        return (
            datetime.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?", text)
            else None
        )
    except ValueError:
        return None


def value_type(feed, value):
    if isinstance(value, RawJsonNumber) or feed.file_format in ("csv", "tsv"):
        text = value.strip(" ")
        if re.fullmatch(DECIMAL, text):
            return "FLOAT" if to_integer(text) is None else "INTEGER"
        return "STRING" if to_boolean(text) is None else "BOOLEAN"
    return {bool: "BOOLEAN", dict: "OBJECT", list: "ARRAY", str: "STRING"}[type(value)]


def infer_field_type(feed, name):
    types = {
        value_type(feed, record[name])
        for record in feed.good
        if record.get(name) is not None
    }
    return (
        "FLOAT"
        if types == {"INTEGER", "FLOAT"}
        else types.pop() if len(types) == 1 else "STRING"
    )


def accounted(feed):
    counts = {"good_records": len(feed.good), "bad_records": feed.bad}
    return {
        "path": feed.path,
        "file_format": feed.file_format,
        "field_names": feed.names,
        **counts,
    }


@pytest.fixture(scope="module", params=["awkward", "sf0.01"])
def data_dir(request, awkward_dir):
    return (
        awkward_dir if request.param == "awkward" else get_test_data_dir(request.param)
    )


@pytest.fixture(scope="module")
def files(data_dir):
    return run_duckdb(
        "SELECT path, content FROM stored_files WHERE path LIKE 'feeds/%'", data_dir
    )


@pytest.fixture(scope="module")
def feeds(files):
    return [
        reference_parse_feed(**file)
        for file in files
        if not file["path"].rpartition("/")[2].startswith(".")
    ]


def test_file_summaries_match_reference(spark, data_dir, feeds):
    assert_same_rows(jobs.read_feed_files(spark, data_dir), map(accounted, feeds))


def test_inferred_schemas(spark, data_dir, feeds):
    expected_rows = [
        {
            "path": feed.path,
            "field_name": name,
            "data_type": infer_field_type(feed, name),
            "nullable": any(record.get(name) is None for record in feed.good),
        }
        for feed in feeds
        for name in feed.names
    ]
    assert_same_rows(jobs.infer_feed_schemas(spark, data_dir), expected_rows)


def test_validation(spark, data_dir, feeds):
    allowed_types = {
        "customer_id": {"INTEGER"},
        "annual_revenue": {"INTEGER", "FLOAT"},
        "risk_score": {"INTEGER", "FLOAT"},
    }

    def build_expected_report(feed):
        rows = [[record.get(name) for name in feed.names] for record in feed.good]
        return {
            "path": feed.path,
            "is_valid": ACCOUNT_SCHEMA.keys() <= set(feed.names),
            "missing_fields": sorted(ACCOUNT_SCHEMA.keys() - set(feed.names)),
            "extra_fields": sorted(set(feed.names) - ACCOUNT_SCHEMA.keys()),
            "wrong_type_fields": [
                n
                for n in feed.names
                if n in allowed_types
                and infer_field_type(feed, n) not in allowed_types[n]
            ],
            "null_cells": sum(row.count(None) for row in rows),
            "duplicate_records": len(rows)
            - len({repr([(type(value), value) for value in row]) for row in rows}),
        }

    assert_same_rows(
        jobs.validate_feed_files(spark, data_dir), map(build_expected_report, feeds)
    )


def test_conversion_overwrites_output_and_quarantines_bad_records(
    spark, data_dir, feeds, tmp_path
):
    parsers = {
        "INTEGER": to_integer,
        "FLOAT": to_float,
        "BOOLEAN": to_boolean,
        "TIMESTAMP": to_timestamp,
    }

    def cast(value, dtype):
        if value is None or isinstance(value, dict | list):
            return None
        text = str(value).lower() if isinstance(value, bool) else str(value)
        return text if dtype == "STRING" else parsers[dtype](text.strip(" "))

    metadata = {"environment": "production", "processed_at": datetime(2025, 3, 9)}
    expected_rows = [
        {
            "path": feed.path,
            **{
                name: cast(record.get(name), dtype)
                for name, dtype in ACCOUNT_SCHEMA.items()
            },
            **metadata,
        }
        for feed in feeds
        for record in feed.good
    ]
    jobs.convert_feed_files(spark, data_dir, str(tmp_path), environment="earlier")
    assert_same_rows(
        jobs.convert_feed_files(spark, data_dir, str(tmp_path)), expected_rows
    )
    quarantined_df = spark.read.parquet(
        f"{tmp_path}/accounts.parquet/status=bad"
    ).where("raw_record IS NOT NULL")
    assert dict(quarantined_df.groupBy("path").count().collect()) == {
        feed.path: feed.bad for feed in feeds if feed.bad
    }


def test_reading_from_disk_matches_reference(spark, files, feeds, tmp_path):
    for file in files:
        (tmp_path / file["path"]).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / file["path"]).write_bytes(file["content"].encode())
    assert_same_rows(
        summarize_records_by_file(read_folder_records(spark, str(tmp_path))),
        map(accounted, feeds),
    )


def test_only_dotfiles_are_skipped(spark, tmp_path):
    for path in ("a.csv", "_b.csv", "_in/c.csv", ".old/d.csv", "_in/.e.csv"):
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_text("x\n1\n")
    counts_df = summarize_records_by_file(
        read_folder_records(spark, str(tmp_path))
    ).select("path", "good_records")
    assert dict(counts_df.collect()) == {
        "a.csv": 1,
        "_b.csv": 1,
        "_in/c.csv": 1,
        ".old/d.csv": 1,
    }


def test_splitting_large_json_arrays_does_not_change_the_result(spark, monkeypatch):
    # Synthetic arrays; the last two are deliberately malformed.
    contents = [
        ' [{"a": 1.10, "b": ["],", {"c": "\\"}"}]}, "{}", 3 ,\n{}]\n',
        "[]",
        '[{"a": 1}, {"a"',
        '[{"a": 1}] x',
    ]
    files_df = make_df(
        spark,
        "stored_files",
        [{"path": f"{n}.json", "content": text} for n, text in enumerate(contents)],
    )
    unsplit_rows = as_dicts(
        read_records(select_feed_files(files_df)).drop("raw_record")
    )
    monkeypatch.setattr("tallylake.functions.json_values.SAFE_BYTES", 1)
    assert_same_rows(
        read_records(select_feed_files(files_df)).drop("raw_record"), unsplit_rows
    )


@pytest.mark.parametrize("path, brackets", [("big.json", "[]"), ("big.jsonl", "  ")])
def test_record_exceeding_parser_limit_raises(spark, path, brackets):
    content_expr = f"""'{brackets[0]}{{"a": "' || repeat('x', 21000000 + INT(id)) || '"}}{brackets[1]}' AS content"""
    with pytest.raises(Exception, match=f"{path} holds a JSON value"):
        read_records(
            select_feed_files(
                spark.range(1).selectExpr(f"'{path}' AS path", content_expr)
            )
        ).collect()


def test_format_options(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(
        gzip.compress("1;'é;''x'''\n2;\"\n3".encode("latin-1"))
    )
    options = FormatOptions(
        encoding="latin-1", separator=";", quote="'", header=False, compression="gzip"
    )
    records_df = read_folder_records(spark, str(tmp_path), options).selectExpr(
        "status", "fields.name", "fields.text"
    )
    assert list(map(tuple, records_df.collect())) == [
        ("header", ["_c0", "_c1"], [None, None]),
        ("good", ["_c0", "_c1"], ["1", "é;'x'"]),
        ("good", ["_c0", "_c1"], ["2", '"']),
        ("bad", [], []),
    ]


def test_long_fields_and_unterminated_quotes(spark):
    contents = {
        "long.csv": 'a,b\n"' + 'x""\n' * 200_000 + '",' + "y\r" * 200_000 + "z",
        "long.jsonl": json.dumps({"a": '\\"1' * 200_000}),
        "cut.csv": 'a,b\n"cut off\n1,"two"\n3,4',
    }
    files_df = make_df(
        spark,
        "stored_files",
        [{"path": path, "content": text} for path, text in contents.items()],
    )
    counts_df = summarize_records_by_file(
        read_records(select_feed_files(files_df))
    ).select("path", "good_records", "bad_records")
    assert sorted(map(tuple, counts_df.collect())) == [
        ("cut.csv", 2, 1),
        ("long.csv", 1, 0),
        ("long.jsonl", 1, 0),
    ]
