import json
import sqlite3
from contextlib import closing
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallylake.session import create_local_df
from tallylake.sources.folders import inventory, read_folder
from tallylake.sources.footers import summarize_column_layout
from tallylake.sources.formats import (
    FormatOptions,
    detect_format,
    read_data,
    write_data,
)
from tallylake.sources.listing import list_files
from tallylake.sources.listing import list_matching_files
from tallylake.sources.sqlite import read_sqlite
from tallylake.sources.urls import build_jdbc_options, read_source
from tallylake.sources.versioned import UpsertTable, id_range
from tallylake.storage import exists, materialize, scratch_space, get_shared_folder
from tests.support import assert_same_rows, at, settings

SQLITE_ROWS = [
    (
        2**63 - 1,
        " Mat-1 ",
        0.1,
        True,
        datetime(2025, 3, 9, 2, 30, 0, 1),
        date(2024, 2, 29),
    ),
    (None, "", None, False, datetime(2020, 1, 1), None),
    (None, "", None, False, datetime(2020, 1, 1), None),
    (-(2**63), None, 2.0, None, None, None),
    (0, "🧪", -1e300, None, None, None),
]


def write_database(
    path: Path,
    rows,
    columns="n INTEGER, `a b` VARCHAR(9), x REAL, ok BOOLEAN, t TIMESTAMP, d DATE",
):
    with closing(sqlite3.connect(path)) as connection, connection:
        connection.execute(f"CREATE TABLE sales ({columns})")
        connection.execute("CREATE VIEW seen AS SELECT * FROM sales")
        for row in rows:
            values = [str(value) if isinstance(value, date) else value for value in row]
            connection.execute("INSERT INTO sales VALUES (?, ?, ?, ?, ?, ?)", values)
        connection.execute("UPDATE sales SET rowid = (rowid - 3) * 1000000000000")


@pytest.mark.parametrize(
    "table, rows_per_task", [("sales", 2), ("seen", 2), ("sales", 1000)]
)
def test_read_sqlite_preserves_rows_regardless_of_partitioning(
    spark, tmp_path, table, rows_per_task
):
    for name, rows in {
        "a b.db": SQLITE_ROWS,
        "empty.db": [],
        "c.db": SQLITE_ROWS[:1],
    }.items():
        write_database(tmp_path / name, rows)
    actual_df = read_sqlite(spark, f"{tmp_path}/*.db", table, rows_per_task)
    assert_same_rows(
        actual_df,
        [dict(zip(actual_df.columns, row)) for row in SQLITE_ROWS + SQLITE_ROWS[:1]],
    )


def test_list_matching_files_expands_glob_patterns(spark, tmp_path):
    expected_names = ["2024/a1,x.db", "2024/b 2,y.db", "2025/_a3,z.db"]
    for name in [
        *expected_names,
        "2023/a1,x.db",
        "2024/c1,x.db",
        "2024/a1,xydb",
        "2024/a1,x.db.d/a1,x.db",
        "a1,x.db",
    ]:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).touch()
    matches_df = list_matching_files(spark, f"{tmp_path}/202[!0-3]/{{*a,b*}}[0-9],?.db")
    assert sorted(path for (path,) in matches_df.collect()) == [
        f"file:{tmp_path}/{name}" for name in expected_names
    ]
    root_glob_df = list_matching_files(spark, f"/?{str(tmp_path)[2:]}/{{2023/a*,a*}}")
    assert {path for (path,) in root_glob_df.collect()} == {
        f"file:{tmp_path}/{prefix}a1,x.db" for prefix in ("2023/", "")
    }
    with pytest.raises(FileNotFoundError, match="No SQLite file"):
        read_sqlite(spark, f"{tmp_path}/absent/*.db", "sales")


def test_reads_sqlite_from_remote_storage(spark, tmp_path):
    write_database(tmp_path / "a.db", SQLITE_ROWS)
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.remote.link./files", tmp_path.as_uri()
    )
    actual_df = read_source(spark, "sqlite:viewfs://remote/files/*.db?table=sales")
    assert_same_rows(
        actual_df, [dict(zip(actual_df.columns, row)) for row in SQLITE_ROWS]
    )


def test_sqlite_source_raises_on_missing_table_or_schema_mismatch(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_source(spark, f"sqlite://{tmp_path}/a.db?table=sales")
    write_database(tmp_path / "a.db", SQLITE_ROWS)
    with pytest.raises(FileNotFoundError, match="No table returns"):
        read_source(spark, f"sqlite://{tmp_path}/a.db?table=returns")
    write_database(tmp_path / "b.db", [], "n TEXT")
    with pytest.raises(ValueError, match="differs"):
        read_source(spark, f"sqlite://{tmp_path}/*.db?table=sales")


def test_parses_and_validates_database_urls(spark):
    # These are dummy credentials.
    assert build_jdbc_options(
        "postgresql://reader:made%40up@db:5432/crm?table=customers&numPartitions=8"
    ) == {
        "url": "jdbc:postgresql://db:5432/crm",
        "dbtable": "customers",
        "numPartitions": "8",
        "user": "reader",
        "password": "made@up",
    }
    with pytest.raises(ValueError, match="table="):
        build_jdbc_options("mysql://db/crm")
    with pytest.raises(ValueError, match="ftp"):
        read_source(spark, "ftp://host/customers.csv")


def test_detects_format_from_file_extension():
    expected_formats = {
        "a.PQT": "parquet",
        "a.ndjson/": "jsonl",
        "a.json": "json",
        "a.tsv": "tsv",
        "a.tsv/json": "csv",
    }
    assert {name: detect_format(name) for name in expected_formats} == expected_formats


@pytest.mark.parametrize(
    "name, options",
    [
        (
            "t.txt",
            FormatOptions(
                encoding="ISO-8859-1",
                separator=";",
                quote="'",
                header=False,
                compression="gzip",
            ),
        ),
        ("t.json", FormatOptions(compression="gzip")),
        ("t.jsonl", FormatOptions()),
    ],
)
def test_typed_values_round_trip_through_text_formats(spark, tmp_path, name, options):
    rows = [(*row[:1], "é;'", *row[2:]) for row in SQLITE_ROWS]
    df = create_local_df(
        spark, rows, "n bigint, s string, x double, ok boolean, t timestamp_ntz, d date"
    )
    write_data(df.union(df), str(tmp_path), name, options)
    assert_same_rows(
        read_data(
            spark, write_data(df, str(tmp_path), name, options), df.schema, options
        ),
        df,
    )


def test_each_json_part_file_is_one_array_of_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tallylake.sources.formats.JSON_ARRAY_BYTES", 40)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        path = write_data(
            spark.range(0, 15, 1, 3).where("id < 10"), str(tmp_path), "t.json"
        )
    ids_per_file = [
        [record["id"] for record in json.loads(part.read_text())]
        for part in Path(path).glob("part-*")
    ]
    assert sorted(ids_per_file) == [[], [0, 1, 2, 3], [4], [5, 6, 7, 8], [9]]


def test_inventory_reports_file_metadata(spark, tmp_path):
    (tmp_path / "a b%20").mkdir()
    for name, text in {"a b%20/x.CSV": "é", "a b%20/empty": "", ".hidden": "x"}.items():
        (tmp_path / name).write_text(text)
    (tmp_path / "data.parquet").write_bytes(bytes(range(256)))
    files_df = inventory(list_files(spark, str(tmp_path))).where(
        "year(modified_at) > 2020"
    )
    assert sorted(
        map(tuple, files_df.select("path", "size_bytes", "content_type").collect())
    ) == [
        ("a b%20/empty", 0, "application/octet-stream"),
        ("a b%20/x.CSV", 2, "text/csv"),
        ("data.parquet", 256, "application/octet-stream"),
    ]
    assert_same_rows(inventory(read_folder(spark, str(tmp_path))), files_df)


def test_parquet_layout_of_files_folders_and_empty_tables(spark, tmp_path):
    def get_layout(name):
        return sorted(
            map(tuple, summarize_column_layout(spark, f"{tmp_path}/{name}").collect())
        )

    table = pa.table(
        {
            "a": [1, 2, 3],
            "b": [0.5] * 3,
            "c": [True] * 3,
            "d": [at(0)] * 3,
            "e": [["x"]] * 3,
        }
    )
    (tmp_path / "folder/_temporary").mkdir(parents=True)
    pq.write_table(
        table, tmp_path / "folder/one.parquet", row_group_size=2, version="1.0"
    )
    pq.write_table(table, tmp_path / "folder/two.parquet", version="2.6")
    pq.write_table(table, tmp_path / "folder/_temporary/unfinished.parquet")
    (tmp_path / "folder/_SUCCESS").touch()
    expected_columns = list(
        zip(
            "abcde", range(1, 6), ["INTEGER", "FLOAT", "BOOLEAN", "TIMESTAMP", "STRING"]
        )
    )
    assert get_layout("folder") == [
        (*column, 6, 2, 3, ["1.0", "2.6"]) for column in expected_columns
    ]
    pq.ParquetWriter(tmp_path / "empty.parquet", table.schema, version="1.0").close()
    assert get_layout("empty.parquet") == [
        (*column, 0, 1, 0, ["1.0"]) for column in expected_columns
    ]
    with pytest.raises(FileNotFoundError, match="absent"):
        get_layout("absent")
    (tmp_path / "folder/broken.parquet").write_text("made up, and not Parquet")
    with pytest.raises(ValueError, match="broken.parquet cannot be read"):
        get_layout("folder")


def test_snapshot_drops_emptied_partition(spark, tmp_path):
    table = UpsertTable(
        spark,
        str(tmp_path),
        "id bigint",
        ["id"],
        snapshot_every=1,
        derived=id_range("id", 10),
    )
    table.write(0, spark.range(-15, 25))
    table.replace(1, spark.range(10, 22), spark.range(0))
    assert sorted(row.id for row in table.read().collect()) == [
        *range(-15, 10),
        22,
        23,
        24,
    ]
    assert table.snapshots.partitions(1) == ["id_range=2"]


@pytest.mark.parametrize("snapshot_every", [2, 99])
def test_upsert_table_versioned_reads_and_writes(spark, tmp_path, snapshot_every):
    schema = "key int, value string"
    table = UpsertTable(
        spark,
        str(tmp_path),
        schema,
        ["key"],
        partition_by=["key"],
        snapshot_every=snapshot_every,
    )
    assert table.read().isEmpty()
    table.write(0, create_local_df(spark, [(1, "a"), (2, "b"), (3, None)], schema))
    table.replace(
        1,
        table.read(),
        create_local_df(spark, [(1, "changed"), (3, None), (4, "new")], schema),
    )
    table.write(1, create_local_df(spark, [(9, "a repeated step is ignored")], schema))
    create_local_df(spark, [("half written",)], "value string").write.parquet(
        f"{tmp_path}/changes/table_version=2/key=8"
    )
    assert dict(table.read().collect()) == {1: "changed", 3: None, 4: "new"}
    table.write(2, create_local_df(spark, [(2, "back")], schema))
    assert dict(table.read().collect()) == {1: "changed", 2: "back", 3: None, 4: "new"}
    assert dict(table.read(before=1).collect()) == {1: "a", 2: "b", 3: None}
    assert sorted(row.key for row in table.changes.read([1]).collect()) == [1, 2, 4]
    for before in (0, 2, None):
        joined_rows = table.with_stored(
            create_local_df(spark, [(key,) for key in range(6)], "key int"), before
        ).collect()
        assert len(joined_rows) == 6
        assert dict(row.stored for row in joined_rows if row.stored) == dict(
            table.read(before).collect()
        )


def test_scratch_space_cleans_up_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_space(spark):
        scratch_file = materialize(spark.range(3)).inputFiles()[0]
        assert exists(spark, scratch_file)
    assert not exists(spark, scratch_file)
    assert outer_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_session(master, conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert (
        get_shared_folder(
            make_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    assert Path(get_shared_folder(make_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_session("yarn", {}))
