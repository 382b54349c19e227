import csv
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest

from gleanery.jobs import transit
from gleanery.sources import csv_records, tables
from gleanery.sources.files import (
    has_line_breaks,
    read_csv,
    read_ordered_lines,
    read_text,
    write_csv,
)
from gleanery.sources.folders import OwnedFolder
from gleanery.sources.scratch import (
    materialize,
    create_scratch_dir,
    scratch_scope,
    get_scratch_root,
)
from gleanery.sources.stores import (
    BatchLog,
    AppendOnlyTable,
    SnapshotTable,
    publish_snapshot,
)
from gleanery.sources.tables import conform_to_schema, read_parquet
from tests.support import (
    read_output_lines,
    final_plan,
    create_df,
    collect_sorted_tuples,
)

SCHEMA = "key int, text string"


@pytest.mark.parametrize(
    ("encoding", "letter", "separator"),
    [("UTF-8", "😀", ","), ("ISO-8859-1", "é", "\t"), ("EUC-KR", "가", ",")],
)
@pytest.mark.parametrize("split", [False, True], ids=["whole files", "split files"])
def test_csv_round_trip_preserves_special_characters(
    spark, tmp_path, configure, encoding, letter, separator, split
):
    configure({"spark.sql.files.maxPartitionBytes": "500"})
    characters = ["", '"', ",", "\t", "\\", "\n", "\r", " ", "#", "\0", letter]
    texts = [
        None,
        "NA",
        "null",
        *sorted({"".join(chars) for chars in product(characters, repeat=3)}),
    ]
    df = create_df(
        spark, "a string, n int, b string", [(t, n, t) for n, t in enumerate(texts)]
    )
    path = str(tmp_path / "csv")
    options = {"encoding": encoding, "separator": separator}
    write_csv(df.coalesce(2), path, header=False, **options)
    options |= {"header": False, "split": split}
    result_df = read_csv(spark, path, "a string, n int, b string", **options)
    assert ("from_csv" in final_plan(result_df)) == split
    assert collect_sorted_tuples(result_df, "n", "a", "b") == collect_sorted_tuples(
        df, "n", "a", "b"
    )


def test_unencodable_characters_are_replaced_with_question_marks(spark, tmp_path):
    path = str(tmp_path / "csv")
    write_csv(create_df(spark, SCHEMA, [(1, "가😀é")]), path, encoding="EUC-KR")
    assert collect_sorted_tuples(read_csv(spark, path, SCHEMA, encoding="EUC-KR")) == [
        (1, "가??")
    ]


def test_csv_without_multiline_values_is_split_across_partitions(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "2k"})
    rows = [("20250301", "가, 나", f'동"{n}', None, "하늘공항", n) for n in range(500)]
    flows_df = create_df(spark, transit.FLOW_SCHEMA, rows)
    path = str(tmp_path / "csv")
    transit.write_flows(flows_df.coalesce(1), path)
    split_df, unsplit_df = (
        transit.read_flows(spark, path, line_breaks=multiline)
        for multiline in (False, True)
    )
    assert split_df.rdd.getNumPartitions() > 5 > unsplit_df.rdd.getNumPartitions()
    assert (
        collect_sorted_tuples(split_df)
        == collect_sorted_tuples(unsplit_df)
        == collect_sorted_tuples(flows_df)
    )
    assert not has_line_breaks(flows_df) and has_line_breaks(
        create_df(spark, SCHEMA, [(1, "a\rb")])
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_multiline_csv_is_split_across_partitions(
    spark, tmp_path, configure, monkeypatch, line_end
):
    configure({"spark.sql.files.maxPartitionBytes": "400"})
    monkeypatch.setattr(csv_records, "_SMALL_BYTES", 1000)
    real_materialize = csv_records.materialize
    materialized_dfs = []
    monkeypatch.setattr(
        csv_records,
        "materialize",
        lambda df: materialized_dfs.append(real_materialize(df))
        or materialized_dfs[-1],
    )
    # One value spans several input splits.
    texts = ["plain", 'say "a,\n\nb"\n', "\n", '"\n"'] * 50 + ["long\n" * 400, "last"]
    with open(tmp_path / "one.csv", "w", encoding="utf-8-sig", newline="") as file:
        writer = csv.writer(file, lineterminator=line_end)
        writer.writerows([("k\ney", "text"), *enumerate(texts), ()])
    assert collect_sorted_tuples(read_csv(spark, str(tmp_path), SCHEMA)) == list(
        enumerate(texts)
    )
    assert len(materialized_dfs[0].inputFiles()) > 10


@pytest.mark.parametrize(
    "content",
    [
        '1,5" disk\n2,"a\nb"\n3,c',
        '1,disk 5"\n2,x\n3,disk 8"',
        '1,a\n2,"b',
        "1,a\r2,b\r",
    ],
)
def test_irregular_quotes_or_line_endings_fall_back_to_unsplit_read(
    spark, tmp_path, content
):
    (tmp_path / "odd.csv").write_text(content, newline="")
    path = str(tmp_path)
    split_df, unsplit_df = (
        read_csv(spark, path, SCHEMA, header=False, split=s) for s in (True, False)
    )
    assert (
        collect_sorted_tuples(split_df) == collect_sorted_tuples(unsplit_df)
        and unsplit_df.count() > 1
    )


@pytest.mark.parametrize(("header", "encoding"), [(True, "EUC-KR"), (False, "UTF-8")])
def test_schema_is_inferred_from_all_splits(
    spark, tmp_path, configure, header, encoding
):
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    configure({"spark.sql.files.maxPartitionBytes": "400", **no_coalesce_conf})
    # Most records omit the trailing fields, and only the last one forces two columns to wider types.
    rows = [
        (n, f'가 "{n}",\n', n, "2025-03-09", "true")[: 2 if n % 5 else 5]
        for n in range(300)
    ]
    rows.append((2**40, "last", 0.5, "2025-03-10", "false"))
    with open(tmp_path / "one.csv", "w", encoding=encoding, newline="") as file:
        csv.writer(file).writerows(
            [("id", "글\n", "a.b", "day", "day")] * header + rows
        )
    options = {"header": header, "encoding": encoding}
    split_df, unsplit_df = (
        read_csv(spark, str(tmp_path), split=s, **options) for s in (True, False)
    )
    assert [dtype for _, dtype in split_df.dtypes] == [
        "bigint",
        "string",
        "double",
        "date",
        "boolean",
    ]
    assert split_df.columns == unsplit_df.columns and len(split_df.inputFiles()) > 4
    assert collect_sorted_tuples(split_df) == collect_sorted_tuples(
        unsplit_df
    ) and split_df.count() == len(rows)


@pytest.mark.parametrize(
    ("quoted", "line_end"), [("\n", "\r\n"), ("\r", "\n"), ("\r\n", "\n")]
)
def test_quoted_line_break_is_not_treated_as_line_terminator(
    spark, tmp_path, quoted, line_end
):
    rows = list(enumerate([f"a{quoted}b", "plain", "c\r\nd\r", "last"]))
    for file_name, file_rows in (("100% a+b.csv", rows[:3]), ("other.csv", rows[3:])):
        with open(tmp_path / file_name, "w", newline="") as file:
            csv.writer(file, lineterminator=line_end).writerows(file_rows)
    for split in (False, True):
        assert (
            collect_sorted_tuples(
                read_csv(spark, str(tmp_path), SCHEMA, header=False, split=split)
            )
            == rows
        )


def test_line_endings_are_detected_per_file(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'1,"a\nb"\r\n2,"c"\r\n')
    (tmp_path / "b.csv").write_bytes(b"3,d\n4,e\n")
    df = read_csv(spark, str(tmp_path), SCHEMA, header=False)
    assert collect_sorted_tuples(df) == [(1, "a\nb"), (2, "c"), (3, "d"), (4, "e")]


@pytest.mark.parametrize("content", ["", "a,b\n"])
def test_split_read_preserves_schema_of_csv_without_records(spark, tmp_path, content):
    (tmp_path / "one.csv").write_text(content)
    split_df, unsplit_df = (
        read_csv(spark, str(tmp_path), split=s) for s in (True, False)
    )
    assert split_df.dtypes == unsplit_df.dtypes and split_df.isEmpty()


@pytest.mark.parametrize("split", [False, True], ids=["whole files", "split files"])
def test_read_csv_infers_types_renames_by_position_and_pads_short_rows(
    spark, tmp_path, split
):
    (tmp_path / "cars.csv").write_bytes(b',mpg,gears\r\n"Model, A",21.5,4\r\nB,18\r\n')
    df = read_csv(spark, str(tmp_path), names=["name", None, "gear"], split=split)
    assert df.dtypes == [("name", "string"), ("mpg", "double"), ("gear", "int")]
    assert collect_sorted_tuples(df) == [("B", 18.0, None), ("Model, A", 21.5, 4)]


def test_text_is_read_by_line_or_by_file(spark, tmp_path):
    (tmp_path / "a.txt").write_text("one\ntwo", encoding="utf-8-sig")
    assert collect_sorted_tuples(read_text(spark, str(tmp_path)), "text") == [
        ("one",),
        ("two",),
    ]
    assert collect_sorted_tuples(
        read_text(spark, str(tmp_path), whole=True), "text"
    ) == [("one\ntwo",)]


def test_line_order_is_preserved_across_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "16"})
    lines = [""] * 40 + [str(n) * (n % 9) for n in range(30)]
    (tmp_path / "log.txt").write_text("\n".join(lines))
    ids, texts = zip(
        *collect_sorted_tuples(
            read_ordered_lines(spark, str(tmp_path)), "line_id", "text"
        )
    )
    assert list(texts) == lines and len(set(ids)) == len(ids)


def test_json_snapshot_preserves_null_fields_and_previous_versions(spark, tmp_path):
    for key in (1, 2):
        published_df = publish_snapshot(
            create_df(spark, SCHEMA, [(key, None)]), str(tmp_path), "json"
        )
    assert read_output_lines(tmp_path / "version=1") == ['{"key":1,"text":null}']
    assert collect_sorted_tuples(published_df) == [(2, None)]


@pytest.mark.parametrize("files", [1, 64])
def test_read_parquet_repartitions_only_when_cores_would_be_idle(
    spark, tmp_path, monkeypatch, files
):
    monkeypatch.setattr(tables, "_TINY_BYTES", 0)
    path = str(tmp_path / "rows")
    spark.range(640, numPartitions=files).write.parquet(path)
    is_shuffled = "Exchange" in final_plan(read_parquet(spark, path, spread=True))
    assert is_shuffled == (files <= spark.sparkContext.defaultParallelism / 2)


def test_conform_to_schema_drops_adds_and_casts_columns(spark):
    assert collect_sorted_tuples(
        conform_to_schema(create_df(spark, "extra int, key string", [(9, "1")]), SCHEMA)
    ) == [(1, None)]


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_append_only_table_inserts_only_new_keys(spark, tmp_path, file_format):
    table = AppendOnlyTable(spark, str(tmp_path / "table"), SCHEMA, file_format)
    assert table.read().isEmpty()
    table.append_new(create_df(spark, SCHEMA, [(1, "first")]), ["key"])
    table.append_new(create_df(spark, SCHEMA, [(1, "again"), (2, None)]), ["key"])
    assert collect_sorted_tuples(table.read()) == [(1, "first"), (2, None)]


def test_snapshot_table_ignores_uncommitted_version(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    table.write(create_df(spark, SCHEMA, [(1, "old"), (2, "kept")]))
    (tmp_path / "version=2").mkdir()
    assert collect_sorted_tuples(table.read()) == [(1, "old"), (2, "kept")]
    table.upsert(create_df(spark, SCHEMA, [(1, "new"), (3, "added")]), ["key"])
    assert collect_sorted_tuples(table.read()) == [
        (1, "new"),
        (2, "kept"),
        (3, "added"),
    ]


def test_batch_log_writes_each_batch_once(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), SCHEMA)
    (tmp_path / "batch=0" / "version=1").mkdir(parents=True)
    assert log.batches() == []
    log.write(create_df(spark, SCHEMA, [(1, "first")]), 0)
    log.write(create_df(spark, SCHEMA, []), 0)
    assert collect_sorted_tuples(log.read()) == [(1, "first")]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_dir = Path(create_scratch_dir(spark, "outside"))
    with scratch_scope():
        (file_uri,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
        path = Path(file_uri.removeprefix("file://"))
        assert path.exists() and path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert unscoped_dir.exists() and not path.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_owned_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedFolder(spark, str(tmp_path))
