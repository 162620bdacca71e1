from pathlib import Path
from types import SimpleNamespace

import pytest

from emberwatch.session import (
    new_scratch_path,
    get_checkpoint_dir,
    apply_default_settings,
)
from emberwatch.sinks import tables
from emberwatch.sinks.tables import UpsertTable, Table
from tests.comparing import collect_sorted


def rows(spark, *values):
    return spark.createDataFrame(list(values), "k STRING, day INT, v INT")


def test_merge_upserts_by_key_without_rewriting_other_partitions(spark, tmp_path):
    table = Table(spark, tmp_path, ["day"])
    table.merge(rows(spark, ("a", 1, 1), ("b", 2, 1), ("c", 2, 1)), ["k"])
    first_day_files = table.read(["day=1"]).inputFiles()
    table.merge(rows(spark, ("b", 2, 2), ("d", 3, 2)), ["k"])
    assert collect_sorted(Table(spark, tmp_path).read()) == [
        ("a", 1, 1),
        ("b", 2, 2),
        ("c", 2, 1),
        ("d", 3, 2),
    ]
    assert table.read(["day=1"]).inputFiles() == first_day_files


def test_merging_new_keys_does_not_rewrite_existing_files(spark, tmp_path):
    table = Table(spark, tmp_path / "odd name+%")
    table.merge(rows(spark, ("a", 1, 1)), ["k"])
    files_before = set(table.read().inputFiles())
    for value in (1, 2):
        table.merge(rows(spark, ("b", 1, value)), ["k"])
    assert files_before < set(table.read().inputFiles())
    assert collect_sorted(table.read()) == [("a", 1, 1), ("b", 1, 2)]


def test_writes_are_atomic_and_never_delete_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    table = Table(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    original_df = table.replace(rows(spark, ("a", 1, 1)))
    with pytest.raises(Exception, match="interrupted"):
        table.replace(
            original_df.selectExpr(
                "k", "day", "IF(v > 0, raise_error('interrupted'), v) AS v"
            )
        )
    assert collect_sorted(table.read()) == [("a", 1, 1)]
    assert collect_sorted(table.replace(rows(spark))) == []
    assert collect_sorted(original_df) == [("a", 1, 1)]
    unused_names = {Path(path).name for path in table.unused_paths()}
    assert unused_names >= {
        Path(original_df.inputFiles()[0]).parent.name,
        "000000000001.json",
    }
    assert unused_names.isdisjoint(
        {Path(table.read().inputFiles()[0]).parent.name, "000000000002.json"}
    )
    assert (tmp_path / "notes.txt").exists()


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    assert (
        Table(spark, tmp_path, ["day"]).replace(rows(spark)).dtypes
        == rows(spark).dtypes
    )


def test_append_rejects_schema_mismatch(spark, tmp_path):
    Table(spark, tmp_path).append(rows(spark, ("a", 1, 1)))
    with pytest.raises(ValueError, match="other columns"):
        Table(spark, tmp_path).append(spark.range(1))


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    for batch_id in (0, 0, 1, 0):
        Table(spark, tmp_path).append(rows(spark, ("a", 1, batch_id)), batch_id)
    assert collect_sorted(Table(spark, tmp_path).read(), "v") == [(0,), (1,)]


def test_upsert_table_reads_latest_batch_per_key_and_compacts_layers(spark, tmp_path):
    table = UpsertTable(spark, tmp_path, ["k"], ["day"], max_layers=2)
    table.upsert(rows(spark, ("a", 1, 0), ("a", 1, 1), ("b", 1, 0), ("c", 2, 0)), 0)
    for batch_id in (1, 2, 3):
        table.upsert(rows(spark, ("a", 1, 10 * batch_id)), batch_id)
        assert collect_sorted(table.read()) == [
            ("a", 1, 10 * batch_id),
            ("b", 1, 0),
            ("c", 2, 0),
        ]
    assert Table(spark, tmp_path).partitions() == {"day=1": 2, "day=2": 1}
    assert collect_sorted(table.read(matching=rows(spark, ("b", 9, 9)))) == [
        ("b", 1, 0)
    ]


def test_single_key_batch_does_not_read_or_rewrite_other_buckets(spark, tmp_path):
    table = UpsertTable(spark, tmp_path, ["k"], bucket_by=["k"], max_layers=2)
    single_key_df = rows(spark, ("7", 1, -1))
    table.upsert(
        spark.range(20_000).selectExpr("string(id) AS k", "1 AS day", "0 AS v"), 0
    )
    files_before = set(table.read().inputFiles())
    (bucket_file,) = table.read(matching=single_key_df).inputFiles()

    # The table keeps its bucket count, even if a later session uses a different number of shuffle partitions.
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    for batch_id in range(1, 4):
        UpsertTable(session, tmp_path, ["k"], bucket_by=["k"], max_layers=2).upsert(
            single_key_df, batch_id
        )
    assert len(files_before) == 8 and files_before - set(table.read().inputFiles()) == {
        bucket_file
    }
    assert (
        collect_sorted(table.read(matching=single_key_df)) == [("7", 1, -1)]
        and table.read().count() == 20_000
    )


def test_version_files_stay_small_regardless_of_batch_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "LISTED_FOLDERS", 3)
    table = Table(spark, tmp_path, ["day"])
    for day in range(11):
        table.append(spark.range(1).selectExpr("0 AS v", f"{day} AS day"))
    for day in (0, 10, 0):
        table.replace_partitions(spark.range(1).selectExpr("1 AS v", f"{day} AS day"))
    assert (
        max(
            path.read_text().count("write=")
            for path in tmp_path.glob("versions/*.json")
        )
        <= 4
    )
    for path in table.unused_paths():
        if path.endswith(".json"):
            Path(path).write_text("no longer needed")
    assert collect_sorted(Table(spark, tmp_path).read(), "day", "v") == [
        (day, int(day in (0, 10))) for day in range(11)
    ]


def test_checkpoint_dir_is_used_for_scratch_paths_and_required_on_cluster():
    def mock_cluster_session(settings):
        return SimpleNamespace(
            conf=settings,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert new_scratch_path(
        mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}), "x"
    ).startswith("hdfs:///shared/x-")
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_checkpoint_dir(mock_cluster_session({}))


def test_default_settings_do_not_override_explicit_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "77")
    assert (
        apply_default_settings(session).conf.get("spark.sql.files.openCostInBytes")
        == "77"
    )


def test_upsert_table_range_read_returns_latest_rows_per_key(spark, tmp_path, capsys):
    table = UpsertTable(spark, tmp_path, ["k", "day"], bucket_by=["k"])
    table.upsert(
        rows(spark, *((key, day, 0) for key in ("a", "b", None) for day in range(4)))
    )
    table.upsert(rows(spark, ("a", 2, 1), (None, 0, 1)))
    ranges_df = spark.createDataFrame(
        [("a", 1, 2), (None, 0, 0)], "k STRING, low INT, high INT"
    )
    result_df = table.read_between("day", ranges_df)
    assert collect_sorted(result_df, "nvl(k, '')", "day", "v") == [
        ("", 0, 1),
        ("a", 1, 0),
        ("a", 2, 1),
    ]
    table.read().explain()
    assert "xxhash64" in capsys.readouterr().out
