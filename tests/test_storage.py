"""Test versioned outputs, keyed tables and the shared working directory."""

from types import SimpleNamespace

import pytest

from dwellmark.errors import MissingOutputError
from dwellmark.operators.columns import create_local_df
from dwellmark.sources.files import Folder
from dwellmark.sources.keyed_table import KeyedTable
from dwellmark.sources.versions import VersionedOutput, publish, get_published_version
from dwellmark.sources.workspace import materialize, get_shared_folder
from tests.support import collect_sorted


def test_version_is_visible_only_after_publish_completes(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    with pytest.raises(MissingOutputError):
        get_published_version(spark, str(tmp_path))
    with publish(spark, str(tmp_path), "job") as folder:
        folder.write_json("run.json", "first")
    with pytest.raises(ZeroDivisionError), publish(
        spark, str(tmp_path), "job"
    ) as folder:
        folder.write_json("run.json", "stopped")
        raise ZeroDivisionError
    assert get_published_version(spark, str(tmp_path)).read_json("run.json") == "first"

    with publish(spark, str(tmp_path), "job") as folder:
        folder.write_json("run.json", "second")
    assert get_published_version(spark, str(tmp_path)).read_json("run.json") == "second"
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_upserts_match_dict_updates_across_snapshots(spark, tmp_path):
    schema = create_local_df(spark, [], "key string, value int").schema
    table = KeyedTable(
        VersionedOutput(Folder(spark, str(tmp_path))), schema, ["key"], max_changes=2
    )
    assert table.read().isEmpty()
    expected = {}
    for batch_id, keys in enumerate(
        [["a", None], ["b", "a"], [None, "a"], [], ["b"], ["c"]]
    ):
        table.upsert(create_local_df(spark, [(key, batch_id) for key in keys], schema))
        expected |= dict.fromkeys(keys, batch_id)
        assert collect_sorted(table.read()) == sorted(
            expected.items(), key=lambda entry: entry[0] or ""
        )
    assert len(list(tmp_path.glob("*/snapshot"))) == 2


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
