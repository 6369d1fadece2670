from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallymap.storage import editions
from tallymap.storage.scratch import checkpoint_folder
from tallymap.storage.versions import VersionStore, publish, read_published
from tests.support import collect_rows


def pairs(spark, *rows):
    return spark.createDataFrame(list(rows), "key string, value int")


def make_failing_df(spark):
    return pairs(spark, ("a", 0)).withColumn(
        "value", F.raise_error("lost executor").cast("int")
    )


def test_failed_publish_keeps_previous_version_current(spark, tmp_path):
    root = str(tmp_path)
    publish(root, main=pairs(spark, ("a", 1)))
    with pytest.raises(Exception, match="lost executor"):
        publish(root, main=pairs(spark, ("a", 2)), side=make_failing_df(spark))
    assert collect_rows(read_published(spark, root, "main")) == [("a", 1)]

    publish(root, main=pairs(spark, ("b", 3)))
    assert collect_rows(read_published(spark, root, "main")) == [("b", 3)]
    assert VersionStore(spark, root).current() == str(
        tmp_path / (tmp_path / "CURRENT").read_text()
    )


def test_edition_resumes_only_with_same_label(spark, tmp_path):
    root, executed = str(tmp_path), []
    stages = [
        {name: lambda *_, name=name: executed.append(name)} for name in ("one", "two")
    ]

    editions.run_stages(spark, root, "x", stages, stop_after="one")
    with pytest.raises(FileNotFoundError):
        editions.current_edition(spark, root)
    completed_edition = editions.run_stages(spark, root, "x", stages)
    assert executed == ["one", "two"]

    editions.run_stages(spark, root, "x", stages, stop_after="one")
    assert editions.current_edition(spark, root) == completed_edition
    editions.run_stages(spark, root, "y", stages)
    assert executed == ["one", "two", "one", "one", "two"]


def test_fingerprint_changes_with_inputs_and_settings(spark, tmp_path):
    (tmp_path / "input").write_text("1")
    baseline = editions.fingerprint(spark, [str(tmp_path)], "settings")
    assert editions.fingerprint(spark, [str(tmp_path)], "settings") == baseline
    assert editions.fingerprint(spark, [str(tmp_path)], "others") != baseline
    (tmp_path / "input").write_text("12")
    assert editions.fingerprint(spark, [str(tmp_path)], "settings") != baseline


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
