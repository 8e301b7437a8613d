from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize, scratch_scope, get_shared_root


def get_input_folder(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def make_fake_session(master: str, conf: dict) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_scratch_scope_deletes_only_directories_created_within_it(spark):
    outer_dir = get_input_folder(materialize(spark.range(3)))
    with scratch_scope():
        scoped_dirs = run_concurrently(
            spark,
            lambda count: get_input_folder(materialize(spark.range(count))),
            [1, 2],
        )
        assert all(path.exists() for path in scoped_dirs)
    assert outer_dir.exists() and not any(path.exists() for path in scoped_dirs)
    assert outer_dir.parent == Path(urlparse(get_shared_root(spark)).path)


def test_shared_root_requires_checkpoint_dir_on_cluster():
    assert (
        get_shared_root(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    assert get_shared_root(make_fake_session("local[2]", {})).startswith("file://")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(make_fake_session("yarn", {}))
