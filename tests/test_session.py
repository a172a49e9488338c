"""The work folder comes from the session's checkpoint setting."""

from __future__ import annotations

import pytest

from carepulse.session import run_folder, work_root


class Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class Session:
    def __init__(self, **values):
        self.conf = Conf(values)


def test_the_setting_is_used_as_is():
    session = Session(**{"spark.checkpoint.dir": "hdfs://shared/work/", "spark.master": "yarn"})
    assert work_root(session) == "hdfs://shared/work"
    assert run_folder(session, "build").startswith("hdfs://shared/work/carepulse/build/")


def test_a_local_application_without_it_gets_one_private_folder():
    session = Session(**{"spark.master": "local[4]", "spark.app.id": "local-test-1"})
    first = work_root(session)
    assert first == work_root(session)
    assert first != work_root(Session(**{"spark.master": "local[4]", "spark.app.id": "local-test-2"}))


def test_a_cluster_application_without_it_is_refused():
    with pytest.raises(RuntimeError):
        work_root(Session(**{"spark.master": "yarn"}))
