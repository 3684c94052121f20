import os
from types import SimpleNamespace

import pytest

from wardline import session


def cluster(conf):
    """What ``output_root`` reads of a session on a cluster."""
    conf = {"spark.sql.warehouse.dir": "file:" + os.path.join(os.getcwd(), "spark-warehouse"), **conf}
    context = SimpleNamespace(master="spark://head:7077", getConf=lambda: conf)
    return SimpleNamespace(conf=conf, sparkContext=context)


@pytest.mark.parametrize("conf, root", [
    ({"spark.checkpoint.dir": "hdfs://store/kept/"}, "hdfs://store/kept/wardline"),
    ({}, "file:" + os.path.join(os.getcwd(), "spark-warehouse/wardline")),
    ({"spark.sql.warehouse.dir": "hdfs://store/tables", "spark.checkpoint.dir": "/kept"}, "hdfs://store/tables/wardline"),
    ({session.OUTPUT_DIR_KEY: "/out/", "spark.checkpoint.dir": "/kept"}, "/out"),
])
def test_jobs_on_a_cluster_find_a_folder_for_their_outputs(conf, root):
    assert session.output_root(cluster(conf)) == root


@pytest.mark.parametrize("given, kept", [({}, "8000"), ({session.METHOD_LIMIT_KEY: "65535"}, "65535")])
def test_long_cleaning_rules_run_as_methods_that_the_jvm_compiles(given, kept):
    class Conf(dict):
        set = dict.__setitem__

    prepared = session.prepare(SimpleNamespace(conf=Conf(given)))
    assert prepared.conf[session.METHOD_LIMIT_KEY] == kept
