import datetime as dt
import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

REPO = str(Path(__file__).resolve().parents[1])
if REPO not in sys.path:
    sys.path.insert(0, REPO)
# Python workers start from the JVM's environment; let them import the package too.
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (REPO, os.environ.get("PYTHONPATH", "")) if p)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("linkdex-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="linkdex-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="linkdex-run-")


T0 = dt.datetime(2026, 1, 1, 12, 0, 0)


def edge_log(spark, pairs, channel="app"):
    """A friendship log from ``(user, friend)`` pairs; ``friend`` may be None."""
    rows = [(u, f, T0 + dt.timedelta(hours=i), T0 + dt.timedelta(hours=i, minutes=5), channel) for i, (u, f) in enumerate(pairs)]
    return spark.createDataFrame(
        rows, "user_id bigint, friend_id bigint, listed_at timestamp, ingested_at timestamp, channel string"
    )


def line_table(spark, lines, src="f.txt"):
    return spark.createDataFrame(
        [(src, i + 1, line) for i, line in enumerate(lines)], "src string, line_no bigint, line string"
    )


# The small graph used across tests: user 10 lists nobody, 4 lists 2 one-sidedly.
ADJACENCY = {0: [1, 2, 3], 1: [0, 2, 4], 2: [0, 1], 3: [0], 4: [1, 10, 2], 10: []}
BIRTHS = {
    0: dt.date(1990, 1, 15),
    1: dt.date(1995, 12, 31),
    2: dt.date(1996, 1, 1),
    3: dt.date(2000, 2, 29),
    4: dt.date(2000, 2, 29),
    10: dt.date(1980, 7, 4),
}


def adjacency_pairs(adj=ADJACENCY):
    out = []
    for u, fs in adj.items():
        out += [(u, f) for f in fs] or [(u, None)]
    return out


def profile_line(uid, born):
    text = "" if born is None else f"{born.month}/{born.day}/{born.year}"
    return f"{uid},x,x,x,x,x,x,x,x,{text}"
