import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from tidemark.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", app="tidemark-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def lines_frame(spark, texts, extra=None):
    """A (line_id, line) frame from a list of text lines, ids in list order."""
    rows = [(i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id bigint, line string")


def sorted_rows(df, *cols):
    return [tuple(r) for r in df.orderBy(*(cols or df.columns)).collect()]
