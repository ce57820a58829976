import os
import tempfile

import duckdb
import pytest

from fleetbite.schema import TABLES, Tables
from fleetbite.session import build_session

TABLE_NAMES = list(TABLES) + ["order_feed"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(app="fleetbite-tests", master="local[*]", shuffle_partitions=8,
                            checkpoint_dir=scratch)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def scratch(spark):
    from fleetbite.session import scratch_path
    return scratch_path(spark, "test")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLE_NAMES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def frame(spark, table: str, rows):
    """A DataFrame with the registry schema of `table` from tuples in column order."""
    from fleetbite.schema import ORDER_FEED
    spec = ORDER_FEED if table == "order_feed" else TABLES[table]
    return spark.createDataFrame(rows, spec.struct)


def bundle(spark, **rows) -> Tables:
    """Tables built from small hand-written rows; tables not given are empty."""
    frames = {name: frame(spark, name, rows.get(name, [])) for name in TABLES}
    return Tables(**frames)
