import datetime as dt
import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

EPOCH = dt.datetime(1970, 1, 1)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    from jobpulse.session import build_session

    session = build_session("local[4]", "jobpulse-tests",
                            {"spark.sql.shuffle.partitions": "8",
                             "spark.driver.memory": "6g",
                             "spark.checkpoint.dir": tempfile.mkdtemp(prefix="jobpulse-ckpt-")})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="jobpulse-ckpt-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="jobpulse-test-")


def normalize_value(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", (v - EPOCH) // dt.timedelta(microseconds=1))
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(normalize_value(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(normalize_value(x) for x in v)
    return v


def spark_rows(df):
    """Rows of a Spark DataFrame with timestamps as UTC epoch microseconds."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import TimestampType
    cols = [F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, TimestampType)
            else F.col(f.name) for f in df.schema.fields]
    ts = {f.name for f in df.schema.fields if isinstance(f.dataType, TimestampType)}
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple(("ts", v) if (name in ts and v is not None) else normalize_value(v)
                         for name, v in zip(df.columns, r)))
    return out


def duck_rows(con, sql):
    return [tuple(normalize_value(v) for v in r) for r in con.execute(sql).fetchall()]


def multiset(rows):
    return sorted(rows, key=repr)


def duck(folder: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("post_feed", "feed_messages", "vocab_seed", "us_states"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con
