"""Session-level helpers: rule semantics and the shared work folder."""

from __future__ import annotations

import tempfile
import threading
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rules are written for lenient SQL: a failed cast or a division by zero gives
# NULL (no match) instead of failing the run, time functions read UTC and
# column names ignore case.  Expressions capture these settings when they are
# analysed, so the caller's session is restored right after.
RULE_CONF: dict[str, str] = {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.caseSensitive": "false",
}

# Tables of a few short columns are broadcast only below this many rows.
BROADCAST_MAX_ROWS = 200_000

_CONF_LOCK = threading.RLock()


@contextmanager
def rule_semantics(spark: SparkSession):
    """Build DataFrames inside this block to give rule expressions lenient, UTC semantics."""
    with _CONF_LOCK:
        saved = {k: spark.conf.get(k, None) for k in RULE_CONF}
        for key, value in RULE_CONF.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in saved.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and intermediate tables.

    On a cluster this is ``spark.checkpoint.dir`` (a folder every executor can
    reach), and a cluster session without one is an error.  Only a local-mode
    session without one (as in tests) gets a fresh temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        if configured:
            return configured.rstrip("/")
        raise RuntimeError("no shared work folder: set spark.checkpoint.dir to a folder every executor can reach")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir (or call setCheckpointDir) to a folder every "
            "executor can reach"
        )
    local = tempfile.mkdtemp(prefix="segmint-work-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after checking the table is below ``max_rows`` rows."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used where one intermediate table feeds several branches of a plan, so the
    work behind it (rule evaluation, a Python stage) runs once, and a lost
    executor re-reads files instead of recomputing the lineage.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
