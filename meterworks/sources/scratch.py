"""Working space in the shared folder that the session names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from meterworks.session import is_local
from meterworks.sources.files import SharedPath
from meterworks.sources.tables import write_table

SCRATCH_DIR_CONF_KEY = "spark.checkpoint.dir"

_temporary_paths: ContextVar[list[SharedPath]] = ContextVar("temporary_steps")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that all executors can read and write and that survives executor loss."""
    return f"{_get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


def new_intermediate_path(spark: SparkSession) -> str:
    """Return a new intermediate table path, registered for cleanup if inside ``temporary_steps``."""
    path = scratch_folder(spark, "step")
    if (temp_paths := _temporary_paths.get(None)) is not None:
        temp_paths.append(SharedPath(spark, path))
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to a scratch table and reading it back.

    This truncates the lineage like ``checkpoint()``, but the copy is compressed, supports column
    pruning and can be counted from its Parquet footers.
    """
    return write_table(df, new_intermediate_path(df.sparkSession))


def stores_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame operator to materialize its result and delete its intermediate tables."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args: object, **kwargs: object) -> DataFrame:
        result_path = new_intermediate_path(df.sparkSession)
        with temporary_steps():
            return write_table(operator(df, *args, **kwargs), result_path)

    return wrapper


@contextmanager
def temporary_steps() -> Iterator[None]:
    """On exit, delete only the intermediate tables created inside the block.

    Any result that depends on them must be written or displayed before the block exits.
    """
    temp_paths: list[SharedPath] = []
    token = _temporary_paths.set(temp_paths)
    try:
        yield
    finally:
        _temporary_paths.reset(token)
        for path in temp_paths:
            path.remove()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if root := spark.conf.get(SCRATCH_DIR_CONF_KEY, None) or sc.getCheckpointDir():
        return root
    if not is_local(spark):
        raise ValueError(
            f"set {SCRATCH_DIR_CONF_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="meterworks-"))
    return sc.getCheckpointDir()
