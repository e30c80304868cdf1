"""Runtime support for corpus operators: shipping code to executors and staging results."""

import io
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from pathlib import Path
from threading import Lock
from time import monotonic
from weakref import WeakSet
from zipfile import ZipFile

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

import shelfward
from shelfward.llm.arrays import text_chunk_slices
from shelfward.session import SHUFFLE_CLEANUP_SETTING
from shelfward.sources.folders import Folder, new_work_folder, staging

Stage = Callable[..., DataFrame]


class _ThrottledGarbageCollector:
    """Triggers garbage collection in the driver JVM, using at most ``max_share`` of elapsed time.

    A finished step leaves plans, generated classes and broadcasts behind. Spark releases them only
    after a GC, which it requests every 30 minutes by default. In the meantime, a job with dozens
    of steps would grow the driver to its maximum heap size despite needing only a small part of it.

    Compiling generated code also uses native memory, which the C library retains after it is freed.
    ``post_gc_hooks`` run after each collection to return that memory to the operating system.
    """

    def __init__(
        self, *post_gc_hooks: Callable[[SparkSession], object], max_share: float = 0.05
    ):
        self._further = post_gc_hooks
        self._max_share = max_share
        self._due = monotonic()

    def sweep(self, spark: SparkSession) -> None:
        if (start := monotonic()) >= self._due:
            spark._jvm.java.lang.System.gc()
            for hook in self._further:
                hook(spark)
            self._due = start + (monotonic() - start) / self._max_share


def _trim_native_heap(spark: SparkSession) -> str | None:
    """Run the JVM's ``System.trim_native_heap`` and return its output, or None if unsupported."""
    java, javax = spark._jvm.java, spark._jvm.javax
    with suppress(Py4JError):
        arguments = spark.sparkContext._gateway.new_array(java.lang.Object, 4)
        arguments[0] = javax.management.ObjectName(
            "com.sun.management:type=DiagnosticCommand"
        )
        arguments[1] = "systemTrimNativeHeap"
        # The server's own class is not public, so the call has to go through its interface.
        methods = java.lang.Class.forName(
            "javax.management.MBeanServerConnection"
        ).getMethods()
        invoke = next(method for method in methods if method.getName() == "invoke")
        server = java.lang.management.ManagementFactory.getPlatformMBeanServer()
        return invoke.invoke(server, arguments)
    return None


_supplied = WeakSet()
_sweeper = _ThrottledGarbageCollector(_trim_native_heap)
_borrowers, _borrowing = Counter(), Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the application's Python workers."""
    sc = spark.sparkContext
    if sc in _supplied:
        return
    root = Path(shelfward.__file__).parent
    archive = io.BytesIO()
    with ZipFile(archive, "w") as zip_file:
        for module in root.rglob("*.py"):
            zip_file.writestr(str(module.relative_to(root.parent)), module.read_bytes())
    folder = Folder(spark, new_work_folder(spark, "code"))
    name = f"{uuid.uuid4().hex}.zip"
    folder.create_bytes(name, archive.getvalue())
    sc.addPyFile(f"{folder.path}/{name}")
    _supplied.add(sc)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function that materializes intermediate results and keeps them until the block exits.

    Once a result is written to the shared folder, its shuffle files are no longer needed. Sessions
    from :func:`shelfward.session.session_builder` already clean them up eagerly and are left
    unchanged. For other sessions, cleanup is enabled from the start of the first such block to the
    end of the last. Driver memory left over from each step is released between steps.
    """
    with _borrowing:
        needs_override = (
            spark in _borrowers or spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"
        )
        if needs_override:
            _borrowers[spark] += 1
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with staging(spark) as materialize:

            def stage(df: DataFrame, **options: str) -> DataFrame:
                result = materialize(df, **options)
                # Skip GC in local mode: tasks share the driver's heap, which should not shrink.
                if spark.sparkContext.master.partition("[")[0] != "local":
                    _sweeper.sweep(spark)
                return result

            yield stage
    finally:
        with _borrowing:
            if needs_override and (ref_count := _borrowers.pop(spark) - 1):
                _borrowers[spark] = ref_count
            elif needs_override:
                spark.conf.set(SHUFFLE_CLEANUP_SETTING, "false")


def apply_text_udf(
    df: DataFrame,
    column: str,
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Apply an Arrow function to a text column in chunks of a few megabytes of whole texts.

    Nulls are replaced with empty strings before the function is called.
    """
    ship_package(df.sparkSession)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk_slice in text_chunk_slices(texts):
                yield function(texts[chunk_slice])

    return arrow_udf(apply, return_type)(coalesce(df[column].cast("string"), lit("")))
