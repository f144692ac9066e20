"""Table maintenance: compact append-only tables and expire obsolete files."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import SparkSession

from quadrille.sources.releases import ReleaseStore
from quadrille.sources.storage import ExpiredPaths, HadoopPath, discard, expire_scratch
from quadrille.sources.versions import VersionLog
from quadrille.streaming.sinks import AppendTable


@dataclass(frozen=True)
class CompactionStats:
    """File and row counts before and after compaction. Row counts differ only if there were concurrent appends."""

    files_before: int
    files_after: int
    rows_before: int
    rows_after: int


def compact_table(
    spark: SparkSession, folder: str, name: str, sort_columns: Sequence[str] = ()
) -> CompactionStats:
    """Compact the small files of an append-only table, such as a metric or response log, sorting by ``sort_columns``.

    The table may be versioned or a plain folder of files, like the log that training runs write. Readers
    see every row exactly once during compaction. Replaced files are retained until they expire.
    """
    table = AppendTable.open(spark, folder, name)
    if any(segment.part is not None for segment in table.segments().values()):
        raise ValueError(
            f"{name} is updated by partition, which keeps its files few; it is not append-only"
        )
    before_df = table.read()
    table.compact(sort_columns)
    after_df = table.read()
    return CompactionStats(
        len(before_df.inputFiles()),
        len(after_df.inputFiles()),
        before_df.count(),
        after_df.count(),
    )


def expire_folder(
    spark: SparkSession,
    folder: str,
    retention: timedelta,
    keep_models: int | None = None,
) -> ExpiredPaths:
    """Expire files replaced at least ``retention`` ago in every table of a folder, plus scratch data of finished runs.

    Models expire only if ``keep_models`` sets how many versions to retain, since a service may still use an old one.
    """
    table_names = [
        name.removesuffix(".versions")
        for name in HadoopPath(spark, folder).names()
        if name.endswith(".versions")
    ]
    version_logs = [(VersionLog(spark, folder, name), 1) for name in table_names]
    if keep_models:
        version_logs += [
            (releases.versions, keep_models)
            for releases in ReleaseStore.of_all_problems(spark, folder)
        ]
    results = [
        log.expire(retention, keep_versions) for log, keep_versions in version_logs
    ]
    results += [
        *(discard(spark, log.abandoned()) for log, _ in version_logs),
        expire_scratch(spark, retention),
    ]
    return ExpiredPaths(
        [path for res in results for path in res.removed],
        [path for res in results for path in res.left],
    )
