"""Marketing runs over snapshots of many locales whose columns and types differ.

Snapshots with the same columns are evaluated together in one pass, each
against the rules that its columns allow.  One that can't be read or lacks a
required column is set aside with the reason and stops none of the others.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmint.functions.locale import normalized_locale
from segmint.operators.membership import folded, opted_in, unfolded, with_segment_ids
from segmint.operators.rules import classify_rules, compile_rules, usable_rules
from segmint.settings import MARKETING_SOURCE
from segmint.sources.sinks import WRITERS, AuditEvent, AuditLog, run_folder, write_quarantine, write_run_folders
from segmint.sources.tables import PROFILE_COLUMNS, SnapshotSchemaError


@dataclass
class SnapshotRun:
    """What became of one locale's snapshot: rows read and written, or the error that set it aside."""

    input_rows: int = 0
    output_rows: int = 0
    error: Exception | None = None


def aligned(snapshot: DataFrame, expected: T.StructType) -> DataFrame:
    """Columns that ``expected`` names get the type they have there; what can't be converted becomes NULL."""
    types = {f.name.lower(): f.dataType for f in expected}
    return snapshot.select(*[
        F.col(f"`{f.name}`").try_cast(types[f.name.lower()]).alias(f.name)
        if f.dataType != types.get(f.name.lower(), f.dataType) else F.col(f"`{f.name}`")
        for f in snapshot.schema
    ], F.col("_metadata.file_path").alias("_file"))


def opened(spark: SparkSession, path: str) -> tuple[str, list[str]] | Exception:
    """The schema and the files of a snapshot, or why it can't be used."""
    try:
        df = spark.read.parquet(path)
        present = {c.lower() for c in df.columns}
        for column in PROFILE_COLUMNS:
            if column not in present:
                raise SnapshotSchemaError(column, "missing")
        # A scan names its files without the slashes of an empty host.
        return df.schema.json(), [file.replace(":///", ":/", 1) for file in df.inputFiles()]
    except Exception as err:
        return err


def run_snapshots(spark: SparkSession, paths: dict[str, str], expected: T.StructType, rules_table: DataFrame, root: str,
                  environment: str, date_text: str, quarantine: str | None = None, **texts) -> dict[str, SnapshotRun]:
    """Write the memberships of every locale's snapshot to the locale's run folder.

    ``paths`` leads from each locale to its snapshot; locales may share one.  A
    run takes the rows of its own locale only.  Folders of locales set aside
    stay as they are.  Rules set aside are written below ``quarantine`` with
    the locales that they were set aside for.
    """
    with ThreadPoolExecutor(WRITERS) as pool:
        found = dict(zip(paths, pool.map(lambda path: opened(spark, path), paths.values())))
    results = {locale: SnapshotRun(error=what) for locale, what in found.items() if isinstance(what, Exception)}
    groups = defaultdict(list)
    for locale, what in found.items():
        if locale not in results:
            groups[what[0]].append(locale)

    judged: list[DataFrame] = []

    def evaluate(locales: list[str]) -> dict[str, SnapshotRun]:
        # One row per file and locale, as many as the driver has just listed.
        files = spark.createDataFrame(
            [(file, locale) for locale in locales for file in found[locale][1]], "_file string, _locale string"
        )
        snapshot = aligned(spark.read.parquet(*sorted({paths[locale] for locale in locales})), expected)
        own = (snapshot["_file"] == files["_file"]) & (normalized_locale(snapshot["locale"]) == files["_locale"])
        rows = opted_in(snapshot).join(F.broadcast(files), own, "left_semi").drop("_file")
        rules = classify_rules(spark, rules_table, rows.schema, **texts)
        read = {r[0]: r["count"] for r in rows.groupBy(normalized_locale(F.col("locale"))).count().collect()}
        sets = folded(with_segment_ids(spark, rows, compile_rules(usable_rules(rules)))).withColumn("run_date", F.lit(date_text))
        written = write_run_folders(sets, root, environment, [(locale, date_text) for locale in locales], finish=unfolded)
        judged.append(rules.withColumn("locales", F.lit(locales)))
        return {
            locale: SnapshotRun(read.get(locale, 0), error=out) if isinstance(out, Exception)
            else SnapshotRun(read.get(locale, 0), out) for (locale, _), out in written.items()
        }

    def attempt(locales: list[str]) -> dict[str, SnapshotRun]:
        try:
            return evaluate(locales)
        except Exception as err:
            if len(locales) == 1:
                return {locales[0]: SnapshotRun(error=err)}
        # Damage inside a file shows only now; halves find it in few more passes.
        middle = len(locales) // 2
        return attempt(locales[:middle]) | attempt(locales[middle:])

    for locales in groups.values():
        results |= attempt(sorted(locales))
    if quarantine and judged:
        write_quarantine(reduce(DataFrame.unionByName, judged), quarantine)
    return results


def log_snapshots(results: dict[str, SnapshotRun], audit: AuditLog, start: dt.datetime, root: str, environment: str,
                  date_text: str, process_ids: dict[str, int] | None = None) -> None:
    """Audit rows of every locale: profiles read, rules read and done, or failed with the reason."""
    steps, done, end = [], [], dt.datetime.now(dt.timezone.utc)
    for locale, run in results.items():
        process, leaf = (process_ids or {}).get(locale), run_folder(root, locale, environment, date_text)
        if run.error:
            steps.append(AuditEvent(MARKETING_SOURCE, process, 0, "failed", start, end, str(run.error), 0, leaf))
            continue
        steps += [
            AuditEvent(MARKETING_SOURCE, process, 1, "profile snapshot read", start, end, " ", run.input_rows, leaf),
            AuditEvent(MARKETING_SOURCE, process, 1, "segment definition imported", start, end, " ", 0, leaf),
        ]
        done.append(AuditEvent(MARKETING_SOURCE, process, 1, "segment mapping completed", start, end, " ", run.output_rows, leaf))
    audit.steps(steps)
    audit.completions(done)


def snapshot_states(spark: SparkSession, results: dict[str, SnapshotRun]) -> DataFrame:
    """``locale, state, input_rows, output_rows``: one row per snapshot, ``read`` or ``set_aside``."""
    rows = [(locale, "set_aside", 0, 0) if run.error else (locale, "read", run.input_rows, run.output_rows)
            for locale, run in results.items()]
    return spark.createDataFrame(rows, "locale string, state string, input_rows long, output_rows long")
