"""Segment rules: clean-up, classification and compilation into Spark expressions.

A rule is a row of the catalog with a segment id and a SQL predicate stored as
text.  Rule text names columns in square brackets and may use the alias
``member_tier_id``.  Before evaluation the brackets are deleted and the alias is
rewritten, both only outside single-quoted literals, and every rule is checked
against the snapshot's schema so that a bad rule is set aside with a reason
instead of failing the run.

Rules are code: the compiled predicates must reach the driver to become
expressions.  Only the rule catalog is collected, never profile rows.
"""

from __future__ import annotations

import logging
import math
import threading
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmint.session import rule_semantics
from segmint.settings import BLOCKED_TERMS, RULE_ALIASES

# Status values of a rule row, in the order they are tested.
STATUSES = ("deleted", "no_id", "null_criteria", "blocked", "invalid", "valid")


def normalize_criteria(col: Column, aliases: tuple[tuple[str, str], ...] = RULE_ALIASES) -> Column:
    """Delete '[' and ']' and rewrite whole-word aliases outside single-quoted literals.

    Splitting on the quote character leaves the text outside literals at even
    positions (an escaped quote '' yields an empty piece, which is harmless).
    Everything else, white space included, is kept as it is.
    """

    def rewrite(piece: Column) -> Column:
        out = F.translate(piece, "[]", "")
        for name, column in aliases:
            out = F.regexp_replace(out, rf"\b{name}\b", column)
        return out

    pieces = F.split(col, "'", -1)
    rewritten = F.transform(pieces, lambda p, i: F.when(i % 2 == 0, rewrite(p)).otherwise(p))
    return F.array_join(rewritten, "'")


def predicate(text: str) -> Column:
    """A rule text as a Spark expression.

    The text is parsed inside parentheses (on lines of its own, so a trailing
    comment cannot swallow the closing one): a bare expression parser would
    otherwise read a dangling word such as ``AND`` as a column alias and
    accept ``x = 1 AND`` as a predicate.
    """
    return F.expr("(\n" + text + "\n)")


_VERDICTS: dict[tuple[str, str], str | None] = {}
_VERDICT_LOCK = threading.Lock()


def _error_reason(exc: Exception) -> str:
    condition = None
    if isinstance(exc, PySparkException):
        getter = getattr(exc, "getCondition", None) or getattr(exc, "getErrorClass", None)
        condition = getter() if getter else None
    message = str(exc).strip() or type(exc).__name__
    return f"{condition}: {message}" if condition else message


def check_predicates(spark: SparkSession, schema: T.StructType, texts: list[str],
                     threads: int = 16) -> dict[str, str | None]:
    """For each predicate text, ``None`` if it is a row-level boolean predicate over ``schema``, else a reason.

    Each text is analysed (never run) as a filter and a projection over an
    empty table with the snapshot's schema; the filter rejects aggregates,
    window functions and generators.  Verdicts are cached per schema and text,
    and distinct texts are analysed in parallel threads.
    """
    key = schema.json()
    todo = sorted({t for t in texts if (key, t) not in _VERDICTS})
    if todo:
        empty = spark.createDataFrame([], schema)

        def verdict(text: str) -> str | None:
            try:
                # The bare text must hold too: "a) OR (b" is only valid inside parentheses.
                probe = empty.where(F.expr(text)).where(predicate(text)).select(predicate(text).alias("predicate"))
                data_type = probe.schema["predicate"].dataType
            except Exception as exc:
                return _error_reason(exc)
            if not isinstance(data_type, T.BooleanType):
                return f"NOT_BOOLEAN: the predicate is of type {data_type.simpleString()}"
            return None

        # Invalid rules are expected here; keep their analysis errors out of the log.
        query_logger = logging.getLogger("SQLQueryContextLogger")
        saved_level = query_logger.level
        query_logger.setLevel(logging.CRITICAL)
        try:
            with rule_semantics(spark):
                with ThreadPoolExecutor(max_workers=threads) as pool:
                    results = list(pool.map(verdict, todo))
        finally:
            query_logger.setLevel(saved_level)
        with _VERDICT_LOCK:
            for text, result in zip(todo, results):
                _VERDICTS[(key, text)] = result
    return {t: _VERDICTS[(key, t)] for t in texts}


def classify_rules(spark: SparkSession, rules: DataFrame, schema: T.StructType,
                   blocked_terms: tuple[str, ...] = BLOCKED_TERMS,
                   aliases: tuple[tuple[str, str], ...] = RULE_ALIASES) -> DataFrame:
    """Every rule row with ``status``, ``reason`` and ``normalized_criteria``.

    ``status`` is the first that applies of: deleted (flag NULL or not 0),
    no_id (segment id NULL or 0), null_criteria, blocked (text contains a
    blocked term), invalid (not a boolean predicate over ``schema``) and valid.
    ``normalized_criteria`` is set for invalid and valid rows only.
    """
    criteria = F.col("segment_criteria")
    blocked = F.lit(False)
    for term in blocked_terms:
        blocked = blocked | criteria.contains(term)
    early = (
        F.when(F.col("segment_deleted_flag").isNull() | (F.col("segment_deleted_flag") != 0), F.lit("deleted"))
        .when(F.col("segment_type_id").isNull() | (F.col("segment_type_id") == 0), F.lit("no_id"))
        .when(criteria.isNull(), F.lit("null_criteria"))
        .when(blocked, F.lit("blocked"))
    )
    staged = rules.withColumn("_early", early).withColumn("_normalized", normalize_criteria(criteria, aliases))
    # The distinct texts to check are bounded by the size of the rule catalog.
    texts = [r[0] for r in staged.where(F.col("_early").isNull()).select("_normalized").distinct().collect()]
    verdicts = check_predicates(spark, schema, texts)
    verdict_rows = [(text, reason) for text, reason in verdicts.items()]
    verdict_df = spark.createDataFrame(verdict_rows, "_normalized string, _reason string")
    joined = staged.join(verdict_df, "_normalized", "left")
    status = F.coalesce(F.col("_early"), F.when(F.col("_reason").isNull(), F.lit("valid")).otherwise(F.lit("invalid")))
    reason = (
        F.when(status == "deleted", F.lit("segment_deleted_flag is NULL or not 0"))
        .when(status == "no_id", F.lit("segment_type_id is NULL or 0"))
        .when(status == "null_criteria", F.lit("segment_criteria is NULL"))
        .when(status == "blocked", F.lit("segment_criteria names a blocked attribute"))
        .when(status == "invalid", F.col("_reason"))
    )
    normalized = F.when(status.isin("valid", "invalid"), F.col("_normalized"))
    return joined.select(
        *[c for c in rules.columns],
        status.alias("status"),
        reason.alias("reason"),
        normalized.alias("normalized_criteria"),
    )


@dataclass(frozen=True, order=True)
class CompiledRule:
    """A usable rule: tenant, the value it emits when TRUE, and its predicate text."""

    tpid: int
    eapid: int
    value: int
    text: str


def usable_rules(classified: DataFrame) -> DataFrame:
    """Valid rules only, with the columns evaluation needs."""
    return classified.where(F.col("status") == "valid").select(
        "id", "tpid", "eapid", "segment_type_id", "normalized_criteria"
    )


def compile_rules(valid: DataFrame, value_column: str = "segment_type_id") -> list[CompiledRule]:
    """Collect valid rules (catalog-sized) as compiled rules, duplicates removed, in a stable order."""
    rows = (
        valid.select("tpid", "eapid", F.col(value_column).alias("value"), "normalized_criteria")
        .distinct()
        .collect()
    )
    return sorted(CompiledRule(r.tpid, r.eapid, r.value, r.normalized_criteria) for r in rows)


_COLUMN_CACHE: dict[tuple, Column] = {}
_COLUMN_CACHE_LIMIT = 32


def matched_values(rules: list[CompiledRule], tpid: str = "tpid", eapid: str = "eapid") -> Column:
    """Array of the values of the row's own tenant's rules that are TRUE, distinct and ascending.

    One ``CASE`` on the tenant picks that tenant's rules, so a row pays only
    for its own tenant's predicates; a NULL predicate is no match.  Build the
    column inside :func:`segmint.session.rule_semantics`.  The unresolved
    column is cached per rule set, since building it costs one call into the
    JVM per rule.
    """
    key = (SparkSession.getActiveSession(), tuple(rules), tpid, eapid)
    cached = _COLUMN_CACHE.get(key)
    if cached is not None:
        return cached
    empty = F.array().cast("array<int>")
    by_tenant: dict[tuple[int, int], list[CompiledRule]] = defaultdict(list)
    for rule in rules:
        by_tenant[(rule.tpid, rule.eapid)].append(rule)
    if not by_tenant:
        return empty
    hits = F.filter(_tenant_dispatch(by_tenant, tpid, eapid, empty), lambda x: x.isNotNull())
    column = F.array_sort(F.array_distinct(hits))
    if len(_COLUMN_CACHE) >= _COLUMN_CACHE_LIMIT:
        _COLUMN_CACHE.pop(next(iter(_COLUMN_CACHE)))
    _COLUMN_CACHE[key] = column
    return column


# Above this many tenants, rows reach their tenant's rules through hash buckets
# (about sqrt(T) comparisons twice) instead of one comparison per tenant.
BUCKET_DISPATCH_FROM = 64


def _tenant_flags(group: list[CompiledRule]) -> Column:
    return F.array(*[F.when(predicate(r.text), F.lit(int(r.value))) for r in group])


def _flat_case(by_tenant: dict, tpid: str, eapid: str, empty: Column) -> Column:
    cases = None
    for (t, e), group in sorted(by_tenant.items()):
        tenant = (F.col(tpid) == F.lit(t)) & (F.col(eapid) == F.lit(e))
        cases = F.when(tenant, _tenant_flags(group)) if cases is None else cases.when(tenant, _tenant_flags(group))
    return cases.otherwise(empty)


def tenant_bucket(t: int, e: int, buckets: int) -> int:
    """Bucket of a tenant, equal to :func:`tenant_bucket_column` on its row."""
    return (t * 1_000_003 + e) % buckets


def tenant_bucket_column(tpid: str, eapid: str, buckets: int) -> Column:
    return F.pmod(F.col(tpid).cast("bigint") * F.lit(1_000_003) + F.col(eapid).cast("bigint"), F.lit(buckets))


def _tenant_dispatch(by_tenant: dict, tpid: str, eapid: str, empty: Column) -> Column:
    """The row's own tenant's rule array: a flat ``CASE`` for few tenants, bucketed for many."""
    if len(by_tenant) <= BUCKET_DISPATCH_FROM:
        return _flat_case(by_tenant, tpid, eapid, empty)
    buckets = int(math.ceil(math.sqrt(len(by_tenant))))
    grouped: dict[int, dict] = defaultdict(dict)
    for (t, e), group in by_tenant.items():
        grouped[tenant_bucket(t, e, buckets)][(t, e)] = group
    bucket = tenant_bucket_column(tpid, eapid, buckets)
    outer = None
    for b, members in sorted(grouped.items()):
        inner = _flat_case(members, tpid, eapid, empty)
        outer = F.when(bucket == F.lit(b), inner) if outer is None else outer.when(bucket == F.lit(b), inner)
    return outer.otherwise(empty)


def rule_tenants(rules: list[CompiledRule]) -> list[int]:
    """Distinct tpid values that have usable rules (for pushing a filter into the scan)."""
    return sorted({r.tpid for r in rules})
