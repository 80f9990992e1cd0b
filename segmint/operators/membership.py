"""Evaluating rules over a snapshot and shaping the membership rows."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.functions.locale import normalized_locale
from segmint.functions.segment_strings import encode_set
from segmint.operators.rules import CompiledRule, matched_values
from segmint.session import broadcast_if_small, materialize, rule_semantics

SEGMENT_IDS = "segment_ids"
# The set as places of its segments among those of the tenant.
BITS = "bits"
# What a membership row takes from its profile row.
MEMBER_COLUMNS = ["tpid", "eapid", "locale", "email_address", "test_keys"]


def opted_in(profiles: DataFrame) -> DataFrame:
    """Marketing consent: rows with ``mer_status = 1`` (NULL is not consent)."""
    return profiles.where(F.col("mer_status") == 1)


def with_segment_ids(spark: SparkSession, profiles: DataFrame, rules: list[CompiledRule],
                     name: str = SEGMENT_IDS) -> DataFrame:
    """Add the row's segment set (``array<int>``, ascending, possibly empty).

    Every row is evaluated on its own in a single projection: no join, no
    shuffle and no Python between the scan and whatever consumes the set.
    The rule semantics are set on the session that owns ``profiles`` (inside a
    streaming batch that is the stream's own session).
    """
    with rule_semantics(profiles.sparkSession):
        return profiles.withColumn(name, matched_values(rules))


def explode_memberships(with_ids: DataFrame, keep: list[str], name: str = SEGMENT_IDS) -> DataFrame:
    """One row per (row, matched id), carrying ``keep`` columns and the encoded set.

    The '#' string is computed in its own projection, once per profile row,
    before the projection that holds the generator; written together, the
    optimizer folds the set expression into both and evaluates the rules
    twice.  ``explode_outer`` followed by a NULL filter keeps Catalyst from
    inferring a ``size > 0`` filter that would copy the rules below the
    projection.
    """
    encoded = with_ids.select(*keep, name, encode_set(F.col(name)).alias("segment_type_id_concat"))
    exploded = encoded.select(*keep, "segment_type_id_concat", F.explode_outer(name).alias("segment_type_id"))
    return exploded.where(F.col("segment_type_id").isNotNull())


def membership_projection(exploded: DataFrame, tpid=None, eapid=None, locale=None, extra: tuple[str, ...] = ()) -> DataFrame:
    """The seven string columns of a membership table, then the ``extra`` columns as they are.

    Tenant and locale default to the row's own values (locale trimmed and
    lower-cased); a run can stamp its own constants instead.
    """
    tpid_col = F.lit(str(tpid)) if tpid is not None else F.col("tpid").cast("string")
    eapid_col = F.lit(str(eapid)) if eapid is not None else F.col("eapid").cast("string")
    locale_col = F.lit(locale) if locale is not None else normalized_locale(F.col("locale"))
    return exploded.select(
        tpid_col.alias("tpid"),
        eapid_col.alias("eapid"),
        locale_col.alias("locale"),
        F.col("email_address").cast("string").alias("email_address"),
        F.col("test_keys").cast("string").alias("test_keys"),
        F.col("segment_type_id").cast("string").alias("segment_type_id"),
        F.col("segment_type_id_concat"),
        *extra,
    )


def memberships(spark: SparkSession, profiles: DataFrame, rules: list[CompiledRule],
                tpid=None, eapid=None, locale=None, extra: tuple[str, ...] = ()) -> DataFrame:
    """Membership rows of ``profiles`` against ``rules``, with ``extra`` columns of the profiles."""
    with_ids = with_segment_ids(spark, profiles, rules)
    exploded = explode_memberships(with_ids, [*MEMBER_COLUMNS, *extra])
    return membership_projection(exploded, tpid, eapid, locale, extra)


def folded(sets: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Memberships in short form: one row per profile row that is in any segment, with its set.

    A membership row repeats the whole set as text, so rows are some ten times
    larger in all once unfolded.  Shuffle and stage this form and call
    :func:`unfolded` last.  The set goes through a generator, as a plain filter
    on its size would make the optimizer evaluate the rules twice.
    """
    keep = [*MEMBER_COLUMNS, *extra]
    rows = sets.withColumn("locale", normalized_locale(F.col("locale"))).select(*keep, SEGMENT_IDS)
    held = F.explode_outer(F.when(F.size(SEGMENT_IDS) > 0, F.array(SEGMENT_IDS)))
    return rows.select(*keep, held.alias(SEGMENT_IDS)).where(F.col(SEGMENT_IDS).isNotNull())


def unfolded(rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The membership rows behind :func:`folded` ones."""
    return membership_projection(explode_memberships(rows, [*MEMBER_COLUMNS, *extra]), extra=extra)


def recipient_sets(membership_rows: DataFrame) -> DataFrame:
    """Per (tpid, eapid, email_address) the set of segment ids, from membership-shaped rows.

    ``collect_set`` de-duplicates inside each task before the shuffle, and a
    set holds at most one entry per segment of the tenant, so no group grows
    with the number of profile rows behind it.
    """
    pairs = membership_rows.where(F.col("email_address").isNotNull()).select(
        F.col("tpid").cast("int").alias("tpid"),
        F.col("eapid").cast("int").alias("eapid"),
        "email_address",
        F.col("segment_type_id").cast("int").alias("segment_type_id"),
    )
    return pairs.groupBy("tpid", "eapid", "email_address").agg(
        F.array_sort(F.collect_set("segment_type_id")).alias("ids")
    )


def recipient_sets_of_rows(spark: SparkSession, profiles: DataFrame, rules: list[CompiledRule]) -> DataFrame:
    """The sets of :func:`recipient_sets`, straight from profile rows and without a row per membership.

    Each segment has its own bit among those of its tenant.  The matches of a
    profile row fill a few whole numbers (64 segments each), which are combined
    per recipient before and after the shuffle and turned back into ids at the
    end.  A recipient with many rows, even a third of all, is one row per task.
    """
    numbered, segments = numbered_segments(rules)
    return combined_sets(spark, with_segment_ids(spark, profiles, numbered, BITS), segments)


def numbered_segments(rules: list[CompiledRule]) -> tuple[list[CompiledRule], dict[tuple[int, int], list[int]]]:
    """Rules that give a segment's place instead of its id, and the ids of every tenant in that order."""
    segments: dict[tuple[int, int], list[int]] = {}
    for tenant, value in sorted({((r.tpid, r.eapid), int(r.value)) for r in rules}):
        segments.setdefault(tenant, []).append(value)
    bit = {(tenant, value): i for tenant, values in segments.items() for i, value in enumerate(values)}
    return [replace(r, value=bit[(r.tpid, r.eapid), int(r.value)]) for r in rules], segments


def known_segments(spark: SparkSession, segments: dict[tuple[int, int], list[int]]) -> DataFrame:
    rows = [(*tenant, values) for tenant, values in segments.items()]
    return broadcast_if_small(spark.createDataFrame(rows, "tpid int, eapid int, known array<int>"))


def combined_sets(spark: SparkSession, profiles: DataFrame, segments: dict[tuple[int, int], list[int]]) -> DataFrame:
    """``(tpid, eapid, email_address, ids)`` of profile rows with BITS, one row per recipient in any segment."""
    words = [f"word_{k}" for k in range(-(-max(map(len, segments.values()), default=1) // 64))]

    keys = ["tpid", "eapid", "email_address"]
    rows = profiles.where(F.col("email_address").isNotNull()).select(*keys, BITS)
    filled = rows.select(*keys, *[
        F.expr(f"aggregate(bits, 0L, (word, b) -> word | if(b div 64 = {k}, shiftleft(1L, b % 64), 0L))").alias(word)
        for k, word in enumerate(words)
    ])
    combined = filled.groupBy(*keys).agg(*[F.bit_or(word).alias(word) for word in words])
    ids = F.concat(*[
        F.expr(f"filter(slice(known, {64 * k + 1}, 64), (id, i) -> getbit({word}, i) = 1)") for k, word in enumerate(words)
    ])
    return (
        combined.where(" or ".join(f"{word} <> 0" for word in words)).join(known_segments(spark, segments), ["tpid", "eapid"])
        .select("tpid", "eapid", F.col("email_address").cast("string").alias("email_address"), ids.alias("ids"))
    )


def sizes_of_sets(spark: SparkSession, sets: DataFrame) -> DataFrame:
    """Membership rows and distinct recipients per segment, from sets that stand for ``rows`` profile rows each.

    ``sets`` is read twice, so it should be a written table.  Recipients are
    combined before they are told apart by segment: a task then holds one
    short entry for each instead of one for each of its segments.
    """
    tenant, segment = ["tpid", "eapid"], ["tpid", "eapid", "segment_type_id"]
    rows = materialize(
        sets.select(*tenant, F.explode(SEGMENT_IDS).alias("segment_type_id"), "rows").groupBy(*segment)
        .agg(F.sum("rows").cast("bigint").alias("rows"))
    )
    segments: dict[tuple[int, int], list[int]] = {}
    for r in rows.orderBy(*segment).collect():  # one row per segment
        segments.setdefault((r.tpid, r.eapid), []).append(r.segment_type_id)
    places = F.transform(SEGMENT_IDS, lambda value: (F.array_position("known", value) - 1).cast("int"))
    placed = sets.join(known_segments(spark, segments), tenant).withColumn(BITS, places)
    recipients = combined_sets(spark, placed, segments).select(*tenant, F.explode("ids").alias("segment_type_id"))
    counts = recipients.groupBy(*segment).agg(F.count(F.lit(1)).alias("recipients"))
    return rows.join(counts, segment, "left").select(*segment, "rows", F.coalesce("recipients", F.lit(0)).alias("recipients"))


def merge_sets(left: DataFrame, right: DataFrame, keys: list[str],
               left_ids: str = "ids", right_ids: str = "ids") -> DataFrame:
    """Keep every left key and union its set with the right side's (a missing right set adds nothing)."""
    r = right.select(*keys, F.col(right_ids).alias("_right_ids"))
    joined = left.join(r, keys, "left")
    union = F.array_sort(F.array_union(F.col(left_ids), F.coalesce(F.col("_right_ids"), F.array().cast("array<int>"))))
    return joined.withColumn("merged_ids", union).drop("_right_ids")
