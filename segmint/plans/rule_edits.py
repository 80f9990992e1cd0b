"""What an edit of a rule changes: memberships gained and lost, all edits in one pass over the snapshot.

Each distinct rule text is evaluated once per profile row.  A row belongs to a
segment if any of its rules is TRUE, so an edit adds or removes the row only
where no other rule of the segment holds it.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.operators.membership import opted_in, with_segment_ids
from segmint.operators.rules import CompiledRule, classify_rules
from segmint.session import fresh_dir, materialize
from segmint.sources.sinks import write_quarantine
from segmint.sources.tables import FolderSource, read_profiles, read_rules

SIDES = {"old_criteria": "before", "new_criteria": "after"}


def edited_texts(changes: DataFrame, rules_table: DataFrame) -> DataFrame:
    """Both texts of every edit of a live rule, as rows of a rule catalog with ``change_id`` and ``side``."""
    live = rules_table.where("segment_deleted_flag = 0 and segment_type_id <> 0").select(
        F.col("id").alias("rule_id"), "tpid", "eapid", "segment_type_id", "segment_deleted_flag"
    )
    texts = F.array(*[F.struct(F.lit(side).alias("side"), F.col(c).alias("segment_criteria")) for c, side in SIDES.items()])
    return changes.join(live, "rule_id").select("change_id", *live.columns, F.inline(texts))


def edit_effects(spark: SparkSession, profiles: DataFrame, rules_table: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(per row, changes)`` of classified edits.

    ``per row`` holds the opted-in rows with ``texts``, the numbers of the rule
    texts that are TRUE; ``changes`` has for every edit the numbers that make a
    row a member ``before`` and ``after`` it.
    """
    # Rules and edits only, as for any evaluation.
    valid = classify_rules(spark, rules_table, profiles.schema).where("status = 'valid'").collect()
    edited = edits.collect()
    numbers: dict[tuple, int] = {}

    def number(row) -> int:
        return numbers.setdefault((row.tpid, row.eapid, row.normalized_criteria), len(numbers))

    by_segment = defaultdict(list)
    for rule in valid:
        by_segment[rule.tpid, rule.eapid, rule.segment_type_id].append((rule.id, number(rule)))
    sides: dict[tuple, dict[str, list[int]]] = {}
    for edit in edited:
        segment = (edit.tpid, edit.eapid, edit.segment_type_id)
        others = [n for rule_id, n in by_segment[segment] if rule_id != edit.rule_id]
        own = [number(edit)] if edit.status == "valid" else []
        sides.setdefault((edit.change_id, *segment), {})[edit.side] = others + own
    rows = [(*key, of["before"], of["after"]) for key, of in sides.items()]
    changes = spark.createDataFrame(
        rows, "change_id long, tpid int, eapid int, segment_type_id int, before array<int>, after array<int>"
    )
    compiled = sorted(CompiledRule(tpid, eapid, n, text) for (tpid, eapid, text), n in numbers.items())
    keep = ["tpid", "eapid", "locale", "email_address", "test_keys"]
    return with_segment_ids(spark, opted_in(profiles), compiled, "texts").select(*keep, "texts"), changes


def member_changes(per_row: DataFrame, changes: DataFrame, moved_only: bool = False) -> DataFrame:
    """One row per profile row and edit whose segment holds it before or after, with both as booleans.

    With ``moved_only``, rows that an edit leaves where they are don't appear.
    A row meets only the edits that one of its TRUE texts decides; of several
    such texts the least one stands for the pair.
    """
    sides, keys = list(SIDES.values()), ["tpid", "eapid", "text"]
    one_sided = F.array_union(F.array_except("before", "after"), F.array_except("after", "before"))
    edits = changes.withColumn("deciding", one_sided if moved_only else F.array_union("before", "after"))
    # As large as the log of edits, whose texts are on the driver anyway.
    met = per_row.withColumn("text", F.explode("texts")).join(
        F.broadcast(edits.withColumn("text", F.explode("deciding"))), keys
    ).where(F.col("text") == F.array_min(F.array_intersect("texts", "deciding")))
    held = met.select(
        *per_row.drop("texts").columns, "change_id", "segment_type_id", *[F.arrays_overlap(s, "texts").alias(s) for s in sides]
    )
    return held.where("before <> after") if moved_only else held


def change_impact(spark: SparkSession, profiles: DataFrame, rules_table: DataFrame, changes: DataFrame,
                  root: str) -> DataFrame:
    """Members before and after every edit, with how many came and went.

    The memberships gained and lost are written below ``root`` with their
    ``change_id`` (``memberships/kind=gained`` and ``kind=lost``), texts that
    can't be evaluated with their reason (``quarantine``).
    """
    edits = materialize(classify_rules(spark, edited_texts(changes, rules_table), profiles.schema))
    write_quarantine(edits, f"{root}/quarantine")
    per_row, numbered = edit_effects(spark, profiles, rules_table, edits)
    # The rules are evaluated here, once for the counts and the memberships.
    per_row = materialize(per_row)
    moved = member_changes(per_row, numbered, moved_only=True).withColumn("kind", F.when(F.col("after"), "gained").otherwise("lost"))
    moved.drop("before", "after").write.partitionBy("kind").parquet(f"{root}/memberships")
    # Rows on which the same texts are TRUE change alike, so the edits are looked at once for all of them.
    alike = per_row.groupBy("tpid", "eapid", "texts").agg(F.count(F.lit(1)).alias("n"))
    held = member_changes(alike, numbered)

    def rows_with(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    before, after = F.col("before"), F.col("after")
    counts = held.groupBy("change_id").agg(
        rows_with(before).alias("rows_before"), rows_with(after).alias("rows_after"),
        rows_with(after & ~before).alias("gained"), rows_with(before & ~after).alias("lost"),
    )
    return numbered.drop("before", "after").join(counts, "change_id", "left").na.fill(
        0, ["rows_before", "rows_after", "gained", "lost"]
    )


def rule_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """For every logged edit of a live rule, its segment's members before and after on the present snapshot."""
    src = FolderSource(spark, folder)
    return change_impact(spark, read_profiles(src), read_rules(src), src.read("rule_changes"), fresh_dir(spark, "rule-edits"))
