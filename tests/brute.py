"""Brute-force evaluation: one Spark filter per rule, assembled in Python."""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import reduce

from pyspark.sql import functions as F

from segmint.operators.membership import opted_in
from segmint.operators.rules import classify_rules, usable_rules
from segmint.session import rule_semantics


def rule_hits(spark, rows, rules_table, value="segment_type_id", chunk=60):
    """Set of (row id, value) for every valid rule that is TRUE on a row of its tenant."""
    valid = usable_rules(classify_rules(spark, rules_table, rows.schema)).collect()
    hits = set()
    for start in range(0, len(valid), chunk):
        with rule_semantics(spark):
            parts = [
                rows.where(
                    (F.col("tpid") == r.tpid) & (F.col("eapid") == r.eapid)
                    & F.expr("(\n" + r.normalized_criteria + "\n)")
                ).select("_row", F.lit(int(r[value])).alias("v"))
                for r in valid[start:start + chunk]
            ]
            union = reduce(lambda a, b: a.unionAll(b), parts)
        hits |= {(x._row, x.v) for x in union.collect()}
    return valid, hits


def numbered(profiles, marketing=True):
    base = opted_in(profiles) if marketing else profiles
    return base.withColumn("_row", F.monotonically_increasing_id()).checkpoint()


def expected_memberships(spark, profiles, rules_table, marketing=True):
    rows = numbered(profiles, marketing)
    _, hits = rule_hits(spark, rows, rules_table)
    per_row = defaultdict(set)
    for row_id, sid in hits:
        per_row[row_id].add(sid)
    out = Counter()
    for row in rows.collect():
        ids = sorted(per_row.get(row._row, ()))
        concat = "#".join(str(i) for i in ids)
        locale = row.locale.strip(" ").lower() if row.locale is not None else None
        test_keys = str(row.test_keys) if row.test_keys is not None else None
        for sid in ids:
            out[(str(row.tpid), str(row.eapid), locale, row.email_address, test_keys, str(sid), concat)] += 1
    return out


def as_counter(df):
    return Counter(tuple(r) for r in df.collect())
