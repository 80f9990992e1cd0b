"""Plan shape: the marketing pass is one scan and one projection, filters reach the scan."""

import io
import re
from contextlib import redirect_stdout

from segmint.plans import audience, marketing


def plan_text(df):
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_marketing_pass_has_no_shuffle_and_no_python(spark, small):
    text = plan_text(marketing.marketing_membership(spark, small))
    assert "Exchange" not in text
    assert "EvalPython" not in text and "PythonUDF" not in text
    assert "EqualTo(mer_status,1)" in text
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, flags=re.MULTILINE)) == 1


def test_top_k_reports_limit_before_the_shuffle(spark, small):
    text = plan_text(audience.sampled_segment_preview(spark, small))
    head, _, _ = text.partition("Exchange")
    assert "WindowGroupLimit" in head


def test_thousand_rules_in_one_tenant(spark, small):
    """A tenant with 1,000 rules evaluates in one projection on the default heap, and exactly."""
    from collections import Counter

    from pyspark.sql import functions as F

    from segmint.operators.membership import opted_in
    from segmint.plans.marketing import marketing_membership_frame
    from segmint.sources.tables import FolderSource

    profiles = FolderSource(spark, small).read("profiles").where((F.col("tpid") == 1) & (F.col("eapid") == 0))
    rules = spark.createDataFrame(
        [(k, 1, 0, 10_000 + k, f"[test_keys] = {k % 100} AND coalesce([bookings_12m], 0) >= {k % 7}", 0)
         for k in range(1, 1001)],
        "id int, tpid int, eapid int, segment_type_id int, segment_criteria string, segment_deleted_flag int",
    )
    got = Counter((r.email_address, r.test_keys, r.segment_type_id) for r in
                  marketing_membership_frame(spark, profiles, rules).collect())
    want = Counter()
    for row in opted_in(profiles).collect():
        for k in range(1, 1001):
            if row.test_keys is not None and row.test_keys == k % 100 and (row.bookings_12m or 0) >= k % 7:
                want[(row.email_address, str(row.test_keys), str(10_000 + k))] += 1
    assert sum(want.values()) > 0
    assert got == want


def test_many_tenants_reach_their_own_rules(spark):
    """With more tenants than the flat dispatch handles, every row still meets exactly its tenant's rules."""
    from collections import Counter

    from segmint.operators.rules import BUCKET_DISPATCH_FROM
    from segmint.plans.marketing import marketing_membership_frame

    tenants = [(t, e) for t in range(1, 60) for e in (0, 7)]
    assert len(tenants) > BUCKET_DISPATCH_FROM
    profile_rows = [(t, e, "en_US", f"r{t}-{e}-{k}@example.com", k, 1, k % 5) for (t, e) in tenants for k in range(6)]
    profiles = spark.createDataFrame(
        profile_rows, "tpid int, eapid int, locale string, email_address string, test_keys int, mer_status int, x int"
    )
    rule_rows = []
    for n, (t, e) in enumerate(tenants):
        rule_rows.append((2 * n + 1, t, e, 100 + t, f"[x] >= {t % 5}", 0))
        rule_rows.append((2 * n + 2, t, e, 200 + e, f"[test_keys] = {e % 6}", 0))
    rules = spark.createDataFrame(
        rule_rows, "id int, tpid int, eapid int, segment_type_id int, segment_criteria string, segment_deleted_flag int"
    )
    got = Counter((r.email_address, r.segment_type_id) for r in marketing_membership_frame(spark, profiles, rules).collect())
    want = Counter()
    for t, e, _, email, k, _, x in profile_rows:
        if x >= t % 5:
            want[(email, str(100 + t))] += 1
        if k == e % 6:
            want[(email, str(200 + e))] += 1
    assert got == want
