"""Queries with an expected-result SQL statement agree with DuckDB on the same Parquet tables."""

import pytest
from oracle import assert_same

from segmint.plans import backfill, control, loyalty, profiles, steps

CASES = {
    "opt_in_rates": (profiles.opt_in_rates, profiles.OPT_IN_RATES_SQL),
    "consent_conflicts": (profiles.consent_conflicts, profiles.CONSENT_CONFLICTS_SQL),
    "duplicate_recipients": (profiles.duplicate_recipients, profiles.DUPLICATE_RECIPIENTS_SQL),
    "profile_quality_report": (profiles.profile_quality_report, profiles.PROFILE_QUALITY_REPORT_SQL),
    "snapshot_freshness": (profiles.snapshot_freshness, profiles.SNAPSHOT_FRESHNESS_SQL),
    "profile_snapshot_load": (profiles.profile_snapshot_load, profiles.PROFILE_SNAPSHOT_LOAD_SQL),
    "zoned_run_dates": (profiles.zoned_run_dates, profiles.ZONED_RUN_DATES_SQL),
    "locale_parsing": (profiles.locale_parsing, profiles.LOCALE_PARSING_SQL),
    "process_lookup": (control.process_lookup, control.PROCESS_LOOKUP_SQL),
    "snapshot_resolution": (control.snapshot_resolution, control.SNAPSHOT_RESOLUTION_SQL),
    "run_history_summary": (control.run_history_summary, control.RUN_HISTORY_SUMMARY_SQL),
    "dedupe_segment_string": (control.dedupe_segment_string, control.DEDUPE_SEGMENT_STRING_SQL),
    "clean_segment_string": (control.clean_segment_string, control.CLEAN_SEGMENT_STRING_SQL),
    "campaign_rule_reach": (loyalty.campaign_rule_reach, loyalty.CAMPAIGN_RULE_REACH_SQL),
    "loyalty_gate_calendar": (loyalty.loyalty_gate_calendar, loyalty.LOYALTY_GATE_CALENDAR_SQL),
    "campaign_catalog_integrity": (loyalty.campaign_catalog_integrity, loyalty.CAMPAIGN_CATALOG_INTEGRITY_SQL),
    "active_rules": (steps.active_rules, steps.ACTIVE_RULES_SQL),
    "supported_rules": (steps.supported_rules, steps.SUPPORTED_RULES_SQL),
    "due_campaigns": (steps.due_campaigns, steps.DUE_CAMPAIGNS_SQL),
    "campaign_gate": (steps.campaign_gate, steps.CAMPAIGN_GATE_SQL),
    "latest_etl_job": (steps.latest_etl_job, steps.LATEST_ETL_JOB_SQL),
    "latest_completed_run": (steps.latest_completed_run, steps.LATEST_COMPLETED_RUN_SQL),
    "distinct_segments": (steps.distinct_segments, loyalty.DISTINCT_SEGMENTS_SQL),
    "campaign_rules": (steps.campaign_rules, loyalty.CAMPAIGN_RULES_SQL),
    "run_input_lineage": (backfill.run_input_lineage, backfill.RUN_INPUT_LINEAGE_SQL),
    "live_segments": (steps.live_segments, steps.LIVE_SEGMENTS_SQL),
}


@pytest.mark.parametrize("which", ["medium", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_expected_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    job, sql = CASES[name]
    assert_same(job(spark, folder), folder, sql)
