"""Small invented tables for the golden case: six recipients, twelve rules, a campaign chain."""

from __future__ import annotations

import datetime as dt

PROFILE_SCHEMA = (
    "tpid int, eapid int, locale string, email_address string, test_keys int, mer_status int, "
    "e_member_tier_id int, balance int, market string"
)

# Invented recipients; 'balance' and 'market' are attributes made up for the test.
PROFILES = [
    (1, 0, "en_US", "a@example.com", 11, 1, 2, 8000, "BUILDING"),
    (1, 0, "en_US", "b@example.com", 12, 1, None, 100, "MACHINERY"),
    (1, 0, "en_US", "c@example.com", 13, 1, 1, 250, "AUTOMOBILE"),
    (1, 0, "en_US", "d@example.com", 14, 1, 1, 1000, "FURNITURE"),
    (1, 0, "en_US", "e@example.com", 15, 0, 3, 9000, "BUILDING"),
    (1, 0, "en_US", "f@example.com", None, 1, 3, -50, "HOUSEHOLD"),
]

RULE_SCHEMA = "id int, tpid int, eapid int, segment_type_id int, segment_criteria string, segment_deleted_flag int"

RULES = [
    (1, 1, 0, 101, "[market] = 'BUILDING'", 0),
    (2, 1, 0, 102, "[balance] > 7500", 0),
    (3, 1, 0, 103, "[member_tier_id] IN (2, 3) AND [balance] >= 0", 0),
    (4, 1, 0, 104, "[member_tier_id] <> 1", 0),
    (5, 1, 0, 105, "[point_balance_available] > 500", 0),
    (6, 1, 0, 106, "[balance] < 0", 1),
    (7, 2, 0, 107, "1 = 1", 0),
    (8, 1, 0, 108, "[market] LIKE 'AUTO%'", 0),
    (9, 1, 0, 108, "[balance] BETWEEN 0 AND 500", 0),
    (10, 1, 0, 0, "1 = 1", 0),
    (11, 1, 0, 109, "1 = 0", 0),
    (12, 1, 0, 99, "[member_tier_id] IS NULL AND [market] = 'MACHINERY'", 0),
]

EXPECTED_MARKETING = [
    ("a@example.com", "11", "101", "101#102#103#104"),
    ("a@example.com", "11", "102", "101#102#103#104"),
    ("a@example.com", "11", "103", "101#102#103#104"),
    ("a@example.com", "11", "104", "101#102#103#104"),
    ("b@example.com", "12", "99", "99#108"),
    ("b@example.com", "12", "108", "99#108"),
    ("c@example.com", "13", "108", "108"),
    ("f@example.com", None, "104", "104"),
]

PROGRAM = "LOYALTY_STATEMENT"
LAUNCH = dt.date(2024, 1, 15)

CAMPAIGN_SCHEMA = (
    "id int, tpid int, eapid int, program_type string, LaunchDate date, template_id int, locale string, "
    "channel string, status string"
)
CAMPAIGNS = [
    (1, 1, 0, PROGRAM, LAUNCH, 1, "en_US", "email", "active published"),
    (2, 1, 0, PROGRAM, LAUNCH, 2, "en_US", "email", "test published"),
    (3, 1, 0, PROGRAM, LAUNCH, 3, "en_US", "email", "draft"),
    (4, 1, 0, PROGRAM, LAUNCH, 4, "en_US", "email", "active published"),
    (5, 1, 0, "NEWSLETTER", LAUNCH, 3, "en_US", "email", "active published"),
    (6, 1, 0, PROGRAM, dt.date(2024, 1, 16), 3, "en_US", "email", "draft"),
]
TEMPLATE_SCHEMA = "id int, template_id int, segment_module_map_id int, placement_type string, template_deleted_flag int"
TEMPLATES = [(1, 1, 10, "hero", 0), (2, 2, 20, "hero", 0), (3, 3, 30, "hero", 0), (4, 4, 30, "hero", 1)]
LINK_SCHEMA = "id int, segment_module_map_id int, segment_type_id int, module_type_id int, seg_mod_deleted_flag int"
LINKS = [
    (1, 10, 101, 7, 0),
    (2, 10, 102, 7, 1),
    (3, 10, 103, 8, 0),
    (4, 10, 106, 7, 0),
    (5, 20, 101, 7, 0),
    (6, 20, 108, 7, 0),
    (7, 30, 104, 7, 0),
]
MODULE_SCHEMA = "id int, locale string, module_type_id int, tpid int, eapid int, placement_type string, channel string"
MODULES = [(1, "en_US", 7, 1, 0, "hero", "email"), (2, "en_US", 8, 1, 0, "footer", "email")]

EXPECTED_LOYALTY = [
    ("a@example.com", "11", "101", "101"),
    ("b@example.com", "12", "108", "108"),
    ("c@example.com", "13", "108", "108"),
    ("e@example.com", "15", "101", "101"),
]


def frames(spark):
    return {
        "profiles": spark.createDataFrame(PROFILES, PROFILE_SCHEMA),
        "rules": spark.createDataFrame(RULES, RULE_SCHEMA),
        "campaigns": spark.createDataFrame(CAMPAIGNS, CAMPAIGN_SCHEMA),
        "templates": spark.createDataFrame(TEMPLATES, TEMPLATE_SCHEMA),
        "segment_modules": spark.createDataFrame(LINKS, LINK_SCHEMA),
        "modules": spark.createDataFrame(MODULES, MODULE_SCHEMA),
    }
