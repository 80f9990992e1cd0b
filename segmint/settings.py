"""Run settings and the fixed vocabulary of the rule and campaign catalog."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Rule text containing any of these substrings (case-sensitive) is never
# evaluated: the attribute lives only in the loyalty snapshot.
BLOCKED_TERMS: tuple[str, ...] = ("point_balance_available",)

# Column aliases used by rule authors, as (name in rule text, snapshot column).
RULE_ALIASES: tuple[tuple[str, str], ...] = (("member_tier_id", "e_member_tier_id"),)

# Program type of the monthly loyalty statement campaign.
LOYALTY_PROGRAM = "REWARDS_MONTHLY_STATEMENT"

# Campaign statuses that count as published, compared exactly.
PUBLISHED_STATUSES: tuple[str, ...] = ("active published", "test published")

# Source names the run log uses for snapshot loads and the two passes.
ETL_SOURCE = "ETL"
MARKETING_SOURCE = "audience_membership"
LOYALTY_SOURCE = "audience_membership_loyalty"

# Time zones: audit and run-log times are US Pacific wall clock; output folders
# are dated in India time.
PACIFIC_ZONE = "America/Los_Angeles"
INDIA_ZONE = "Asia/Kolkata"

# Pacific hour after which the campaign launch date is taken from India time.
LAUNCH_CUTOFF_HOUR = 20

# The catalog tables by role.  A name may hold ``{environment}``, for catalogs
# that keep each environment in tables or databases of its own.
CATALOG_TABLES: dict[str, str] = {
    "rules": "segment_definitions",
    "campaigns": "campaign_definitions",
    "templates": "template_definitions",
    "segment_modules": "segment_module_links",
    "modules": "module_definitions",
}


@dataclass(frozen=True)
class RunSettings:
    """Everything one run needs besides the data.

    ``tenant`` is ``(tpid, eapid)``; when ``None`` the run takes the only tenant
    found among opted-in rows and fails if there are zero or several.
    ``run_instant`` is a UTC instant from which the output date (India) and the
    launch date (Pacific with an evening cut-over) are derived, unless
    ``output_date`` or ``launch_date`` are given explicitly.  ``environment``
    is part of every output path, and picks the catalog where the names in
    ``catalog_tables`` hold ``{environment}``.
    """

    locale: str = "en_us"
    environment: str = "prod"
    brand: str = "Brand North"
    tenant: tuple[int, int] | None = None
    run_instant: dt.datetime | None = None
    output_date: dt.date | None = None
    input_date: dt.date | None = None
    launch_date: dt.date | None = None
    output_root: str | None = None
    loyalty_output_root: str | None = None
    audit_root: str | None = None
    quarantine_root: str | None = None
    marketing_snapshot: str | None = None
    loyalty_snapshot: str | None = None
    snapshot_root: str | None = None
    program_type: str = LOYALTY_PROGRAM
    published_statuses: tuple[str, ...] = PUBLISHED_STATUSES
    blocked_terms: tuple[str, ...] = BLOCKED_TERMS
    aliases: tuple[tuple[str, str], ...] = field(default=RULE_ALIASES)
    catalog_tables: dict[str, str] = field(default_factory=lambda: dict(CATALOG_TABLES))

    def rule_texts(self) -> dict[str, tuple]:
        """How rule texts are read, as options of rule classification."""
        return {"blocked_terms": self.blocked_terms, "aliases": self.aliases}

    def catalog_names(self) -> dict[str, str]:
        """The catalog tables of this run's environment, by role."""
        return {role: name.format(environment=self.environment) for role, name in self.catalog_tables.items()}

    def instant(self) -> dt.datetime:
        if self.run_instant is not None:
            return self.run_instant.astimezone(dt.timezone.utc)
        return dt.datetime.now(dt.timezone.utc)
