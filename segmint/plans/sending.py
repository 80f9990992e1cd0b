"""What marketing campaigns send: the modules each recipient gets, and how often campaigns reach them.

Profile rows carry their segments as a set.  The campaign catalog is compared
with that set where the row lies, so a segment that holds a third of all
recipients needs no shuffle by segment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.functions.locale import normalized_locale
from segmint.operators.campaigns import campaign_links, live_rule_segments, published
from segmint.operators.membership import SEGMENT_IDS
from segmint.plans.marketing import marketing_sets
from segmint.plans.profiles import recipient_key
from segmint.session import BROADCAST_MAX_ROWS
from segmint.settings import LOYALTY_PROGRAM
from segmint.sources.tables import FolderSource, load_catalog

PERIOD = (dt.date(2024, 1, 15), dt.date(2024, 1, 31))
# Contacts within so many days count together.
PRESSURE_DAYS = 7
AUDIENCE = ["tpid", "eapid", "locale"]


def campaign_content(catalog: dict[str, DataFrame], first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Per published marketing campaign launching from ``first`` to ``last``: segments and the module each gets.

    Statements of the loyalty program aren't marketing.  Without dates, every
    campaign with a launch date counts.
    """
    campaigns = published(catalog["campaigns"]).where((F.col("program_type") != LOYALTY_PROGRAM) & F.col("LaunchDate").isNotNull())
    if first:
        campaigns = campaigns.where(F.col("LaunchDate") >= F.lit(first))
    if last:
        campaigns = campaigns.where(F.col("LaunchDate") <= F.lit(last))
    links = campaign_links(campaigns, catalog["templates"], catalog["segment_modules"], catalog["modules"])
    return links.join(live_rule_segments(catalog["rules"]), ["tpid", "eapid", "segment_type_id"], "left_semi").select(
        "campaign_id", "tpid", "eapid", F.col("LaunchDate").alias("launch_date"),
        normalized_locale(F.col("locale")).alias("locale"), "placement_type", "module_type_id", "segment_type_id",
    ).distinct()


def deliveries(sets: DataFrame, content: DataFrame, item: list[str]) -> DataFrame:
    """One row per profile row and ``item`` of the content that one of its segments gets.

    ``sets`` has a set of segment ids per profile row, and the result its other
    columns, those of ``item``, and ``segments``, the ids that matter.
    """
    small = content.limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS
    items = content.groupBy(*AUDIENCE, *item).agg(F.collect_set("segment_type_id").alias("segments"))
    offers = items.groupBy(*AUDIENCE).agg(F.collect_list(F.struct(*item, "segments")).alias("offers"))
    rows = sets.withColumn("locale", normalized_locale(F.col("locale"))).where(F.size(SEGMENT_IDS) > 0)
    found = F.transform("offers", lambda o: o.withField("segments", F.array_intersect(o["segments"], F.col(SEGMENT_IDS))))
    joined = rows.join(F.broadcast(offers) if small else offers, AUDIENCE).withColumn("found", found)
    return joined.select(
        *[c for c in sets.columns if c != SEGMENT_IDS], F.inline(F.filter("found", lambda o: F.size(o["segments"]) > 0))
    )


def send_list(sets: DataFrame, content: DataFrame) -> DataFrame:
    """Which recipient gets which module of which campaign, with the segments that bring it."""
    found = deliveries(
        sets.where("email_address is not null"), content, ["campaign_id", "launch_date", "placement_type", "module_type_id"]
    )
    key = ["campaign_id", "tpid", "eapid", "launch_date", "email_address", "placement_type", "module_type_id"]
    return found.groupBy(*key).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("segments")))).alias("segment_ids")
    )


def contact_pressure(sets: DataFrame, content: DataFrame, days: int = PRESSURE_DAYS) -> DataFrame:
    """Campaigns per recipient: all of them, the most within ``days`` successive days, and when that first begins.

    Spellings of an address that differ in case or outer white space are one recipient.
    """
    keyed = sets.withColumn("email_key", recipient_key(F.col("email_address"))).drop("email_address").where("email_key is not null")
    contacts = deliveries(keyed, content, ["campaign_id", "launch_date"]).groupBy("tpid", "eapid", "email_key").agg(
        # At most one entry per campaign of the tenant.
        F.collect_set(F.struct("launch_date", "campaign_id")).alias("contacts")
    )
    dates = contacts.withColumn("dates", F.transform("contacts", lambda c: c["launch_date"]))

    def following(day):
        return F.size(F.filter("dates", lambda d: d.between(day, F.date_add(day, days - 1))))

    # The greatest number first, then the earliest day.
    peak = F.array_max(F.transform("dates", lambda day: F.struct(following(day).alias("n"), (-F.unix_date(day)).alias("day"))))
    return dates.withColumn("peak", peak).select(
        "tpid", "eapid", "email_key", F.size("dates").cast("long").alias("campaigns"),
        F.col("peak.n").cast("long").alias("peak"), F.date_from_unix_date(-F.col("peak.day")).alias("peak_from"),
    )


def recipients(spark: SparkSession, folder: str) -> DataFrame:
    return marketing_sets(spark, folder).select(*AUDIENCE, "email_address", SEGMENT_IDS)


def campaign_send_list(spark: SparkSession, folder: str) -> DataFrame:
    """The modules that marketing campaigns launching from 2024-01-15 to 2024-01-31 send to each recipient."""
    content = campaign_content(load_catalog(FolderSource(spark, folder), drop_id=False), *PERIOD)
    return send_list(recipients(spark, folder), content).select(
        "campaign_id", "tpid", "eapid", "launch_date", "email_address", "placement_type", "module_type_id", "segment_ids"
    )


def campaign_contact_pressure(spark: SparkSession, folder: str) -> DataFrame:
    """How many marketing campaigns reach each recipient, in all and within any seven days."""
    return contact_pressure(recipients(spark, folder), campaign_content(load_catalog(FolderSource(spark, folder), drop_id=False)))
