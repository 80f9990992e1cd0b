"""What depends on each snapshot column: rules, segments, campaigns and memberships.

To be read before the snapshot load drops or renames a column.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.operators.campaigns import campaign_segments, published
from segmint.operators.membership import opted_in, with_segment_ids
from segmint.operators.rules import CompiledRule, classify_rules
from segmint.session import materialize
from segmint.sources.tables import FolderSource, load_catalog, read_profiles

SEGMENT = ["tpid", "eapid", "segment_type_id"]
# String literals in either kind of quotes.
LITERAL = r"""(?s)'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+\""""


def names_in(text: Column) -> Column:
    """The distinct words of a predicate outside its string literals, in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(F.regexp_replace(text, LITERAL, " ")), F.lit(r"\w+"), 0))


def rules_with_columns(spark: SparkSession, profiles: DataFrame, rules_table: DataFrame) -> DataFrame:
    """Valid rules with ``used``, the lower-case names of the snapshot columns that they test."""
    columns = F.array(*[F.lit(c.lower()) for c in profiles.columns])
    valid = classify_rules(spark, rules_table, profiles.schema).where("status = 'valid'")
    return valid.select("id", *SEGMENT, "normalized_criteria", F.array_intersect(names_in(F.col("normalized_criteria")), columns).alias("used"))


def lost_memberships(spark: SparkSession, profiles: DataFrame, rules: DataFrame) -> DataFrame:
    """``(name, lost_rows)``: memberships that only rules with that column hold.

    For a segment these are the rows on which any of its rules is TRUE, less
    those on which any rule without the column is.  Each such set of rules
    becomes one predicate, so a single scan with a partial count answers all
    columns.  Most segments have one rule and need one predicate.
    """
    by_segment: dict[tuple, dict[str, list[str]]] = defaultdict(dict)
    for rule in rules.collect():  # the rule catalog, as for any evaluation
        by_segment[rule.tpid, rule.eapid, rule.segment_type_id][rule.normalized_criteria] = rule.used
    numbers: dict[tuple, int] = {}
    terms = []
    for (tpid, eapid, _), texts in by_segment.items():
        for name in sorted({name for used in texts.values() for name in used}):
            others = [text for text, used in texts.items() if name not in used]
            for some, sign in ((list(texts), 1), (others, -1)):
                if some:
                    terms.append((numbers.setdefault((tpid, eapid, *sorted(some)), len(numbers)), name, sign))
    compiled = sorted(
        CompiledRule(tpid, eapid, n, " OR ".join(f"(\n{text}\n)" for text in texts)) for (tpid, eapid, *texts), n in numbers.items()
    )
    held = with_segment_ids(spark, opted_in(profiles), compiled, "sets").select("sets")
    counts = held.select(F.explode_outer("sets").alias("n")).where("n is not null").groupBy("n").agg(F.count(F.lit(1)).alias("rows"))
    return spark.createDataFrame(terms, "n int, name string, sign int").join(counts, "n").groupBy("name").agg(
        F.sum(F.col("sign") * F.col("rows")).alias("lost_rows")
    )


def column_impact(spark: SparkSession, profiles: DataFrame, catalog: dict[str, DataFrame]) -> DataFrame:
    """One row per column of ``profiles`` with what depends on it; zeros where nothing does."""
    rules = materialize(rules_with_columns(spark, profiles, catalog["rules"]))
    uses = rules.select("id", *SEGMENT, F.explode("used").alias("name"))
    tested = uses.groupBy("name").agg(
        F.count(F.lit(1)).alias("rules"), F.count_distinct(*SEGMENT).alias("segments")
    )
    reached = campaign_segments(
        published(catalog["campaigns"]), catalog["templates"], catalog["segment_modules"], catalog["modules"], catalog["rules"]
    )
    campaigns = reached.join(uses.select(*SEGMENT, "name").distinct(), SEGMENT).groupBy("name").agg(
        F.count_distinct("campaign_id").alias("campaigns")
    )
    columns = spark.createDataFrame([(c, c.lower()) for c in profiles.columns], "column_name string, name string")
    counts = ["rules", "segments", "campaigns", "lost_rows"]
    return (
        columns.join(tested, "name", "left").join(campaigns, "name", "left")
        .join(lost_memberships(spark, profiles, rules), "name", "left")
        .select("column_name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])
    )


def snapshot_column_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Rules, segments and campaigns that depend on each column of the marketing snapshot, and memberships lost without it."""
    src = FolderSource(spark, folder)
    return column_impact(spark, read_profiles(src), load_catalog(src, drop_id=False))
