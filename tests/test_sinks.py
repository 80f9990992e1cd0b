"""Membership writers replace only the folders of their own run."""

import os

from segmint.sources.sinks import write_membership, write_membership_by_locale

COLUMNS = "tpid string, eapid string, locale string, email_address string, test_keys string, " \
          "segment_type_id string, segment_type_id_concat string"


def rows(spark, locale, n, tag):
    return spark.createDataFrame(
        [("1", "0", locale, f"{tag}{i}@example.com", str(i), "101", "101") for i in range(n)], COLUMNS
    )


def test_every_locale_gets_its_own_folder_again(spark, scratch):
    """A rerun in which a locale lost all its rows leaves none of the earlier ones; other dates stay."""
    root = os.path.join(scratch, "membership")
    both = rows(spark, "en_us", 3, "a").unionByName(rows(spark, "fr_fr", 2, "b"))
    locales = ["en_us", "fr_fr"]
    assert write_membership_by_locale(both, root, "prod", "2024-01-14", locales) == {"en_us": 3, "fr_fr": 2}
    assert write_membership_by_locale(both, root, "prod", "2024-01-15", locales) == {"en_us": 3, "fr_fr": 2}
    again = write_membership_by_locale(rows(spark, "en_us", 4, "c"), root, "prod", "2024-01-15", locales)
    assert again == {"en_us": 4, "fr_fr": 0}

    def emails(path):
        return {r.email_address[0] for r in spark.read.parquet(os.path.join(root, path)).collect()}

    assert emails("US/en_us/prod/2024-01-15") == {"c"}
    assert emails("FR/fr_fr/prod/2024-01-15") == set()
    assert emails("FR/fr_fr/prod/2024-01-14") == {"b"}


def test_a_locale_that_cannot_be_written_leaves_the_others(spark, scratch):
    root = os.path.join(scratch, "membership")
    os.makedirs(os.path.join(root, "FR"))
    with open(os.path.join(root, "FR", "fr_fr"), "w"):
        pass  # a file where the locale's folder should be
    both = rows(spark, "en_us", 3, "a").unionByName(rows(spark, "fr_fr", 2, "b"))
    written = write_membership_by_locale(both, root, "prod", "2024-01-15", ["fr_fr", "en_us"])
    assert isinstance(written["fr_fr"], Exception) and written["en_us"] == 3


def test_leaf_write_replaces_the_folder_and_counts_rows(spark, scratch):
    leaf = os.path.join(scratch, "US", "en_us", "prod", "2024-01-15")
    assert write_membership(rows(spark, "en_us", 5, "a"), leaf) == 5
    assert write_membership(rows(spark, "en_us", 2, "b"), leaf) == 2
    assert sorted(r.email_address for r in spark.read.parquet(leaf).collect()) == ["b0@example.com", "b1@example.com"]
    assert write_membership(rows(spark, "en_us", 0, "c"), leaf) == 0
    assert spark.read.parquet(leaf).count() == 0
