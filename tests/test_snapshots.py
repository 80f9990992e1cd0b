"""Snapshots that differ or are damaged: each is judged by itself."""

import glob
import os
from collections import Counter

from pyspark.sql import functions as F

from segmint.functions.locale import normalized_locale
from segmint.plans.marketing import marketing_membership_frame
from segmint.plans.snapshots import run_snapshots
from segmint.sources.sinks import run_folder
from segmint.sources.tables import FolderSource

DATE = "2024-01-15"


def test_one_bad_snapshot_fails_alone(spark, odd, scratch):
    src = FolderSource(spark, odd)
    profiles, rules = src.read("profiles"), src.read("segment_definitions")
    of = {x: profiles.where(normalized_locale(F.col("locale")) == x) for x in ("en_us", "en_nz", "fr_fr", "de_de", "es_es", "it_it")}
    snapshots = {
        # Rows of another locale lie in this one too; they belong to that locale's run.
        "en_us": of["en_us"].unionByName(of["fr_fr"]),
        "en_nz": of["en_nz"].drop("is_app_user"),
        "fr_fr": of["fr_fr"].withColumn("bookings_12m", F.col("bookings_12m").cast("string")),
        "de_de": of["de_de"].drop("mer_status"),
        "es_es": of["es_es"],
        "it_it": of["it_it"],
    }
    paths = {locale: f"{scratch}/in/{locale} 1" for locale in snapshots}
    for locale, rows in snapshots.items():
        rows.coalesce(1).write.parquet(paths[locale])
    # Made-up damage: the file's end is whole, so it shows only when rows are read.
    [file] = glob.glob(f"{paths['es_es']}/part-*.parquet")
    with open(file, "r+b") as data:
        data.seek(4)
        data.write(b"\xff" * (os.path.getsize(file) // 2))
    os.remove(os.path.join(paths["es_es"], f".{os.path.basename(file)}.crc"))
    paths["pt_br"] = f"{scratch}/in/nothing"
    kept = run_folder(scratch, "es_es", "prod", DATE)
    spark.range(3).write.parquet(kept)

    found = run_snapshots(spark, paths, profiles.schema, rules, scratch, "prod", DATE, f"{scratch}/quarantine")
    assert {locale for locale, run in found.items() if run.error} == {"de_de", "es_es", "pt_br"}
    assert "mer_status" in str(found["de_de"].error) and spark.read.parquet(kept).count() == 3
    for locale in ("en_us", "en_nz", "fr_fr", "it_it"):
        alone = of[locale].drop("is_app_user") if locale == "en_nz" else of[locale]
        want = Counter(tuple(r) for r in marketing_membership_frame(spark, alone, rules).collect())
        rows = spark.read.parquet(run_folder(scratch, locale, "prod", DATE)).collect()
        assert want and Counter(tuple(r) for r in rows) == want
        assert (found[locale].input_rows, found[locale].output_rows) == (of[locale].where("mer_status = 1").count(), len(rows))
    aside = spark.read.parquet(f"{scratch}/quarantine").where("reason like '%name `is_app_user` cannot%'").select(F.explode("locales")).distinct().collect()
    assert [r[0] for r in aside] == ["en_nz"]
