"""The cleaned copy of the profile table that other teams read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.lexicon import PREFECTURES
from .merge import merge_twin_profiles, read_stored, store_table
from .quality import normalize_profiles, profile_errors, split_addresses

PUBLISHED_TEXT = [
    "overview_text", "services_text", "products_text", "pain_hypotheses", "personalization_notes", "employee_count",
]


def clean_profiles(profiles: DataFrame) -> DataFrame:
    """One tidy row per company, with its address in parts and the rules it breaks.

    Profiles of one company under several spellings of its website are merged
    first.  ``website`` is the stored key, ``url`` its canonical form; ``errors``
    is empty for a row that keeps all rules.
    """
    cleaned = normalize_profiles(merge_twin_profiles(profiles)).withColumn("errors", profile_errors())
    keep = ("source_website", "name", "name_legal", "industry", "prefecture_name", *PUBLISHED_TEXT, "errors")
    stored = F.when(F.col("prefecture_name").isin(PREFECTURES), F.col("prefecture_name"))
    return split_addresses(cleaned, keep).select(
        F.col("source_website").alias("website"), F.col("website").alias("url"), "name", "name_legal", "industry",
        "postal_code", F.coalesce("prefecture", stored).alias("prefecture"), F.col("rest").alias("address"), *PUBLISHED_TEXT, "errors",
    )


def publish_profiles(profiles: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Store the rows that keep all rules as a new version of ``path/clean``, the
    others with their errors as one of ``path/quarantine``; returns both.

    All rows are first written once to ``path/checked``, so both tables come
    from the same rows whatever happens to the stored profiles meanwhile.
    """
    spark = profiles.sparkSession
    store_table(clean_profiles(profiles), f"{path}/checked")
    checked, good = read_stored(spark, f"{path}/checked"), F.size("errors") == 0
    store_table(checked.where(good), f"{path}/clean")
    store_table(checked.where(~good), f"{path}/quarantine")
    return read_stored(spark, f"{path}/clean"), read_stored(spark, f"{path}/quarantine")
