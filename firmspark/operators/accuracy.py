"""How far stored facts can be trusted: each value is looked up again in what
the company's own search hits and pages say."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.text import WS_UNICODE, add_once, plain_site
from .pages import whole_text
from .quality import split_addresses

#: Share of confirmed values, in percent, that the data should exceed.
ACCURACY_TARGET = 90.0


@F.pandas_udf(StringType())
def _composed(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield batch.map(lambda t: unicodedata.normalize("NFKC", t), na_action="ignore")


def _plain(text: Column) -> Column:
    """A text in its compatibility form (half-width digits, no ligatures) and
    without white space."""
    return F.regexp_replace(_composed(text), f"{WS_UNICODE}+", "")


def _quoted(text: Column) -> Column:
    """A pattern for exactly this text."""
    return F.concat(F.lit("\\Q"), F.replace(text, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))


def stated_facts(profiles: DataFrame) -> DataFrame:
    """The address and headcount of each profile that has them, with the
    ``pattern`` of a text that confirms them.

    An address must not go on with a digit or a hyphen and a digit; a headcount
    stands right before 名 or 人 and is not the end of a longer number.
    """
    place = add_once(split_addresses(profiles), "value", F.concat("prefecture", F.nullif("rest", F.lit(""))))
    addresses = place.where("value IS NOT NULL").select(
        "website", F.lit("hq_address_raw").alias("field"), "value",
        F.concat(_quoted(_plain(F.col("value"))), F.lit("(?!-?[0-9])")).alias("pattern"),
    )
    number = F.col("employee_count")
    headcounts = profiles.where(number >= 1).select(
        "website", F.lit("employee_count").alias("field"), number.cast("string").alias("value"),
        F.concat(F.lit("(?<![0-9,.])(?:"), number.cast("string"), F.lit("|"), F.format_number(number, 0), F.lit(")[名人]")).alias("pattern"),
    )
    return addresses.unionByName(headcounts)


def confirm_facts(profiles: DataFrame, hits: DataFrame, pages: DataFrame) -> DataFrame:
    """Per stored address and headcount, how many different snippets and how many
    pages of the same company state it.

    Repeated snippets are reduced to one before they meet the facts, so a
    company that was searched very often is small by then.
    """
    facts = stated_facts(profiles).withColumn("site", plain_site("website"))
    snippets = add_once(hits.where("snippet != ''"), "site", plain_site("website")).select("site", "snippet").distinct()
    evidence = snippets.select("site", F.lit("snippet").alias("kind"), _plain(F.col("snippet")).alias("text")).unionByName(
        whole_text(pages).select(plain_site("website").alias("site"), F.lit("page").alias("kind"), _plain(F.col("text")).alias("text"))
    )
    # A plain condition would make Spark test text and pattern for NULL first,
    # which works each of them out a second time, in Python.
    states = F.coalesce(F.regexp_like("text", F.col("pattern")), F.lit(False))
    confirming = facts.join(evidence, "site").where(states)
    counts = confirming.groupBy("website", "field").agg(
        F.count_if(F.col("kind") == "snippet").alias("snippets"), F.count_if(F.col("kind") == "page").alias("pages")
    )
    found = facts.select("website", "field", "value").join(counts, ["website", "field"], "left").na.fill(0, ["snippets", "pages"])
    return found.withColumn("confirmed", F.col("snippets") + F.col("pages") > 0)


def fact_accuracy(confirmed: DataFrame, target: float = ACCURACY_TARGET) -> DataFrame:
    """Per field, the percentage of values that some text confirms, beside its
    target."""
    share = 100.0 * F.count_if("confirmed") / F.count(F.lit(1))
    return confirmed.groupBy("field").agg(F.count(F.lit(1)).alias("facts"), share.alias("confirmed_pct")).withColumns(
        {"target": F.lit(target), "met": F.col("confirmed_pct") > target}
    )
