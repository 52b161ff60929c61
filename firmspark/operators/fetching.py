"""When to fetch which page, so that many workers together stay within the
request rates allowed per site and overall."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ordering import number_rows
from ..functions.text import apex_of, host_of


def schedule_fetches(targets: DataFrame, domain_rps: int = 1, global_rps: int = 100) -> DataFrame:
    """Give every page to fetch its ``second``, counted from 0.

    No second has more than ``domain_rps`` pages of one registrable domain
    (``apex``) or more than ``global_rps`` in all, and the schedule is as short
    as these limits allow.  Pages without a usable host are left out.

    Pages are numbered in order of their domain and dealt to the seconds in
    turn, like cards: neighbours, and so the pages of one domain, lie as far
    apart as they can.  The numbering spreads a domain with very many pages
    over many tasks.
    """
    host = host_of("website")
    rows = targets.where(host.contains(".")).select("website", "target_rank", "url", apex_of(host).alias("apex"))
    per_domain = rows.groupBy("apex").agg(F.count(F.lit(1)).alias("n"))
    most = per_domain.agg(F.sum("n").alias("all"), F.max("n").alias("one")).first()
    seconds = max(-(-(most["all"] or 0) // global_rps), -(-(most["one"] or 0) // domain_rps), 1)
    numbered = number_rows(rows, ["apex", "website", "target_rank"])
    return numbered.select("website", "target_rank", "url", "apex", ((F.col("row_no") - 1) % seconds).alias("second"))
