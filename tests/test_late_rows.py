"""Rows that reach a stream months late, and awkward limits."""

import base64
import datetime as dt
import json

from firmspark.operators import pages, selection
from pyspark.sql import functions as F


def test_no_rows_are_selected_for_a_limit_of_zero(spark):
    raw = spark.createDataFrame([("http://a", "A", "i", "p", "")], "website string, name string, industry string, prefecture string, inquiry_url string")
    assert selection.select_work(raw, limit=0).count() == 0


def test_offerings_keep_their_digits(spark):
    lines = "24時間対応の保守サービスです\n1. 設備の導入支援サービスです\n・1.5倍速い配送サービスの提供"
    got = spark.range(1).select(pages.offering_lines(F.lit(lines), ["サービス"])).first()[0]
    assert got == ["24時間対応の保守サービスです", "設備の導入支援サービスです", "1.5倍速い配送サービスの提供"]
