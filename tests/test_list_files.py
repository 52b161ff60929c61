"""Reading a folder of awkward list files: encodings, BOM, CRLF, quoted line
breaks, short and long rows, and a file without a URL column."""

from __future__ import annotations

import os

from firmspark.session import run_folder
from firmspark.sources import lists


def _write(folder: str, name: str, text: str, encoding: str, bom: bool = False) -> None:
    data = text.encode(encoding)
    with open(os.path.join(folder, name), "wb") as f:
        f.write((b"\xef\xbb\xbf" if bom else b"") + data)


def test_mixed_folder(spark):
    folder = run_folder(spark, "test-lists")
    os.makedirs(folder)
    # Made-up company list files.
    _write(folder, "製造業界.csv", '企業名,都道府県,URL,問合せフォーム,備考\r\n"株式会社\r\nテスト",東京都,https://a.jp,,\r\n"B, 工業",大阪府,https://b.jp,https://b.jp/f,"note ""q"""\r\n', "utf-8", bom=True)
    _write(folder, "IT業界_追加.csv", "企業名,都道府県,URL,問合せフォーム,備考\n株式会社シー,北海道,https://c.jp\n株式会社ディー,沖縄県,https://d.jp,,,extra\n", "shift_jis")
    _write(folder, "不動産業界.csv", "会社名,URL\n有限会社イー,https://e.jp\n", "cp932")
    _write(folder, "壊れた.csv", "企業名,電話\nF社,03-0000\n", "utf-8")
    rows = {r["website"]: r for r in lists.read_mixed_encodings(spark, folder).collect()}
    assert sorted(rows) == ["https://a.jp", "https://b.jp", "https://c.jp", "https://d.jp", "https://e.jp"]
    assert rows["https://a.jp"]["name"].replace("\r", "") == "株式会社\nテスト" and rows["https://a.jp"]["encoding"] == "UTF-8"
    assert rows["https://b.jp"]["name"] == "B, 工業" and rows["https://b.jp"]["notes"] == 'note "q"'
    assert rows["https://c.jp"]["industry"] == "IT業界_追加" and rows["https://c.jp"]["encoding"] == "windows-31j"
    assert rows["https://c.jp"]["inquiry_url"] is None
    assert rows["https://e.jp"]["name"] == "有限会社イー" and rows["https://e.jp"]["prefecture"] is None
