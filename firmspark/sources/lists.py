"""Company lists: loading, cleaning, ingest rules and export.

A company list is one CSV file per industry with Japanese headers.  The
stored ``company_lists`` table holds the parsed rows with their file name and
line number; :func:`read_list_files` reads the CSV files themselves.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import list_names, write_text
from ..functions.text import WS_JA, canonical_website, collapse_ws, nz, trim_ws

LIST_CELLS = ["name", "prefecture", "website", "inquiry_url", "notes"]

# Japanese list headers and the English column each maps to.
HEADER_MAP = {
    "企業名": "name",
    "会社名": "name",
    "company_name": "name",
    "都道府県": "prefecture",
    "URL": "website",
    "url": "website",
    "問合せフォーム": "inquiry_url",
    "問い合わせフォーム": "inquiry_url",
    "備考": "notes",
}

RAW_COLUMNS = [
    "website", "name", "industry", "prefecture", "inquiry_url", "notes",
    "created_at", "updated_at", "load_date",
]


def industry_of(list_file) -> F.Column:
    """The industry is the list file name without '.csv' (suffixes stay)."""
    return F.replace(F.col(list_file) if isinstance(list_file, str) else list_file, F.lit(".csv"), F.lit(""))


def load_company_lists(company_lists: DataFrame) -> DataFrame:
    """List rows with a usable website (one holding 'http') as raw company
    rows; the industry comes from the list file name."""
    kept = company_lists.where(F.col("website").contains("http"))
    return kept.select(
        F.col("website"),
        nz("name").alias("name"),
        industry_of("list_file").alias("industry"),
        nz("prefecture").alias("prefecture"),
        nz("inquiry_url").alias("inquiry_url"),
        nz("notes").alias("notes"),
        F.col("loaded_at").alias("created_at"),
        F.col("loaded_at").alias("updated_at"),
        F.to_date("loaded_at").alias("load_date"),
    )


def rejected_per_file(company_lists: DataFrame) -> DataFrame:
    """Rows dropped by :func:`load_company_lists`, counted per list file."""
    usable = F.coalesce(F.col("website").contains("http"), F.lit(False))
    return company_lists.groupBy("list_file").agg(
        F.count(F.lit(1)).alias("rows_in"), F.count_if(~usable).alias("rows_rejected")
    )


def _committed_loads(spark: SparkSession, path: str) -> set[str]:
    """Loads recorded as complete by earlier appends to ``path``."""
    folder = f"{path}/_commits"
    if not list_names(spark, folder):
        return set()
    return {r["value"] for r in spark.read.text(folder).collect()}


def append_raw(raw: DataFrame, path: str) -> list[str]:
    """Append raw rows to the table at ``path``, partitioned by load date.

    The rows of one date in one append are a load, named by a digest of their
    content.  A load already committed (listed in a manifest under
    ``_commits``) is skipped, so a rerun adds nothing, while another list of
    the same date is a load of its own and is added.  Each load has its own
    folder, and one left half-written by a stopped run is rewritten in place
    before its manifest is written.  Returns the dates written.
    """
    spark = raw.sparkSession
    row = F.xxhash64(*RAW_COLUMNS)
    digest = F.concat_ws("-", F.count(F.lit(1)), F.hex(F.bit_xor(row)), F.sum(F.pmod(row, F.lit(1_000_003))))
    loads = raw.groupBy("load_date").agg(digest.alias("load"))
    named = [(r["load_date"], r["load"]) for r in loads.collect()]
    committed = _committed_loads(spark, path)
    todo = sorted((str(date), load, date) for date, load in named if f"{date} {load}" not in committed)
    if not todo:
        return []
    chosen = spark.createDataFrame([(date, load) for _, load, date in todo], "_date date, load string")
    (
        raw.join(F.broadcast(chosen), F.col("load_date").eqNullSafe(F.col("_date")))
        .select(*RAW_COLUMNS, "load")
        # Range-partitioned by date and website: a large load day is split
        # over several writers and small days share one, so files stay few.
        .repartitionByRange("load_date", "website")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("load_date", "load")
        .parquet(path)
    )
    write_text(spark, f"{path}/_commits/{uuid.uuid4().hex}.txt", "\n".join(f"{date} {load}" for date, load, _ in todo) + "\n")
    return [date for date, _, _ in todo]


def repair_list_cells(company_lists: DataFrame) -> DataFrame:
    """Clean parsed list cells: NULL to '', collapse white space (U+3000 too),
    trim, and drop rows whose name and website are both empty."""
    ws = r"[ \t\r\n　]"
    cleaned = company_lists.select(
        "list_file", "line_no", *[collapse_ws(nz(c), ws).alias(c) for c in LIST_CELLS]
    )
    return cleaned.where((F.col("name") != "") | (F.col("website") != ""))


REPAIR_LIST_CELLS_SQL = """
WITH c AS (
  SELECT list_file, line_no,
         trim(regexp_replace(coalesce(name, ''), '[ \\t\\r\\n　]+', ' ', 'g')) AS name,
         trim(regexp_replace(coalesce(prefecture, ''), '[ \\t\\r\\n　]+', ' ', 'g')) AS prefecture,
         trim(regexp_replace(coalesce(website, ''), '[ \\t\\r\\n　]+', ' ', 'g')) AS website,
         trim(regexp_replace(coalesce(inquiry_url, ''), '[ \\t\\r\\n　]+', ' ', 'g')) AS inquiry_url,
         trim(regexp_replace(coalesce(notes, ''), '[ \\t\\r\\n　]+', ' ', 'g')) AS notes
  FROM company_lists
)
SELECT * FROM c WHERE name <> '' OR website <> ''
"""

INGEST_RULES = ["http", "both", "any"]


def filter_ingestable(company_lists: DataFrame, rule: str) -> DataFrame:
    """Rows that pass one ingest rule: ``http`` (website holds 'http'),
    ``both`` (name and website non-blank) or ``any`` (either non-blank)."""
    return company_lists.where(_rule(rule))


def _rule(rule: str) -> F.Column:
    name_ok = trim_ws(nz("name"), WS_JA) != ""
    site_ok = trim_ws(nz("website"), WS_JA) != ""
    if rule == "http":
        return nz("website").contains("http")
    if rule == "both":
        return name_ok & site_ok
    if rule == "any":
        return name_ok | site_ok
    raise ValueError(f"unknown ingest rule {rule!r}")


def ingest_counts(company_lists: DataFrame, rules=INGEST_RULES) -> DataFrame:
    """Per rule and list file: rows in and rows kept, every rule for every
    file.  One pass over the lists computes all rules at once."""
    per_file = company_lists.groupBy("list_file").agg(
        F.count(F.lit(1)).alias("rows_in"), *[F.count_if(_rule(r)).alias(f"kept_{r}") for r in rules]
    )
    stacked = ", ".join(f"'{r}', kept_{r}" for r in rules)
    return per_file.select(
        F.expr(f"stack({len(rules)}, {stacked}) AS (rule, rows_kept)"), "list_file", "rows_in"
    ).select("rule", "list_file", "rows_in", F.col("rows_kept").cast("long"))


FILTER_INGESTABLE_SQL = """
WITH f AS (
  SELECT list_file, COUNT(*) AS rows_in,
    COUNT(*) FILTER (WHERE contains(coalesce(website, ''), 'http')) AS k_http,
    COUNT(*) FILTER (WHERE regexp_replace(coalesce(name, ''), '^[ \\t\\n\\x0B\\f\\r　]+|[ \\t\\n\\x0B\\f\\r　]+$', '', 'g') <> ''
                       AND regexp_replace(coalesce(website, ''), '^[ \\t\\n\\x0B\\f\\r　]+|[ \\t\\n\\x0B\\f\\r　]+$', '', 'g') <> '') AS k_both,
    COUNT(*) FILTER (WHERE regexp_replace(coalesce(name, ''), '^[ \\t\\n\\x0B\\f\\r　]+|[ \\t\\n\\x0B\\f\\r　]+$', '', 'g') <> ''
                        OR regexp_replace(coalesce(website, ''), '^[ \\t\\n\\x0B\\f\\r　]+|[ \\t\\n\\x0B\\f\\r　]+$', '', 'g') <> '') AS k_any
  FROM company_lists GROUP BY list_file
)
SELECT 'http' AS rule, list_file, rows_in, k_http AS rows_kept FROM f
UNION ALL SELECT 'both', list_file, rows_in, k_both FROM f
UNION ALL SELECT 'any', list_file, rows_in, k_any FROM f
"""

LOAD_COMPANY_LISTS_SQL = """
SELECT website, coalesce(name, '') AS name, replace(list_file, '.csv', '') AS industry,
       coalesce(prefecture, '') AS prefecture, coalesce(inquiry_url, '') AS inquiry_url,
       coalesce(notes, '') AS notes, loaded_at AS created_at, loaded_at AS updated_at,
       CAST(loaded_at AS DATE) AS load_date
FROM company_lists WHERE website IS NOT NULL AND contains(website, 'http')
"""


def dedupe_company_lists(company_lists: DataFrame) -> DataFrame:
    """Companies listed more than once (by canonical website), with the files
    and names they appear under."""
    site = canonical_website(F.col("website"))
    name = trim_ws(F.col("name"), WS_JA)
    rows = company_lists.where(F.col("website").isNotNull() & (trim_ws(F.col("website"), WS_JA) != "")).select(
        site.alias("site"), "list_file", F.when(name != "", name).alias("name")
    )
    return (
        rows.groupBy("site")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("list_file").alias("n_files"),
            F.array_sort(F.collect_set("list_file")).alias("files"),
            F.array_sort(F.collect_set("name")).alias("names"),
        )
        .where(F.col("n_rows") >= 2)
    )


DEDUPE_COMPANY_LISTS_SQL = """
WITH r AS (
  SELECT lower(regexp_replace(
           CASE WHEN regexp_matches(t, '^(?i)https?://') THEN t ELSE 'https://' || t END, '/$', '')) AS site,
         list_file,
         nullif(regexp_replace(name, '^[ \\t\\n\\x0B\\f\\r　]+|[ \\t\\n\\x0B\\f\\r　]+$', '', 'g'), '') AS name
  FROM (SELECT *, regexp_replace(website, '^[ \\t\\n\\x0B\\f\\r　]+|[ \\t\\n\\x0B\\f\\r　]+$', '', 'g') AS t
        FROM company_lists WHERE website IS NOT NULL)
  WHERE t <> ''
)
SELECT site, COUNT(*) AS n_rows, COUNT(DISTINCT list_file) AS n_files,
       list_sort(list(DISTINCT list_file)) AS files,
       coalesce(list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)), []) AS names
FROM r GROUP BY site HAVING COUNT(*) >= 2
"""


def read_list_files(spark: SparkSession, path: str | list[str], industry: str | None = None, encoding: str = "UTF-8") -> DataFrame:
    """Read CSV list files with Japanese or English headers into list rows.

    Quoted cells may hold line breaks, commas and quotes.  The industry is the
    argument or, when absent, the file name.  Files missing a name or URL column
    are rejected by their header, since one read applies one header layout.
    """
    df = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("encoding", encoding)
        .csv(path)
    )
    renames = {c: HEADER_MAP.get(c.lstrip("﻿"), c.lstrip("﻿")) for c in df.columns}
    df = df.withColumnsRenamed(renames)
    if "name" not in df.columns or "website" not in df.columns:
        raise ValueError(f"list files under {path} lack a name or URL column")
    for c in LIST_CELLS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    # The list name is the file name, or the value of a ``list_file=``
    # folder the file sits in.
    parts = F.split(F.col("_metadata.file_path"), "/")
    parent = F.element_at(parts, -2)
    file_name = F.url_decode(
        F.when(parent.startswith("list_file="), F.substring_index(parent, "=", -1)).otherwise(F.col("_metadata.file_name"))
    )
    return df.select(
        F.lit(industry).cast("string").alias("industry_arg"),
        file_name.alias("list_file"),
        *LIST_CELLS,
    ).select(
        F.coalesce("industry_arg", industry_of("list_file")).alias("industry"),
        "list_file",
        *LIST_CELLS,
    )


EXPORT_COLUMNS = ["name", "prefecture", "website", "inquiry_url", "notes", "industry"]
# How exported CSV files mark a NULL cell, so that '' and NULL stay apart.
NULL_MARK = "\\N"


def export_lists(raw: DataFrame, path: str | None = None) -> DataFrame:
    """Raw company rows as list rows with English headers; when ``path`` is
    given, also written as UTF-8 CSV, one folder per industry."""
    rows = raw.select(*EXPORT_COLUMNS)
    if path is not None:
        # Range-partitioned by industry and website: a large industry is
        # split over several writers and small ones share one.
        (
            rows.repartitionByRange("industry", "website")
            .write.mode("overwrite")
            .option("header", True)
            .option("escape", '"')
            .option("quoteAll", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", NULL_MARK)
            .option("encoding", "UTF-8")
            .partitionBy("industry")
            .csv(path)
        )
    return rows


def read_exported_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read back what :func:`export_lists` wrote (industry from the folder)."""
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("nullValue", NULL_MARK)
        .option("emptyValue", "")
        .option("encoding", "UTF-8")
        .schema("name string, prefecture string, website string, inquiry_url string, notes string, industry string")
        .csv(path)
        .select(*EXPORT_COLUMNS)
    )


def as_utc(ts: dt.datetime) -> dt.datetime:
    return ts if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)


# Encodings list files are saved in; both Japanese code pages are read as
# windows-31j (the wider of the two).
UTF8, JAPANESE = "UTF-8", "windows-31j"


def detect_list_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per CSV file under ``path``: its encoding and header line.

    A file starting with a UTF-8 byte-order mark, or whose bytes are valid
    UTF-8, is UTF-8; anything else is read as the Japanese code page.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .load(path)
        .select("path", "content")
    )
    text = F.col("content").cast("string")
    bom = F.substring("content", 1, 3) == F.unhex(F.lit("EFBBBF"))
    enc = F.when(bom | F.is_valid_utf8(text), F.lit(UTF8)).otherwise(F.lit(JAPANESE))
    decoded = F.when(enc == UTF8, text).otherwise(F.decode("content", JAPANESE))
    header = F.regexp_replace(F.substring_index(decoded, "\n", 1), "^\ufeff|\r$", "")
    return files.select("path", enc.alias("encoding"), header.alias("header"))


def read_mixed_encodings(spark: SparkSession, path: str) -> DataFrame:
    """Read list files saved as UTF-8 (with or without BOM), Shift-JIS or
    CP932 into one table of decoded list rows.

    Files are grouped by encoding and header layout (only the file list, one
    small row per file, reaches the driver), and each group is one parallel
    CSV read; a file whose header lacks a name or URL column is rejected.
    """
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    groups: dict[tuple[str, str], list[str]] = {}
    for r in detect_list_files(spark, path).collect():
        groups.setdefault((r["encoding"], r["header"]), []).append(r["path"])
    out = None
    for (enc, header), paths in sorted(groups.items()):
        names = [c.strip().strip('"').lstrip("\ufeff") for c in header.split(",")]
        cols = [HEADER_MAP.get(c, c) for c in names]
        if "name" not in cols or "website" not in cols:
            continue
        part = read_list_files(spark, paths, encoding=enc).withColumn("encoding", F.lit(enc))
        out = part if out is None else out.unionByName(part)
    if out is None:
        schema = "industry string, list_file string, " + ", ".join(f"{c} string" for c in LIST_CELLS) + ", encoding string"
        return spark.createDataFrame([], schema)
    return out


EXPORT_LISTS_SQL = """
SELECT coalesce(name, '') AS name, coalesce(prefecture, '') AS prefecture, website,
       coalesce(inquiry_url, '') AS inquiry_url, coalesce(notes, '') AS notes,
       replace(list_file, '.csv', '') AS industry
FROM company_lists WHERE website IS NOT NULL AND contains(website, 'http')
"""
