"""Parsing raw export lines into typed tables.

Transaction, block and contract exports are comma-separated text without
quoting; each file starts with a header line (sometimes behind a byte-order
mark).  A line is accepted when it has exactly the layout's number of fields and
is not a header.  Number fields must be an optional sign and ASCII digits,
optionally padded by spaces; anything else becomes null while the row is kept.
Rejected lines go to a quarantine table with the reason 'header' or
'field_count'.  The scam list is headerless CSV with optional double quotes.

Everything here is column expressions over the line text, evaluated in one
projection per line: no Python, no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weiscope.functions import (
    drop_bom,
    parse_flag,
    parse_long,
    parse_wei,
    split_fields,
    split_quoted,
    strip_cr,
    unquote,
)
from weiscope.operators.topk import top_k
from weiscope.schemas import LINE_LAYOUTS, WEI

KINDS = ("transactions", "blocks", "contracts")
FIELD_COUNTS = {kind: len(layout) for kind, layout in LINE_LAYOUTS.items()}


def folder_prefix(kind: str) -> str:
    """Path prefix of the landing folder of one export kind."""
    return f"landing/{kind}/"


def _split(lines: DataFrame) -> DataFrame:
    """Add the field array and field count of each line (one trailing CR removed)."""
    return lines.withColumn("_fields", split_fields(strip_cr(F.col("line")))).withColumn(
        "_n", F.size("_fields")
    )


def _is_header(kind: str) -> Column:
    first_name = LINE_LAYOUTS[kind][0][0]
    return drop_bom(F.get(F.col("_fields"), 0)) == first_name


def classify_lines(lines: DataFrame, kind: str) -> DataFrame:
    """Lines from the landing folder of one export kind, with a `_status`."""
    return classified_as(lines.where(F.col("path").startswith(folder_prefix(kind))), kind)


def classified_as(lines: DataFrame, kind: str) -> DataFrame:
    """All lines, wherever they are from, taken as one export kind, with a `_status`:
    'accepted', 'header' or 'field_count'."""
    own = _split(lines)
    right_count = F.col("_n") == FIELD_COUNTS[kind]
    status = (
        F.when(~right_count, F.lit("field_count"))
        .when(_is_header(kind), F.lit("header"))
        .otherwise(F.lit("accepted"))
    )
    return own.withColumn("_status", status)


def _parse_field(field: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return field
    if isinstance(dtype, T.BooleanType):
        return parse_flag(field)
    if dtype == WEI:
        return parse_wei(field)
    return parse_long(field)


def typed_columns(kind: str) -> list[Column]:
    """Typed columns of an accepted line of `kind`, in layout order."""
    return [
        _parse_field(F.get(F.col("_fields"), i), dtype).alias(name)
        for i, (_, name, dtype) in enumerate(LINE_LAYOUTS[kind])
    ]


def number_failed(kind: str) -> Column:
    """True when some number field of an accepted line did not parse."""
    checks = [
        F.get(F.col("_fields"), i).isNotNull() & _parse_field(F.get(F.col("_fields"), i), dtype).isNull()
        for i, (_, _, dtype) in enumerate(LINE_LAYOUTS[kind])
        if not isinstance(dtype, (T.StringType, T.BooleanType))
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return out


def accepted_rows(classified: DataFrame, kind: str) -> DataFrame:
    """Typed rows of the accepted lines, keyed by (path, line_no)."""
    return classified.where(F.col("_status") == "accepted").select("path", "line_no", *typed_columns(kind))


def rejected_rows(classified: DataFrame) -> DataFrame:
    """Refused lines, unchanged, with the reason: 'header' or 'field_count'."""
    return classified.where(F.col("_status") != "accepted").select(
        "path", "line_no", "line", F.col("_status").alias("reason")
    )


def ingest_lines(lines: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """Typed rows and quarantined lines of one export kind."""
    classified = classify_lines(lines, kind)
    return accepted_rows(classified, kind), rejected_rows(classified)


def write_ingested(lines: DataFrame, kind: str, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse one export kind and write the typed rows and the quarantine in one pass.

    Both go to `path`, split by outcome into `outcome=accepted` (the typed table)
    and `outcome=quarantine` (refused lines with their reason); each folder is a
    Parquet table of its own.  One scan and one parse serve both, with nothing
    cached.  Returns (typed rows, quarantined lines) as read back.
    """
    classified = classify_lines(lines, kind)
    accepted = F.col("_status") == "accepted"
    layout = LINE_LAYOUTS[kind]
    names = [name for _, name, _ in layout]
    combined = classified.select(
        "path",
        "line_no",
        *[
            F.when(accepted, _parse_field(F.get(F.col("_fields"), i), dtype)).alias(name)
            for i, (_, name, dtype) in enumerate(layout)
        ],
        F.when(~accepted, F.col("line")).alias("line"),
        F.when(~accepted, F.col("_status")).alias("reason"),
        F.when(accepted, F.lit("accepted")).otherwise(F.lit("quarantine")).alias("outcome"),
    )
    combined.write.mode("errorifexists").partitionBy("outcome").parquet(path)
    stored = lines.sparkSession.read.schema(combined.schema).parquet(path)
    typed_rows = stored.where(F.col("outcome") == "accepted").select("path", "line_no", *names)
    quarantined = stored.where(F.col("outcome") == "quarantine").select("path", "line_no", "line", "reason")
    return typed_rows, quarantined


def _per_kind(values: dict) -> Column:
    """A when-chain over `_kind` picking the value given for each kind."""
    out = None
    for kind, value in values.items():
        hit = F.col("_kind") == kind
        out = F.when(hit, value) if out is None else out.when(hit, value)
    return out


def classify_all_lines(lines: DataFrame) -> DataFrame:
    """Transaction, block and contract lines in one pass, each with its `_kind`
    (from the folder) and `_status`."""
    kind = None
    for k in KINDS:
        hit = F.col("path").startswith(folder_prefix(k))
        kind = F.when(hit, F.lit(k)) if kind is None else kind.when(hit, F.lit(k))
    own = _split(lines.withColumn("_kind", kind).where(F.col("_kind").isNotNull()))
    expected = _per_kind({k: F.lit(FIELD_COUNTS[k]) for k in KINDS})
    header = _per_kind({k: F.lit(LINE_LAYOUTS[k][0][0]) for k in KINDS})
    status = (
        F.when(F.col("_n") != expected, F.lit("field_count"))
        .when(drop_bom(F.get(F.col("_fields"), 0)) == header, F.lit("header"))
        .otherwise(F.lit("accepted"))
    )
    return own.withColumn("_status", status)


def line_rejects(lines: DataFrame) -> DataFrame:
    """Quarantine list of transaction, block and contract lines, with reasons."""
    return rejected_rows(classify_all_lines(lines))


def ingest_quality_report(lines: DataFrame) -> DataFrame:
    """Per landing file: lines read, accepted, rejected by reason, and accepted
    lines with a number field that failed to parse."""
    classified = classify_all_lines(lines)
    accepted = F.col("_status") == "accepted"
    failed = _per_kind({k: number_failed(k) for k in KINDS})
    return classified.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(accepted, 1)).alias("accepted"),
        F.count(F.when(F.col("_status") == "header", 1)).alias("headers"),
        F.count(F.when(F.col("_status") == "field_count", 1)).alias("bad_field_count"),
        F.count(F.when(accepted & failed, 1)).alias("with_null_number"),
    )


def route_mixed_lines(lines: DataFrame) -> DataFrame:
    """Field count of every line and the table it routes to by that count alone."""
    n = F.size(split_fields(strip_cr(F.col("line"))))
    kind = None
    for k in KINDS:
        hit = n == FIELD_COUNTS[k]
        kind = F.when(hit, F.lit(k)) if kind is None else kind.when(hit, F.lit(k))
    return lines.select("path", "line_no", n.cast("int").alias("fields"), kind.alias("kind"))


def parse_scam_lines(lines: DataFrame) -> DataFrame:
    """Scam-list rows from the CSV lines under 'landing/scams/' (see `ingest_scam_list`)."""
    return ingest_scam_list(lines.where(F.col("path").startswith(folder_prefix("scams"))))[0]


def ingest_scam_list(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows and refused lines of a scam list, which is CSV without a header.

    Commas inside double-quoted fields do not separate; a wholly quoted field
    loses its quotes; empty fields become null.  Empty lines and lines with fewer
    than three fields are refused, with the reason 'empty' or 'field_count'.
    """
    text = strip_cr(F.col("line"))
    reason = F.when(text == "", "empty").when(F.size(split_quoted(text)) < 3, "field_count")
    refused = lines.select("path", "line_no", "line", reason.alias("reason")).where(F.col("reason").isNotNull())
    kept = lines.where(reason.isNull()).select("path", "line_no", split_quoted(text).alias("_fields"))

    def field(i: int) -> Column:
        return F.nullif(unquote(F.get(F.col("_fields"), i)), F.lit(""))

    names = ("address", "category", "status", "subcategory")
    return kept.select("path", "line_no", *[field(i).alias(name) for i, name in enumerate(names)]), refused


def typed_by_field_count(lines: DataFrame) -> dict[str, DataFrame]:
    """One bag of lines of any origin as a typed table per kind, told apart by field count."""
    count = F.size(split_fields(strip_cr(F.col("line"))))
    return {kind: accepted_rows(classified_as(lines.where(count == FIELD_COUNTS[kind]), kind), kind) for kind in KINDS}


def contract_ranking_from_lines(lines: DataFrame, k: int = 10) -> DataFrame:
    """The contract ranking over one bag of raw lines of any origin.

    Lines with 7 fields are transfers (recipient in field 3, value in field 4,
    at most 38 digits, else the line is dropped); lines with 5 fields list a
    contract address in field 1, header lines excepted.  Each distinct listed
    address scores the exact value transferred to it, 0 if none.
    """
    split = _split(lines.select("line"))
    is_transfer = F.col("_n") == 7
    is_listing = (F.col("_n") == 5) & (drop_bom(F.get(F.col("_fields"), 0)) != "address")
    # One pass over the lines: transfers and listings meet in one aggregation per address.
    tagged = split.where(is_transfer | is_listing).select(
        F.when(is_transfer, F.get(F.col("_fields"), 2)).otherwise(F.get(F.col("_fields"), 0)).alias("address"),
        F.when(is_transfer, parse_wei(F.get(F.col("_fields"), 3), max_digits=38)).alias("value"),
        is_listing.alias("_listed"),
    ).where(F.col("_listed") | F.col("value").isNotNull())
    scored = (
        tagged.groupBy("address")
        .agg(F.sum("value").alias("_total"), F.bool_or("_listed").alias("_is_contract"))
        .where(F.col("_is_contract"))
        .select("address", F.coalesce("_total", F.lit(0).cast(WEI)).alias("total_value"))
    )
    return top_k(scored, "total_value", ["address"], k)


# --- DuckDB reference SQL for the line jobs -------------------------------------------------

_SQL_NUMBER = {
    "bigint": "CASE WHEN regexp_full_match({f}, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim({f}) AS BIGINT) END",
    "wei": "CASE WHEN regexp_full_match({f}, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim({f}) AS DECIMAL(38,0)) END",
    "flag": "CASE lower({f}) WHEN 'true' THEN true WHEN 'false' THEN false END",
    "string": "{f}",
}


def _sql_kind(dtype: T.DataType) -> str:
    if isinstance(dtype, T.StringType):
        return "string"
    if isinstance(dtype, T.BooleanType):
        return "flag"
    return "wei" if dtype == WEI else "bigint"


def _split_sql(where: str) -> str:
    return f"""WITH f AS (
  SELECT path, line_no, line, string_split(regexp_replace(line, '\\r$', ''), ',') AS a
  FROM export_lines WHERE {where})"""


def _ingest_sql(kind: str) -> str:
    layout = LINE_LAYOUTS[kind]
    cols = ",\n       ".join(
        _SQL_NUMBER[_sql_kind(dtype)].format(f=f"a[{i + 1}]") + f" AS {name}"
        for i, (_, name, dtype) in enumerate(layout)
    )
    return f"""{_split_sql(f"starts_with(path, '{folder_prefix(kind)}')")}
SELECT path, line_no,
       {cols}
FROM f WHERE len(a) = {len(layout)} AND regexp_replace(a[1], '^' || chr(65279), '') <> '{layout[0][0]}'
"""


INGEST_TRANSACTION_LINES_SQL = _ingest_sql("transactions")
INGEST_BLOCK_LINES_SQL = _ingest_sql("blocks")
INGEST_CONTRACT_LINES_SQL = _ingest_sql("contracts")

_KIND_SQL = " ".join(
    f"WHEN starts_with(path, '{folder_prefix(k)}') THEN '{k}'" for k in KINDS
)
_COUNT_SQL = " ".join(f"WHEN '{k}' THEN {FIELD_COUNTS[k]}" for k in KINDS)
_HEADER_SQL = " ".join(f"WHEN '{k}' THEN '{LINE_LAYOUTS[k][0][0]}'" for k in KINDS)
_FAILED_SQL = " ".join(
    f"WHEN '{k}' THEN ("
    + " OR ".join(
        _SQL_NUMBER[_sql_kind(dtype)].format(f=f"a[{i + 1}]") + " IS NULL"
        for i, (_, _, dtype) in enumerate(LINE_LAYOUTS[k])
        if _sql_kind(dtype) in ("bigint", "wei")
    )
    + ")"
    for k in KINDS
)

_CLASSIFIED_SQL = f"""{_split_sql("true")},
k AS (SELECT *, CASE {_KIND_SQL} END AS kind FROM f),
c AS (
  SELECT *, CASE
    WHEN len(a) <> CASE kind {_COUNT_SQL} END THEN 'field_count'
    WHEN regexp_replace(a[1], '^' || chr(65279), '') = CASE kind {_HEADER_SQL} END THEN 'header'
    ELSE 'accepted' END AS status,
    CASE kind {_FAILED_SQL} END AS failed
  FROM k WHERE kind IS NOT NULL)"""

LINE_REJECTS_SQL = f"""{_CLASSIFIED_SQL}
SELECT path, line_no, line, status AS reason FROM c WHERE status <> 'accepted'
"""

INGEST_QUALITY_REPORT_SQL = f"""{_CLASSIFIED_SQL}
SELECT path, count(*) AS lines, count(*) FILTER (WHERE status = 'accepted') AS accepted,
       count(*) FILTER (WHERE status = 'header') AS headers,
       count(*) FILTER (WHERE status = 'field_count') AS bad_field_count,
       count(*) FILTER (WHERE status = 'accepted' AND failed) AS with_null_number
FROM c GROUP BY path
"""

ROUTE_MIXED_LINES_SQL = f"""{_split_sql("true")}
SELECT path, line_no, CAST(len(a) AS INTEGER) AS fields,
       CASE len(a) WHEN 7 THEN 'transactions' WHEN 9 THEN 'blocks' WHEN 5 THEN 'contracts' END AS kind
FROM f
"""

TOP_CONTRACTS_FROM_LINES_SQL = f"""{_split_sql("true")},
t AS (
  SELECT a[3] AS address, sum(TRY_CAST(trim(a[4]) AS DECIMAL(38,0))) AS total FROM f
  WHERE len(a) = 7 AND regexp_full_match(a[4], ' *[+-]?[0-9]{{1,38}} *') GROUP BY 1),
c AS (
  SELECT DISTINCT a[1] AS address FROM f
  WHERE len(a) = 5 AND regexp_replace(a[1], '^' || chr(65279), '') <> 'address')
SELECT c.address, coalesce(t.total, 0)::DECIMAL(38,0) AS total_value
FROM c LEFT JOIN t ON c.address = t.address ORDER BY total_value DESC, c.address LIMIT 10
"""
