"""Reading raw export files as numbered lines.

`read_lines` reads a file, a folder with everything below it, or several of them.
`read_landing_lines` reads a landing folder and returns the same shape as the
`export_lines` table: the file path relative to the landing root, the 1-based line
number within the file, the raw text and the file's modification time as its
landing time.  `load_export` turns the lines of one kind into typed rows.

Line numbers are assigned without a global sort and without sending a whole
file to one task.  Spark splits each file into byte ranges; inside one range
rows keep their order and consecutive ids.  A small table with one row per range
(number of lines and first id) gives each range its offset in the file through a
running sum, and every line's number follows from its id.
"""

import functools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weiscope.sources.export_lines import classified_as, accepted_rows, ingest_scam_list, rejected_rows


def _numbered(text: DataFrame) -> DataFrame:
    """Lines of text files with the `path` of their file, `line_no` and `landed_at`."""
    raw = text.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("_range"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    ranges = raw.groupBy("path", "_range").agg(
        F.count(F.lit(1)).alias("_lines"), F.min("_id").alias("_first_id")
    )
    earlier = Window.partitionBy("path").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    number = F.col("_before") + F.col("_id") - F.col("_first_id") + 1
    return raw.join(offsets, ["path", "_range"]).select("path", number.alias("line_no"), "line", "landed_at")


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Numbered lines of a text file, of all files below a folder, or of a list of both.

    A line ends with a line feed, a carriage return or both in sequence.
    """
    return _numbered(spark.read.option("recursiveFileLookup", "true").text(path))


def load_export(spark: SparkSession, path: str | list[str], kind: str) -> tuple[DataFrame, DataFrame]:
    """Typed rows and refused lines, with their reason, of one export kind
    (`transactions`, `blocks`, `contracts` or `scams`) from any file or folder."""
    lines = read_lines(spark, path)
    if kind == "scams":
        return ingest_scam_list(lines)
    classified = classified_as(lines, kind)
    return accepted_rows(classified, kind), rejected_rows(classified)


def export_summary(accepted: dict[str, DataFrame], refused: dict[str, DataFrame]) -> DataFrame:
    """What a loaded export holds, one row per kind with lines: its `lines`, how many were
    `accepted`, the distinct `addresses` among these (recipients, miners, contracts or
    scams) and the `last_block`.  A null address is not counted."""
    addresses = {"transactions": "to_address", "blocks": "miner", "contracts": "address", "scams": "address"}
    nothing = F.lit(None)
    parts = []
    for kind, rows in accepted.items():
        block = F.col("block_number") if "block_number" in rows.columns else nothing
        for part, address, last, taken in ((rows, F.col(addresses[kind]), block, 1), (refused[kind], nothing, nothing, 0)):
            parts.append(part.select(F.lit(kind).alias("kind"), address.cast("string").alias("_address"), last.cast("bigint").alias("_block"), F.lit(taken).alias("_taken")))
    return functools.reduce(DataFrame.unionByName, parts).groupBy("kind").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("_taken").alias("accepted"),
        F.countDistinct("_address").alias("addresses"),
        F.max("_block").alias("last_block"),
    )


def read_landing_lines(spark: SparkSession, root: str, pattern: str = "*/*") -> DataFrame:
    """Lines of the files matching `<root>/<pattern>` (default: every file one
    folder below the root, such as `transactions/part-1.csv`).

    Lines are split on '\\n' only, so a carriage return before it stays part of
    the line, as in the raw export.  A byte-order mark at the start of a file is
    dropped by Spark's text reader.
    """
    root = root.rstrip("/")
    lines = _numbered(spark.read.option("lineSep", "\n").text(f"{root}/{pattern}"))
    # Reported paths start with the landing folder's own name (e.g. landing/blocks/x.csv):
    # the root's name followed by the last path elements the pattern matched.
    depth = pattern.count("/") + 1
    below_root = F.regexp_extract("path", "((?:[^/]+/){%d}[^/]+)$" % (depth - 1), 1)
    root_name = root.rsplit("/", 1)[-1]
    return lines.withColumn("path", F.concat(F.lit(root_name + "/"), below_root))
