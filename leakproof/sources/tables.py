"""Table scans: missing-token cleaning, CSV-style type inference and the file-position row index.

Raw exports keep some numbers as text with missing-value tokens. ``read_table`` turns the
tokens into nulls and infers boolean, bigint, double or string for each text column in one
aggregate pass over the text columns only, then casts. Everything else passes through.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from leakproof.functions.columns import MISSING_TOKENS, col, quote

ROW_INDEX = "row_index"
_BOOL_TEXT = ("True", "False", "true", "false", "TRUE", "FALSE")
# Text shapes that can parse as a whole number / as a floating-point number. Casts run only
# on matching text: a failed cast is far more expensive than a pattern test.
_WHOLE = r"^\s*[+-]?[0-9]+\s*$"
_FLOAT = r"^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity|nan))\s*$"


def as_whole(c: Column) -> Column:
    """Text as bigint when it is a whole number in range, else null."""
    return F.when(c.rlike(_WHOLE), c.try_cast("bigint"))


def as_float(c: Column) -> Column:
    """Text as double when it reads as a number, else null."""
    return F.when(c.rlike(_FLOAT), c.try_cast("double"))


def null_tokens(c: Column) -> Column:
    """Null when the text equals a missing token exactly (case and spaces as written)."""
    return F.when(~c.isin(*MISSING_TOKENS), c)


def infer_text_types(df: DataFrame, columns: list[str] | None = None) -> dict[str, str]:
    """Infer a type for each string column from its token-cleaned values, in one aggregate.

    A column whose non-null values are all True/False becomes boolean, all whole numbers
    bigint, all numbers double; a column with no value at all becomes double (an empty
    numeric column); anything else stays string.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not columns:
        return {}
    aggs = []
    for i, name in enumerate(columns):
        v = null_tokens(col(name))
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.count_if(v.isNotNull() & ~v.isin(*_BOOL_TEXT)).alias(f"b{i}"),
            F.count_if(v.isNotNull() & as_whole(v).isNull()).alias(f"l{i}"),
            F.count_if(v.isNotNull() & as_float(v).isNull()).alias(f"d{i}"),
        ]
    row = df.agg(*aggs).first()
    kinds = {}
    for i, name in enumerate(columns):
        if row[f"n{i}"] == 0:
            kinds[name] = "double"
        elif row[f"b{i}"] == 0:
            kinds[name] = "boolean"
        elif row[f"l{i}"] == 0:
            kinds[name] = "bigint"
        elif row[f"d{i}"] == 0:
            kinds[name] = "double"
        else:
            kinds[name] = "string"
    return kinds


def _text_to(c: Column, kind: str) -> Column:
    v = null_tokens(c)
    if kind == "string":
        return v
    if kind == "boolean":
        return F.when(F.lower(v) == "true", True).when(F.lower(v) == "false", False)
    return as_whole(v) if kind == "bigint" else as_float(v)


def clean_table(df: DataFrame, types: Mapping[str, str] | None = None) -> DataFrame:
    """Null missing tokens in text columns and cast them to their inferred (or given) types."""
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if types is None:
        types = infer_text_types(df, text_cols)
    exprs = []
    for f in df.schema.fields:
        if f.name in text_cols:
            exprs.append(_text_to(col(f.name), types.get(f.name, "string")).alias(f.name))
        else:
            exprs.append(col(f.name))
    return df.select(*exprs)


def _file_offsets(spark: SparkSession, scan: DataFrame) -> DataFrame | None:
    """Zero-based start position of each input file, files in path order. None for one file."""
    files = scan.inputFiles()
    if len(files) <= 1:
        return None
    counts = scan.select(F.col("_metadata.file_path").alias("_file")).groupBy("_file").count()
    w = F.sum("count").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1))
    # One row per input file: the driver already lists every file, so this side is bounded.
    return F.broadcast(counts.select("_file", F.coalesce(w, F.lit(0)).alias("_offset")))


def scan_with_row_index(spark: SparkSession, path: str, name: str = ROW_INDEX) -> DataFrame:
    """Parquet scan with the dense zero-based position of each row in file order.

    The position is the row's index inside its file plus the number of rows in the files
    before it (path order), so it does not depend on how the scan is split.
    """
    scan = spark.read.parquet(path)
    offsets = _file_offsets(spark, scan)
    cols = [col(c) for c in scan.columns]
    if offsets is None:
        return scan.select(F.col("_metadata.row_index").alias(name), *cols)
    tagged = scan.select(
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_pos"), *cols
    )
    return tagged.join(offsets, "_file").select(
        (F.col("_offset") + F.col("_pos")).alias(name), *[col(c) for c in scan.columns]
    )


#: Quotes inside quoted text are doubled, text may hold line breaks, and its outer spaces count.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_INFERRED: dict[tuple, dict[str, str]] = {}


def _file_version(spark: SparkSession, path: str) -> tuple:
    """(path, [(file, length, modification time)]) of every data file under ``path``."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = fs.listFiles(jpath, True)
    out = []
    while files.hasNext():
        st = files.next()
        out.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return (path, tuple(sorted(out)))


def inferred_types(spark: SparkSession, path: str, raw: DataFrame) -> dict[str, str]:
    """Text column types of a table, inferred once per version of its files."""
    key = _file_version(spark, path)
    if key not in _INFERRED:
        _INFERRED[key] = infer_text_types(raw)
    return _INFERRED[key]


def csv_scan_with_row_index(spark: SparkSession, path: str, name: str = ROW_INDEX) -> DataFrame:
    """Header CSV scan (every column as text) with the dense zero-based file-order position.

    Rows keep their order inside a file split, so (file, split start, increasing id) orders
    the rows as written; the position comes from the bucketed prefix sums, not one task.
    """
    from leakproof.operators.ordering import positions

    scan = spark.read.options(**CSV_OPTIONS).csv(path)
    cols = [col(c) for c in scan.columns]
    tagged = scan.select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        *cols,
    )
    return positions(tagged, ["_file", "_block", "_seq"], out=name).select(name, *[col(c) for c in scan.columns])


def read_table(
    spark: SparkSession,
    path: str,
    with_index: bool = False,
    types: Mapping[str, str] | None = None,
    fmt: str | None = None,
) -> DataFrame:
    """Scan a Parquet (default) or header CSV table, null missing tokens and infer text
    column types.

    With ``with_index`` the result starts with ``row_index``, the file-order position.
    Inference runs once per version of the table's files (an in-process cache keyed by
    file names, sizes and modification times), so re-reading an unchanged table costs no job.
    """
    fmt = fmt or ("csv" if path.rstrip("/").endswith(".csv") else "parquet")
    if fmt == "csv":
        plain = spark.read.options(**CSV_OPTIONS).csv(path)
        raw = csv_scan_with_row_index(spark, path) if with_index else plain
        return clean_table(raw, types if types is not None else inferred_types(spark, path, plain))
    plain = spark.read.parquet(path)
    raw = scan_with_row_index(spark, path) if with_index else plain
    return clean_table(raw, types if types is not None else inferred_types(spark, path, plain))


def table_path(root: str, name: str) -> str:
    """Where a named table lives under a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def quoted(names: list[str]) -> list[str]:
    return [quote(n) for n in names]
