"""Reading raw tables.

Each table is read with its declared schema. Null tokens in text and NaN in numbers
become null, and every row gets a position column (``_ord``): its 0-based place in
the table's file order, files ordered by name and rows by their place in the file.
Several cleaning rules ("keep the first row per key", "first non-null value") are
defined by that order, so it is fixed at the scan, before any shuffle.

For Parquet the position is the file's row offset plus ``_metadata.row_index``.
Offsets come from a per-file row-count table, one row per input file, so its size is
bounded by the file listing the driver already holds; it is broadcast to the scan.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidyshop import ORDER_COL
from tidyshop.sources.schemas import RAW_SCHEMAS, TABLE_NAMES

# Text values read as missing, compared whole and case-sensitively.
NULL_TOKENS: tuple[str, ...] = (
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)


@dataclass(frozen=True)
class LoadOutcome:
    table_name: str
    loaded: bool
    error: str | None = None


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


_TOKEN_LIST = ", ".join(_sql_literal(t) for t in NULL_TOKENS)


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def null_tokens_sql(expr: str, dtype: T.DataType) -> str:
    """SQL text: null for a text null token or a floating-point NaN, else ``expr``."""
    if isinstance(dtype, T.StringType):
        return f"CASE WHEN {expr} IN ({_TOKEN_LIST}) THEN NULL ELSE {expr} END"
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return f"CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END"
    return expr


def null_tokens_to_null(c: Column, dtype: T.DataType) -> Column:
    """Column form of ``null_tokens_sql``."""
    if isinstance(dtype, T.StringType):
        return F.when(~c.isin(*NULL_TOKENS), c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c), c)
    return c


#: Columns that readers add to keep file order.
_POSITION_COLUMNS = (ORDER_COL, "_file", "_row")


def _conform(df: DataFrame, schema: T.StructType) -> list[str]:
    """SQL projections: declared columns in declared order (null tokens nulled, cast
    with ``try_cast`` when the stored type differs, null when absent), then any extra
    columns as they are. Built as text so the whole projection is one plan call."""
    present = {f.name: f.dataType for f in df.schema.fields}
    exprs: list[str] = []
    for field in schema.fields:
        name, target = field.name, field.dataType.simpleString()
        if field.name in present:
            e = _quote(name)
            if present[name] != field.dataType:
                e = f"try_cast({null_tokens_sql(e, present[name])} AS {target})"
        else:
            e = f"CAST(NULL AS {target})"
        exprs.append(f"{null_tokens_sql(e, field.dataType)} AS {_quote(name)}")
    declared = set(schema.names)
    for f in df.schema.fields:
        if f.name not in declared and f.name not in _POSITION_COLUMNS:
            exprs.append(f"{null_tokens_sql(_quote(f.name), f.dataType)} AS {_quote(f.name)}")
    return exprs


def file_offsets(raw: DataFrame) -> DataFrame:
    """The rows of earlier files (``_offset``) for every ``_file`` of a table that has rows."""
    with_file = raw.select(F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_name").alias("_fname"))
    per_file = with_file.groupBy("_file", "_fname").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_fname", "_file").rowsBetween(Window.unboundedPreceding, -1)
    return per_file.select("_file", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))


def _with_positions(raw: DataFrame, row_in_file: Column, offsets: DataFrame | None = None) -> DataFrame:
    """Add ``_ord`` = rows of earlier files + row position inside the file."""
    base = raw.withColumn("_row_in_file", row_in_file)
    if offsets is None:
        if len(raw.inputFiles()) <= 1:
            return base.withColumn(ORDER_COL, F.col("_row_in_file")).drop("_row_in_file")
        offsets = file_offsets(raw)
    return (
        base.withColumn("_file", F.col("_metadata.file_path")).join(F.broadcast(offsets), "_file")
        .withColumn(ORDER_COL, F.col("_offset") + F.col("_row_in_file"))
        .drop("_file", "_offset", "_row_in_file")
    )


def raw_table(rows: DataFrame, schema: T.StructType, offsets: DataFrame | None = None) -> DataFrame:
    """Parquet ``rows`` as a raw table: declared columns, null tokens nulled, with positions.

    ``offsets`` are the ``file_offsets`` of the whole table, where ``rows`` are read from some of its files."""
    positioned = _with_positions(rows, F.col("_metadata.row_index"), offsets)
    return positioned.selectExpr(*_conform(positioned, schema), ORDER_COL)


def read_parquet_table(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Read one Parquet data set (a file, a folder of files or a list of files) as a
    raw table."""
    return raw_table(spark.read.parquet(*([path] if isinstance(path, str) else path)), schema)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True) -> DataFrame:
    """Read one CSV data set with a header row: doubled quotes, quoted line breaks.

    All fields are read as text, null tokens are nulled, then values are cast to the
    declared types with ``try_cast``. Positions follow file order: the reader emits the rows
    of one split of a file in order, so a monotonically increasing id ranks them, and splits
    are ordered by where they start.
    """
    raw = (
        spark.read.option("header", True).option("multiLine", multi_line)
        .option("escape", '"').option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    split = F.struct("_metadata.file_name", "_metadata.file_path", "_metadata.file_block_start")
    mono = raw.withColumn("_mono", F.monotonically_increasing_id()).withColumn("_split", split)
    per_split = mono.groupBy("_split").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    earlier = Window.orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_split.select("_split", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    positioned = (
        mono.join(F.broadcast(offsets), "_split")
        .withColumn(ORDER_COL, F.col("_offset") + F.col("_mono") - F.col("_first"))
        .drop("_split", "_offset", "_mono", "_first")
    )
    return positioned.selectExpr(*_conform(positioned, schema), ORDER_COL)


_WHOLE = r"^\s*[+-]?[0-9]+\s*$"
_DECIMAL = r"(?i)^\s*[+-]?([0-9]+\.?[0-9]*(e[+-]?[0-9]+)?|\.[0-9]+(e[+-]?[0-9]+)?|inf|infinity)\s*$"
_BOOLEANS = ("true", "True", "TRUE", "false", "False", "FALSE")


def column_types(df: DataFrame) -> dict[str, tuple[str, int]]:
    """The type that all values of each text column fit, and how many values it has.

    The first of ``bigint``, ``double``, ``boolean`` and ``string`` that fits. Whole numbers beyond 64 bits would
    lose digits as ``double``, so their column stays text; a column without values is ``double``. One
    aggregate over the table counts the misfits of every column."""
    columns = [f.name for f in df.schema.fields if f.name != ORDER_COL and isinstance(f.dataType, T.StringType)]
    counts = []
    for name in columns:
        c = F.col(_quote(name))
        whole = c.rlike(_WHOLE)
        beyond = whole & c.try_cast("bigint").isNull()
        counts.append(F.struct(F.count(c), F.count_if(~whole | beyond), F.count_if(~c.rlike(_DECIMAL) | beyond), F.count_if(~c.isin(*_BOOLEANS))))
    found = df.agg(*counts).first() if columns else ()
    types = {}
    for name, (filled, no_long, no_double, no_boolean) in zip(columns, found, strict=True):
        fits = [t for t, misfits in (("bigint", no_long), ("double", no_double), ("boolean", no_boolean), ("string", 0)) if not misfits]
        types[name] = (fits[0] if filled else "double", filled)
    return types


def with_types(df: DataFrame, types: Mapping[str, tuple[str, int]]) -> DataFrame:
    """``df`` with its text columns cast to the types that :func:`column_types` found."""
    return df.withColumns({n: F.trim(F.col(_quote(n))).cast(t) for n, (t, _) in types.items() if t != "string"})


def table_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{name}.{fmt}"


def load_tables(
    spark: SparkSession,
    source: str | Mapping[str, str],
    names: tuple[str, ...] | list[str] | None = None,
    fmt: str = "parquet",
) -> tuple[dict[str, DataFrame], list[LoadOutcome]]:
    """Load raw tables from the folder ``source`` (``<source>/<name>.<fmt>``, by default the nine
    known tables) or from one path per table name.

    A table of another name keeps its columns; those of a CSV file get the type that all their values
    fit. A table that is absent or unreadable is
    reported in the outcomes with ``loaded=False`` and left out of the returned mapping; the others
    still load.
    """
    if isinstance(source, str):
        paths = {name: table_path(source, name, fmt) for name in names or TABLE_NAMES}
    else:
        paths = {name: source[name] for name in names or source}
    tables: dict[str, DataFrame] = {}
    outcomes: list[LoadOutcome] = []
    for name, path in paths.items():
        schema = RAW_SCHEMAS.get(name, T.StructType())
        try:
            if fmt == "parquet":
                df = read_parquet_table(spark, path, schema)
            elif fmt == "csv":
                df = read_csv_table(spark, path, schema)
                df = df if name in RAW_SCHEMAS else with_types(df, column_types(df))
            else:
                raise ValueError(f"unsupported format {fmt!r}")
            tables[name] = df
            outcomes.append(LoadOutcome(name, True))
        except Exception as exc:  # an unreadable table is reported, not fatal
            outcomes.append(LoadOutcome(name, False, f"{type(exc).__name__}: {exc}"))
    return tables, outcomes


def load_report(spark: SparkSession, tables: dict[str, DataFrame], outcomes: list[LoadOutcome]) -> DataFrame:
    """One row per requested table: rows, own columns and whether it loaded.

    Every table is read on its own and to the last value, so one with a damaged file is reported as
    not loaded."""
    rows = []
    for o in outcomes:
        row = (o.table_name, None, None, False)
        if o.loaded:
            df = tables[o.table_name]
            try:
                # A count alone would not read any values; the hash of each row needs them all.
                count, _ = df.agg(F.count("*"), F.bit_xor(F.xxhash64("*"))).first()
                row = (o.table_name, count, len([c for c in df.columns if c != ORDER_COL]), True)
            except Exception:  # the files turn out to be unreadable
                pass
        rows.append(row)
    return spark.createDataFrame(rows, "table_name string, row_count bigint, column_count bigint, loaded boolean")


def load_undeclared_tables(spark: SparkSession, paths: Mapping[str, str], out_dir: str) -> DataFrame:
    """Read CSV tables without a declared schema, and write each as Parquet to ``<out_dir>/<name>`` with the
    types its values fit. Returns the type and the number of values of every column."""
    found = []
    for name, path in paths.items():
        text = read_csv_table(spark, path, T.StructType())
        types = column_types(text)
        with_types(text, types).drop(ORDER_COL).write.parquet(f"{out_dir}/{name}")
        rows = spark.read.parquet(f"{out_dir}/{name}").count()
        found += [(name, column, kind, rows, filled) for column, (kind, filled) in types.items()]
    return spark.createDataFrame(found, "table_name string, column_name string, data_type string, row_count bigint, filled bigint")
