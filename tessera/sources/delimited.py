"""Delimited text: typed and inferred CSV/TSV readers and a CSV/TSV writer.

Readers default to ``FAILFAST``, so a malformed line stops the job instead of being
dropped. Blanks at both ends of a field are kept, and a doubled quote inside a quoted
field is a literal quote.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import glob_paths, join_files, remove_made_here

_KEEP_BLANKS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def csv_scan_typed(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str,
    header: bool = False,
    sep: str = ",",
    multiline: bool = False,
    mode: str = "FAILFAST",
) -> DataFrame:
    """Read CSV under a declared schema.

    Quoted fields may hold the separator and doubled quotes; CRLF and LF line ends are
    both accepted. An unquoted empty field is null; a quoted empty field is ''. (The null
    marker is set to a NUL character, which cannot occur in text, because Spark would
    otherwise read a quoted empty field as null too.)
    """
    return (
        spark.read.schema(schema)
        .options(**_KEEP_BLANKS)
        .option("nullValue", "\u0000")
        .option("header", str(header).lower())
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", str(multiline).lower())
        .option("mode", mode)
        .csv(path)
    )


def csv_scan_inferred(spark: SparkSession, path: str, header: bool = True, sep: str = ",") -> DataFrame:
    """Read CSV and infer the column types from the text.

    Inference takes an extra pass over the files. Whole-number columns come out as
    ``bigint`` (inference would pick ``int`` for small values), and a column holding any
    decimal point or exponent form comes out as ``double``.
    """
    df = (
        spark.read.options(**_KEEP_BLANKS)
        .option("header", str(header).lower())
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.IntegerType, T.ShortType, T.ByteType)):
            cols.append(F.col(f.name).cast("bigint").alias(f.name))
        elif isinstance(f.dataType, T.DecimalType):
            cols.append(F.col(f.name).cast("double").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(cols)


def tsv_scan(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read tab-separated files without header or quoting; blank lines are skipped and an
    empty field is null. A field that does not convert to its declared type fails the job."""
    return (
        spark.read.schema(schema)
        .options(**_KEEP_BLANKS)
        .option("sep", "\t")
        .option("quote", "")
        .option("escape", "")
        .option("header", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def delimited_sink(
    df: DataFrame,
    path: str,
    sep: str = ",",
    header: bool = False,
    single_file: bool = False,
    sort_by: Sequence[str] | None = None,
    line_sep: str | None = None,
    quote: bool = True,
) -> None:
    """Write ``df`` as delimited text into the new folder ``path``.

    Fields holding the separator, quotes or line breaks are quoted (quotes doubled), blanks
    are kept, nulls are written as empty fields and empty strings as ``""``.
    ``single_file`` makes one file of the whole result. With ``sort_by``, its rows are sorted and written in
    parallel parts, which are then joined in order; no task holds or sorts them all.
    """
    if single_file and sort_by:
        spark, options = df.sparkSession, {"sep": sep, "line_sep": line_sep, "quote": quote}
        parts, names = f"{path}/_parts-{uuid.uuid4().hex}", []
        delimited_sink(df.repartitionByRange(*sort_by), f"{parts}/rows", sort_by=sort_by, **options)
        if header:
            title = spark.createDataFrame([tuple(df.columns)], ", ".join(f"c{i} string" for i in range(len(df.columns))))
            delimited_sink(title.repartition(1), f"{parts}/header", **options)
            names = glob_paths(spark, f"{parts}/header/part-*")
        names += glob_paths(spark, f"{parts}/rows/part-*")
        join_files(spark, names, f"{path}/part-00000.csv")
        remove_made_here(spark, parts)
        join_files(spark, [], f"{path}/_SUCCESS")
        return
    out = df
    if single_file:
        out = out.repartition(1)
    elif sort_by:
        out = out.sortWithinPartitions(*sort_by)
    w = out.write.options(**_KEEP_BLANKS).option("sep", sep).option("header", str(header).lower())
    if quote:
        w = w.option("quote", '"').option("escape", '"')
    else:
        w = w.option("quote", "").option("escape", "").option("emptyValue", "")
    if line_sep is not None:
        w = w.option("lineSep", line_sep)
    w.csv(path)
