"""Writing result tables.

Array columns are kept in Parquet; for CSV they are flattened into one column
per element (``trajectory_0`` ...), since CSV has no nested types. CSV files are
written so that they read back unchanged: a null is an empty field and an
empty text a pair of quotes; blanks, commas, quotes and line breaks stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Quotes inside a field are doubled, as spreadsheets expect. Only a field
#: without quotes can be null; an empty text doesn't equal the null value.
CSV_READ = {"header": True, "escape": '"', "lineSep": "\n", "nullValue": "\0"}
CSV_WRITE = CSV_READ | {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "nullValue": "", "emptyValue": '""'}


def read_csv(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Headered CSV files as text columns. Without ``line_breaks`` inside
    fields, several tasks can share a large file."""
    return spark.read.options(**CSV_READ, multiLine=line_breaks).csv(path)


def flatten_arrays(df: DataFrame, widths: dict[str, int]) -> DataFrame:
    """Replace each array column ``c`` by ``c_0 .. c_{n-1}``."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.ArrayType) and f.name in widths:
            cols += [F.col(f.name)[i].alias(f"{f.name}_{i}") for i in range(widths[f.name])]
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                array_widths: dict[str, int] | None = None) -> int:
    """Write ``df`` to ``path`` and return the number of rows written.

    The row count is read back from the written files, so it describes what
    is on storage rather than re-running the query.
    """
    spark = df.sparkSession
    if fmt == "csv":
        if array_widths:
            df = flatten_arrays(df, array_widths)
        df.write.mode(mode).options(**CSV_WRITE).csv(path)
        return read_csv(spark, path).count()
    df.write.mode(mode).format(fmt).save(path)
    return spark.read.format(fmt).load(path).count()
