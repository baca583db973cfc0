"""Landing raw source files as typed Parquet tables.

Raw hospital extracts arrive as delimited text (often gzip-compressed) or as
folders of many small Parquet parts.  Landing reads text with a declared
schema (no inference pass), fails on malformed rows, and writes one
overwritten Parquet table; compaction rewrites many small parts into a few
large files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

TARGET_FILE_BYTES = 128 * 1024 * 1024
# Read-side marker for an empty quoted field, so it is not mistaken for NULL.
_EMPTY_MARK = "\u0000\u0001empty"


def read_delimited(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",",
                   encoding: str = "UTF-8", timestamp_format: str = "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
                   multiline: bool = True) -> DataFrame:
    """Read delimited text with a header and a declared schema (a ``StructType`` or DDL text).

    Fields are quoted with ``"`` and quotes are escaped by doubling them.  An
    empty unquoted field is NULL, an empty quoted field is an empty string,
    spaces are kept, and a row whose field count differs from the header
    fails the read.  Quoted values may hold line breaks, so each file is read
    by one task.  Pass ``multiline=False`` to split large files whose values
    have none.
    """
    if isinstance(schema, str):
        schema = spark.createDataFrame([], schema).schema
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", _EMPTY_MARK)
        .option("timestampNTZFormat", timestamp_format)
        .option("timestampFormat", timestamp_format)
        .option("multiLine", multiline)
        .csv(path)
    )
    strings = {f.name for f in schema.fields if isinstance(f.dataType, StringType)}
    return df.select(*[
        (F.when(F.col(c) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(c)) if c in strings else F.col(c)).alias(c)
        for c in df.columns
    ])


def land_csv(spark: SparkSession, source: str, target: str, schema: StructType | str, sep: str = ",",
             encoding: str = "UTF-8", n_files: int | None = None, **options) -> DataFrame:
    """Land ``source`` (a file, folder or glob of delimited text) into Parquet at ``target``.

    A gzip file is read by one task, so rows are spread over ``n_files``
    partitions (default: the shuffle partition count) before writing.
    Returns the landed table.
    """
    df = read_delimited(spark, source, schema, sep=sep, encoding=encoding, **options)
    parts = n_files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.repartition(parts).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def folder_bytes(spark: SparkSession, folder: str, glob: str = "*.parquet") -> int:
    """Total size of the files matching ``glob`` under ``folder``."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", True).load(folder).select("length"))
    total = files.agg(F.sum("length")).first()[0]
    return int(total or 0)


def compact_parquet(spark: SparkSession, source: str, target: str,
                    target_file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite a folder of many small Parquet parts as few large files.

    The number of output files is the input size divided by
    ``target_file_bytes`` (at least one); rows are spread evenly over them.
    """
    n_files = max(1, folder_bytes(spark, source) // target_file_bytes)
    df = spark.read.parquet(source)
    out = df.repartition(n_files) if n_files > 1 else df.coalesce(1)
    out.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# Column types of the vocabulary tables; dates are text such as 20991231.
VOCABULARY_SCHEMAS = {
    "concept": ("concept_id long, concept_name string, domain_id string, vocabulary_id string, "
                "concept_class_id string, standard_concept string, concept_code string, "
                "valid_start_date string, valid_end_date string, invalid_reason string"),
    "concept_relationship": ("concept_id_1 long, concept_id_2 long, relationship_id string, "
                             "valid_start_date string, valid_end_date string, invalid_reason string"),
}


def load_vocabulary(spark: SparkSession, sources: dict[str, str], target_dir: str,
                    date_format: str = "yyyyMMdd") -> dict[str, DataFrame]:
    """Land tab-separated vocabulary tables (``concept``, ``concept_relationship``) as Parquet.

    Fields are not quoted (names may hold ``"``), empty ones are NULL,
    ``concept_code`` stays text, and dates are parsed with ``date_format``.
    Columns are those of the header line.  A table already landed at
    ``target_dir/<name>`` is kept as it is.  Returns the landed tables.
    """
    out = {}
    for name, path in sources.items():
        lines = spark.read.option("header", True).option("sep", "\t").option("quote", "").option("mode", "FAILFAST")
        types = dict(column.split() for column in VOCABULARY_SCHEMAS[name].split(", "))
        df = lines.schema(", ".join(f"{c} {types[c]}" for c in lines.csv(path).columns)).csv(path)
        df = df.withColumns({c: F.to_date(F.col(c), date_format) for c in df.columns if c.endswith("_date")})
        target = f"{target_dir}/{name}"
        df.write.mode("ignore").parquet(target)
        out[name] = spark.read.parquet(target)
    return out
