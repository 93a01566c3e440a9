"""Parse semi-structured JSON objects into a ``record`` column that maps keys to cells."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    struct,
    to_json,
    when,
)

from reelstitch.functions.cells import RECORD_TYPE
from reelstitch.operators.tables import quoted, with_column_evaluated_once
from reelstitch.sources.quarantine import ValidationResult, split_by_reason

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Hook applied to parsed rows before the valid/invalid split. Materializing avoids parsing twice.
Materializer = Callable[[DataFrame], DataFrame]


def _identity(parsed: DataFrame) -> DataFrame:
    return parsed


def _with_parsed_json(
    df: DataFrame, json_col: str, output_col: str, data_type: str
) -> DataFrame:
    """Parse `json_col` into `output_col`; null unless the text is exactly one `data_type` value."""
    # Spark's parser ignores content after the first value. Wrapping the text as the first of two
    # array elements makes trailing content either fail to parse or change the array length. Text
    # that closes the whole wrapper early is detected because the trailing size field is lost.
    size = octet_length(json_col)
    wrapped_json = concat(
        lit('{"pair":['), json_col, lit(',null],"size":'), size, lit("}")
    )
    schema = f"pair array<{data_type}>, size int, corrupt string"
    parsed = with_column_evaluated_once(
        df, "_parsed", from_json(wrapped_json, schema, _STRICT_JSON)
    )
    is_well_formed = col("_parsed.corrupt").isNull() & (F.size("_parsed.pair") == 2)
    value = when(is_well_formed & (col("_parsed.size") == size), col("_parsed.pair")[0])
    return with_column_evaluated_once(parsed, output_col, value).drop("_parsed")


def parse_records(df: DataFrame, json_col: str) -> DataFrame:
    """Parse `json_col` into ``record``, which is null unless the text is a single JSON object."""
    return _with_parsed_json(df, json_col, "record", RECORD_TYPE)


def parse_cells(
    df: DataFrame, json_col: str, fields: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add a cell column per field, using the first of its key aliases present in the JSON object.

    When the keys are known, this is faster than looking up each one in a ``record`` map.
    """
    keys = [key for aliases in fields.values() for key in aliases]
    schema = ", ".join(f"{quoted(key)}: variant" for key in keys)
    # Keys may differ only by case, so the parsed cells are named by position.
    col_by_key = {key: f"_cell_{index}" for index, key in enumerate(keys)}
    coalesced_cells = {
        field: coalesce(*map(col_by_key.get, fields[field])) for field in fields
    }
    return (
        _with_parsed_json(df, json_col, "_cells", f"struct<{schema}>")
        .select("*", inline(array("_cells")).alias(*col_by_key.values()))
        .select(
            *map(quoted, df.columns),
            *(cell.alias(name) for name, cell in coalesced_cells.items()),
        )
    )


def split_json_arrays(
    files: DataFrame, json_col: str, keep: Materializer = _identity
) -> ValidationResult:
    """Explode the JSON array in `json_col` into one row per object.

    Accepted rows get ``element_no`` (1-based, over all elements), ``record`` and ``record_json``.
    Malformed files and non-object elements are quarantined with their ``raw_text``.
    """
    passthrough_cols = [name for name in files.columns if name != json_col]
    malformed_text = when(col("_elements").isNull(), col(json_col))
    elements = (
        _with_parsed_json(files, json_col, "_elements", "array<variant>")
        .select(*passthrough_cols, malformed_text.alias("_unreadable"), "_elements")
        .select("*", posexplode_outer("_elements").alias("_index", "_element"))
        .withColumn("element_no", col("_index") + 1)
        .drop("_elements", "_index")
    )
    elements = with_column_evaluated_once(
        keep(elements), "record", col("_element").try_cast(RECORD_TYPE)
    )
    is_object = col("record").isNotNull()
    reason = when(col("_unreadable").isNotNull(), "file is not one JSON array").when(
        col("element_no").isNotNull() & ~is_object, "element is not a JSON object"
    )
    element_json = to_json("_element")
    raw_text = coalesce("_unreadable", element_json)
    return ValidationResult(
        elements.filter(is_object).select(
            *passthrough_cols, "element_no", "record", element_json.alias("record_json")
        ),
        elements.filter(reason.isNotNull()).select(
            *passthrough_cols,
            "element_no",
            raw_text.alias("raw_text"),
            reason.alias("reason"),
        ),
    )


def scan_json_records(
    spark: SparkSession, path: str, keep: Materializer = _identity
) -> ValidationResult:
    """Read a file or directory tree where each file contains one JSON array of objects.

    The output matches `split_json_arrays`, plus ``source_file`` and a ``record_pos`` that orders
    rows by file path and array position. An array is not splittable, so one task parses each file.
    Large scrapes should be delivered as many files or as JSON Lines.
    """
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("source_file"),
        btrim("value", lit(_BYTE_ORDER_MARK)).alias("file_text"),
    )
    records, quarantined_df = split_json_arrays(files, "file_text", keep)
    position = struct("source_file", "element_no")
    return ValidationResult(records.withColumn("record_pos", position), quarantined_df)


def scan_json_lines(
    spark: SparkSession, path: str, keep: Materializer = _identity
) -> ValidationResult:
    """Read splittable JSON Lines files, adding a ``record_pos`` to each object."""
    source_file = col("_metadata.file_path").alias("source_file")
    # Within a block, the generated IDs follow file order and are stable across task retries.
    position = struct(
        source_file, "_metadata.file_block_start", monotonically_increasing_id()
    )
    lines = (
        spark.read.text(path, recursiveFileLookup=True)
        .filter(col("value") != "")
        .select(
            source_file, position.alias("record_pos"), col("value").alias("raw_text")
        )
    )
    reason = when(col("record").isNull(), "line is not a JSON object")
    validated_df = parse_records(lines, "raw_text").withColumn("reason", reason)
    records, quarantined_df = split_by_reason(
        keep(validated_df), ["source_file", "raw_text"]
    )
    return ValidationResult(
        records.withColumnRenamed("raw_text", "record_json"), quarantined_df
    )
