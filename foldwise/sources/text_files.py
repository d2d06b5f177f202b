"""Parse raw measurement and case files line by line into typed rows with a validation ``status``."""

from pyspark.sql import DataFrame, SparkSession

from foldwise.functions.expressions import DECIMAL_PATTERN, INFINITY, quoted, text
from foldwise.operators.ordering import SLICE, Ordered, first_per_group
from foldwise.roles import CategoricalDomain, ColumnRoles
from foldwise.sources import folders
from foldwise.sources.tables import ATTRIBUTES, MEASUREMENT_ROLES, read_table

TRIM_CHARS_SQL = r"' \t\r'"
WHITESPACE_PATTERN = r"[ \t\r]"
NAN_SQL = "double('nan')"

ID_FIELD_PATTERN = rf"\A{WHITESPACE_PATTERN}*+[0-9]{{1,18}}{WHITESPACE_PATTERN}*+\z"

# Every field after the id must be empty, NaN or a plain decimal. Spark's cast alone is too permissive.
NUMERIC_FIELDS_PATTERN = rf"\A[^,]*+(?:,{WHITESPACE_PATTERN}*+(?:{DECIMAL_PATTERN}|(?i:nan))?{WHITESPACE_PATTERN}*+)*+\z"


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under a folder as rows of ``file_name`` (relative to the folder), ``line_no`` and ``line``.

    Large files are still split into blocks; line numbers are derived from the per-block line counts.
    """
    prefix = text(folders.absolute_path(spark, folder).rstrip("/") + "/")
    path_expr = "url_decode(replace(_metadata.file_path, '+', '%2B'))"
    lines_df = spark.read.text(
        folder, lineSep="\n", recursiveFileLookup=True
    ).selectExpr(
        f"substr({path_expr}, instr({path_expr}, {prefix}) + length({prefix})) AS file_name",
        f"_metadata.file_block_start AS {SLICE}",
        "monotonically_increasing_id() AS arrival",
        "value AS line",
    )
    return (
        Ordered(lines_df, ["file_name"], ["arrival"])
        .numbered("line_no")
        .select("file_name", "line_no", "line")
    )


def _read_lines(
    spark: SparkSession, location: str, table_name: str, *file_name_exprs: str
) -> DataFrame:
    if folders.exists(spark, f"{location}/{table_name}.parquet"):
        return read_table(spark, location, table_name)
    return read_text_lines(spark, location).selectExpr(
        "file_name", "line_no", *file_name_exprs, "line"
    )


def read_numeric_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read the ``numeric_lines`` table, falling back to text files. Blind files have ``blind`` in their name."""
    kind_expr = "if(file_name RLIKE 'blind[^/]*$', 'blind', 'labelled') AS kind"
    return _read_lines(spark, location, "numeric_lines", kind_expr)


def read_categorical_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read the ``categorical_lines`` table, falling back to text files.

    Files are named ``<problem>/<anything>.<subset>`` or ``<problem>.<subset>``.
    """
    problem_expr = "regexp_extract(file_name, '^([^/.]*)', 1) AS problem"
    return _read_lines(
        spark,
        location,
        "categorical_lines",
        problem_expr,
        "substring_index(file_name, '.', -1) AS subset",
    )


def _build_conditional_columns(
    condition: str, column_exprs: dict[str, str]
) -> list[str]:
    return [
        f"if({condition}, {expr}, NULL) AS {quoted(name)}"
        for name, expr in column_exprs.items()
    ]


def parse_numeric_lines(
    lines_df: DataFrame,
    roles: ColumnRoles = MEASUREMENT_ROLES,
    prologue: int | None = None,
) -> DataFrame:
    """Parse headerless CSV lines, skipping ``#`` comments and blank lines.

    ``status`` is the first match among ``bad_width``, ``bad_id``, ``bad_number``, ``incomplete`` (an empty or
    NaN field) and ``ok``. Values are populated only for the last two, and targets only for kind ``labelled``.
    If ``prologue`` is set, that many leading lines of each file are skipped instead and all other lines are parsed.
    """
    content_expr = "substring_index(line, '#', 1)" if prologue is None else "line"
    data_df = lines_df.filter(
        f"btrim({content_expr}, {TRIM_CHARS_SQL}) <> ''"
        if prologue is None
        else f"line_no > {prologue}"
    )
    fields_df = data_df.selectExpr(
        "*", f"split({content_expr}, ',', {len(roles.values) + 2}) AS fields"
    )
    value_exprs = (
        f"coalesce(try_cast(get(fields, {i + 1}) AS double), {NAN_SQL})"
        for i in range(len(roles.values))
    )
    numeric_df = fields_df.selectExpr(
        "*", f"slice(array({', '.join(value_exprs)}), 1, size(fields) - 1) AS numbers"
    )
    expected_field_count = (
        f"1 + if(kind = 'labelled', {len(roles.values)}, {len(roles.inputs)})"
    )
    validated_df = numeric_df.selectExpr(
        "*",
        f"""CASE WHEN size(fields) <> {expected_field_count} THEN 'bad_width'
                 WHEN NOT fields[0] RLIKE r'{ID_FIELD_PATTERN}' THEN 'bad_id'
                 WHEN NOT {content_expr} RLIKE r'{NUMERIC_FIELDS_PATTERN}' THEN 'bad_number'
                 WHEN array_contains(numbers, {INFINITY}) OR array_contains(numbers, -{INFINITY}) THEN 'bad_number'
                 WHEN array_contains(numbers, {NAN_SQL}) THEN 'incomplete'
                 ELSE 'ok' END AS status""",
    )
    column_exprs = {roles.id: "try_cast(fields[0] AS bigint)"}
    column_exprs |= {
        name: f"nanvl(get(numbers, {i}), NULL)" for i, name in enumerate(roles.values)
    }
    return validated_df.selectExpr(
        *lines_df.columns,
        "status",
        *_build_conditional_columns("status IN ('ok', 'incomplete')", column_exprs),
    )


def deduplicate_records(
    parsed_df: DataFrame, roles: ColumnRoles = MEASUREMENT_ROLES
) -> DataFrame:
    """Return the first complete record for each kind and id, ordered by file name and line number."""
    return first_per_group(
        parsed_df.filter("status = 'ok'").drop("line"),
        ["kind", roles.id],
        ["file_name", "line_no"],
    )


def parse_categorical_lines(
    lines_df: DataFrame,
    domain: CategoricalDomain = ATTRIBUTES,
    single_digits: bool = False,
) -> DataFrame:
    """Parse whitespace-separated lines of a label, attribute codes and an optional tag, skipping blank lines.

    ``status`` is the first match among ``short``, ``bad_number``, ``out_of_range`` and ``ok``. Values are
    populated only for ``ok``. ``single_digits`` also rejects signs and leading zeros.
    """
    ranges = {"label": (0, 1)} | {
        name: (1, size) for name, size in zip(domain.attributes, domain.sizes)
    }
    integer_pattern = "[0-9]" if single_digits else "[+-]?[0-9]++"
    leading_integers_pattern = rf"\A{WHITESPACE_PATTERN}*+(?:{integer_pattern}(?:{WHITESPACE_PATTERN}++|\z)){{{len(ranges)}}}"
    content_expr = f"btrim(line, {TRIM_CHARS_SQL})"
    data_df = lines_df.filter(f"{content_expr} <> ''")
    tokens_df = data_df.selectExpr(
        "*",
        f"split({content_expr}, r'{WHITESPACE_PATTERN}+', {len(ranges) + 2}) AS tokens",
    )
    code_exprs = {
        name: f"try_cast(get(tokens, {i}) AS int)" for i, name in enumerate(ranges)
    }
    in_range = " AND ".join(
        f"{code_exprs[name]} BETWEEN {low} AND {high}"
        for name, (low, high) in ranges.items()
    )
    validated_df = tokens_df.selectExpr(
        "*",
        f"""CASE WHEN size(tokens) < {len(ranges)} THEN 'short'
                 WHEN NOT line RLIKE r'{leading_integers_pattern}' THEN 'bad_number'
                 WHEN {in_range} THEN 'ok'
                 ELSE 'out_of_range' END AS status""",
    )
    column_exprs = code_exprs | {"tag": f"get(tokens, {len(ranges)})"}
    return validated_df.selectExpr(
        *lines_df.columns,
        "status",
        *_build_conditional_columns("status = 'ok'", column_exprs),
    )


def get_quarantined_lines(
    parsed_df: DataFrame, valid_condition: str = "status = 'ok'"
) -> DataFrame:
    """Return the lines that fail ``valid_condition``, with their file name, line number, reason and raw text."""
    return parsed_df.filter(f"NOT ({valid_condition})").selectExpr(
        "file_name", "line_no", "status AS reason", "line"
    )
