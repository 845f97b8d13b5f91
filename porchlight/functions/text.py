"""Format listing columns as input text for encoders and models."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

NULL_TEXT = "None"
_PLACEHOLDER = re.compile(r"\{([^{}]+)\}")


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def format_column(name: str, schema: StructType) -> Column:
    """Format a column as text: arrays as ``a, b`` (skipping nulls), null as ``None``, a missing column as ``''``."""
    if name not in schema.names:
        return F.lit("")
    value = F.col(quoted(name))
    if isinstance(schema[name].dataType, ArrayType):
        value = F.array_join(value.cast("array<string>"), ", ")
    return F.coalesce(value.cast("string"), F.lit(NULL_TEXT))


def format_labelled_values(
    labels: Mapping[str, str], schema: StructType, separator: str
) -> Column:
    """Format each column in ``labels`` as ``label: value``, joined by ``separator``."""
    return F.concat_ws(
        separator,
        *[
            _format_labelled_value(label, name, schema)
            for name, label in labels.items()
        ],
    )


def format_field_lines(fields: Sequence[str], schema: StructType) -> Column:
    """Format each field as a ``field: value`` line."""
    return F.concat_ws(
        "\n", *[_format_labelled_value(name, name, schema) for name in fields]
    )


def extract_placeholders(template: str) -> list[str]:
    """Return the names of a template's ``{name}`` placeholders."""
    return _PLACEHOLDER.findall(template)


def validate_placeholders(template: str, schema: StructType) -> None:
    """Raise ``ValueError`` if a placeholder refers to a column that is not in the schema."""
    missing_columns = sorted(set(extract_placeholders(template)) - set(schema.names))
    if missing_columns:
        raise ValueError(
            f"template placeholders name no column: {', '.join(missing_columns)}"
        )


def render_template(template: str, schema: StructType) -> Column:
    """Replace the template's placeholders with column values. Substitution is not recursive."""
    validate_placeholders(template, schema)
    # Splitting on a pattern with one capture group puts the placeholder names at the odd indexes.
    parts = _PLACEHOLDER.split(template)
    return F.concat(
        *[
            format_column(part, schema) if i % 2 else F.lit(part)
            for i, part in enumerate(parts)
        ]
    )


def plain_digits(text: Column) -> Column:
    """Return the text with surrounding spaces trimmed if the result is one to nine ASCII digits, otherwise null."""
    return F.nullif(F.regexp_extract(text, r"\A *([0-9]{1,9}) *\z", 1), F.lit(""))


def _format_labelled_value(label: str, name: str, schema: StructType) -> Column:
    return F.concat(F.lit(f"{label}: "), format_column(name, schema))
