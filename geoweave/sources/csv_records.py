"""CSV records held one per row: field splitting with CSV quoting.

Each row carries one CSV record's raw text.  Fields split on commas; a
field that starts with a double quote runs to its closing quote, a doubled
quote inside stands for one quote, and commas and newlines inside are kept.
Splitting is one ``regexp_extract_all`` per record on the JVM.  A comma is
put in front of the record so that every field, the first included, is
introduced by a comma and no field is matched as an empty string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: a comma, then a quoted field (doubled quotes inside) or any run
# of non-comma characters.  The quoted form is written as an unrolled loop so
# that Java's matcher does not recurse once per character of a long field.
FIELD_PATTERN = r',("[^"]*(?:""[^"]*)*"|[^,]*)'


def raw_fields(record: Column) -> Column:
    """The record's fields as written, quotes included."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Field value: quotes resolved; empty and quoted-empty become null."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.nullif(F.when(quoted, inner).otherwise(field), F.lit(""))


def csv_fields(record: Column) -> Column:
    """array<string> of the record's field values, null for empty fields."""
    return F.transform(raw_fields(record), unquote)




def sql_fields(record: str) -> str:
    """DuckDB rendering of ``csv_fields``."""
    f = "f"
    quoted = f"(starts_with({f}, '\"') AND ends_with({f}, '\"') AND length({f}) >= 2)"
    value = f"CASE WHEN {quoted} THEN replace(substr({f}, 2, length({f}) - 2), '\"\"', '\"') ELSE {f} END"
    return (f"list_transform(regexp_extract_all(',' || {record}, '{FIELD_PATTERN}', 1), "
            f"lambda {f}: nullif({value}, ''))")
