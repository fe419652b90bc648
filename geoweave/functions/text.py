"""Address text expressions: normalisation, composition and header slugs.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation.  Each expression has a twin that
renders the same rule as DuckDB SQL text; those twins feed the reference SQL
that the tests compare the Spark jobs with.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() sees it: the Unicode White_Space
# characters plus the four ASCII separators U+001C..U+001F.  Written with
# \x{...} escapes, which both Java and RE2 (DuckDB) understand.
WHITESPACE_CLASS = (
    r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_EDGE_WS = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"

# Characters that separate words in a header slug: tab, space and ASCII
# punctuation except '+' and '~'.
SLUG_SEPARATORS = r"""[\t !"#$%&'()*\-/<=>?@\[\\\]^_`{|},.:;]+"""


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_address(c: Column | str) -> Column:
    """The address string as matching reads it.

    In order: runs of two or more spaces become one space; newlines become
    spaces; surrounding white space, then double quotes, then single quotes are
    stripped; the text is lower-cased and stripped of white space again.  A
    null or empty address gives ''.  Collapsing runs first means '12 \\nElm'
    keeps two spaces; tabs inside the text are kept.
    """
    s = F.coalesce(_col(c), F.lit(""))
    s = F.regexp_replace(s, " {2,}", " ")
    s = F.regexp_replace(s, "\n", " ")
    s = F.regexp_replace(s, _EDGE_WS, "")
    s = F.regexp_replace(s, '^"+|"+$', "")
    s = F.regexp_replace(s, "^'+|'+$", "")
    s = F.lower(s)
    return F.regexp_replace(s, _EDGE_WS, "")


def compose_address(parts: Iterable[Column | str]) -> Column:
    """Join address parts with single spaces.

    Each part is cast to text, lower-cased, null becomes '' and surrounding
    spaces (U+0020 only) are removed.  Empty parts keep their separators, so
    the result is never null: two null parts give ' '.
    """
    cleaned = [
        F.btrim(F.coalesce(F.lower(_col(p).cast("string")), F.lit("")), F.lit(" "))
        for p in parts
    ]
    return F.concat_ws(" ", *cleaned)


def trim_spaces_or_null(c: Column | str) -> Column:
    """Remove surrounding spaces (U+0020); an empty result becomes null."""
    return F.nullif(F.btrim(_col(c), F.lit(" ")), F.lit(""))


def slugify(c: Column | str) -> Column:
    """Header name to column name: lower case, words joined by '_'.

    Splits on runs of tab, space and ASCII punctuation other than '+' and '~'
    and drops empty pieces, so 'Fee Paid ($)' becomes 'fee_paid' and 'ZIP+4'
    becomes 'zip+4'.
    """
    pieces = F.split(F.lower(_col(c)), SLUG_SEPARATORS)
    return F.array_join(F.array_remove(pieces, ""), "_")


# ---------------------------------------------------------------------------
# DuckDB renderings of the same rules, used by the reference SQL.

def _sql_str(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def sql_normalize_address(expr: str) -> str:
    edge = _sql_str(_EDGE_WS)
    s = f"coalesce({expr}, '')"
    s = f"regexp_replace({s}, ' {{2,}}', ' ', 'g')"
    s = f"replace({s}, chr(10), ' ')"
    s = f"regexp_replace({s}, {edge}, '', 'g')"
    s = f"regexp_replace({s}, '^\"+|\"+$', '', 'g')"
    s = f"regexp_replace({s}, '^''+|''+$', '', 'g')"
    s = f"lower({s})"
    return f"regexp_replace({s}, {edge}, '', 'g')"


def sql_compose_address(exprs: Iterable[str]) -> str:
    parts = [f"trim(coalesce(lower(CAST({e} AS VARCHAR)), ''), ' ')" for e in exprs]
    return " || ' ' || ".join(parts)


def sql_slugify(expr: str) -> str:
    return (f"array_to_string(list_filter(regexp_split_to_array(lower({expr}), "
            f"{_sql_str(SLUG_SEPARATORS)}), lambda x: x <> ''), '_')")
