"""Address components from a free-text address, as column expressions.

An address string is first put into a parse form (lower case, punctuation
to spaces, single spaces; nothing is URL-decoded), then one anchored
regular expression splits it into components.  The expression runs once per
row through ``regexp_replace``, which writes the captured groups into one
'|'-separated string that ``split`` turns into an array; ten separate
``regexp_extract`` calls would run the expression ten times.

Spelled-out directions and street types are shortened by position: only the
token right after the house number can be a direction and only the token
right after the street name can be a type, so 'S South Shore Dr' keeps its
street name and 'Dr' as a type is 'drive'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Directions, spelled out and abbreviated, with their short form.
DIRECTIONS = {
    "n": "n", "s": "s", "e": "e", "w": "w",
    "north": "n", "south": "s", "east": "e", "west": "w",
}

# Street types, spelled out and abbreviated, with their USPS abbreviation.
STREET_TYPES = {
    "st": "st", "street": "st", "ave": "ave", "av": "ave", "avenue": "ave",
    "blvd": "blvd", "boulevard": "blvd", "pl": "pl", "place": "pl",
    "dr": "dr", "drive": "dr", "rd": "rd", "road": "rd", "ct": "ct", "court": "ct",
    "pkwy": "pkwy", "parkway": "pkwy", "ter": "ter", "terrace": "ter",
    "ln": "ln", "lane": "ln", "plz": "plz", "plaza": "plz", "way": "way",
    "cir": "cir", "circle": "cir", "hwy": "hwy", "highway": "hwy",
    "sq": "sq", "square": "sq", "trl": "trl", "trail": "trl",
    "expy": "expy", "expressway": "expy",
}

# Words that introduce a unit (apartment, suite, room, floor).
UNIT_WORDS = ["apt", "apartment", "unit", "ste", "suite", "rm", "room", "fl", "floor", "bldg", "#"]

# States the locality part may end with.
STATES = {name: short for short, name in (
    ("al", "alabama"), ("ak", "alaska"), ("az", "arizona"), ("ar", "arkansas"), ("ca", "california"),
    ("co", "colorado"), ("ct", "connecticut"), ("de", "delaware"), ("dc", "district of columbia"), ("fl", "florida"),
    ("ga", "georgia"), ("hi", "hawaii"), ("id", "idaho"), ("il", "illinois"), ("in", "indiana"), ("ia", "iowa"),
    ("ks", "kansas"), ("ky", "kentucky"), ("la", "louisiana"), ("me", "maine"), ("md", "maryland"),
    ("ma", "massachusetts"), ("mi", "michigan"), ("mn", "minnesota"), ("ms", "mississippi"), ("mo", "missouri"),
    ("mt", "montana"), ("ne", "nebraska"), ("nv", "nevada"), ("nh", "new hampshire"), ("nj", "new jersey"),
    ("nm", "new mexico"), ("ny", "new york"), ("nc", "north carolina"), ("nd", "north dakota"), ("oh", "ohio"),
    ("ok", "oklahoma"), ("or", "oregon"), ("pa", "pennsylvania"), ("ri", "rhode island"), ("sc", "south carolina"),
    ("sd", "south dakota"), ("tn", "tennessee"), ("tx", "texas"), ("ut", "utah"), ("vt", "vermont"), ("va", "virginia"),
    ("wa", "washington"), ("wv", "west virginia"), ("wi", "wisconsin"), ("wy", "wyoming"))}
STATES |= {short: short for short in STATES.values()}

COMPONENTS = ["number", "number_suffix", "range_end", "direction", "street", "street_type",
              "unit", "city", "state", "zip"]


def _alternation(words) -> str:
    return "|".join(sorted((w.replace("#", "\\#") for w in words), key=lambda w: (-len(w), w)))


# A locality word is any token (accented letters included) that is not a
# street type, so a city never swallows the end of the street.  Cities have up
# to six words: an open-ended repeat would nest once per word of a long text.
_CITY_WORD = rf"(?!(?:{_alternation(STREET_TYPES)})(?: |$))[^ ]+"

_PATTERN = (
    r"^(\d+)([a-z]?)(?:-(\d+)[a-z]?)?"                               # number, suffix, range end
    rf" (?:({_alternation(DIRECTIONS)}) )?"                          # direction
    r"(.+?)"                                                         # street name
    rf"(?: ({_alternation(STREET_TYPES)})(?= |$))?"                  # street type
    rf"(?: ((?:{_alternation(UNIT_WORDS)}) ?[a-z0-9-]+|\d+(?:st|nd|rd|th) (?:fl|floor)))?"  # unit
    rf"(?:(?: ({_CITY_WORD}(?: {_CITY_WORD}){{0,5}}?))? ({_alternation(STATES)}))?"  # city, state
    r"(?: (\d{5})(?:-?\d{4})?)?$"                                    # zip
)
_REPLACEMENT = "|".join(f"${i}" for i in range(1, len(COMPONENTS) + 1))

# What follows the street has 13 words at most (type 1, unit 2, city 6, state 3,
# ZIP 1), and number and direction stand before it.  Words between so many at
# both ends are street whatever they are, so the expression needn't see them.
_FIRST_WORDS, _LAST_WORDS = 4, 16
# Stands for these words; no parse form has a comma.
_BETWEEN = ","


def _ends(form: Column) -> Column:
    """A parse form with the middle words of a long text left out: the expression takes far longer than in proportion."""
    words = F.split(form, " ")
    ends = F.concat_ws(" ", F.slice(words, 1, _FIRST_WORDS), F.lit(_BETWEEN), F.slice(words, -_LAST_WORDS, _LAST_WORDS))
    return F.when(F.size(words) > _FIRST_WORDS + _LAST_WORDS, ends).otherwise(form)


def _groups(ends: Column) -> Column:
    return F.split(F.regexp_replace(ends, _PATTERN, _REPLACEMENT), r"\|", -1)


def _whole_street(form: Column, street: Column) -> Column:
    """The street with the words that ``_ends`` left out."""
    words = F.split(form, " ")
    middle = F.array_join(F.slice(words, _FIRST_WORDS + 1, F.greatest(F.size(words) - _FIRST_WORDS - _LAST_WORDS, F.lit(0))), " ")
    return F.when(F.contains(street, F.lit(_BETWEEN)), F.replace(street, F.lit(_BETWEEN), middle)).otherwise(street)


def _lookup(mapping: dict[str, str], c: Column) -> Column:
    m = F.create_map(*[F.lit(x) for kv in sorted(mapping.items()) for x in kv])
    return F.coalesce(F.element_at(m, c), c)


def parse_form(c: Column) -> Column:
    """Lower case, punctuation as spaces, single-spaced, trimmed; '+' and '%20' stay."""
    s = F.lower(F.coalesce(c, F.lit("")))
    s = F.regexp_replace(s, r"""[.,;:"'()|\\/]""", " ")
    s = F.regexp_replace(s, r"(\d)\s*-\s*(\d)", "$1-$2")
    s = F.regexp_replace(s, r"#\s*", "# ")
    s = F.regexp_replace(s, r"\s+", " ")
    return F.btrim(s, F.lit(" "))


def _components(form: Column, groups: Column) -> Column:
    ok = F.size(groups) == len(COMPONENTS)
    parts = {name: F.when(ok, groups[i]).otherwise(F.lit("")) for i, name in enumerate(COMPONENTS)}
    parts["street"] = F.when(ok, _whole_street(form, parts["street"])).otherwise(form)
    parts["direction"] = _lookup(DIRECTIONS, parts["direction"])
    parts["street_type"] = _lookup(STREET_TYPES, parts["street_type"])
    parts["state"] = _lookup(STATES, parts["state"])
    street_key = F.regexp_replace(F.regexp_replace(parts["street"], r"\b(\d+)[a-z]*\b", "$1"), " ", "")
    unit_id = F.regexp_replace(
        F.regexp_extract(parts["unit"], r"(\d+)(?:st|nd|rd|th) (?:fl|floor)$|([a-z0-9-]+)$", 0),
        r"(st|nd|rd|th) (fl|floor)$", "")
    number, end = parts["number"], parts["range_end"]
    low = F.when(number != "", number.try_cast("long"))
    # A short range end replaces the last digits of the start: 1106-08 -> 1108.
    high_text = F.when(end == "", number).when(F.length(end) >= F.length(number), end).otherwise(
        F.concat(number.substr(F.lit(1), F.length(number) - F.length(end)), end))
    high = F.when(number != "", high_text.try_cast("long"))
    return F.struct(*[parts[n].alias(n) for n in COMPONENTS],
                    street_key.alias("street_key"), unit_id.alias("unit_id"),
                    low.alias("number_low"), F.greatest(low, high).alias("number_high"))


def _with_step(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add column ``name``; as a generated column it is never merged with the expressions that read it."""
    return df.select("*", F.explode_outer(F.array(value)).alias(name))


def with_address_components(df: DataFrame, text: Column | str, out: str) -> DataFrame:
    """Add struct column ``out`` with the components of address ``text``.

    The parse runs in three steps (parse form, regex groups, struct), so that
    each expensive expression is evaluated once per row and not again for every
    field that reads it.

    Fields: number, number_suffix, range_end, direction (n/s/e/w), street,
    street_type (USPS abbreviation), unit, city, state, zip (5 digits), plus
    the derived ``street_key`` (street without spaces, numbered streets
    without their ordinal letters), ``unit_id`` (the unit's identifier), and
    ``number_low`` / ``number_high`` (the house-number range as longs); ''
    where a component is absent.  A text that does not start with a house
    number keeps all its words in ``street``.
    """
    text_col = F.col(text) if isinstance(text, str) else text
    form, groups = f"_{out}_form", f"_{out}_groups"
    formed = _with_step(df, form, parse_form(text_col))
    return (_with_step(formed, groups, _groups(_ends(F.col(form))))
            .withColumn(out, _components(F.col(form), F.col(groups)))
            .drop(form, groups))


def address_components(c: Column) -> Column:
    """The components of ``c`` as one expression (see ``with_address_components``).

    Convenient for a few rows; on tables prefer ``with_address_components``,
    which evaluates the parse once per row.
    """
    form = parse_form(c)
    return _components(form, _groups(_ends(form)))
