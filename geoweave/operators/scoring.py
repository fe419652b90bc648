"""Pair features and the logistic pair scorer.

Features compare two parsed addresses component by component, in the
spirit of Fellegi-Sunter field comparisons: agreement, disagreement (both
present and different) and similarity, so a missing component is neither
evidence for nor against a match.  The score is a logistic function of a
weighted sum, evaluated with column arithmetic on literal weights.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FEATURES = [
    "number_equal", "number_in_range", "number_conflict", "number_suffix_conflict",
    "direction_equal", "direction_conflict",
    "street_similarity", "street_equal", "street_squeezed_equal", "street_soundex_equal",
    "street_prefix", "street_number_conflict",
    "type_equal", "type_conflict",
    "unit_equal", "unit_conflict",
    "zip_equal", "zip_conflict",
    "city_equal", "city_conflict",
]

# Parts of a parsed address that the features read.
COMPARED = ["number_low", "number_high", "number_suffix", "direction", "street_key", "street_type", "unit_id", "zip", "city"]


def compared_parts(comp: str) -> Column:
    """A parsed address without the parts that no feature reads."""
    return F.struct(*[F.col(comp)[part].alias(part) for part in COMPARED]).alias(comp)


def _present(a: Column, b: Column) -> Column:
    return (a != "") & (b != "")


def _flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0))


def feature_columns(m: Column, c: Column) -> dict[str, Column]:
    """Feature name -> double column, for parsed addresses ``m`` and ``c``."""
    m_lo, m_hi, c_lo, c_hi = m["number_low"], m["number_high"], c["number_low"], c["number_high"]
    both_num = m_lo.isNotNull() & c_lo.isNotNull()
    num_eq = both_num & (m_lo == c_lo)
    overlap = both_num & (m_lo <= c_hi) & (c_lo <= m_hi)
    mk, ck = m["street_key"], c["street_key"]
    longest = F.greatest(F.length(mk), F.length(ck))
    sim = F.when(longest > 0, F.lit(1.0) - F.levenshtein(mk, ck) / longest).otherwise(F.lit(0.0))
    prefix = _present(mk, ck) & (mk != ck) & (F.startswith(mk, ck) | F.startswith(ck, mk))
    numeric = mk.rlike("^[0-9]+$") & ck.rlike("^[0-9]+$")
    # Doubled or tripled letters are a common typo: compare with runs squeezed.
    squeezed = F.regexp_replace(mk, r"(.)\1+", "$1") == F.regexp_replace(ck, r"(.)\1+", "$1")

    def eq(a, b):
        return _flag(_present(a, b) & (a == b))

    def conflict(a, b):
        return _flag(_present(a, b) & (a != b))

    return {
        "number_equal": _flag(num_eq),
        "number_in_range": _flag(overlap & ~num_eq),
        "number_conflict": _flag(both_num & ~overlap),
        "number_suffix_conflict": conflict(m["number_suffix"], c["number_suffix"]),
        "direction_equal": eq(m["direction"], c["direction"]),
        "direction_conflict": conflict(m["direction"], c["direction"]),
        "street_similarity": sim,
        "street_equal": eq(mk, ck),
        "street_squeezed_equal": _flag(_present(mk, ck) & (mk != ck) & squeezed),
        "street_soundex_equal": _flag(_present(mk, ck) & ~numeric & (F.soundex(mk) == F.soundex(ck))),
        "street_prefix": _flag(prefix),
        "street_number_conflict": _flag(numeric & (mk != ck)),
        "type_equal": eq(m["street_type"], c["street_type"]),
        "type_conflict": conflict(m["street_type"], c["street_type"]),
        "unit_equal": eq(m["unit_id"], c["unit_id"]),
        "unit_conflict": conflict(m["unit_id"], c["unit_id"]),
        "zip_equal": eq(m["zip"], c["zip"]),
        "zip_conflict": conflict(m["zip"], c["zip"]),
        "city_equal": eq(m["city"], c["city"]),
        "city_conflict": conflict(m["city"], c["city"]),
    }


def feature_struct(m: Column, c: Column) -> Column:
    cols = feature_columns(m, c)
    return F.struct(*[cols[f].alias(f) for f in FEATURES])


def logistic_score(weights: dict[str, float], intercept: float, features: Column) -> Column:
    """1 / (1 + exp(-(b + w . x))), rounded to 6 places."""
    z = F.lit(float(intercept))
    for name, w in sorted(weights.items()):
        if w != 0.0:
            z = z + F.lit(float(w)) * features[name]
    return F.round(F.lit(1.0) / (F.lit(1.0) + F.exp(-z)), 6)
