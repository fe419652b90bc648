"""Blocking: rules that turn an address into zero or more block keys.

Two records become a candidate pair only if they share a block key, which
turns an all-pairs comparison into an equi-join.  A rule is a tuple of
atoms, each a short piece of the parsed address; its key is the rule name
followed by the atoms, and a rule emits no key when any atom is blank, so a
record without a house number or street gets no number-based keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _atoms(comp: Column) -> dict[str, Column]:
    key = comp["street_key"]
    # A numbered street shares one of two halves with the street before it and the other with the next.
    numbered = F.when(key.rlike("^[0-9]{1,6}$"), key.cast("int"))
    return {
        "half": F.floor(numbered / 2).cast("string"),
        "half_up": F.floor((numbered + 1) / 2).cast("string"),
        "num": comp["number"],
        "dir": comp["direction"],
        "st1": F.substring(key, 1, 1),
        "st3": F.substring(key, 1, 3),
        "stl3": F.when(F.length(key) >= 3, F.substring(key, -3, 3)).otherwise(F.lit("")),
        "sdx": F.when(key != "", F.soundex(key)).otherwise(F.lit("")),
        "zip": comp["zip"],
        "type": comp["street_type"],
    }


# The pool that rule learning chooses from: name -> atoms.
RULE_POOL: dict[str, tuple[str, ...]] = {
    "num": ("num",),
    "num_dir": ("num", "dir"),
    "num_st1": ("num", "st1"),
    "num_st3": ("num", "st3"),
    "num_stl3": ("num", "stl3"),
    "num_sdx": ("num", "sdx"),
    "num_zip": ("num", "zip"),
    "num_type": ("num", "type"),
    "num_dir_st1": ("num", "dir", "st1"),
    "num_dir_sdx": ("num", "dir", "sdx"),
    "num_dir_stl3": ("num", "dir", "stl3"),
    "num_st3_type": ("num", "st3", "type"),
    "st3_zip": ("st3", "zip"),
    "sdx_zip": ("sdx", "zip"),
    "num_dir_half": ("num", "dir", "half"),
    "num_dir_half_up": ("num", "dir", "half_up"),
}

# Rules for one kind of match each; rule learning takes them only in place of rules that make many pairs.
NARROW_RULES = ("num_dir_half", "num_dir_half_up")

# Atoms that are equal whenever another is: both of these start with the first letter.
_IMPLIED_ATOMS = {"st3": "st1", "sdx": "st1"}


def rule_key(rule: str, comp: Column) -> Column:
    """The key of one rule for a parsed address, or null when an atom is blank."""
    atoms = _atoms(comp)
    parts = [atoms[a] for a in RULE_POOL[rule]]
    present = F.lit(True)
    for p in parts:
        present = present & p.isNotNull() & (p != "")
    return F.when(present, F.concat_ws("|", F.lit(rule), *parts))


def search_rules(rules: Sequence[str]) -> tuple[str, ...]:
    """``rules`` without those whose pairs another of them makes as well.

    They make the same candidate pairs with fewer keys for each address.
    """
    def agreed(rule: str) -> set[str]:
        atoms = set(RULE_POOL[rule])
        return atoms | {_IMPLIED_ATOMS[a] for a in atoms if a in _IMPLIED_ATOMS}

    return tuple(r for r in rules if not any(o != r and set(RULE_POOL[o]) <= agreed(r) for o in rules))


def key_array(rules: Sequence[str], comp: Column) -> Column:
    """Distinct, sorted, non-null keys of all ``rules`` for one address."""
    keys = F.array(*[rule_key(r, comp) for r in rules])
    return F.array_sort(F.array_distinct(F.filter(keys, lambda k: k.isNotNull())))


def with_keys(df: DataFrame, comp_col: str, rules: Sequence[str], keys_col: str = "keys") -> DataFrame:
    return df.withColumn(keys_col, key_array(rules, F.col(comp_col)))


def block_key_rows(df: DataFrame, id_col: str, comp_col: str, rules: Sequence[str]) -> DataFrame:
    """One (block_key, id) row per key of each record; records without keys vanish."""
    keyed = df.select(F.col(id_col).alias("id"), key_array(rules, F.col(comp_col)).alias("k"))
    return (keyed.select(F.explode_outer("k").alias("block_key"), "id")
            .where(F.col("block_key").isNotNull()))
