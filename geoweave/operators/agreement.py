"""Match weights learned without labels, from how often address parts agree.

Each part of a pair of addresses agrees to a certain level, or is unknown where
one side lacks it.  A pair is thereby a pattern of levels, and there are few
patterns however many pairs, so only their counts are needed.
Expectation-maximisation splits the counts into pairs of one place and pairs of
two, and learns how often each level occurs in either.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Levels of each part, best first; a level counts as unknown if it isn't listed.
LEVELS = {
    "number": ("equal", "in range", "near", "other"),
    "direction": ("equal", "other"),
    "street": ("equal", "one letter off", "two letters off", "same sound", "other"),
    "type": ("equal", "other"),
    "unit": ("equal", "missing", "other"),
    "place": ("equal", "other"),
}

# House numbers up to this far apart are near.
NEAR = 4
# Learning ends when no share moves by more than this.
CONVERGED = 1e-9


def agreement_levels(a: Column, b: Column) -> Column:
    """struct with a level, or null if unknown, for each part of two parsed addresses."""
    def compared(x: Column, y: Column, *levels: tuple[str, Column]) -> Column:
        out = F.lit("other")
        for name, holds in reversed(levels):
            out = F.when(holds, name).otherwise(out)
        return F.when((x != "") & (y != ""), out)

    low, high, other_low, other_high = a["number_low"], a["number_high"], b["number_low"], b["number_high"]
    number = (F.when(low.isNull() | other_low.isNull(), None).when((low == other_low) & (high == other_high), "equal")
              .when((low <= other_high) & (other_low <= high), "in range")
              .when(F.greatest(low - other_high, other_low - high) <= NEAR, "near").otherwise("other"))
    same = lambda part: compared(a[part], b[part], ("equal", a[part] == b[part]))
    street, other_street = a["street_key"], b["street_key"]
    # Numbered streets that differ by a digit are other streets.
    named = ~(street.rlike("^[0-9]+$") | other_street.rlike("^[0-9]+$"))
    letters = F.levenshtein(street, other_street)
    unit = F.when((a["unit_id"] == "") & (b["unit_id"] == ""), None).when(a["unit_id"] == b["unit_id"], "equal").when((a["unit_id"] == "") | (b["unit_id"] == ""), "missing").otherwise("other")
    return F.struct(
        number.alias("number"), same("direction").alias("direction"),
        compared(street, other_street, ("equal", street == other_street), ("one letter off", named & (letters == 1)), ("two letters off", named & (letters == 2)),
                 ("same sound", named & (F.soundex(street) == F.soundex(other_street)))).alias("street"),
        same("street_type").alias("type"), unit.alias("unit"), F.coalesce(same("zip"), same("city")).alias("place"))


Shares = dict[str, dict[str, float]]


@dataclass(frozen=True)
class AgreementWeights:
    """Shares of each level among pairs of one place (``m``) and of two (``u``), and the share of the former."""
    m: Shares
    u: Shares
    match_share: float

    def odds(self, levels: Column) -> Column:
        """How much likelier a pair with these levels is of one place than of two."""
        total = F.lit(float(np.log(self.match_share / (1 - self.match_share))))
        for part, names in self.m.items():
            weight = F.lit(0.0)
            for name in names:
                weight = F.when(levels[part] == name, float(np.log(self.m[part][name] / self.u[part][name]))).otherwise(weight)
            total = total + weight
        return F.exp(total)


def count_patterns(levels: DataFrame) -> pd.DataFrame:
    """Pairs of each pattern; ``levels`` has a column for each part.  At most the product of their levels in rows."""
    return levels.groupBy(*levels.columns).agg(F.count("*").alias("pairs")).toPandas()


def level_shares(patterns: pd.DataFrame, levels: dict[str, tuple[str, ...]] = LEVELS, pairs=None) -> Shares:
    """Each level's share of the pairs in which its part is known, as if each level had been seen once more."""
    pairs = patterns["pairs"] if pairs is None else pd.Series(pairs, patterns.index)
    sums = {part: pairs.groupby(patterns[part]).sum() for part in levels}
    return {part: {name: float((sums[part].get(name, 0) + 1) / (sums[part].sum() + len(names))) for name in names} for part, names in levels.items()}


def learn_weights(patterns: pd.DataFrame, m: Shares, u: Shares, levels: dict[str, tuple[str, ...]] = LEVELS,
                  distinct: pd.DataFrame | None = None, match_share: float = 0.1) -> AgreementWeights:
    """The weights that explain the counted ``patterns`` best, by expectation-maximisation from ``m``, ``u`` and ``match_share``.

    Parts count as independent within each of the two kinds of pairs.
    ``distinct`` holds patterns of pairs known to be of two places; they keep
    the kinds apart where nearly all pairs are of one.
    """
    learned, pairs = AgreementWeights(m, u, match_share), patterns["pairs"].astype(float)
    known = patterns.iloc[:0] if distinct is None else distinct
    every = pd.concat([patterns, known], ignore_index=True) if len(known) else patterns
    flat = lambda w: np.array([w.match_share, *(x for table in (w.m, w.u) for shares in table.values() for x in shares.values())])
    while True:
        odds = np.log(learned.match_share / (1 - learned.match_share))
        for part in levels:
            odds = odds + patterns[part].map({name: np.log(learned.m[part][name] / learned.u[part][name]) for name in levels[part]}).astype(float).fillna(0)
        matched = pairs / (1 + np.exp(-odds))
        others = np.concatenate([pairs - matched, known["pairs"].astype(float)])
        before, learned = learned, AgreementWeights(level_shares(patterns, levels, matched), level_shares(every, levels, others), float((matched.sum() + 1) / (pairs.sum() + 2)))
        if np.abs(flat(learned) - flat(before)).max() <= CONVERGED:
            return learned
