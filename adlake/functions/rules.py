"""Action rules and classes for sponsored-product rows.

The rules work on a frame that already carries ``ctr``, ``cr`` and ``acos``
(see :func:`adlake.operators.labels.with_ratios`).  All tests use SQL
three-valued logic: a comparison with null is null, and ``when`` treats a null
condition as not true.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlake.schema import BIDDABLE_ENTITIES

# Stable label codes, in rule order.
REBUILD_CAMPAIGN = "REBUILD_CAMPAIGN"
NOT_BIDDABLE = "NOT_BIDDABLE"
SUPERSTAR = "SUPERSTAR"
HIGH_ACOS = "HIGH_ACOS"
LOW_CR = "LOW_CR"
LOW_CTR = "LOW_CTR"
NO_IMPRESSIONS = "NO_IMPRESSIONS"
LOW_IMPRESSIONS = "LOW_IMPRESSIONS"
NORMAL = "NORMAL"
RECOMMENDATIONS = [REBUILD_CAMPAIGN, NOT_BIDDABLE, SUPERSTAR, HIGH_ACOS, LOW_CR, LOW_CTR,
                   NO_IMPRESSIONS, LOW_IMPRESSIONS, NORMAL]

# Labels that do not flag a campaign as needing action.
HARMLESS_LABELS = (NORMAL, NOT_BIDDABLE)

WEAK = "WEAK"
STRONG = "STRONG"
AVERAGE = "AVERAGE"
GOOD = "GOOD"


@dataclass(frozen=True)
class RuleThresholds:
    """Thresholds of the action rules (ratios are fractions, not percent)."""

    rebuild_min_clicks: int = 20          # a campaign needs more clicks than this
    low_impressions: int = 1000
    low_ctr: float = 0.003
    low_cr: float = 0.05
    high_acos: float = 0.40
    superstar_impressions: int = 3000
    superstar_ctr: float = 0.01
    superstar_cr: float = 0.12
    superstar_acos: float = 0.30


@dataclass(frozen=True)
class ClassThresholds:
    """Thresholds of the keyword classes."""

    weak_ctr: float = 0.003
    weak_cr: float = 0.05
    weak_impressions: int = 1000
    weak_acos: float = 0.40
    strong_ctr: float = 0.006
    strong_cr: float = 0.15
    strong_impressions: int = 3000
    strong_acos: float = 0.30


RULES = RuleThresholds()
CLASSES = ClassThresholds()


def rule_flag_columns(t: RuleThresholds = RULES) -> dict[str, Column]:
    """The seven named rule predicates, keyed by their output column name."""
    imp, clicks, orders = F.col("impressions"), F.col("clicks"), F.col("orders")
    ctr, cr, acos = F.col("ctr"), F.col("cr"), F.col("acos")
    biddable = F.col("entity").isin(*BIDDABLE_ENTITIES)
    return {
        "no_impressions": imp.isNull() | (imp == 0),
        "low_impressions": (imp > 0) & (imp < t.low_impressions),
        "low_ctr": (imp >= t.low_impressions) & (ctr < t.low_ctr),
        "low_cr": (ctr >= t.low_ctr) & (cr < t.low_cr),
        "high_acos": acos >= t.high_acos,
        "rebuild_campaign": (F.col("entity") == "Campaign") & (clicks > t.rebuild_min_clicks)
        & (orders.isNull() | (orders == 0)),
        "superstar": biddable & (imp >= t.superstar_impressions) & (ctr >= t.superstar_ctr)
        & (cr >= t.superstar_cr) & (acos < t.superstar_acos),
    }


def recommendation(t: RuleThresholds = RULES) -> Column:
    """One action label per row: the first rule that is true wins.

    A null entity is not caught by NOT_BIDDABLE (the test is null, not true), so
    such rows fall through to the metric rules.
    """
    f = rule_flag_columns(t)
    not_biddable = ~F.col("entity").isin(*BIDDABLE_ENTITIES)
    return (F.when(f["rebuild_campaign"], REBUILD_CAMPAIGN)
            .when(not_biddable, NOT_BIDDABLE)
            .when(f["superstar"], SUPERSTAR)
            .when(f["high_acos"], HIGH_ACOS)
            .when(f["low_cr"], LOW_CR)
            .when(f["low_ctr"], LOW_CTR)
            .when(f["no_impressions"], NO_IMPRESSIONS)
            .when(f["low_impressions"], LOW_IMPRESSIONS)
            .otherwise(NORMAL))


def keyword_class(ctr: Column, cr: Column, impressions: Column, acos: Column,
                  null_counts_as_weak: bool, t: ClassThresholds = CLASSES) -> Column:
    """WEAK, STRONG or AVERAGE for one keyword, tested in that order.

    null_counts_as_weak=True (lenient): each weak test also holds when its metric is
    null.  False (strict): a null metric prevents WEAK.  A null metric always fails
    STRONG.
    """
    weak_tests = [ctr < t.weak_ctr, cr < t.weak_cr, impressions < t.weak_impressions,
                  acos > t.weak_acos]
    if null_counts_as_weak:
        weak_tests = [F.coalesce(w, F.lit(True)) for w in weak_tests]
    weak = weak_tests[0] & weak_tests[1] & weak_tests[2] & weak_tests[3]
    strong = ((ctr >= t.strong_ctr) & (cr >= t.strong_cr)
              & (impressions >= t.strong_impressions) & (acos < t.strong_acos))
    return F.when(weak, WEAK).when(strong, STRONG).otherwise(AVERAGE)


def campaign_class(has_weak: Column, has_strong: Column) -> Column:
    """GOOD without a weak keyword (even with no strong one); WEAK with a weak and no
    strong keyword; AVERAGE otherwise."""
    return F.when(~has_weak, GOOD).when(~has_strong, WEAK).otherwise(AVERAGE)
