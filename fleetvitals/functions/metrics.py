"""The five web vitals: thresholds, rounding and the columns that hold them.

Every operator reads its limits, column names and display precision from here, so a
threshold lives in exactly one place.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Metric:
    """One web vital as stored in the fact table."""

    name: str
    good: float  # a p75 at or below this is good
    poor: float  # a p75 above this is poor
    target: float | None  # stricter in-house goal (at or below), core metrics only
    core: bool  # part of the Core Web Vitals pass
    buckets: tuple[str, str, str]  # good, middle and poor histogram columns
    places: int  # decimals shown for a mean p75

    @property
    def p75(self) -> str:
        return f"p75_{self.name}"


# Published Core Web Vitals limits (good <=, poor >), the stricter fleet targets for the
# three core vitals, and each metric's good / middle / poor histogram columns.
LCP = Metric("lcp", 2500.0, 4000.0, 1800.0, True, ("fast_lcp", "avg_lcp", "slow_lcp"), 0)
INP = Metric("inp", 200.0, 500.0, 100.0, True, ("fast_inp", "avg_inp", "slow_inp"), 0)
CLS = Metric("cls", 0.1, 0.25, 0.05, True, ("small_cls", "medium_cls", "large_cls"), 2)
FCP = Metric("fcp", 1800.0, 3000.0, None, False, ("fast_fcp", "avg_fcp", "slow_fcp"), 0)
TTFB = Metric("ttfb", 800.0, 1800.0, None, False, ("fast_ttfb", "avg_ttfb", "slow_ttfb"), 0)

# Order used by the dashboards and the report.
ALL = (LCP, INP, CLS, FCP, TTFB)
CORE = (LCP, INP, CLS)
BY_NAME = {m.name: m for m in ALL}

# Order of the metrics in the fact table's column list.
FACT_ORDER = (LCP, FCP, INP, CLS, TTFB)

# Device values the dashboards select by default, and the density column of each.
DEVICES = ("phone", "desktop", "tablet")
DENSITY = {"phone": "phoneDensity", "desktop": "desktopDensity", "tablet": "tabletDensity"}

# Navigation types shown in the drill-down; nav_restore is stored but not shown.
NAV_TYPES = ("navigate", "navigate_cache", "reload", "back_forward", "back_forward_cache", "prerender")


def metric(name: str) -> Metric:
    try:
        return BY_NAME[name]
    except KeyError:
        raise ValueError(f"unknown metric {name!r}; expected one of {sorted(BY_NAME)}") from None
