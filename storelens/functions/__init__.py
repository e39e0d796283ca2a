"""Column-level helpers: exact ratios and date keys."""

from storelens.functions.numeric import pct, ratio

__all__ = ["pct", "ratio"]
