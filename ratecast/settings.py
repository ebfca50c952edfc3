"""Default settings and key columns shared by all jobs."""

from collections.abc import Iterator
from dataclasses import dataclass


@dataclass(frozen=True)
class YearRange:
    """Calendar years from ``first`` to ``last`` inclusive; empty if ``first`` is after ``last``."""

    first: int
    last: int

    def __iter__(self) -> Iterator[int]:
        return iter(range(self.first, self.last + 1))

    def __len__(self) -> int:
        return max(self.last - self.first + 1, 0)

    @property
    def centre(self) -> int:
        """The middle year. Trend models centre years on it to keep polynomial terms small."""
        return (self.first + self.last) // 2


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters and seed."""

    trees: int = 200
    depth: int = 8
    seed: int = 42


OBSERVED_YEARS = YearRange(2010, 2020)
FORECAST_HORIZON = YearRange(2021, 2030)
TARGET_YEAR = 2030
DEFAULT_FOREST_SETTINGS = ForestSettings()

# Nominal coverage of a prediction band, and its half-width as a multiple of the in-sample RMSE.
BAND_CONFIDENCE_LEVEL = 0.95
BAND_Z_SCORE = 1.96
# Minimum number of clean rows required to forecast a group.
MIN_ROWS = 3
# Rates and rate differences up to this magnitude are treated as zero.
ZERO_TOLERANCE = 1e-4

# Polynomial degree of each trend model, keyed by the model name used in results and requests.
TREND_MODELS = {"linear": 1, "poly2": 2}
# The stratum that covers a county's whole population.
OVERALL_STRATUM = "Overall"
# The stratification category of the age-group strata.
AGE_CATEGORY = "Age group"

NATIONAL_KEYS = ()
STATE_KEYS = ("locationabbr",)
CAUSE_STRATUM_KEYS = ("topic", "stratification1")
COUNTY_CAUSE_KEYS = ("locationid", "topic")
SERIES = ("locationid", "topic", "stratification1")
OBSERVATION_KEYS = (*SERIES, "year")
