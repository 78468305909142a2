"""Domain constants and default parameters.

Values in this module define results: zone membership, property-type labels,
indicator abbreviations and the sample-quality limits.  They are stated once
here and turned into literal Spark expressions where used.
"""

from __future__ import annotations

from dataclasses import dataclass

# Postcode areas wholly inside Central London.
CENTRAL_LONDON_AREAS = ("EC", "WC")

# Postcode districts counted as Central London.
CENTRAL_LONDON_DISTRICTS = (
    "W1", "SW1", "NW1", "SE1", "E1", "N1", "WC1", "WC2",
    "EC1", "EC1A", "EC1M", "EC1N", "EC1P", "EC1R", "EC1V", "EC1Y",
    "EC2", "EC2A", "EC2M", "EC2N", "EC2P", "EC2R", "EC2V", "EC2Y",
    "EC3", "EC3A", "EC3M", "EC3N", "EC3P", "EC3R", "EC3V",
    "EC4", "EC4A", "EC4M", "EC4N", "EC4P", "EC4R", "EC4V", "EC4Y",
    "EC50",
)

# Postcode areas of Greater London.
GREATER_LONDON_AREAS = (
    "EC", "WC", "E", "N", "NW", "SE", "SW", "W", "BR", "CR",
    "DA", "EN", "HA", "IG", "KT", "RM", "SM", "TW", "UB", "WD",
)

# Area-only classification: Inner and Outer London postcode areas.
INNER_LONDON_AREAS = ("EC", "WC", "N", "NW", "E", "SE", "SW", "W")
OUTER_LONDON_AREAS = ("HA", "UB", "EN", "KT", "TW", "BR", "RM")

CENTRAL_LONDON = "Central London"
GREATER_LONDON = "Greater London"
OUTSIDE_LONDON = "Outside London"
INNER_LONDON = "Inner London"
OUTER_LONDON = "Outer London"
UNKNOWN = "Unknown"

# Property-type codes and their labels.
PROPERTY_TYPE_LABELS = {
    "T": "Terraced",
    "S": "Semi-Detached",
    "D": "Detached",
    "F": "Flat",
    "O": "Other",
}

# Abbreviations in small-area column names and their readable expansions,
# applied as substring replacements in this order.
INDICATOR_EXPANSIONS = (
    ("IMD", "Overall"),
    ("Inc", "Income"),
    ("Emp", "Employment"),
    ("HDD", "Health"),
    ("Cri", "Crime"),
    ("BHS", "HousingBarriers"),
    ("Env", "Environment"),
    ("Edu", "Education"),
    ("IDC", "IncomeDeprChildren"),
    ("IDO", "IncomeDeprOlder"),
    ("CYP", "Services4Young"),
    ("AS", "AdultSkills"),
    ("GB", "GeographicalBarriers"),
    ("WB", "WiderBarriers"),
    ("Ind", "IndoorLiving"),
    ("Out", "OutdoorLiving"),
)

# Whole-name overrides applied after the expansions.
INDICATOR_NAME_OVERRIDES = {"lsoa11nmw": "AreaName", "OverallRank0": "OverallRank"}

# Indicators rolled up per district: output name -> (score column, rank column).
ROLLUP_INDICATORS = (
    ("overall", "IMDScore", "IMDRank0"),
    ("income", "IncScore", "IncRank"),
    ("education", "EduScore", "EduRank"),
    ("crime", "CriScore", "CriRank"),
    ("environment", "EnvScore", "EnvRank"),
    ("geographical_barriers", "GBScore", "GBRank"),
    ("indoor_living", "IndScore", "IndRank"),
)

# Quantiles reported per group, as whole percentages.
PRICE_QUANTILES = (("p25_price", 25), ("median_price", 50), ("p75_price", 75),
                   ("p90_price", 90), ("p95_price", 95))

ANCHOR_YEAR = 2023
BRITISH_NATIONAL_GRID = 27700
WGS84 = 4326


@dataclass(frozen=True)
class QualityLimits:
    """Limits a group's sample must meet to count as a good sample (all inclusive)."""

    min_transactions: int = 30
    max_coef_var: float = 50.0
    max_median_mean_diff_pct: float = 30.0
    max_iqr_pct: float = 25.0


# The price-trends job screens the median-mean gap more tightly than the default.
TRENDS_QUALITY = QualityLimits(max_median_mean_diff_pct=10.0)


@dataclass(frozen=True)
class ThinScreen:
    """A district is thin if a row of this type from from_year on has at most max_transactions sales."""

    property_type: str = "F"
    from_year: int = 2018
    max_transactions: int = 60
