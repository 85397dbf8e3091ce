"""Column expressions: calendar features and numeric cleaning."""

from shelfsight.functions.calendar import day_of_week, iso_week, month_of, sunday_flag
from shelfsight.functions.numeric import finite_or_null, sentinel_fill, safe_ratio, days_of_cover

__all__ = ["day_of_week", "iso_week", "month_of", "sunday_flag", "finite_or_null",
           "sentinel_fill", "safe_ratio", "days_of_cover"]
