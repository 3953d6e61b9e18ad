"""Column-expression builders shared by the operators."""

from trendlake.functions.numeric import (mean_of_counter, mean_of_ratio, ratio_or_zero,
                                         rounded_percentage)
from trendlake.functions.parsing import (flag, has_fraction, iso_instant, path_segment_value,
                                         region_from_path, region_key, trend_date, url_decoded,
                                         utc_date, utc_midnight, whole_number)

__all__ = ["flag", "has_fraction", "iso_instant", "mean_of_counter", "mean_of_ratio",
           "path_segment_value", "ratio_or_zero", "region_from_path", "region_key",
           "rounded_percentage", "trend_date", "url_decoded", "utc_date", "utc_midnight", "whole_number"]
