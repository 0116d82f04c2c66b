"""Generic table operators, parameterised by column names."""

from tidyshop.operators.aggregates import first_non_null, ordered_distinct_concat
from tidyshop.operators.dedup import distinct_rows, keep_first
from tidyshop.operators.filters import in_range, in_set, nonnegative
from tidyshop.operators.impute import fill_with_group_median, group_medians
from tidyshop.operators.joins import left_join
from tidyshop.operators.ranking import value_rank_counts

__all__ = [
    "distinct_rows",
    "fill_with_group_median",
    "first_non_null",
    "group_medians",
    "in_range",
    "in_set",
    "keep_first",
    "left_join",
    "nonnegative",
    "ordered_distinct_concat",
    "value_rank_counts",
]
