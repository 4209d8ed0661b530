"""Generic DataFrame operators. They take column names and know nothing
about funds; the plans supply the rules."""
from fundmart.operators.dedupe import keep_first, rank_first
from fundmart.operators.fill import fill_gaps
from fundmart.operators.keys import assign_dense_keys
from fundmart.operators.series import latest_per_key, previous_value

__all__ = [
    
    "keep_first", "rank_first", "fill_gaps", "assign_dense_keys",
    "latest_per_key", "previous_value",
]
