"""DataFrame -> DataFrame building blocks."""

from regrank.operators.dedup import latest_per_key, raw_tiebreak
from regrank.operators.ranking import number_rows, number_rows_multi, top_n_per_group

__all__ = ["latest_per_key", "number_rows", "number_rows_multi", "raw_tiebreak", "top_n_per_group"]
