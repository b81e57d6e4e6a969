"""lakeforge: warehouse and data-lake jobs expressed as Spark DataFrame plans.

Every public function either builds a column expression or maps DataFrames to a
DataFrame, so Catalyst sees the whole plan: filters reach the Parquet scan,
lookups are sent to all tasks when Spark finds them small and everything else is shuffled by key.
"""

__all__ = ["session"]
