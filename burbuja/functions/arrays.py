"""Column expressions for array literals and sorted arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def json_literal(json_text: str, data_type: DataType | str) -> Column:
    """Build a nested literal as a single expression; ``lit`` would create one per element."""
    return F.from_json(F.lit(json_text), data_type, {"mode": "FAILFAST"})


def count_up_to(sorted_array: Column, limit: Column) -> Column:
    """Count the elements of an ascending array that are at most ``limit``, using binary search."""

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_array, candidate - 1) <= limit, candidate).otherwise(
            count
        )

    highest_bit = F.log2(F.array_size(sorted_array) + 1).cast("int")
    return F.aggregate(F.sequence(highest_bit, F.lit(0)), F.lit(0), search_step)
