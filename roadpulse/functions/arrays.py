"""Array expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def running_sums(values: Column) -> Column:
    """The sums of an array's first 1, 2, 3 ... numbers, in as many passes as its length has binary digits.

    Pass ``values`` as a column of its own rather than an expression: it is read several times.
    """
    def add(sums: Column, power: Column) -> Column:
        back = F.call_function("shiftleft", F.lit(1), power)
        return F.transform(sums, lambda x, i: F.when(i >= back, x + F.get(sums, i - back)).otherwise(x))

    passes = F.sequence(F.lit(0), F.ceil(F.log2(F.size(values))).cast("int"))
    return F.when(F.size(values) > 1, F.aggregate(passes, values, add)).otherwise(values)
