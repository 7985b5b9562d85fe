"""Bucket numeric values into named, ordered bands."""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import array_position, get, lit, nullifzero, when

from castline.functions.numeric import is_finite


@dataclass(frozen=True)
class Bands:
    """Bands defined by ascending (lower bound, name) pairs. Each covers [its lower bound, the next lower bound)."""

    steps: tuple[tuple[float, str], ...]

    def __post_init__(self) -> None:
        if any(lower >= upper for (lower, _), (upper, _) in pairwise(self.steps)):
            raise ValueError("band limits must ascend")

    @property
    def names(self) -> list[str]:
        return [name for _, name in self.steps]

    def rank(self, value: Column) -> Column:
        """Return the zero-based index of the value's band, or null if the value is non-finite or out of range."""
        rank = when(value < self.steps[0][0], lit(None))
        for index, (upper_bound, _) in enumerate(self.steps[1:]):
            rank = rank.when(value < upper_bound, index)
        return when(is_finite(value), rank.otherwise(len(self.steps) - 1))

    def name(self, value: Column) -> Column:
        return self.name_of_rank(self.rank(value))

    def name_of_rank(self, rank: Column) -> Column:
        return get(lit(self.names), rank)

    def rank_of_name(self, name: Column) -> Column:
        """Return the index of the band with exactly this name, or null if there is none."""
        return (nullifzero(array_position(lit(self.names), name)) - 1).cast("int")
