"""Integer quantile sketches, stored as maps of logarithmic bins to counts and merged by summing.

Binning follows Masson et al., "DDSketch" (VLDB 2019). Estimates have a relative error of at most 1%
regardless of merge order, and the full 64-bit integer range fits in 4,415 bins.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetscope.functions.lists import array_sum

_BIN_GROWTH_FACTOR = 1.02


def sketch_bin(value: Column) -> Column:
    """Return an integer's bin index, or null for null input. Binning preserves sort order."""
    magnitude = (
        F.ceil(
            F.log(
                _BIN_GROWTH_FACTOR, F.greatest(F.abs(value.cast("double")), F.lit(1.0))
            )
        )
        + 1
    )
    return (F.signum(value) * magnitude).cast("int")


def sketch_percentile(sketch: Column | str, percentile: int) -> Column:
    """Estimate a nearest-rank percentile, returning null for an empty sketch."""

    def build_state(remaining_rank: Column, bin_index: Column) -> Column:
        return F.struct(remaining_rank.alias("to_go"), bin_index.alias("bin"))

    def accumulate(acc: Column, entry: Column) -> Column:
        next_state = build_state(acc.to_go - entry.value, entry.key)
        return F.when(acc.to_go > 0, next_state).otherwise(acc)

    def estimate_value(acc: Column) -> Column:
        return (
            F.signum(acc.bin)
            * F.pow(_BIN_GROWTH_FACTOR, F.abs(acc.bin) - 1)
            * 2
            / (1 + _BIN_GROWTH_FACTOR)
        )

    rank = F.ceil(array_sum(F.map_values(sketch)) * percentile / 100)
    initial_state = build_state(rank, F.lit(None).cast("int"))
    return F.aggregate(
        F.sort_array(F.map_entries(sketch)), initial_state, accumulate, estimate_value
    )
