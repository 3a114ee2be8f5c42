"""Column expressions shared by the operators (all JVM-side built-ins)."""

from shoplens.functions.behavior import BEHAVIORS, is_behavior, normalize_behavior
from shoplens.functions.parsing import strict_bigint
from shoplens.functions.ratios import ratio
from shoplens.functions.timecols import (
    epoch_seconds,
    local_time,
    wall_clock,
    with_local_time,
)

__all__ = [
    "BEHAVIORS",
    "epoch_seconds",
    "is_behavior",
    "local_time",
    "normalize_behavior",
    "ratio",
    "strict_bigint",
    "wall_clock",
    "with_local_time",
]
