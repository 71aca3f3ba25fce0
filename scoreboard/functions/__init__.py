"""Column expressions shared by the jobs (all JVM-side built-ins)."""

from scoreboard.functions.columns import (
    active_flag,
    coerce_ints,
    fill_defaults,
    max_score,
    representative_id,
    shown_exam,
    shown_id,
)

__all__ = [
    "active_flag",
    "coerce_ints",
    "fill_defaults",
    "max_score",
    "representative_id",
    "shown_exam",
    "shown_id",
]
