"""DataFrame-to-DataFrame operators over readings, stations and regions."""

from stationkit.operators import (
    approx,
    common,
    evaluation,
    filters,
    forecast,
    precipitation,
    quality,
    regions,
    temperature,
    weights,
)

__all__ = [
    "approx",
    "common",
    "evaluation",
    "filters",
    "forecast",
    "precipitation",
    "quality",
    "regions",
    "temperature",
    "weights",
]
