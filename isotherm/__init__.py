"""isotherm: temperature maps from weather-station readings, on Spark.

The library turns raw station lists and daily readings into yearly
location means, interpolates them onto sites or a global one-degree grid
(inverse-distance weighting), derives normals and deviations, and renders
color-mapped world images and web-map tile pyramids.

Every step is a function from DataFrames to DataFrames (``operators``) or
from columns to columns (``functions``); ``plans`` composes them into the
named jobs, ``sources`` reads and writes tables and files, and
``streaming`` keeps results current while readings arrive.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
