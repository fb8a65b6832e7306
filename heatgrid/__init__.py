"""heatgrid: distributed geospatial density features and heat-class models on Spark.

Survey points labelled with an urban heat class are measured against building
footprints and street edges at several radii (building count, footprint area,
road length), and a class-balanced logistic regression is trained, scored and
evaluated on those features. Everything is expressed with Spark DataFrames,
Spark SQL expressions and MLlib so that the same code runs on a laptop and on a
large cluster.
"""

from heatgrid.schema import CRS_LONLAT, CRS_WEB_MERCATOR, DEFAULT_RADII

__all__ = ["CRS_LONLAT", "CRS_WEB_MERCATOR", "DEFAULT_RADII"]
