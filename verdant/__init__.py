"""verdant: crop monitoring from satellite observations on Apache Spark.

The package turns point exports and pixel tables of spectral bands into clean
per-site observation series, fills and smooths them, derives greenness, water
stress and season features, groups sites into health zones, trains and applies
stress and leaf-disease classifiers, joins daily weather and flags anomalies in
sequence windows.  Every step is a DataFrame transformation, so Catalyst plans
it and the work scales with the cluster.

Layout:
  sources/    declared schemas, readers and writers of the input tables
  functions/  Column expressions (indices, masks, geometry, rounding)
  operators/  DataFrame -> DataFrame building blocks
  plans/      end-to-end jobs over a folder of tables, one per published query
  streaming/  Structured Streaming jobs that keep tables current
"""

__version__ = "0.1.0"
