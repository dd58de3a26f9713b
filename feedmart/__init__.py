"""feedmart: vendor feeds to clean tables and business reports, as Spark jobs.

Sub-packages: ``functions`` (column expressions), ``sources`` (feeds, storage,
raw files), ``operators`` (DataFrame transformations), ``plans`` (jobs over a
folder of feed tables) and ``streaming`` (Structured Streaming jobs).
"""

__version__ = "0.1.0"
