"""keyloom: record linkage and enrichment jobs written as Spark DataFrame plans.

Subpackages:

- ``sources``: readers and writers (Parquet, delimited text, staged JSON,
  GeoJSON, WKT, map XML, graph files, bulk index files).
- ``functions``: column expressions (text cleaning, tokenising, geometry tests).
- ``operators``: DataFrame-to-DataFrame operators per domain (keychains,
  relational joins, graphs, text similarity, pair matching, spatial, services).
- ``plans``: whole jobs that read the project tables from a folder and return
  the result DataFrame.
- ``streaming``: Structured Streaming jobs.
"""

import sys

__all__ = ["sources", "functions", "operators", "plans", "streaming"]


def _ship_by_value() -> None:
    # Python code that runs inside tasks (mapInPandas functions, transports)
    # is pickled by value, so executors need not have this package installed.
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
