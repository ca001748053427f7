"""hydrocast: CTD ocean-profile processing as Spark DataFrame jobs.

Raw instrument lines, calibration files, parameter files and station logs of
many cruises go in; calibrated, cleaned, pressure-binned profiles and the
read-side analytics over them (summaries, sections, oxygen utilization,
mixed-layer depth, ...) come out.  Every operator is a function from
DataFrames to a DataFrame, so the whole chain stays one lazy Spark plan.

Subpackages:

* ``sources``   - readers of the raw tables and writers of the stored tables
* ``functions`` - column expressions: sensor equations and seawater physics
* ``operators`` - per-cast series operators, checks, binning and analytics
* ``plans``     - composed jobs: ingest, cleaning, whole build, restart
* ``streaming`` - incremental decoding of raw lines as they arrive
"""

from hydrocast.session import CAST_KEY, build_session, storage_root
from hydrocast.tables import read_table

__all__ = ["CAST_KEY", "build_session", "read_table", "storage_root"]


def _ship_by_value() -> None:
    """Pickle this package's functions by value so pandas UDFs and grouped
    stages run on executors where the package is not installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
