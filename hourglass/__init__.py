"""hourglass: a PySpark library for archives of software-activity events.

Hourly JSON archives are landed in a raw (bronze) layer, flattened, cleaned and
deduplicated into an event table (silver), and summarised into a star schema and
report tables (gold).  Every step is a DataFrame function, so the work is planned
by Catalyst and runs on the cluster; only readers and writers touch storage.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# The few functions this package runs on executors (archive download, JSON
# tree walk) are shipped by value, so executors do not need the package
# installed when the driver found it on its own path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
