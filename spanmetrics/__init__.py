"""spanmetrics: recurring-revenue and order analytics on Spark.

The package turns raw extracts of a business that sells monthly plans and
takes commission on orders into clean tables, an account-month panel and the
reports built on them (recurring revenue, churn, cohorts, order analytics,
experiment statistics and models). Every report is a function from
DataFrames to a DataFrame; ``spanmetrics.jobs`` wires them to a folder of
Parquet tables.
"""

import sys

from pyspark import cloudpickle

from spanmetrics.config import Period

# The few vectorised UDFs are pickled together with the package helpers they
# call, so Python workers run them without the package installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["Period"]
