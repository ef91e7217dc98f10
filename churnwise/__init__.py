"""churnwise: subscription analytics for a gym chain on Spark.

Landing tables (member register, billing rows, check-ins) are typed,
validated and turned into membership, churn, engagement, cohort and
lifetime-value tables. Every model is a DataFrame -> DataFrame function built
from Spark built-ins, so the same code runs on a laptop and on a cluster.
"""

from churnwise.config import AS_OF, PLANS

__all__ = ["AS_OF", "PLANS"]
__version__ = "0.1.0"
