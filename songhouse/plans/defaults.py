"""Defaults of the runnable jobs and reports.

Every job takes its run day as a parameter; these defaults are only used when a caller
passes none.
"""

# Run day used when none is given (yyyyMMdd).
DEFAULT_DAY = "20261215"

# Development fallback for the serving database when neither the call nor the session names
# one: an in-process Derby database, visible to this Spark application only.
DEFAULT_SERVING_URL = "jdbc:derby:memory:songhouse_serving;create=true"
DEFAULT_SERVING_PROPERTIES = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
