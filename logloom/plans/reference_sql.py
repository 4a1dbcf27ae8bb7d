"""Reference SQL over the input tables for the queries it can state exactly.

Each statement reads the input tables by name (``query_log``, ...) and is
used in tests to check the Spark jobs against an independent engine.
"""

from ..operators.analytics import AUTO_PROMOTE_SQL, FIELD_USAGE_SQL

REFERENCE_SQL: dict[str, str] = {
    "field_usage": FIELD_USAGE_SQL,
    "auto_promote": AUTO_PROMOTE_SQL,
}
