"""logloom: structured JSON log analytics on Spark.

Raw log lines become a log table of typed core columns beside the whole
record; any JSON field can be filtered, sorted, promoted or reported on.
See ``logloom.plans.jobs`` for one job per report and the subpackages for
the operators they are built from.
"""
