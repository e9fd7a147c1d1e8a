"""mizan: a Spark-native medallion engine for messy Arabic/English tabular data.

Raw files and exported rows land losslessly in Bronze, are profiled and
checked, cleaned and de-duplicated into typed Silver tables, linked by
discovered and reviewer-approved relationships, and built into a Gold star
schema with KPI views and catalog reports. Every step is a Spark DataFrame
plan.
"""

__version__ = "0.1.0"
