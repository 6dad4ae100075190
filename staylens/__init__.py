"""staylens: short-term rental market analytics on Spark.

Monthly listing snapshots, district geography and census figures are staged,
shaped into a star schema, audited, and published as monthly KPI marts and
business analyses. Every step is a DataFrame-to-DataFrame function, so Spark
plans, partitions and optimises the whole job.
"""

__version__ = "0.1.0"
