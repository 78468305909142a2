"""estatelens: property-sales and neighbourhood analytics on Apache Spark.

The package turns raw sales records, a monthly change feed and two polygon
layers (postcode districts and small census areas) into price trends, growth
reports, deprivation roll-ups and serving tables.  Every job is a lazy
DataFrame plan; Python runs on executors only for geometry, where Spark has no
built-in operator.
"""

__version__ = "0.1.0"
