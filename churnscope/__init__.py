"""churnscope: customer-retention analytics on Apache Spark.

Loads subscriber extracts (Parquet tables or CSV export lines), cleans them
into silver and gold layers, builds a star schema with dense surrogate keys,
runs declarative data-quality checks and reports churn, lost revenue and
segment drill-downs. Every step is a DataFrame transformation, so Catalyst
plans the whole chain and the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
