"""Scalar functions for ledger data. Malformed input returns null instead of raising an error.

The functions take and return Spark SQL expression strings rather than Columns. This lets decoder field
mappings, SQL lambdas and user-defined rules share one definition, and lets layouts be declared without a
SparkSession. A decoder also has hundreds of expressions; as Columns, each would cost a JVM call on every
micro-batch.
"""
