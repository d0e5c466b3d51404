"""Row-level expressions built from Spark SQL built-ins.

Arguments are column names or SQL expressions; results are `Column`s.
"""
