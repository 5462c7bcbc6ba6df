"""Expressions shared by the jobs. All use built-in Spark functions and run in the JVM.

Arguments typed `str` are column names or Spark SQL expressions. Functions whose names end in
`_sql` return SQL text, for use inside larger generated expressions.
"""
