"""The jobs, one function ``(spark, data_dir) -> DataFrame`` each, by domain.

``traffic`` (click stream), ``ads``, ``logins``, ``orders``, ``sensors``,
``words``, ``access`` (web log), ``marketing`` and ``members``. Each job's
expected result is stated as a DuckDB statement in ``expected_sql/NAME.sql``.
"""
