"""Named queries over a directory of tables, each called as ``query(spark, data_dir)``.

Reports are read-only. Trials run a job against copies in a scratch directory, so ``data_dir`` is never modified.
A module's ``_sql`` counterpart holds the equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
