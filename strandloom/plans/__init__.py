"""Predefined analyses over a directory of tables.

Every plan is a function of ``(spark, data_dir)`` that returns a DataFrame. Plans that write an
index, model or summary also accept an output ``path``, which defaults to scratch space. If a
plan can be expressed in DuckDB SQL, the corresponding ``*_sql`` module holds a reference query,
and the tests compare the two results.
"""
