"""Predefined queries over a directory of input tables, with one package per subject area.

Every query takes ``(spark, sf_dir)``, where ``sf_dir`` is the source directory, and returns a DataFrame.
Queries that write output also take an ``output_dir`` or a ``database``, and default to scratch space.
The .sql files alongside the queries contain equivalent DuckDB SQL, used as a reference in tests.
"""
