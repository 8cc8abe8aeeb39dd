"""Warehouse jobs, one package per subject area.

In each package, the modules define transformations from DataFrames or layers to DataFrames. ``queries`` exposes
each as ``query(spark, data_dir)``, which runs on a directory of landed raw tables or on a loaded warehouse. The
``.sql`` files are DuckDB reference implementations that the tests compare the results against.
"""
