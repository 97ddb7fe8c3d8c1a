"""Jobs: each reads a dataset folder of raw tables, runs operators and returns a DataFrame.

Every job takes ``(spark, root)`` first, where ``root`` holds one ``<table>.parquet`` per
raw table; run parameters are keyword arguments with the defaults in
:mod:`socialake.plans.defaults`. Jobs that persist data write under the lake folder that
:func:`socialake.session.lake_root_for` names for that dataset.
"""
