"""Trade surveillance and account reporting for a retail broker, built on PySpark.

``plans`` and ``streaming`` contain the runnable jobs. They are built from ``sources`` (readers),
``operators`` and ``models`` (DataFrame transformations), ``functions`` (column expressions) and
``sinks`` (writers).
"""
