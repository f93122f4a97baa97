"""Job and sales funnel reporting for a restoration service business, on PySpark.

``functions`` holds column expressions, ``operators`` DataFrame operators,
``sources`` readers and table sinks, ``plans`` the reporting tables and the
runnable jobs, and ``streaming`` the Structured Streaming jobs.
"""
