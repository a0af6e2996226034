"""Streaming jobs: each consumes one input table as its files arrive and updates a ``Store``.

By default a job processes all available files, stops and returns its result. Rerun it with the
same ``output`` to process files that have arrived since. With a trigger ``interval`` such as
"1 minute" it keeps running instead. Late data is never dropped.
"""
