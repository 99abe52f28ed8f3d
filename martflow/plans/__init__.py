"""The data work, by subject.

In each package the ``jobs`` module holds the entry points. They take a session and the folder of
the source tables, and those that store something also take an ``output_dir``. The other modules
work on DataFrames. A ``.sql`` file states the result of the job of the same name in plain SQL.
"""
