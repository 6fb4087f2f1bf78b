"""Similarity search, rating prediction and evaluation over (user, item, rating) tables.

``functions`` holds column expressions, ``operators`` DataFrame transformations, ``sources`` readers
and writers, ``stores`` the tables that are kept up to date in place, ``streaming`` the live jobs,
``jobs`` the file-to-file batch jobs and ``plans`` the named queries over a folder of tables.
"""

__version__ = "0.1.0"
