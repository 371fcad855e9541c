"""Whole jobs: each reads the tables at a location, runs its operators and returns a DataFrame.

Every job takes ``(spark, source)`` where ``source`` is a folder of Parquet
tables or a :class:`tillroll.sources.store.TableStore`. Jobs that maintain
tables take a ``target`` store too; without one they write to a fresh folder
under the session's warehouse.
"""
