"""Scalar SQL expression builders.

Each function takes and returns SQL expression strings. Unlike a ``Column``, a string can also be
stored in a catalog view, so DataFrame jobs and SQL users share one definition of every rule. All
expressions run in the JVM, never raise on malformed data and are independent of the session time zone.
"""
