"""Catalog tables over the lake's files, queried with SQL.

Tables are data source tables of the session catalog (no Hive support needed),
each with an explicit location, so that dropping a definition never touches data
that the catalog does not own.
"""
