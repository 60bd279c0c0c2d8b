"""Outputs: console previews, search-index files, JDBC tables, text folders, landed tables.

Every writer takes the micro-batch id and writes so that running the same
batch again replaces its output instead of adding a second copy.
"""
