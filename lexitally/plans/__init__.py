"""Queries and jobs bound to stored tables, each a function of the session
and the folder holding the tables."""
