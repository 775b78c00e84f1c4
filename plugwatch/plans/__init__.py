"""End-to-end queries over a folder of the project's tables.

Each function takes a session and the folder holding the tables and returns
a DataFrame; the jobs among them also write the tables they maintain.
"""
