"""The catalog's jobs and queries.

Functions named ``*_query`` take ``(spark, folder)`` -- a folder holding the
nine raw tables -- and return a DataFrame; the other functions compose
DataFrames and are the building blocks of those queries.
"""
