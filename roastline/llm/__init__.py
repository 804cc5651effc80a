"""Preparation of language-model training text on Spark.

Every operator takes DataFrames and returns DataFrames; ``jobs`` applies them
to a folder of tables. Python runs inside Spark tasks on Arrow batches, with
numpy working on whole batches of text at once (see ``words``).
"""
