"""Small jobs that each apply one operator to a whole input table.

They expose the intermediate results of the dataset jobs, for tracing a value through the pipeline, and serve as usage
examples for the operators.
"""
