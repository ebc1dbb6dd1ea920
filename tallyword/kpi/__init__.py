"""Restaurant metrics as DataFrame transformations.

Point-of-sale data is used as is. Ids are not assumed to be unique, duplicate rows are all counted (including in joins),
strings are compared exactly, null keys form their own group, and aggregates skip nulls. Trailing periods have no upper
bound.
"""
