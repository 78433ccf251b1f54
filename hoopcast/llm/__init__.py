"""Operations for preparing and searching large text and vector collections.

Each module holds one operator from DataFrames to DataFrames; ``queries`` holds
the jobs that apply them to a folder of tables.
"""
