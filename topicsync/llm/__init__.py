"""Operations for preparing language-model training data from document tables.

Every module holds one operator: functions over DataFrames with their own
parameters, and a query function ``(spark, tables_dir)`` that applies it to the
whole table it is meant for.
"""
