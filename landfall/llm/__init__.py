"""Operations for preparing language-model training text: scoring, packing, repeat removal,
tokenization, similarity joins, nearest neighbours, quality and language filters.

Each operator takes and returns DataFrames. Python runs inside Spark tasks only, on
Arrow batches or on bounded groups; Spark partitions and shuffles the work.
"""
