"""Operations for preparing text corpora as training data.

Each module holds one operation on a DataFrame of documents, web pages or vectors;
``queries`` applies them to the landed tables. Operations read the columns they name
and leave all other columns alone, so extra columns never clash with their own.
"""
