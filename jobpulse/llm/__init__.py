"""Jobs that prepare text corpora for training language models.

Every module holds one operator with a general interface from DataFrame to DataFrame;
``jobs`` applies the operators to a folder of tables.
"""
