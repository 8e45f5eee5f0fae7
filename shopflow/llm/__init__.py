"""Training-data operators for text corpora: filtering, de-duplication, encoding and archiving.

Each operator module works on any DataFrame with an id and a text column; ``jobs`` applies them to
the tables of a corpus folder.
"""
