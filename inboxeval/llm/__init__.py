"""Operators that prepare and score text corpora for language-model training, each a Spark job over whole texts."""
