"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents; ``queries`` holds
the named jobs that apply them to a folder's ``documents`` table.  Shared
helpers:

* ``words`` -- vectorised word, line and shingle hashing of Arrow text columns.
* ``vectors`` -- integer vectors, and searches that compare blocks of them.
* ``tokens`` -- tokenizer files with a cache of whitespace-delimited chunks.
* ``components`` -- connected components of a table of links.
* ``scratch`` -- folders for intermediate tables on shared storage.

Nothing else in the library imports this package.
"""
