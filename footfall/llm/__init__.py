"""Operators that prepare a text corpus for training a language model.

*Documents* have ``doc_id`` (BIGINT) and ``text`` columns. Unless an operator documents otherwise:

- it returns one row per input row, including duplicate rows and rows with a null ``doc_id``,
  so empty input produces empty output;
- null text is treated as empty, and each text is processed whole, so it must fit in a single task's memory;
- other columns pass through unchanged, except that an output column replaces an input column of the same name;
- ties are broken by the smallest ``doc_id``, with nulls last.
"""
