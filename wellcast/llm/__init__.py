"""Text corpus preparation for language model training. The rest of the library does not need it.

Unless documented otherwise, operators read an integer ``doc_id`` and a string ``text``, process the
full text, treat null text as empty and treat each row as a separate document. Other columns never
affect the result, and are overwritten if they share a name with an output column.
"""
