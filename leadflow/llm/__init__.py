"""Operators that prepare text and vectors for training language models.

Nothing outside this package imports it. Words are runs of characters other
than the six ASCII white-space characters, which is what ``bytes.split()``
gives for UTF-8 text.
"""
