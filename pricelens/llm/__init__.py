"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general DataFrame interface;
``queries`` applies them to the tables of a corpus folder. Texts are split
into words at the ASCII white-space characters only (space, tab, line feed,
vertical tab, form feed, carriage return), which is what ``bytes.split``
does.

Shared rules for unusual rows, unless an operator states otherwise: a NULL
text counts as empty, every input row is one document (repeated rows give
repeated results), columns beyond the id and the text are ignored, and an
empty table gives an empty result.
"""
