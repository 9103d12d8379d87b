"""Operators that turn a raw text corpus into language-model training data.

Each module holds one operator with its own general interface; ``jobs`` applies
them to the tables of a data folder. Task-side helpers travel with their task, so
executors need no installed copy of this package.
"""

from roofline.functions.shipping import ship_by_value

ship_by_value(__name__)
