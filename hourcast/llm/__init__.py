"""Operators that turn a text corpus into training data: filter, deduplicate, score and pack it.

Nothing else in the library depends on this subpackage.
"""

from hourcast.workspace import register_pickle_by_value

register_pickle_by_value(__name__)
