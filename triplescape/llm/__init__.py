"""Operators that turn crawled pages and raw documents into training data for language models.

Nothing else in the library depends on this package. Executor-side code is pickled by value with its tasks, so it
may use any module in this package but nothing from the rest of the library.
"""

from triplescape.runtime.shipping import register_pickle_by_value

register_pickle_by_value(__name__)
