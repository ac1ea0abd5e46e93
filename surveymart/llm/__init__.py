"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Operators that add columns to their input overwrite any column of the same name and pass all others through unchanged.
"""

from surveymart.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)
